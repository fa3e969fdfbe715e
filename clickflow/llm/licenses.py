"""Notices by which texts declare a common license, by SPDX identifier.

Licenses that share most of their wording are told apart by the clauses in
which they differ, so those are part of every notice here.
"""

from collections.abc import Iterator

_COMMON: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL-3.0-only": (
        "This work is licensed under the GNU General Public License, version 3.",
    ),
    "GPL-3.0-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
}

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, "
    "but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event "
    "shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential "
    "damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business "
    "interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including "
    "negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."
)
_MIT_GRANT = _COMMON["MIT"][1] + ", and to permit persons to whom the Software is furnished to do so"
_MIT_CONDITION = (
    ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software"
)
_MIT_DISCLAIMER = (
    ". The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the "
    "warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright "
    "holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, "
    "out of or in connection with the software or the use or other dealings in the software."
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = (
    ". The software is provided \"as is\" and the author disclaims all warranties with regard to this software including all implied "
    "warranties of merchantability and fitness. In no event shall the author be liable for any special, direct, indirect, or "
    "consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract, "
    "negligence or other tortious action, arising out of or in connection with the use or performance of this software."
)

_WHOLE = {
    "0BSD": (_ISC_GRANT + _ISC_DISCLAIMER,),
    "BSD-2-Clause": (_BSD_CONDITIONS + _BSD_DISCLAIMER,),
    "BSD-3-Clause": (_BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "CC0 1.0 Universal Public Domain Dedication",
    ),
    "ISC": (_ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,),
    "MIT": (_MIT_GRANT + _MIT_CONDITION + _MIT_DISCLAIMER,),
    "MIT-0": (_MIT_GRANT + _MIT_DISCLAIMER,),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
        "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means.",
    ),
}

#: What licenses are called behind "licensed under the" and the like.
_NAMES = {
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
}

_GNU = {"GPL": ("General", ("1.0", "2.0", "3.0")), "LGPL": ("Lesser General", ("2.1", "3.0")), "AGPL": ("Affero General", ("3.0",))}

_CREATIVE_COMMONS = {"BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _variants() -> Iterator[tuple[str, str]]:
    """Notices that differ only in a license's name or version."""
    for license_id, names in _NAMES.items():
        for name in names:
            for verb in ("Licensed", "Released", "Distributed", "Available", "Published"):
                yield license_id, f"{verb} under the {name}"
            yield license_id, f"under the terms of the {name}"
    for code, name in _CREATIVE_COMMONS.items():
        yield f"CC-{code}-4.0", f"Licensed under CC {code} 4.0."
        yield f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License."
    for family, (kind, versions) in _GNU.items():
        name = f"GNU {kind} Public License"
        for full in versions:
            only, later, version = f"{family}-{full}-only", f"{family}-{full}-or-later", full.removesuffix(".0")
            for subject in ("program", "library"):
                terms = f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the {name}"
                yield later, f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
                yield only, f"{terms} as published by the Free Software Foundation, version {version} of the License."
                yield only, f"{terms} version {version} as published by the Free Software Foundation."
            for short in (f"{name} version {version}", f"{name} v{version}", f"This work is licensed under the {name}, version {version}."):
                yield only, short
                for addition in ("or later", "or any later version", "or (at your option) any later version"):
                    yield later, f"{short} {addition}"


def _all_notices() -> dict[str, tuple[str, ...]]:
    notices = {name: list(texts) for name, texts in _COMMON.items()}
    for name, text in [*((name, text) for name, texts in _WHOLE.items() for text in texts), *_variants()]:
        notices.setdefault(name, []).append(text)
    return {name: tuple(dict.fromkeys(texts)) for name, texts in notices.items()}


NOTICES = _all_notices()
