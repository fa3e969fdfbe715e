"""Benchmark passages in training texts, also with small changes.

Texts and benchmark items are compared by edit distance. A random walk over a
string's characters (the CGK embedding) turns edit distance into Hamming
distance: it repeats or passes each character by a shared coin, so two strings
fall into step again behind a difference. Sampling a few places of the
embedding gives a key that close strings often share; every further walk is
another chance. Walks begin at the start of an item and at two places further
on, so edits that lie close together spoil only some of them. Where a text
shares a key with an item, the part closest to the item is found by its exact
edit distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import utf8_bytes
from clickflow.sources import sinks

#: A-Z in lower case and white space as spaces; byte offsets stay as they are.
_PLAIN = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Whether a character with this first byte stands outside words that spaces separate. Letters of two bytes, from
#: Latin to Arabic, form such words; white space, signs and all longer characters, Chinese or Thai ones among them, do not.
_APART = np.array([not (b < 128 and chr(b).isalnum() or 0xC3 <= b < 0xE0) for b in range(256)])

_GRAM = 8
_SLOT_BITS = 22
_BYTES_AT_ONCE = 1 << 20
_STARTS_AT_ONCE = 1 << 13

#: Runs of eight bytes that one changed character can break: seven before it and up to four bytes of its own.
_BROKEN = 11

#: Walks begin at the last word before each of these shares of an item's length.
_SEGMENTS = (0, 0.3, 0.6)

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _slots(x: np.ndarray) -> np.ndarray:
    """Places of hashes or byte runs in a table of fixed size."""
    return ((x * _MIX) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _grams(data: np.ndarray) -> np.ndarray:
    """Each run of eight bytes as an integer."""
    return np.ndarray(max(0, len(data) - _GRAM + 1), "<u8", np.ascontiguousarray(data), strides=(1,))


def _beginnings(data: np.ndarray) -> np.ndarray:
    """Where a passage can begin: at a word, at any character outside words, and behind one."""
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    apart = _APART[data[chars]]
    behind = np.concatenate(([True], apart[:-1]))[: len(apart)]
    return chars[(apart | behind) & (data[chars] != 32)]


class EditHash:
    """Keys of strings that begin at given places, for items of similar length.

    Items whose lengths differ by less than a fifth form a class. Segments are
    embedded over a ``share`` of the length of its shortest item: every difference that a walk meets costs agreement, so a part is more
    often found than the whole.
    """

    def __init__(self, walks: int, samples: int, share: float = 1 / 3):
        self.walks, self.samples, self.share = walks, samples, share

    @staticmethod
    def length_class(length: int) -> int:
        return int(np.log2(length) * 4 + 1e-9)

    @staticmethod
    def class_lengths(number: int) -> tuple[int, int]:
        """The shortest and the longest item of a class."""
        return int(np.ceil(2 ** (number / 4) - 1e-9)), int(np.ceil(2 ** ((number + 1) / 4) - 1e-9)) - 1

    def keys(self, data: np.ndarray, starts: np.ndarray, number: int) -> np.ndarray:
        """One key for each start and walk."""
        steps = int(2 * self.share * self.class_lengths(number)[0])  # a walk passes half a byte a step
        keys = np.empty((len(starts), self.walks), np.uint64)
        letters = np.arange(256, dtype=np.uint64)
        for walk in range(self.walks):
            random = np.random.default_rng((number, walk))
            sampled = np.sort(random.choice(steps, min(self.samples, steps), replace=False))
            salt = np.uint64(random.integers(1 << 62))
            coins = (_mixed(letters + (np.arange(sampled[-1] + 1, dtype=np.uint64)[:, None] << np.uint64(8)) + salt) >> np.uint64(63)).astype(np.int64)
            at, key, wanted = starts.copy(), np.full(len(starts), salt), set(sampled.tolist())
            for step, coin in enumerate(coins):
                letter = data[np.minimum(at, len(data) - 1)]
                if step in wanted:
                    key = _mixed(key + letter)
                at += coin[letter]
            keys[:, walk] = key
        return keys


def _closest_end(sought: str, text: str, anchored: bool) -> tuple[int, int]:
    """The smallest edit distance between a string and a part of a text, and where that part ends.

    A column of the table of edit distances is held as bits, one for each
    letter of the string. An ``anchored`` part begins where the text does.
    """
    places: dict[str, int] = {}
    for at, letter in enumerate(sought):
        places[letter] = places.get(letter, 0) | 1 << at
    full, last = (1 << len(sought)) - 1, 1 << len(sought) - 1
    more, less, distance, best = full, 0, len(sought), (len(sought), 0)
    for end, letter in enumerate(text, 1):
        equal = places.get(letter, 0)
        same = ((equal & more) + more ^ more) | equal
        up, down = less | full & ~(same | more), more & same
        distance += bool(up & last) - bool(down & last)
        up, down, equal = up << 1 | anchored, down << 1, equal | less
        more, less = (down | ~(equal | up)) & full, up & equal & full
        best = min(best, (distance, end))
    return best


def closest_part(sought: str, text: str, limit: int) -> tuple[int, int]:
    """The edit distance of the part of ``text`` that is closest to a string, and where it begins; the latter only within the limit."""
    if (at := text.find(sought)) >= 0:
        return 0, at
    distance, end = _closest_end(sought, text, False)
    return (distance, end - _closest_end(sought[::-1], text[:end][::-1], True)[1]) if distance <= limit else (distance, 0)


def _segments(text: np.ndarray) -> np.ndarray:
    """Where the walks over an item begin."""
    begins = _beginnings(text)
    return np.unique(begins[np.searchsorted(begins, [share * len(text) for share in _SEGMENTS], "right") - 1])


def _prepared_items(items: DataFrame, hashing: EditHash, shortest: int) -> DataFrame:
    """Items with their class, keys and byte runs; ``plain`` holds the compared bytes as characters."""

    def prepared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_bytes(batch.column(1))
            texts = [data[a:b].tobytes().translate(_PLAIN).strip() for a, b in zip(bounds, bounds[1:])]
            rows = [row for row, text in enumerate(texts) if len(text) >= shortest]
            numbers, keys, slots, grams, segments = [], [], [], [], []
            for row in rows:
                text = np.frombuffer(texts[row] + bytes(_GRAM), np.uint8)
                numbers.append(hashing.length_class(len(texts[row])))
                begins = _segments(text[:-_GRAM])
                hashed = hashing.keys(text, begins, numbers[-1]).ravel()
                segments.append(np.repeat(begins, hashing.walks))
                keys.append(hashed.view(np.int64))
                slots.append(_slots(hashed))
                grams.append(np.unique(_slots(_grams(text[:-_GRAM]))))
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())), pa.array([texts[row].decode("latin-1") for row in rows], pa.string()),
                    pa.array(numbers, pa.int32()), *(pa.array(lists, pa.list_(pa.int64())) for lists in (keys, slots, grams, segments)),
                ],
                ["item_id", "plain", "number", "keys", "slots", "grams", "segments"],
            )

    rows = items.select("item_id", "text")
    kind = rows.schema["item_id"].dataType.simpleString()
    return rows.mapInArrow(prepared, f"item_id {kind}, plain string, number int, keys array<long>, slots array<long>, grams array<long>, segments array<long>")


def find_passages(
    docs: DataFrame, items: DataFrame, edits: float = 0.05, shortest: int = 32, walks: int = 16, samples: int = 6
) -> DataFrame:
    """Find places where a text repeats a benchmark item up to a few edits.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``. A part of a
    text matches if it differs from the item by at most ``edits`` of the item's
    length, counted in UTF-8 bytes that are added, missing or replaced; case
    and the kind of white space do not matter. Walks over a text begin at its
    words, or at any character of a script without spaces between words.
    Items under ``shortest`` bytes say too little and are left out, as are
    null ones. Returns ``doc_id``, ``item_id``, ``start`` (byte offset in the
    text) and ``distance`` of the closest place for each pair.

    Copies are always found; close to the limit of edits, most are. Two
    tables of fixed size go to every task, whatever the benchmark's size: one
    of its runs of eight bytes, which rules out windows that have too few of
    them to match, and one of its keys.
    """
    hashing = EditHash(walks, samples)
    items = _prepared_items(items, hashing, shortest)
    items = sinks.write_mart(items, sinks.run_dir(docs.sparkSession, "benchmark-keys"))
    numbers = sorted(row[0] for row in items.select("number").distinct().collect())
    grams = np.zeros(1 << _SLOT_BITS, np.uint32)  # a bit for each class whose items have the run
    runs = items.select("number", F.explode("grams").alias("slot")).distinct().toArrow()
    bits = np.uint32(1) << (np.searchsorted(numbers, runs["number"].to_numpy()) % 32).astype(np.uint32)
    np.bitwise_or.at(grams, runs["slot"].to_numpy(), bits)
    keys = np.zeros(1 << _SLOT_BITS, bool)
    keys[items.select(F.explode("slots").alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast((grams, keys))

    def candidate_starts(part: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each class the places where a segment can begin of a window that holds enough runs of its items to match one."""
        classes = shared.value[0][_slots(_grams(part))]
        places = np.flatnonzero(classes)
        classes = classes[places]
        for index, number in enumerate(numbers):
            least, most = hashing.class_lengths(number)
            need, span = least - _GRAM + 1 - _BROKEN * int(edits * most), least - _GRAM
            if need < 1:
                yield number, begins
                continue
            own = places[classes & np.uint32(1 << index % 32) > 0]
            first, last = own[: max(0, len(own) - need + 1)], own[need - 1 :]
            dense = last - first <= span
            opened = np.searchsorted(begins, last[dense] - span)
            closed = np.searchsorted(begins, first[dense] + int((_SEGMENTS[-1] + edits) * most), "right")
            depth = np.bincount(opened, minlength=len(begins) + 1) - np.bincount(closed, minlength=len(begins) + 1)
            yield number, begins[np.cumsum(depth[:-1]) > 0]

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = 2 * max((hashing.class_lengths(number)[1] for number in numbers), default=0)
        for batch in batches:
            data, bounds = utf8_bytes(batch.column(1))
            data = np.frombuffer(data.tobytes().translate(_PLAIN), np.uint8)
            for low in range(0, len(data), _BYTES_AT_ONCE):
                origin = max(0, low - reach)  # a window may begin before its segment
                part = data[origin : low + _BYTES_AT_ONCE + reach]
                texts = bounds[np.searchsorted(bounds, origin) : np.searchsorted(bounds, origin + len(part))] - origin
                begins = np.union1d(_beginnings(part), texts)
                begins = begins[(begins >= low - origin) & (begins < low - origin + _BYTES_AT_ONCE)]
                for number, near in candidate_starts(part, begins):
                    most = hashing.class_lengths(number)[1]
                    for at in range(0, len(near), _STARTS_AT_ONCE):
                        starts = near[at : at + _STARTS_AT_ONCE]
                        keys = hashing.keys(part, starts, number)
                        of, walk = np.nonzero(shared.value[1][_slots(keys)])
                        keys, starts = keys[of, walk], starts[of] + origin
                        rows = np.searchsorted(bounds, starts, "right") - 1
                        opened = np.maximum(starts - most, bounds[rows])
                        ends = np.minimum(starts + most + 2 * int(most * edits), bounds[rows + 1])
                        texts = [data[a:b].tobytes().decode("latin-1") for a, b in zip(opened, ends)]
                        yield pa.record_batch(
                            [batch.column(0).take(pa.array(rows)), pa.array(opened - bounds[rows]), pa.array(starts - bounds[rows]), pa.array(texts, pa.string()), pa.array(keys.view(np.int64))],
                            ["doc_id", "opened", "place", "around", "key"],
                        )

    def verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, (plain, limit, opened, begin, around) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(2, 7)))):
                low = max(0, begin - opened - 2 * limit)
                distance, start = closest_part(plain, around[low : begin - opened + len(plain) + 2 * limit], limit)
                if distance <= limit:
                    found.append((row, opened + low + start, distance))
            rows, starts, distances = zip(*found) if found else ((), (), ())
            ids = [batch.column(k).take(pa.array(rows, pa.int64())) for k in (0, 1)]
            yield pa.record_batch([*ids, pa.array(starts, pa.int64()), pa.array(distances, pa.int32())], ["doc_id", "item_id", "start", "distance"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(windows, f"doc_id {kind}, opened long, place long, around string, key long")
    keyed = items.select("item_id", "plain", F.explode(F.arrays_zip("keys", "segments")).alias("of"))
    keyed = keyed.select("item_id", "plain", F.floor(F.length("plain") * edits).cast("int").alias("limit"), F.col("of.keys").alias("key"), F.col("of.segments").alias("segment"))
    begin = F.col("place") - F.col("segment")  # where the item would begin
    candidates = found.join(keyed, "key").withColumn("begin", begin).groupBy("doc_id", "item_id", F.floor(begin / (F.col("limit") + 1)).alias("near"))
    candidates = candidates.agg(F.first(F.struct("plain", "limit", "opened", "begin", "around")).alias("of")).select("doc_id", "item_id", "of.*")
    item_kind = items.schema["item_id"].dataType.simpleString()
    places = candidates.mapInArrow(verified, f"doc_id {kind}, item_id {item_kind}, start long, distance int")
    best = places.groupBy("doc_id", "item_id").agg(F.min(F.struct("distance", "start")).alias("best"))
    return best.select("doc_id", "item_id", "best.start", "best.distance")
