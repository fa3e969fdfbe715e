"""Chat formatting of conversations with typed content parts.

A turn's content is a list of parts: text, images, audio clips and documents.
A visitor with one method per type flattens them, in order, into a single
string in which every attachment stands as a placeholder. The template is

    <|role|>content</s>

for each turn. Control strings that occur inside a role or a text are escaped
with a backslash, and backslashes are doubled, so a text can neither end its
turn nor pose as another role, and the original is recovered exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The fields of a content part; its type decides which of the others count.
PART_FIELDS = {
    "type": "string", "text": "string", "uri": "string",
    "width": "int", "height": "int", "seconds": "double", "pages": "int",
}

TURN_END = "</s>"

#: The first character of each control string that must not appear in a text:
#: <| and |> (roles and placeholders), <s>, </s>, [INST] and [/INST].
_CONTROL = r"<(?=\||/?s>)|\|(?=>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Make a text safe to stand inside the template."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    """The exact inverse of :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


class PartVisitor:
    """Turns each part into its string in the prompt and the tokens it expands to.

    An image takes one token per square patch of ``patch`` pixels, audio
    ``audio_tokens`` a second and a document ``page_tokens`` a page, always
    rounded up; unknown sizes count as none. Text takes no attachment tokens.
    """

    def __init__(self, patch: int = 28, audio_tokens: float = 25.0, page_tokens: int = 256):
        self.patch, self.audio_tokens, self.page_tokens = patch, audio_tokens, page_tokens

    def image(self, part: Column) -> Column:
        return F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch)

    def audio(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * self.audio_tokens)

    def document(self, part: Column) -> Column:
        return part["pages"].cast("long") * self.page_tokens

    def visit(self, part: Column) -> Column:
        """A part's ``text``, not yet escaped, or its placeholder with ``type``, ``uri`` and ``tokens`` if it is an attachment."""
        tokens = F.lit(None).cast("long")
        for kind in ("image", "audio", "document"):
            tokens = F.when(part["type"] == kind, F.coalesce(getattr(self, kind)(part).cast("long"), F.lit(0))).otherwise(tokens)
        placeholder = F.concat(F.lit("<|"), part["type"], F.lit("|>"))
        return F.struct(
            F.when(tokens.isNotNull(), placeholder).otherwise(F.coalesce(part["text"], F.lit(""))).alias("text"),
            F.when(tokens.isNotNull(), part["type"]).alias("type"),
            part["uri"].alias("uri"),
            tokens.alias("tokens"),
        )


def _content(flat: Column) -> Column:
    """Join visited parts. Neighbouring texts are joined before they are escaped, so no control string can hide in two of them."""
    state = lambda done, text: F.struct(done.alias("done"), text.alias("text"))
    return F.aggregate(
        flat,
        state(F.lit(""), F.lit("")),
        lambda so_far, part: F.when(part["type"].isNull(), state(so_far["done"], F.concat(so_far["text"], part["text"]))).otherwise(
            state(F.concat(so_far["done"], escape(so_far["text"]), part["text"]), F.lit(""))
        ),
        lambda so_far: F.concat(so_far["done"], escape(so_far["text"])),
    )


def text_part(text: Column) -> Column:
    """A content list that holds one text."""
    given = {"type": F.lit("text"), "text": text}
    return F.array(F.struct(*[given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in PART_FIELDS.items()]))


def format_conversations(turns: DataFrame, trained_role: str = "assistant", visitor: PartVisitor | None = None) -> DataFrame:
    """Format whole conversations; one row for each ``conv_id``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of
    structs with :data:`PART_FIELDS`); other columns are ignored. Turns are
    ordered by ``turn`` (nulls first), then by role and content; repeated rows
    are repeated turns. A null role, text or part list counts as empty, and an
    unknown part type as text.

    Returns ``conv_id``; ``segments``, an array of (text, loss) that join to
    the prompt, where ``loss`` marks the content of turns by ``trained_role``;
    and ``attachments``, the placeholders' (turn, type, uri, tokens) in their
    order in the prompt. A conversation is one string, so its turns meet in
    one task.
    """
    visitor = visitor or PartVisitor()
    flat = F.transform(F.coalesce("parts", F.array()), visitor.visit)
    rows = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            _content(flat).alias("content"),
            F.filter(flat, lambda part: part["type"].isNotNull()).alias("attachments"),
        ).alias("turn"),
    )
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def segments(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit("<|"), escape(turn["role"]), F.lit("|>")), F.lit(False)),
            piece(turn["content"], turn["role"] == trained_role),
            piece(F.lit(TURN_END), F.lit(False)),
        )

    def attachments(turn: Column, index: Column) -> Column:
        return F.transform(
            turn["attachments"],
            lambda part: F.struct(index.alias("turn"), part["type"].alias("type"), part["uri"].alias("uri"), part["tokens"].alias("tokens")),
        )

    return whole.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.flatten(F.transform("turns", attachments)).alias("attachments"),
    )


def prompt(segments: Column) -> Column:
    """The formatted conversation as one string."""
    return F.array_join(segments["text"], "")


def parse_prompt(text: Column) -> Column:
    """Read the turns back from a formatted conversation: an array of (role, content), unescaped."""
    raw = F.split(text, TURN_END)

    def turn(piece: Column) -> Column:
        end = F.locate("|>", piece, 3)  # behind the opening control string
        return F.struct(
            unescape(F.substr(piece, F.lit(3), end - 3)).alias("role"),
            unescape(F.substr(piece, end + 2)).alias("content"),
        )

    return F.transform(F.slice(raw, F.lit(1), F.size(raw) - 1), turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return unescape(F.array_join(F.filter(segments, lambda piece: piece["loss"])["text"], ""))
