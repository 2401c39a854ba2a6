"""Chat formatting: conversations of any known layout as one training text each, with a loss mask.

Chat data comes as instruction and output, as prompt and response, as nested lists of messages or
as one row per turn. The paths of the fields that a row fills in are hashed, and this fingerprint
selects the declared mapping from the row's layout to turns. Each turn is then set between marks
that no text can hold: control strings inside a text are escaped, and reading reverses that.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A turn is "### role:", its text and the end mark, each on lines of their own.
HEADER, END = "### ", "</turn>"
# Strings that texts hold only behind a backslash.
CONTROL = ("###", END)
TRAINED_ROLE = "assistant"
TURNS = "array<struct<place: bigint, role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """How the fields of one layout become turns.

    ``turns`` gives the role of each turn and the fields whose values make its text. In place of
    it, ``messages`` gives a list of structs, or "" for one turn per row, and the names of the
    fields for place (if any), role and text. ``roles`` renames roles.
    """

    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: tuple[str, str, str, str] | None = None
    roles: dict[str, str] = field(default_factory=dict)

    def fingerprints(self) -> list[Column]:
        """Hashes of all sets of field paths that a row of this layout may fill in."""
        sets = [{*self.required, *more} for n in range(len(self.optional) + 1) for more in combinations(self.optional, n)]
        return [F.xxhash64(F.lit(",".join(sorted(paths)))) for paths in sets]

    def as_turns(self, columns: list[str]) -> Column:
        """The turns of a row as an array of (place, role, text)."""
        def turn(place: Column, role: Column, text: Column) -> Column:
            for old, new in self.roles.items():
                role = F.when(role == old, new).otherwise(role)
            return F.struct(
                place.cast("bigint").alias("place"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
            )

        if self.turns:
            made = []
            for k, (role, names) in enumerate(self.turns):
                values = [F.col(f"`{name}`") for name in names if name in columns] or [F.lit(None)]
                # A turn all of whose fields are optional and left out is no turn.
                made.append(F.when(F.coalesce(*values).isNotNull(), turn(F.lit(k), F.lit(role), F.concat_ws("\n\n", *values))))
            return F.array_compact(F.array(*made))
        messages, place, role, text = self.messages
        if not messages:
            return F.array(turn(F.col(place), F.col(role), F.col(text)))
        return F.transform(messages, lambda m, k: turn(k, m[role], m[text]))


LAYOUTS = {
    "turn rows": Layout((), ("turn", "role", "text"), messages=("", "turn", "role", "text")),
    "instruction": Layout(("instruction", "output"), ("input",), turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    "prompt": Layout(("prompt", "response"), ("system",), turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    "messages": Layout(("messages.role", "messages.content"), messages=("messages", "", "role", "content")),
    "exchanges": Layout(
        ("conversations.from", "conversations.value"), messages=("conversations", "", "from", "value"),
        roles={"human": "user", "gpt": "assistant"},
    ),
}


def field_paths(schema: T.StructType) -> dict[str, str]:
    """The dotted path of every field, those in lists of structs included, and its column."""
    paths = {}
    for column in schema.fields:
        inner = column.dataType.elementType if isinstance(column.dataType, T.ArrayType) else column.dataType
        names = [f"{column.name}.{name}" for name in inner.names] if isinstance(inner, T.StructType) else [column.name]
        paths |= dict.fromkeys(names, column.name)
    return paths


def turns_of_rows(records: DataFrame) -> Column:
    """The turns of each row by the layout that its fingerprint selects; NULL for an unknown one."""
    found = field_paths(records.schema)
    # Layouts for which the table lacks columns cannot occur, so their fields say nothing here.
    usable = [each for each in LAYOUTS.values() if {*(each.required or each.optional)} <= found.keys()]
    telling = sorted({path for each in usable for path in (*each.required, *each.optional)} & found.keys())
    filled = [F.when(F.col(f"`{found[path]}`").isNotNull(), path) for path in telling]
    fingerprint, turns = F.xxhash64(F.concat_ws(",", *filled)), F.lit(None).cast(TURNS)
    for layout in usable:
        turns = F.when(fingerprint.isin(layout.fingerprints()), layout.as_turns(records.columns)).otherwise(turns)
    return turns


def canonical_turns(records: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The turns of all conversations: (``conversation``, ``nth``, ``role``, ``text``).

    One table may mix layouts. Rows with equal ids, or with none, are one conversation. Its turns
    are numbered by their place, those without a place first, then by role and text; equal turns
    all stay. NULL roles and texts are empty. A row that fills in the fields of no layout, or of
    several, and one with an empty list of messages, gives a row without role and text.
    """
    turns = records.select(F.col(f"`{id_column}`").alias("conversation"), F.inline_outer(turns_of_rows(records)))
    order = Window.partitionBy("conversation").orderBy(F.isnull("role"), "place", "role", "text")
    return turns.withColumn("nth", F.row_number().over(order)).select("conversation", "nth", "role", "text")


def escaped(text: Column) -> Column:
    """``text`` with a backslash before every control string."""
    for control in CONTROL:
        text = F.replace(text, F.lit(control), F.lit("\\" + control))
    return text


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    for control in reversed(CONTROL):
        text = F.replace(text, F.lit("\\" + control), F.lit(control))
    return text


def format_conversations(records: DataFrame, id_column: str = "conv_id", trained_role: str = TRAINED_ROLE) -> DataFrame:
    """(``id_column``, ``formatted``, ``loss``) of each conversation in ``records``.

    ``loss`` lists the parts of ``formatted`` to train on, the texts of ``trained_role``, by the
    place of their first byte in UTF-8 and their number of bytes. See ``canonical_turns`` for odd
    rows; a conversation without turns has an empty text. An empty table gives no rows. A
    conversation is formatted in one task, as its result is one value.
    """
    header = F.concat(F.lit(HEADER), F.url_encode("role"), F.lit(":\n"))
    text = escaped(F.col("text"))
    so_far = Window.partitionBy("conversation").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    marked = canonical_turns(records, id_column).select(
        "conversation", "nth", "role", F.octet_length(text).alias("size"), F.concat(header, text, F.lit(f"\n{END}\n")).alias("piece")
    )
    # The text ends before a line break, the end mark and another line break.
    start = F.sum(F.octet_length("piece")).over(so_far) - F.col("size") - len(END) - 2
    turn = F.struct("nth", "piece", F.when(F.col("role") == trained_role, F.struct(start.alias("start"), F.col("size").cast("bigint").alias("size"))).alias("loss"))
    whole = marked.select("conversation", F.when(F.col("role").isNotNull(), turn).alias("turn")).groupBy("conversation").agg(
        F.array_sort(F.collect_list("turn")).alias("turns")
    )
    return whole.select(
        F.col("conversation").alias(id_column), F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.loss", lambda part: part.isNotNull()).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation, as an array of (role, text)."""
    pieces = F.split(formatted, f"\n{END}\n")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, ":\n", 1)
        text = F.substring(piece, F.length(role) + 3, F.length(piece))
        return F.struct(F.url_decode(F.substring(role, len(HEADER) + 1, F.length(role))).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def trained_text(formatted: Column, loss: Column) -> Column:
    """What the loss mask of a formatted conversation covers, as it stood before formatting."""
    data = formatted.cast("binary")
    return F.array_join(
        F.transform(loss, lambda part: unescaped(F.substring(data, (part["start"] + 1).cast("int"), part["size"].cast("int")).cast("string"))), ""
    )


def conversation_digests(records: DataFrame) -> DataFrame:
    """Format ``records`` and sum up each conversation as read back from its formatted text.

    Returns conv_id, n_turns, turns_sha256 (over role and text of each turn), loss_chars and
    loss_sha256 (over the text under the loss mask) and formatted_chars.
    """
    done = format_conversations(records).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss")).alias("trained")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
