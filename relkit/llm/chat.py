"""Chat records of many layouts, formatted as one kind of training text.

A record's nested field paths are hashed to a fingerprint. The fingerprint selects a
declared layout, which says where the turns lie. Records of all layouts become canonical
turns of a role and a text, and turns become text with marks around them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

Turns = "array<struct<role: string, text: string>>"


class Layout(NamedTuple):
    """Where one kind of record keeps its turns.

    ``example`` is a record with all of the layout's fields. ``turns`` lists a role (or the
    path of one, starting with ``$``) and the paths whose texts make up the turn. With
    ``each``, the path of a list, the paths in ``turns`` are names within its items.
    """

    name: str
    example: str
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    each: str | None = None


LAYOUTS = (
    Layout("turn", '{"role": "", "text": ""}', (("$.role", ("$.text",)),)),
    Layout("prompt and completion", '{"prompt": "", "completion": ""}',
           (("user", ("$.prompt",)), ("assistant", ("$.completion",)))),
    Layout("prompt and response", '{"prompt": "", "response": ""}',
           (("user", ("$.prompt",)), ("assistant", ("$.response",)))),
    Layout("instruction", '{"instruction": "", "output": ""}',
           (("user", ("$.instruction",)), ("assistant", ("$.output",)))),
    Layout("instruction and input", '{"instruction": "", "input": "", "output": ""}',
           (("user", ("$.instruction", "$.input")), ("assistant", ("$.output",)))),
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}', (("role", ("content",)),), "$.messages"),
    Layout("conversations", '{"conversations": [{"from": "", "value": ""}]}',
           (("from", ("value",)),), "$.conversations"),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_SCALARS = r": (?!OBJECT<|ARRAY<)[A-Z_ ]+(\(\d+,\s*\d+\))?(?=[,>])"


def fingerprint(record: Column) -> Column:
    """Hash of a variant's nested field paths, whatever the types of its values."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), _SCALARS, ""))


def _turn(role: Column, texts: list[Column]) -> Column:
    role = F.coalesce(role, F.lit(""))
    for old, new in ROLES.items():
        role = F.when(role == old, new).otherwise(role)
    filled = F.filter(F.array(*texts), lambda x: x != "")
    return F.struct(role.alias("role"), F.array_join(filled, "\n\n").alias("text"))


def _turns(record: Column, layout: Layout) -> Column:
    if layout.each is None:
        get = lambda path: F.variant_get(record, path, "string")
        return F.array(*(_turn(get(role) if role[0] == "$" else F.lit(role), [get(p) for p in paths])
                         for role, paths in layout.turns))
    (role, paths), = layout.turns
    fields = ", ".join(f"`{name}`: string" for name in (role, *paths))
    return F.transform(F.variant_get(record, layout.each, f"array<struct<{fields}>>"),
                       lambda item: _turn(item[role], [item[p] for p in paths]))


def canonical_turns(records: DataFrame, record_col: str = "record",
                    layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` (role and text, in order) to JSON records.

    Parts of a turn are joined by a blank line; a null text counts as empty. A null record,
    one that isn't JSON and one of an unknown layout keep their row, with null in both
    columns. Existing columns of these names are replaced.
    """
    record = F.try_parse_json(record_col)
    known = {x: F.col("__shape") == fingerprint(F.parse_json(F.lit(x.example))) for x in layouts}
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(Turns)
    for layout, fits in known.items():
        name = F.when(fits, layout.name).otherwise(name)
        turns = F.when(fits, _turns(F.col("__record"), layout)).otherwise(turns)
    return (records.withColumn("__record", record).withColumn("__shape", fingerprint(F.col("__record")))
            .withColumns({"layout": name, "turns": turns}).drop("__record", "__shape"))


def escape(text: Column) -> Column:
    """Keep marks inside a text from acting as marks; :func:`unescape` undoes it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def _segments(turn: Column, learnt: str) -> Column:
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.array(
        segment(F.concat(F.lit("<turn>"), escape(turn["role"]), F.lit("<text>")), F.lit(False)),
        segment(escape(turn["text"]), turn["role"] == learnt),
        segment(F.lit("</turn>\n"), F.lit(False)))


def format_chats(turns: DataFrame, id_col: str, order_col: str, learnt: str = "assistant") -> DataFrame:
    """Format each conversation; ``turns`` holds rows of :func:`canonical_turns`.

    Returns the id and ``segments``, pieces of text that make up the formatted conversation,
    each with ``loss``: whether a model learns to write it. That holds for the texts of
    the role ``learnt``. A turn reads ``<turn>role<text>text</turn>`` and a line feed.

    Rows are put in order of ``order_col``, nulls first, equal ones by role and text. Rows
    without turns add nothing; a conversation of such rows alone has no segments. Rows with
    a null id form one conversation.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order_col).isNotNull(), F.col(order_col), "turns")))
    joined = F.flatten(F.transform(ordered, lambda x: F.coalesce(x["turns"], F.array().cast(Turns))))
    return (turns.groupBy(id_col).agg(joined.alias("turns"))
            .select(id_col, F.flatten(F.transform("turns", lambda t: _segments(t, learnt))).alias("segments")))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: str = "segments") -> Column:
    """The texts that a model learns to write, unescaped, with nothing between them."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation."""
    parts = F.filter(F.split(formatted, "</turn>\n"), lambda part: part != "")
    piece = lambda part, k: unescape(F.split_part(part, F.lit("<text>"), F.lit(k)))
    return F.transform(parts, lambda part: F.struct(
        F.substr(piece(part, 1), F.lit(len("<turn>") + 1)).alias("role"), piece(part, 2).alias("text")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and sum up what was read.

    ``conversations`` holds a turn per row: ``conv_id``, ``turn``, ``role`` and ``text``.
    Returns per conversation ``n_turns``, ``turns_sha256`` (over role, line feed, text and
    line feed of each turn), ``loss_chars`` and ``loss_sha256`` of the learnt text, and
    ``formatted_chars``.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    turns = canonical_turns(conversations.select("conv_id", "turn", record.alias("record")))
    read = format_chats(turns, "conv_id", "turn").select(
        "conv_id", formatted_text().alias("formatted"), learnt_text().alias("learnt"))
    read = read.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
