"""Chat records of different layouts as canonical turns, and their training format.

A record is a VARIANT value. Its schema fingerprint is a hash of its nested field
paths (value types and unknown scalar fields don't count), and selects one of the
declared ``LAYOUTS``, which say where the turns are. Everything runs as Spark SQL
expressions.

The format marks each turn with control strings that start with ``<|``::

    <|role|>user<|text|>Hello<|end|>

Inside roles and texts, ``<|`` gets a backslash after ``<``, and a string that
already looks like that gets one more, so formatting can be reversed exactly. The
result is a list of segments, each with the flag whether it counts for the loss
(the texts of the assistant do); joined, the segments are the formatted text.

Defined cases: a null role or text counts as empty; a record of no declared
layout has no turns and is listed by ``undeclared_records``; repeated turns are kept; turns that tie in their order are
ordered by role, then text; a conversation without turns has no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Layout name: (field paths, turns). Turns are (role, path of a text), or a list's path with the fields for role and text.
LAYOUTS = {
    "turn": ("OBJECT<role, text>", [("$.role", "$.text")]),
    "message": ("OBJECT<content, role>", [("$.role", "$.content")]),
    "prompt": ("OBJECT<prompt, response>", [("user", "$.prompt"), ("assistant", "$.response")]),
    "completion": ("OBJECT<completion, prompt>", [("user", "$.prompt"), ("assistant", "$.completion")]),
    "instruction": ("OBJECT<instruction, output>", [("user", "$.instruction"), ("assistant", "$.output")]),
    "instruction_input": ("OBJECT<input, instruction, output>",
                          [("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output")]),
    "instruction_text": ("OBJECT<input, instruction, output, text>",  # the text repeats the other three in some template
                         [("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output")]),
    "prompt_messages": ("OBJECT<messages: ARRAY<OBJECT<content, role>>, prompt>",  # the prompt is the first message again
                        ("$.messages", "role", "content")),
    "messages": ("OBJECT<messages: ARRAY<OBJECT<content, role>>>", ("$.messages", "role", "content")),
    "conversations": ("OBJECT<conversations: ARRAY<OBJECT<from, value>>>", ("$.conversations", "from", "value")),
}
FIELDS = ("role", "text", "content", "prompt", "response", "completion", "instruction", "input", "output", "from", "value")
#: Role names of other layouts and what they are called here.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}
_SCALAR = r": (?:VOID|BOOLEAN|BIGINT|DOUBLE|FLOAT|STRING|BINARY|DATE|UUID|TIMESTAMP(?:_NTZ)?|DECIMAL\([0-9, ]+\))"


def field_paths(record: Column) -> Column:
    """The nested fields of a variant value, without value types and unknown scalar fields."""
    known = F.regexp_replace(F.schema_of_variant(record), rf"\b({'|'.join(FIELDS)}){_SCALAR}", "$1")
    return F.regexp_replace(F.regexp_replace(known, rf"(?:`[^`]*`|\w+){_SCALAR}(?:, )?", ""), ", >", ">")


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(paths)


def canonical_turns(record: Column) -> Column:
    """The turns of a record as ``array<struct<role, text>>``; null for an undeclared layout."""
    found = F.lit(None).cast("array<struct<role:string,text:string>>")
    mark = fingerprint(field_paths(record))
    for paths, turns in LAYOUTS.values():
        if isinstance(turns, tuple):
            at, role, text = turns
            items = F.try_variant_get(record, at, f"array<struct<`{role}` string, `{text}` string>>")
            names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
            value = _turn_list(items, role, text, names)
        else:
            value = F.array(*[F.struct(
                F.coalesce(F.try_variant_get(record, role, "string") if role.startswith("$") else F.lit(role),
                           F.lit("")).alias("role"),
                F.coalesce(F.try_variant_get(record, text, "string"), F.lit("")).alias("text")) for role, text in turns])
        found = F.when(mark == fingerprint(F.lit(paths)), value).otherwise(found)
    return found


def undeclared_records(records: DataFrame, id_col: str, record_col: str) -> DataFrame:
    """``id, paths, record`` of the records that no layout fits, which formatting leaves out, with their field paths."""
    return records.filter(canonical_turns(F.col(record_col)).isNull()).select(
        F.col(id_col).alias("id"), field_paths(F.col(record_col)).alias("paths"), F.col(record_col).alias("record"))


def _turn_list(items: Column, role: str, text: str, names: Column) -> Column:
    return F.transform(items, lambda m: F.struct(
        F.coalesce(F.try_element_at(names, m[role]), m[role], F.lit("")).alias("role"),
        F.coalesce(m[text], F.lit("")).alias("text")))


def escape(text: Column) -> Column:
    """``text`` without ``<|``: one more backslash between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(records: DataFrame, id_col: str, record_col: str, order_col: str | None = None) -> DataFrame:
    """``id, segments, formatted``: the turns of all records of an id in order, as ``array<struct<text, loss>>`` and joined."""
    order = F.col(order_col) if order_col else F.lit(0)
    turns = records.select(F.col(id_col).alias("id"), order.alias("place"),
                           F.posexplode(canonical_turns(F.col(record_col))).alias("step", "turn"))
    parts = F.array(
        F.struct(F.concat(F.lit("<|role|>"), escape(F.col("turn.role")), F.lit("<|text|>")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("turn.text")).alias("text"), (F.col("turn.role") == "assistant").alias("loss")),
        F.struct(F.lit("<|end|>\n").alias("text"), F.lit(False).alias("loss")))
    ordered = F.sort_array(F.collect_list(F.struct("place", "step", "turn.role", "turn.text", parts.alias("parts"))))
    return (turns.groupBy("id").agg(F.flatten(ordered["parts"]).alias("segments"))
            .withColumn("formatted", F.array_join(F.col("segments")["text"], "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as ``array<struct<role, text>>``."""
    parts = F.split(formatted, r"<\|")

    def field(name: str) -> Column:
        return F.transform(F.filter(parts, lambda p: F.startswith(p, F.lit(f"{name}|>"))),
                           lambda p: unescape(F.substring(p, len(name) + 3, 2**31 - 1)))

    return F.arrays_zip(field("role").alias("role"), field("text").alias("text"))


def learned_text(segments: Column) -> Column:
    """All text that counts for the loss, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format a table of turns (``conv_id, turn, role, text``) and describe what reading the format back gives."""
    records = turns.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    done = format_conversations(records, "conv_id", "record", "turn").select(
        "id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(F.col("id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
