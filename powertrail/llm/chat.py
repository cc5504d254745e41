"""Chat records of many layouts, turned into one training format.

The nested paths of a record's fields that carry turns make up its fingerprint,
which selects a declarative mapping from its layout to turns. Other fields, such
as ids, may come and go. Turns are written in a template
of control strings. Control strings inside texts are escaped, so texts can't
end a turn and come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TURNS = "array<struct<role string, text string>>"

#: For each layout, its field paths as schema_of_variant lists them without scalar types, and its turns.
MAPPINGS = {
    "turn": ("OBJECT<role, text>", "array(named_struct('role', record:role::string, 'text', record:text::string))"),
    "messages": ("OBJECT<messages: ARRAY<OBJECT<content, role>>>",
                 "transform(record:messages::array<struct<role string, content string>>, m -> named_struct('role', m.role, 'text', m.content))"),
    "conversations": ("OBJECT<conversations: ARRAY<OBJECT<from, value>>>",
                      "transform(record:conversations::array<struct<from string, value string>>, m -> named_struct('role', "
                      "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))"),
    "prompt": ("OBJECT<completion, prompt>",
               "array(named_struct('role', 'user', 'text', record:prompt::string), named_struct('role', 'assistant', 'text', record:completion::string))"),
    "instruction": ("OBJECT<instruction, output>",  # and an input, if there is one
                    "array(named_struct('role', 'user', 'text', concat_ws('\\n', record:instruction::string, nullif(record:input::string, ''))), "
                    "named_struct('role', 'assistant', 'text', record:output::string))"),
}

#: The fields that carry turns in any layout.
_CARRYING = "role|text|messages|content|conversations|from|value|completion|prompt|instruction|output"
#: Levels of nesting up to which other fields are overlooked.
_LEVELS = 4

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: What has a meaning in this or another chat template, without its first character.
_CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|<SYS>>|</SYS>>|/?INST\]"


def escaped(text: Column) -> Column:
    """Put a backslash after the first character of each control string, and of each one escaped already."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """Undo `escaped`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def fingerprint(record: Column) -> Column:
    """A hash of the nested paths of a variant record's fields that carry turns, whatever their values' types."""
    return F.xxhash64(_paths(record))


def _paths(record: Column) -> Column:
    paths = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)[A-Z_]+(\([0-9, ]+\))?", "")
    name = rf"(?:(?<=<)|(?<=, ))(?!(?:{_CARRYING})\b)(?:`[^`]*`|(?!OBJECT<|ARRAY<)\w+)"
    nested = r"(?:: (?:OBJECT<[^<>]*>|ARRAY<[^<>]*>|ARRAY<OBJECT<[^<>]*>>))?"
    for _ in range(_LEVELS):  # from the innermost outwards
        paths = F.regexp_replace(F.regexp_replace(paths, rf"{name}{nested}, ", ""), rf"(?:, )?{name}{nested}(?=>)", "")
    return paths


def canonical_turns(records: DataFrame) -> DataFrame:
    """Turns of the chat records (id, place, record), record being a variant: id, place, turn, role, text.

    `place` orders the records of one id, as in tables with a row per turn;
    `turn` orders the turns of one record. NULL roles and texts are empty.
    Repeated records give repeated turns. Records without a turn are left to
    `unmatched`.
    """
    return (_mapped(records).select("id", "place", F.posexplode_outer("turns").alias("turn", "said")).where("turn is not null")
            .select("id", "place", "turn", F.coalesce("said.role", F.lit("")).alias("role"), F.coalesce("said.text", F.lit("")).alias("text")))


def unmatched(records: DataFrame) -> DataFrame:
    """The chat records that give no turn: of a layout without a mapping, with an empty list of turns, or NULL."""
    return _mapped(records).where("turns is null or size(turns) = 0").select(*records.columns)


def _mapped(records: DataFrame) -> DataFrame:
    known = F.lit(None).cast(_TURNS)
    for paths, turns in MAPPINGS.values():
        known = F.when(F.col("fingerprint") == F.xxhash64(F.lit(paths)), F.expr(turns).cast(_TURNS)).otherwise(known)
    return records.withColumn("fingerprint", fingerprint(F.col("record"))).withColumn("turns", known)


def formatted(turns: DataFrame) -> DataFrame:
    """Write each id's turns as one text: id, text, and `loss`, the spans that the model learns to write.

    Spans are offsets in code points, the end excluded, and cover the texts of
    assistant turns. Turns that tie in their order are ordered by role and text.
    """
    role = F.replace(F.replace("role", F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit(TURN_START), escaped(role), F.lit("\n"))
    order = Window.partitionBy("id").orderBy("place", "turn", "role", "text")
    pieces = (turns.select("id", "place", "turn", "role", "text", head.alias("head"), escaped(F.col("text")).alias("body"))
              .withColumn("piece", F.concat("head", "body", F.lit(TURN_END + "\n")))
              .withColumn("number", F.row_number().over(order))
              .withColumn("start", F.sum(F.char_length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0))
                          - F.char_length("piece") + F.char_length("head"))
              .withColumn("span", F.when(F.col("role") == "assistant", F.struct("start", (F.col("start") + F.char_length("body")).alias("end")))))
    return (pieces.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("number", "piece", "span"))).alias("all"))
            .select("id", F.array_join("all.piece", "").alias("text"), F.filter("all.span", lambda s: s.isNotNull()).alias("loss")))


def read_back(text: Column) -> Column:
    """The turns (role, text) of a text that `formatted` wrote."""
    def turn(piece: Column) -> Column:
        parts = F.split(piece, "\n", 2)
        role = unescaped(F.substr(parts[0], F.lit(len(TURN_START) + 1)))
        return F.struct(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")).alias("role"),
                        unescaped(parts[1]).alias("text"))
    pieces = F.split(text, r"<\|im_end\|>\n")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and digest what can be read back from the result."""
    records = conversations.select(F.col("conv_id").alias("id"), F.col("turn").alias("place"),
                                   F.expr("to_variant_object(named_struct('role', role, 'text', text))").alias("record"))
    turns = read_back(F.col("text"))
    lost = F.array_join(F.transform("loss", lambda s: unescaped(F.substr("text", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    return (formatted(canonical_turns(records)).withColumn("turns", turns).withColumn("lost", lost)
            .select(F.col("id").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.char_length("lost").cast("bigint").alias("loss_chars"), F.sha2("lost", 256).alias("loss_sha256"),
                    F.char_length("text").cast("bigint").alias("formatted_chars")))
