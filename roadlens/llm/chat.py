"""Chat records of any known layout as canonical turns, and turns as training text.

All steps are DataFrame functions.  A record's layout is told by a
fingerprint: the hash of its nested field names.  Each known fingerprint has
a declarative mapping to turns of ``(role, text)``.

The template marks turns with control strings.  A backslash breaks up control
strings inside texts, so no text can end its turn, and is taken out again
when the text is read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Where a backslash goes: after each backslash, and inside control strings of this and other templates.
BROKEN = r"\\|<(?=\||/?s>|<SYS|</SYS)|\[(?=/?INST\])"
#: Speakers under other names.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
#: Field names of a record, nested and in alphabetical order, and how its turns are read:
#: one ``(role, path)`` per turn, or the path of a list with the names of its two fields.
LAYOUTS = {
    "OBJECT<role, text>": ("$", "role", "text"),
    "OBJECT<content, role>": ("$", "role", "content"),
    "OBJECT<from, value>": ("$", "from", "value"),
    "OBJECT<completion, prompt>": [("user", "$.prompt"), ("assistant", "$.completion")],
    "OBJECT<prompt, response>": [("user", "$.prompt"), ("assistant", "$.response")],
    "OBJECT<answer, question>": [("user", "$.question"), ("assistant", "$.answer")],
    "OBJECT<instruction, output>": [("user", "$.instruction"), ("assistant", "$.output")],
    "OBJECT<input, instruction, output>": [("user", "$.instruction"), ("user", "$.input"), ("assistant", "$.output")],
    "OBJECT<output, prompt, system>": [("system", "$.system"), ("user", "$.prompt"), ("assistant", "$.output")],
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": ("$.messages", "role", "content"),
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": ("$.conversations", "from", "value"),
}


def fingerprint(record: Column) -> Column:
    """Hash of the nested field names of a variant value, whatever its scalar types."""
    scalars = r": (?!ARRAY<|OBJECT<)[A-Z_]+(\([0-9, ]*\))?"
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), scalars, ""))


def turns(record: Column) -> Column:
    """The turns ``array<struct<role, text>>`` of a variant record; null where its layout is unknown."""
    def turn(role: Column, text: Column) -> Column:
        named = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair]), F.coalesce(role, F.lit(""))), role, F.lit(""))
        return F.struct(named.alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    out = F.lit(None)
    for names, rule in LAYOUTS.items():
        if isinstance(rule, list):
            found = F.array(*[turn(F.lit(role), F.variant_get(record, path, "string")) for role, path in rule])
        else:
            path, role, text = rule
            if path == "$":
                found = F.array(turn(F.variant_get(record, f"$.{role}", "string"), F.variant_get(record, f"$.{text}", "string")))
            else:
                listed = F.variant_get(record, path, f"array<struct<`{role}`: string, `{text}`: string>>")
                found = F.transform(listed, lambda x: turn(x[role], x[text]))
        out = F.when(F.col("_layout_hash") == F.xxhash64(F.lit(names)), found).otherwise(out)
    return out


def canonical_turns(records: DataFrame, record_col: str = "record") -> DataFrame:
    """``records`` with ``turns`` in place of the JSON text ``record_col``; null for invalid JSON and unknown layouts."""
    parsed = records.withColumn("parsed", F.try_parse_json(record_col)).withColumn("_layout_hash", fingerprint(F.col("parsed")))
    return parsed.withColumn("turns", turns(F.col("parsed"))).drop(record_col, "parsed", "_layout_hash")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, BROKEN, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def formatted(chats: DataFrame, turns_col: str = "turns", learn: str = "assistant") -> DataFrame:
    """Adds the training text ``formatted`` and ``loss``, the spans of it to learn from.

    Spans are code points ``(start, end)``, end exclusive, one for each text of the ``learn`` role.
    """
    parts = F.transform(turns_col, lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("text"), (t["role"] == learn).alias("learn")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("loss"))

    def step(got: Column, part: Column) -> Column:
        begin = got["at"] + F.length(part["head"])
        end = begin + F.length(part["text"])
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct((end + len(END)).alias("at"), F.when(part["learn"], F.array_append(got["loss"], span)).otherwise(got["loss"]).alias("loss"))

    return chats.withColumn("parts", parts).withColumn(
        "formatted", F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")).withColumn(
        "loss", F.aggregate("parts", start, step, lambda got: got["loss"])).drop("parts")


def read_back(text: Column) -> Column:
    """The turns of a formatted text."""
    marked = F.array_remove(F.split(text, r"<\|turn\|>"), "")
    return F.transform(marked, lambda part: F.struct(
        unescape(F.substring_index(part, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(part, TEXT, -1), END, 1)).alias("text")))


def chat_digest(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What a trainer reads from the ``formatted`` texts: turns and learnt text, as lengths and hashes."""
    learnt = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    back = chats.select(id_col, "formatted", read_back(F.col("formatted")).alias("back"), learnt.alias("learnt"))
    said = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(id_col, F.size("back").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
                       F.sha2("learnt", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def chats_by_turn(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(id, turns)`` of a table with a row per turn, each row read as a record of its own.

    Turns are ordered by number, then role and text; repeated rows stay.
    """
    record = F.to_json(F.struct(F.col(role_col).alias("role"), F.col(text_col).alias("text")), {"ignoreNullFields": "false"})
    single = canonical_turns(rows.select(F.col(id_col).alias("id"), F.col(turn_col).alias("number"), record.alias("record")))
    placed = F.array_sort(F.collect_list(F.struct("number", F.col("turns")[0].alias("t"))))
    return single.groupBy("id").agg(placed.alias("placed")).select(F.col("id").alias(id_col), F.transform("placed", lambda x: x["t"]).alias("turns"))
