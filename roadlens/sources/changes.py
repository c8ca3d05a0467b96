"""Change-feed events of the position store, as JSON text.

A body counts when it is one JSON object and nothing else: no single quotes,
no text after it, no key twice in one object.  ``fullDocument`` counts when it
is an object itself.  Document fields are read as text and typed here: a number
written as a JSON number or as text gives the same value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("operationType", T.StringType()),
    T.StructField("fullDocument", T.StringType()),
])

DOCUMENT = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["_id", "highway", "plate", "in_lane", "unix_time", "lane", "dist"]
])

_WHOLE = r"^[+-]?[0-9]+(\.0*)?\z"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def has_document(env: Column) -> Column:
    return env["fullDocument"].isNotNull()


def _whole(txt: Column) -> Column:
    num = txt.try_cast("double")
    return F.when(txt.rlike(_WHOLE) & num.between(-2147483648.0, 2147483647.0), num.cast("int"))


def _finite(txt: Column) -> Column:
    num = F.trim(txt).try_cast("double")
    return F.when(F.trim(txt).rlike(_NUMBER) & (F.abs(num) < F.lit(float("inf"))), num)


def typed_document(doc_text: Column) -> Column:
    """The document's fields with their declared types."""
    doc = F.from_json(doc_text, DOCUMENT, {"mode": "PERMISSIVE"})
    in_lane = F.when(doc["in_lane"] == "True", F.lit(True)).when(doc["in_lane"] == "False", F.lit(False))
    return F.struct(
        doc["_id"].alias("_id"),
        doc["highway"].alias("highway"),
        doc["plate"].alias("plate"),
        in_lane.alias("in_lane"),
        _finite(doc["unix_time"]).alias("unix_time"),
        _whole(doc["lane"]).alias("lane"),
        _whole(doc["dist"]).alias("dist"),
    )


def parse_events(events: DataFrame) -> DataFrame:
    """Adds ``_env`` and ``op`` (the operation, or 'invalid').

    ``_env`` holds ``operationType`` and, if it is an object, the text of
    ``fullDocument``; both are null for an invalid body.
    """
    # The parser stops at the end of the first value.  Text after it can't continue both an object and a list.
    body = F.col("body")
    read = events.withColumn("_json", F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))).withColumn(
        "_listed", F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))).withColumn(
        "_fields", F.from_json(body, ENVELOPE))
    valid = body.rlike(r"^\s*\{") & F.col("_json").isNotNull() & F.col("_listed").isNotNull()
    document = F.schema_of_variant(F.try_variant_get("_json", "$.body.fullDocument", "variant"))
    env = F.struct(
        F.when(valid, F.col("_fields.operationType")).alias("operationType"),
        F.when(valid & document.startswith("OBJECT"), F.col("_fields.fullDocument")).alias("fullDocument"),
    )
    return read.withColumn("_env", env).drop("_json", "_listed", "_fields").withColumn(
        "op", F.coalesce(F.col("_env.operationType"), F.lit("invalid")))


def unwrap_events(events: DataFrame, keep: tuple[str, ...] = ("change_seq",)) -> DataFrame:
    """One typed row per event that carries a full document; envelope dropped."""
    parsed = parse_events(events).where(has_document(F.col("_env")))
    return parsed.select(*keep, typed_document(F.col("_env.fullDocument")).alias("_doc")).select(
        *keep, "_doc._id", "_doc.highway", "_doc.plate", "_doc.in_lane", "_doc.unix_time", "_doc.lane", "_doc.dist",
    )
