"""The full history of every position document, replayed from the store's change feed.

A change sets all fields of a document (insert, replace), some of them
(update) or closes it (delete, drop).  A version's fields are therefore the
last value set for each since the document was last replaced.  Drops close all
documents, so they divide the feed into eras, and a document starts anew in
each.  Events are ordered in blocks of the feed, with what was set before
carried along, so a document with very many changes is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.sequence import last_set, running_count, with_previous
from roadlens.sources import changes
from roadlens.sources.staged import saved

FIELDS = ["highway", "plate", "in_lane", "unix_time", "lane", "dist"]
BLOCK = 100_000
CHANGE = T.StructType([
    T.StructField("documentKey", T.StructType([T.StructField("_id", T.StringType())])),
    T.StructField("updateDescription", T.StructType([
        T.StructField("updatedFields", T.StringType()), T.StructField("removedFields", T.ArrayType(T.StringType()))])),
])


def document_changes(events: DataFrame) -> DataFrame:
    """``(change_seq, op, id, open, <fields>)`` of each event that can start or end a version, repeats removed.

    ``open`` says whether the document is there afterwards, null for an update,
    which doesn't change that.  A field is ``struct(value)`` where the event sets it, else null.
    """
    parsed = changes.parse_events(events.dropDuplicates(["change_seq"])).where("op in ('insert', 'replace', 'update', 'delete', 'drop')")
    read = parsed.select("change_seq", "op", F.col("_env.fullDocument").alias("whole"), F.from_json("body", CHANGE).alias("c")).select(
        "change_seq", "op", "whole", F.col("c.documentKey._id").alias("id"), F.col("c.updateDescription.updatedFields").alias("some"),
        F.coalesce("c.updateDescription.removedFields", F.array()).alias("removed"))
    put = F.col("op").isin("insert", "replace")
    kept = read.where((F.col("op") == "drop") | (F.col("id").isNotNull() & (~put | F.col("whole").isNotNull())))
    typed = kept.withColumn("doc", changes.typed_document(F.when(put, F.col("whole")).otherwise(F.col("some"))))
    named = F.coalesce(F.json_object_keys("some"), F.array())

    def field(name: str) -> Column:
        value = F.struct(F.col(f"doc.{name}").alias("value"))
        nothing = F.struct(F.lit(None).cast(typed.schema["doc"].dataType[name].dataType).alias("value"))
        return (F.when(put, value).when(F.col("op") != "update", nothing).when(F.array_contains("removed", name), nothing)
                .when(F.array_contains(named, name), value).alias(name))

    there = F.when(put, F.struct(F.lit(True).alias("value"))).when(F.col("op") != "update", F.struct(F.lit(False).alias("value")))
    return typed.select("change_seq", "op", "id", there.alias("open"), *[field(f) for f in FIELDS])


def position_document_history(events: DataFrame) -> DataFrame:
    """One row per version of each document: the events that start and end it, and its fields in between."""
    # Several branches read the changes, then their eras, so both are written once instead of made anew for each.
    found = saved(document_changes(events), "document-changes").withColumn("feed", F.lit(0)).withColumn("drops", F.col("op") == "drop")
    ordered = with_previous(found, ["feed"], F.floor(F.col("change_seq") / BLOCK), ["change_seq"], [])
    eras = saved(running_count(ordered, "drops", "era").drop("_key", "_seq", "feed"), "eras")
    ends = eras.where("drops").select((F.col("era") - 1).alias("closed"), F.col("change_seq").alias("drop_seq"))
    own = eras.where(~F.col("drops")).drop("drops")

    key = ["id", "era"]
    after = with_previous(own.withColumn("_block", -F.col("_block")).withColumn("turn", -F.col("change_seq")), key, None, ["turn"], ["change_seq", "op"], prefix="next_")
    replay = last_set(after.drop("_key", "_seq").withColumn("_block", -F.col("_block")), key, ["change_seq"], ["open", *FIELDS])
    versions = replay.where("op <> 'delete' and open.value").join(ends, F.col("era") == F.col("closed"), "left")
    return versions.select(
        F.col("id").alias("_id"), F.col("change_seq").alias("valid_from"), F.coalesce("next_change_seq", "drop_seq").alias("valid_to"),
        F.coalesce("next_op", F.when(F.col("drop_seq").isNotNull(), "drop")).alias("ended_by"), *[F.col(f"{f}.value").alias(f) for f in FIELDS])
