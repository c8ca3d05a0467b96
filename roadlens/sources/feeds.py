"""The position feed in whatever format the store delivers it, read with one declared schema.

The store keeps ``unix_time`` and ``in_lane`` as text, and a format may keep
any number as text.  Fields are read as the file has them and then given their
declared types, so no value is lost to a type that the file doesn't use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.sources.tables import stream_path

DECLARED = {"_id": "string", "plate": "string", "highway": "string", "dist": "int", "lane": "int", "unix_time": "double"}
#: Formats without types of their own, whose fields are all read as text.
TEXTUAL = {"json", "csv", "xml"}


def store_documents(reports: DataFrame, path: str, fmt: str) -> None:
    """Writes reports as the store keeps them: ``unix_time`` and ``in_lane`` as text.  ``path`` must be new."""
    lane = F.when(F.col("in_lane"), "True").when(~F.col("in_lane"), "False")
    # Text repeats each field's name in every row, so it is a small part of its size when compressed.
    packed = {"compression": "gzip"} if fmt in TEXTUAL else {}
    reports.withColumn("unix_time", F.col("unix_time").cast("string")).withColumn("in_lane", lane).write.format(fmt).options(**packed).mode("errorifexists").save(path)


def declared(documents: DataFrame) -> DataFrame:
    """The declared fields with their types; a field that is absent or doesn't fit is null."""
    held = set(documents.columns)
    return documents.select(*[(F.col(name).try_cast(kind) if name in held else F.lit(None).cast(kind)).alias(name) for name, kind in DECLARED.items()])


def feed_schema(spark: SparkSession, path: str, fmt: str) -> T.StructType:
    """The fields as stored: from the files where they have types, else all as text."""
    if fmt in TEXTUAL:
        return T.StructType([T.StructField(name, T.StringType()) for name in DECLARED])
    return spark.read.format(fmt).load(path).schema


def read_feed(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Batch read of a feed in any Spark format."""
    return declared(spark.read.format(fmt).schema(feed_schema(spark, path, fmt)).load(path))


def stream_feed(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """The same feed as a stream of its files."""
    return declared(spark.readStream.format(fmt).schema(feed_schema(spark, path, fmt)).load(stream_path(path)))
