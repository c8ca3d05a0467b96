"""Reading the stored tables, in batch or as a stream.

Every table is Parquet, either one file or a folder of files.  Reads declare
the schema, so a stream never has to infer it and batch reads prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.schema import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The streaming file source lists a folder or a glob; a table stored as a
    single file is addressed through a one-file glob of its own name.
    """
    path = path.rstrip("/")
    head, _, name = path.rpartition("/")
    if not name or any(ch in name for ch in "*?[{"):
        return path
    return f"{head}/{name[:-1]}[{name[-1]}]"


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of its files, oldest first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(table_path(base, name)))


def stream_inferred(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a feed as a stream without a declared schema.

    A stream cannot infer its schema as it goes, so the schema is inferred
    once by a batch read of what is there now and then fixed for the stream;
    columns that appear later are not picked up until the job restarts.
    """
    options = options or {}
    schema = spark.read.format(fmt).options(**options).load(path).schema
    return spark.readStream.format(fmt).options(**options).schema(schema).load(stream_path(path))
