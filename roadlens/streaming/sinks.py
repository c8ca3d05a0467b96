"""Sinks with exactly-once effects for micro-batch output.

Spark may run a micro-batch again after a failure, with the same input.  Each
attempt writes into a new folder ``batch=<id>/attempt=<unique>`` and readers
keep only the newest attempt of every batch, so a replay changes nothing.

- :func:`write_batch` stores one attempt of a batch.
- :func:`remove_attempt` deletes one attempt that the caller wrote and replaced.
- :func:`read_appended` reads all batches back as one table.
- :func:`read_snapshot` reads the newest complete batch: a table that is
  replaced on every batch, never appended to.
- :func:`read_upserted` merges an upsert log on read: per key, the row
  greatest by the chosen columns (by default the latest batch) wins.
- :func:`compact_upserts` writes that merged state as a base table, so
  reads can skip the batches it covers.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch"
ATTEMPT_COL = "attempt"


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> str:
    """Writes one attempt of a micro-batch into a new folder of its own and returns that folder."""
    attempt = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    folder = f"{batch_path(path, batch_id)}/{ATTEMPT_COL}={attempt}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def remove_attempt(spark: SparkSession, folder: str) -> None:
    """Deletes a folder returned by :func:`write_batch`, and its batch's folder once that is empty."""
    attempt = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = attempt.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.delete(attempt, True)
    batch = attempt.getParent()
    if files.exists(batch) and not len(files.listStatus(batch)):
        files.delete(batch, False)


def read_appended(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batches written by :func:`write_batch`, without the batch column."""
    return read_appended_with_batch(spark, path, schema).drop(BATCH_COL)


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The rows of the newest batch folder: the current value of a replaced snapshot."""
    df = read_appended_with_batch(spark, path, schema)
    newest = df.agg(F.max(BATCH_COL)).scalar()
    return df.where(F.col(BATCH_COL) == newest).drop(BATCH_COL)


def read_appended_with_batch(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Rows of the newest attempt of every batch, with the batch id."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(f"{path.rstrip('/')}/{BATCH_COL}=*/{ATTEMPT_COL}=*").withColumn(
        BATCH_COL, F.col(BATCH_COL).cast("long")).withColumn(ATTEMPT_COL, F.col(ATTEMPT_COL).cast("string"))
    newest = df.groupBy(BATCH_COL).agg(F.max(ATTEMPT_COL).alias("_newest"))
    # One row per batch.  Dealing the log by batch instead would put a large batch into one task.
    kept = df.join(F.broadcast(newest), BATCH_COL).where(F.col(ATTEMPT_COL) == F.col("_newest"))
    return kept.drop(ATTEMPT_COL, "_newest")


def _merge(df: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
    cols = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in by])).alias("_row")).select(*keys, "_row.*")


def read_upserted(spark: SparkSession, path: str, keys: list[str], by: list[str] | None = None,
                  schema=None, keep=None, base: str | None = None) -> DataFrame:
    """Merge-on-read view of an upsert log: one row per key.

    Per key the row greatest by ``by`` wins (default: the latest batch).
    ``keep`` is an optional Column; keys whose winning row fails it are
    treated as deleted.  ``base`` is a table written by
    :func:`compact_upserts`; only log batches after it are read.
    """
    by = by or [BATCH_COL]
    log = read_appended_with_batch(spark, path, schema)
    if base is not None:
        compacted = spark.read.parquet(base)
        upto = compacted.agg(F.max(BATCH_COL)).scalar()
        log = compacted.unionByName(log.where(F.col(BATCH_COL) > upto))
    latest = _merge(log, keys, by).drop(BATCH_COL)
    if keep is not None:
        latest = latest.where(keep)
    return latest


def compact_upserts(spark: SparkSession, path: str, keys: list[str], out: str, by: list[str] | None = None,
                    base: str | None = None) -> None:
    """Writes the merged state of an upsert log (and an earlier base) as a new base table.

    The winning row of every key is kept with its batch id, deleted keys
    included, so later reads with ``base=out`` give the same view while
    skipping the compacted batches.  Nothing is removed; ``out`` must be new.
    """
    by = by or [BATCH_COL]
    log = read_appended_with_batch(spark, path)
    if base is not None:
        compacted = spark.read.parquet(base)
        upto = compacted.agg(F.max(BATCH_COL)).scalar()
        log = compacted.unionByName(log.where(F.col(BATCH_COL) > upto))
    _merge(log, keys, by).write.mode("errorifexists").parquet(out)
