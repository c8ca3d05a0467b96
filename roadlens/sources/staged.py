"""Intermediate results written once to shared storage, which outlives executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadlens.session import fresh_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, which cuts its lineage.

    Its shuffle files are deleted at once, not when the driver next happens to
    collect its garbage.
    """
    path, conf = fresh_path(df.sparkSession, label), df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
