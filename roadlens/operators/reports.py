"""Report-level operators: conforming, the report rules, deduplication, merging.

Report rules, used by every per-vehicle operator: copies of a stored row
(the same ``_id``) count once; rows with a null plate, time, lane or distance
are skipped; highway and plate are exact, case-sensitive text.

Copies are equal in every column, so deduplicating on a wider key that
includes ``_id`` (say vehicle, time block and ``_id``) is the same as
deduplicating on ``_id``.  Deduplication is a map-side partial aggregate,
so any number of copies collapse before a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import event_time

VEHICLE = ["highway", "plate"]
REPORT_FIELDS = ["highway", "plate", "unix_time", "lane", "dist", "in_lane"]


def usable(event_col: str | None = None) -> Column:
    """The report-rule filter: plate, time, lane and distance all present.

    When ``event_col`` is given the predicate also refers to it, which keeps
    the filter above a streaming watermark: rows that only carry a time
    (heartbeats) still advance the watermark and are then dropped.
    """
    cond = (
        F.col("plate").isNotNull() & F.col("unix_time").isNotNull()
        & F.col("lane").isNotNull() & F.col("dist").isNotNull()
    )
    if event_col is None:
        return cond
    return F.when(F.col(event_col).isNotNull(), cond).otherwise(F.lit(False))


def kept_reports(reports: DataFrame) -> DataFrame:
    """Rows passing the report rules' null checks (copies not yet removed)."""
    return reports.where(usable())


def documents(reports: DataFrame) -> DataFrame:
    """One row per stored document (``_id``); nothing else is filtered."""
    return reports.dropDuplicates(["_id"])


def conform_positions(reports: DataFrame) -> DataFrame:
    """Stored documents with their declared types plus ``event_time``."""
    docs = documents(reports)
    return docs.select(
        F.col("_id").cast("string"),
        F.col("highway").cast("string"),
        F.col("plate").cast("string"),
        F.col("in_lane").cast("boolean"),
        F.col("unix_time").cast("double"),
        F.col("lane").cast("int"),
        F.col("dist").cast("int"),
        event_time(F.col("unix_time")).alias("event_time"),
    )


def dedupe_positions(reports: DataFrame) -> DataFrame:
    """One row per distinct report content, whichever ids and copies hold it.

    Grouping treats nulls as equal, so two reports with the same nulls are one.
    ``_id`` is the smallest id holding it, ``stored_at`` the earliest, and
    ``copies`` the number of distinct ids.
    """
    return reports.groupBy(*REPORT_FIELDS).agg(
        F.min("_id").alias("_id"),
        F.min("stored_at").alias("stored_at"),
        F.count_distinct("_id").alias("copies"),
    )


def merge_feeds(feeds: dict[str, DataFrame], label_col: str = "source") -> DataFrame:
    """Concatenates labelled feeds of position rows, keeping every row."""
    out = None
    for label, df in feeds.items():
        part = df.select(F.lit(label).alias(label_col), *[F.col(c) for c in REPORT_FIELDS])
        out = part if out is None else out.unionByName(part)
    return out
