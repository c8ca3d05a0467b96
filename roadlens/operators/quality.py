"""Data-quality views of the feed: defects, unknown roads, lateness, redeliveries, feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import epoch_floor, normalise_name
from roadlens.operators.metrics import stored_seconds
from roadlens.operators.reports import dedupe_positions, documents
from roadlens.operators.sequence import with_previous
from roadlens.operators.trips import backward_steps
from roadlens.sources.changes import has_document, parse_events

#: Fields whose nulls are counted, by their name in the report.
MISSING = {"plate": "plate", "time": "unix_time", "lane": "lane", "dist": "dist", "in_lane": "in_lane"}


def data_quality_report(reports: DataFrame, highways: DataFrame, points: DataFrame) -> DataFrame:
    """Per highway: rows, documents, nulls, out-of-range lanes, backward steps, shared times, repeats.

    ``points`` are the trip points of :func:`roadlens.operators.trips.trip_points`.
    """
    rows = reports.groupBy("highway").agg(F.count(F.lit(1)).alias("rows"))
    # Copies are equal, so what is missing is noted before they are removed: flags move between tasks, not values.
    noted = reports.select("_id", "highway", "lane", *[F.col(c).isNull().alias(f"no_{n}") for n, c in MISSING.items()])
    docs = documents(noted).join(highways.select("highway", "lanes"), "highway", "left")
    bad_lane = F.when(F.col("lanes").isNotNull(), (F.col("lane") < 0) | (F.col("lane") >= F.col("lanes")))
    per_doc = docs.groupBy("highway").agg(
        F.count(F.lit(1)).alias("documents"),
        *[F.count_if(f"no_{n}").alias(f"null_{n}") for n in MISSING],
        F.when(F.max(F.col("lanes").isNotNull()), F.count_if(bad_lane)).alias("bad_lane"),
    )
    back = backward_steps(points).groupBy("highway").agg(F.count(F.lit(1)).alias("backward_steps"))
    same = points.where(F.col("unix_time") == F.col("prev_unix_time")).groupBy("highway").agg(
        F.count(F.lit(1)).alias("same_time"))
    distinct_reports = dedupe_positions(reports).groupBy("highway").agg(F.count(F.lit(1)).alias("_reports"))
    out = (rows.join(per_doc, "highway", "left").join(back, "highway", "left")
           .join(same, "highway", "left").join(distinct_reports, "highway", "left"))
    return out.select(
        "highway", "rows", "documents", "null_plate", "null_time", "null_lane", "null_dist", "null_in_lane",
        "bad_lane",
        F.coalesce("backward_steps", F.lit(0)).alias("backward_steps"),
        F.coalesce("same_time", F.lit(0)).alias("same_time"),
        (F.col("documents") - F.col("_reports")).alias("content_repeats"),
    )


def unknown_highways(reports: DataFrame, highways: DataFrame) -> DataFrame:
    """Highway names in the reports that the catalogue lacks, with a likely intended name."""
    seen = documents(reports).groupBy("highway").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("plate").alias("plates"))
    unknown = seen.join(highways.select("highway"), "highway", "left_anti")
    catalogue = highways.groupBy(normalise_name(F.col("highway")).alias("_key")).agg(
        F.min("highway").alias("likely"))
    keyed = unknown.withColumn("_key", normalise_name(F.col("highway")))
    return keyed.join(catalogue, "_key", "left").select("highway", "reports", "plates", "likely")


def late_report_audit(reports: DataFrame, late_after: float = 60.0, bucket_seconds: int = 3600) -> DataFrame:
    """How late reports reach the store, per highway and hour, and how many arrive out of order.

    A report is out of order when its time is lower than that of the same
    highway's report stored just before it.  The store order of a busy
    highway is not walked by one task: rows are ordered within
    ``(highway, storage hour)`` blocks with the block boundary carried (see
    :mod:`roadlens.operators.sequence`).
    """
    docs = documents(reports).where(epoch_floor(F.col("unix_time"), 3600).isNotNull())
    block = epoch_floor(stored_seconds(), bucket_seconds)
    ordered = with_previous(docs.select("highway", "_id", "unix_time", "stored_at"), ["highway"], block,
                            ["stored_at", "_id"], ["unix_time"], prefix="_p_")
    delay = stored_seconds() - F.col("unix_time")
    return ordered.groupBy("highway", epoch_floor(F.col("unix_time"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(delay > F.lit(late_after)).alias("late_reports"),
        F.max(delay).alias("max_delay"),
        F.count_if(F.col("unix_time") < F.col("_p_unix_time")).alias("out_of_order"),
    )


def wire_line_redeliveries(lines: DataFrame) -> DataFrame:
    """Messages delivered more than once, with the first and last delivery times."""
    return lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ).where(F.col("deliveries") >= 2)


def change_feed_op_counts(events: DataFrame) -> DataFrame:
    """Events by operation type ('invalid' for unreadable bodies), with repeats and documents."""
    parsed = parse_events(events)
    return parsed.groupBy("op").agg(
        F.count_distinct("change_seq").alias("events"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(has_document(F.col("_env")), F.col("change_seq"))).alias("with_document"),
    )
