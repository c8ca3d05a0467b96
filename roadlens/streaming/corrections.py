"""Corrections of the kinematics archive for reports that came too late for the live job.

Only the vehicle windows that hold a late report are computed again.  Their
rows go to a log beside the archive, and readers merge the two: a corrected row
takes the archived one's place.  Nothing written by the live job is changed, so
it can go on, and repeating a correction leaves the merged archive as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.columns import event_time
from roadlens.operators.kinematics import WINDOW_SIZE, WINDOW_SLIDE, vehicle_kinematics
from roadlens.operators.reports import kept_reports
from roadlens.sources.staged import saved
from roadlens.streaming import sinks
from roadlens.streaming.jobs import LATE_AFTER, not_late

KEY = ["highway", "plate", "window_start"]


def read_archive(spark: SparkSession, archive: str, corrections: str | None = None) -> DataFrame:
    """The archive of the live job at ``archive``, merged with its log of ``corrections`` if there is one."""
    rows = spark.read.parquet(archive)
    if corrections is None:
        return rows
    fixed = sinks.read_upserted(spark, corrections, KEY).select(*rows.columns)
    return rows.join(fixed.select(*KEY), KEY, "left_anti").select(*rows.columns).unionByName(fixed)


def late_windows(reports: DataFrame, size: int, slide: int, late_after: float) -> DataFrame:
    """The vehicle windows that hold a late report."""
    late = kept_reports(reports).where(~not_late(F.col("stored_at"), late_after)).withColumn("at", event_time(F.col("unix_time")))
    window = F.window("at", f"{size} seconds", f"{slide} seconds")
    return late.select("highway", "plate", window.alias("w")).select("highway", "plate", F.unix_seconds("w.start").alias("window_start")).distinct()


def correct_archive(reports: DataFrame, archive: str, corrections: str, run: int, before: str | None = None, size: int = WINDOW_SIZE,
                    slide: int = WINDOW_SLIDE, late_after: float = LATE_AFTER) -> DataFrame:
    """Writes the affected rows as batch ``run`` of the log ``corrections`` and returns what changed.

    ``before`` is the log as earlier runs left it, if there were any.  One row
    per affected vehicle window: ``added`` or ``replaced``, with its old and new speed.
    """
    spark = reports.sparkSession
    affected = saved(late_windows(reports, size, slide, late_after), "late-windows")
    # All reports of a window lie within its length of a late one's windows.
    spans = affected.select("highway", "plate", F.explode(F.sequence(F.floor(F.col("window_start") / size), F.floor((F.col("window_start") + size) / size))).alias("span")).distinct()
    near = reports.withColumn("span", F.floor(F.col("unix_time") / size)).join(spans, ["highway", "plate", "span"], "left_semi")
    rows = saved(vehicle_kinematics(near, size, slide).join(affected, KEY, "left_semi"), "corrected")
    old = read_archive(spark, archive, before).select(*KEY, F.col("speed").alias("old_speed"), F.col("is_speeding").alias("was_speeding"), F.lit(True).alias("archived"))
    changed = saved(rows.join(old, KEY, "left").select(
        *KEY, "window_end", F.when(F.col("archived"), "replaced").otherwise("added").alias("change"), "old_speed", "was_speeding", "speed", "is_speeding"), "changes")
    sinks.write_batch(rows, corrections, run)
    return changed
