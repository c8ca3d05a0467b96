"""Counts and traffic metrics: distinct vehicles and highways, hourly traffic, lanes, plates.

Approximate distinct counts use HyperLogLog sketches.  Where a figure must be
merged from finer ones (hourly into whole-period, 15-second panes into
30-second windows) the sketches themselves are merged, so raw reports are
never expanded or re-read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import epoch_floor, utc_text
from roadlens.operators.reports import documents

RSD = 0.05


def lg_config_k(rsd: float = RSD) -> int:
    """Smallest HLL register exponent whose standard error ``1.04 / sqrt(2^k)`` is within ``rsd``."""
    return max(4, min(21, math.ceil(math.log2((1.04 / rsd) ** 2))))


def stored_seconds(col: str = "stored_at") -> Column:
    """A timestamp as fractional epoch seconds."""
    return F.unix_micros(F.col(col)) / F.lit(1_000_000.0)


def distinct_count(reports: DataFrame, column: str, alias: str, exact: bool = True, rsd: float = RSD) -> DataFrame:
    """One row with the number of distinct non-null values of ``column``."""
    agg = F.count_distinct(column) if exact else F.approx_count_distinct(column, rsd)
    return reports.agg(agg.cast("long").alias(alias))


def running_counts(reports: DataFrame, rsd: float = RSD) -> DataFrame:
    """Both approximate counts, vehicles and highways, from one pass."""
    return reports.agg(
        F.approx_count_distinct("plate", rsd).alias("vehicles"),
        F.approx_count_distinct("highway", rsd).alias("highways"),
    )


def hourly_highway_traffic(reports: DataFrame, late_after: float = 60.0) -> DataFrame:
    """Reports, vehicles, exits and late reports per highway and hour."""
    hour = epoch_floor(F.col("unix_time"), 3600)
    docs = documents(reports).where(hour.isNotNull())
    return docs.groupBy("highway", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("plate").alias("vehicles"),
        F.count_if(F.col("in_lane") == F.lit(False)).alias("exits"),
        F.count_if(stored_seconds() - F.col("unix_time") > F.lit(late_after)).alias("late_reports"),
    )


def hourly_distinct_vehicles_rollup(reports: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct plates per highway and hour, and per highway (hour null) merged from them."""
    k = lg_config_k(rsd)
    rows = reports.where(F.col("plate").isNotNull() & epoch_floor(F.col("unix_time"), 1).isNotNull())
    hourly = rows.groupBy("highway", epoch_floor(F.col("unix_time"), 3600).alias("hour")).agg(
        F.hll_sketch_agg("plate", k).alias("sketch"))
    whole = hourly.groupBy("highway").agg(F.hll_union_agg("sketch", True).alias("sketch"))
    per_hour = hourly.select("highway", "hour", F.hll_sketch_estimate("sketch").alias("vehicles"))
    total = whole.select("highway", F.lit(None).cast("long").alias("hour"), F.hll_sketch_estimate("sketch").alias("vehicles"))
    return per_hour.unionByName(total)


def window_distinct_vehicles(reports: DataFrame, size: int = 30, slide: int = 15, rsd: float = RSD) -> DataFrame:
    """Estimated distinct plates per highway and sliding window, merged from per-pane sketches.

    Each report is sketched once into its ``slide``-second pane; a window is
    the union of the ``size / slide`` panes it covers.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    k = lg_config_k(rsd)
    per = size // slide
    rows = reports.where(F.col("plate").isNotNull() & epoch_floor(F.col("unix_time"), 1).isNotNull())
    panes = rows.groupBy("highway", epoch_floor(F.col("unix_time"), slide).alias("pane")).agg(
        F.hll_sketch_agg("plate", k).alias("sketch"))
    starts = F.sequence(F.col("pane") - F.lit((per - 1) * slide), F.col("pane"), F.lit(slide).cast("long"))
    spread = panes.select("highway", F.explode(starts).alias("window_start"), "sketch")
    return spread.groupBy("highway", "window_start").agg(F.hll_union_agg("sketch", True).alias("sketch")).select(
        "highway", "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"),
        F.hll_sketch_estimate("sketch").alias("vehicles"))


def lane_usage_share(reports: DataFrame) -> DataFrame:
    """Share of each highway's reports in each lane."""
    docs = documents(reports).where(F.col("lane").isNotNull())
    counts = docs.groupBy("highway", "lane").agg(F.count(F.lit(1)).alias("reports"))
    total = F.sum("reports").over(Window.partitionBy("highway"))
    return counts.withColumn("share", F.col("reports") / total)


def busiest_plates(reports: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` plates with the most stored documents, ranked.

    The ordered limit keeps a local top ``k`` per task before merging, so no
    task sorts all plates; only the ``k`` survivors are ranked.
    """
    docs = documents(reports).where(F.col("plate").isNotNull())
    per = docs.groupBy("plate").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("highway").alias("highways"))
    order = [F.col("reports").desc(), F.col("plate").asc()]
    top = per.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def dashboard_kpis(reports: DataFrame, as_of=None) -> DataFrame:
    """Highways seen, vehicles seen and the formatted update time, as of a moment.

    ``as_of`` is a UTC timestamp (or anything Spark casts to one); by default
    the latest ``stored_at``.  The row is returned even when nothing counts.
    """
    ref = reports.agg(F.max("stored_at")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    scoped = reports.where(F.col("stored_at") <= ref)
    return scoped.agg(
        F.count_distinct("highway").alias("highways"),
        F.count_distinct("plate").alias("vehicles"),
    ).select("highways", "vehicles", utc_text(ref, "dd/MM/yyyy HH:mm:ss").alias("updated"))


def kpi_snapshot(spark, highways_snapshot: DataFrame | None, vehicles_snapshot: DataFrame | None, as_of) -> DataFrame:
    """The dashboard's headline row from the stored snapshots of the two count jobs.

    Each snapshot is the one-row table a count job replaces after every
    batch (``_id``, ``count``).  A snapshot that does not exist yet, or is
    empty, counts as 0; ``updated`` is ``as_of`` written in UTC.
    """
    def count_of(snapshot: DataFrame | None) -> Column:
        if snapshot is None:
            return F.lit(0).cast("long")
        return F.coalesce(snapshot.agg(F.max("count").cast("long")).scalar(), F.lit(0).cast("long"))

    return spark.range(1).select(
        count_of(highways_snapshot).alias("highways"),
        count_of(vehicles_snapshot).alias("vehicles"),
        utc_text((as_of if isinstance(as_of, Column) else F.lit(as_of)).cast("timestamp"), "dd/MM/yyyy HH:mm:ss").alias("updated"),
    )


def sample_fraction(spark, n: int, seed: int = 42) -> DataFrame:
    """Share of ``n`` uniform points of the unit square inside the quarter circle, times 4."""
    pts = spark.range(n).select(F.rand(seed).alias("x"), F.rand(seed + 1).alias("y"))
    return pts.agg((F.lit(4.0) * F.count_if(F.col("x") * F.col("x") + F.col("y") * F.col("y") < 1) / F.lit(n)).alias("estimate"))
