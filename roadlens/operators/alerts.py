"""Alerts over kinematics rows: speeding, collision risk and their summaries.

Summaries keyed by window keep one row per window; their alert lists are
sorted by plate, then speed, and keep repeats.  Per-lane orderings are
analytic windows over ``(highway, window_start, lane)``, which is bounded by
the road's length and the window's duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.kinematics import MAX_SPEED

LANE_KEYS = ["highway", "window_start", "lane"]


def speeding_vehicles(kin: DataFrame) -> DataFrame:
    """Vehicle windows whose latest speed is over the limit."""
    return kin.where(F.col("is_speeding")).select("highway", "plate", "window_start", "window_end", "speed")


def speeding_by_limit(kin: DataFrame, highways: DataFrame, default_limit: float = MAX_SPEED) -> DataFrame:
    """Speeding against each highway's own limit; ``default_limit`` where none is set.

    The catalogue is a small dimension; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    limits = highways.select("highway", F.col("speed_limit").alias("_limit"))
    joined = kin.join(limits, "highway", "left")
    limit = F.coalesce(F.col("_limit"), F.lit(float(default_limit)))
    return joined.select(
        "highway", "plate", "window_start", "speed",
        limit.alias("speed_limit"),
        (F.col("speed") > limit).alias("is_speeding"),
        (F.col("speed") - limit).alias("excess"),
    )


def _speeding_list(flag, *fields):
    return F.sort_array(F.collect_list(F.when(flag, F.struct(*fields))))


def window_summary(kin: DataFrame) -> DataFrame:
    """Per window: vehicle windows, and the speeding ones listed and counted."""
    return kin.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("vehicle_count"),
        _speeding_list(F.col("is_speeding"), "plate", "speed").alias("speeding_vehicles"),
    ).withColumn("speeding_count", F.size("speeding_vehicles"))


def global_summary(kin: DataFrame) -> DataFrame:
    """One row over all windows together: 0 and an empty list when there is nothing."""
    return kin.agg(
        F.count(F.lit(1)).alias("vehicle_count"),
        _speeding_list(F.col("is_speeding"), "plate", "speed").alias("speeding_vehicles"),
    ).withColumn("speeding_count", F.size("speeding_vehicles"))


def collision_risk(kin: DataFrame, order_by: str = "dist") -> DataFrame:
    """Flags a vehicle whose projected position reaches that of the next one in its lane.

    Rows of one ``(highway, window_start, lane)`` are ordered by current
    distance and plate (``order_by="future_position"`` orders by projection,
    nulls first, instead).  The front vehicle is never risky.
    """
    if order_by == "dist":
        order = [F.col("dist").asc(), F.col("plate").asc()]
    elif order_by == "future_position":
        order = [F.col("future_position").asc_nulls_first(), F.col("plate").asc()]
    else:
        raise ValueError(f"unknown order: {order_by}")
    w = Window.partitionBy(*LANE_KEYS).orderBy(*order)
    nxt = F.lead("future_position").over(w)
    return kin.select(
        "highway", "plate", "window_start", "lane", "dist", "future_position",
        F.lead("plate").over(w).alias("next_plate"),
        F.coalesce(F.col("future_position") >= nxt, F.lit(False)).alias("is_risky"),
        "speed", "window_end",
    )


def risk_summary(risk: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """Per window: vehicle windows, speeders (with their risk flag) and risky vehicles."""
    speeding = F.col("speed") > F.lit(float(max_speed))
    return risk.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("vehicle_count"),
        _speeding_list(speeding, "plate", "speed", "is_risky").alias("speeding_vehicles"),
        _speeding_list(F.col("is_risky"), "plate", "speed").alias("risky_vehicles"),
    ).select(
        "window_start", "window_end", "vehicle_count", "speeding_vehicles",
        F.size("speeding_vehicles").alias("speeding_count"),
        "risky_vehicles",
        F.size("risky_vehicles").alias("risky_count"),
    )


def alert_rows(summary: DataFrame) -> DataFrame:
    """One display row per element of each window's speeding and risky lists.

    Both lists are tagged and concatenated per window, then exploded once, so
    the summary is computed a single time.
    """
    def tagged(col: str, kind: str):
        return F.transform(F.col(col), lambda e: F.struct(
            F.lit(kind).alias("kind"), e["plate"].alias("plate"), e["speed"].alias("speed")))

    alerts_col = F.concat(tagged("speeding_vehicles", "speeding"), tagged("risky_vehicles", "risky"))
    return summary.select("window_start", "window_end", F.inline(alerts_col))


def time_to_collision(kin: DataFrame) -> DataFrame:
    """Seconds until each vehicle reaches the one ahead in its lane at current speeds."""
    w = Window.partitionBy(*LANE_KEYS).orderBy(F.col("dist").asc(), F.col("plate").asc())
    ahead = kin.select(
        "highway", "plate", "window_start", "lane", "dist", "speed",
        F.lead("plate").over(w).alias("ahead_plate"),
        F.lead("dist").over(w).alias("ahead_dist"),
        F.lead("speed").over(w).alias("ahead_speed"),
    )
    gap = F.try_subtract("ahead_dist", "dist")
    closing = F.col("speed") - F.col("ahead_speed")
    return ahead.where(
        F.col("ahead_plate").isNotNull() & F.col("speed").isNotNull() & F.col("ahead_speed").isNotNull()
        & (closing > 0) & (gap >= 0)
    ).select(
        "highway", "plate", "window_start", "lane", "ahead_plate",
        gap.alias("gap"), closing.alias("closing"), (gap.cast("double") / closing).alias("ttc"),
    )


def top_speeders(kin: DataFrame, k: int = 10) -> DataFrame:
    """Per highway, the ``k`` vehicles with the highest window speed.

    Spark plans the rank filter as a window group limit, so each task keeps
    only its local top ``k`` per highway before the shuffle by highway.
    """
    best = kin.where(F.col("speed").isNotNull()).groupBy("highway", "plate").agg(
        F.max("speed").alias("top_speed"),
        F.min_by("window_start", F.struct(-F.col("speed"), F.col("window_start"))).alias("window_start"),
    )
    w = Window.partitionBy("highway").orderBy(F.col("top_speed").desc(), F.col("plate").asc())
    return best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "highway", "plate", "rank", "top_speed", "window_start")


def repeat_speeders(kin: DataFrame, min_windows: int = 3) -> DataFrame:
    """Plates over the limit in at least ``min_windows`` windows on one highway."""
    return kin.where(F.col("is_speeding")).groupBy("highway", "plate").agg(
        F.count(F.lit(1)).alias("speeding_windows"),
        F.max("speed").alias("max_speed"),
        F.min("window_start").alias("first_window"),
    ).where(F.col("speeding_windows") >= min_windows)


def speed_histogram(kin: DataFrame, width: float = 0.5) -> DataFrame:
    """Kinematics rows per highway and speed bucket ``floor(speed / width) * width``."""
    bucket = F.floor(F.col("speed") / F.lit(width)) * F.lit(width)
    return kin.where(F.col("speed").isNotNull()).groupBy("highway", bucket.cast("double").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"))


def speeding_rate_by_hour(kin: DataFrame) -> DataFrame:
    """Share of measured vehicle windows that were speeding, per highway and hour.

    The mean speed is rounded to nine decimals, so it does not depend on the
    order in which partial sums are added.
    """
    hour = (F.floor(F.col("window_start") / 3600) * 3600).cast("long")
    out = kin.where(F.col("speed").isNotNull()).groupBy("highway", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("measured"),
        F.count_if(F.col("is_speeding")).alias("speeding"),
        F.avg("speed").alias("mean_speed"),
    )
    return out.select("highway", "hour", "measured", "speeding",
                      (F.col("speeding") / F.col("measured")).alias("rate"),
                      F.round("mean_speed", 9).alias("mean_speed"))


def window_speed_quantiles(kin: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile speed per highway and window."""
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    out = kin.where(F.col("speed").isNotNull()).groupBy("highway", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("vehicles"), q.alias("_q"))
    return out.select("highway", "window_start", "window_end", "vehicles",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def trajectory_gaps(kin: DataFrame, gap: float = 3.0) -> DataFrame:
    """Per highway and window, measured vehicles whose last two points are over ``gap`` seconds apart.

    Such a vehicle lost a report, so its speed is a mean over a longer time.
    """
    apart = F.col("delta_time") > F.lit(gap)
    sums = kin.where(F.col("delta_time").isNotNull()).groupBy("highway", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("measured"), F.count_if(apart).alias("gaps"),
        F.avg(F.when(apart, F.col("speed"))).alias("gap_speed"), F.avg(F.when(~apart, F.col("speed"))).alias("regular_speed"))
    return sums.select("highway", "window_start", "window_end", "measured", "gaps", (F.col("gaps") / F.col("measured")).alias("gap_share"),
                       "gap_speed", "regular_speed")


def speed_by_lane(kin: DataFrame) -> DataFrame:
    """Measured vehicle windows, mean speed and share speeding per highway and current lane.

    Shows whether traffic keeps to its lanes (faster traffic further left)
    and which lanes carry the speeders.  The mean is rounded to nine
    decimals, so it does not depend on summation order.
    """
    out = kin.where(F.col("speed").isNotNull()).groupBy("highway", "lane").agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("speed").alias("_mean"),
        F.count_if(F.col("is_speeding")).alias("speeding"),
    )
    return out.select("highway", "lane", "windows", F.round("_mean", 9).alias("mean_speed"), "speeding",
                      (F.col("speeding") / F.col("windows")).alias("share_speeding"))
