"""Trajectories and kinematics per vehicle and event-time window.

A vehicle's reports are grouped per ``(highway, plate, window)``, with
windows ``size`` seconds long starting every ``slide`` seconds (30 and 15 by
default, so each report lies in two windows).  The points are collected as
one array of structs, sorted by ``(unix_time, dist, lane)``, and the last
three points give:

- ``delta_time = p1.t - p2.t``
- ``speed = (p1.dist - p2.dist) / delta_time``, signed, cells per second
- ``prev_speed = (p2.dist - p3.dist) / (p2.t - p3.t)``
- ``acceleration = (speed - prev_speed) / delta_time`` (the last interval only)
- ``future_position = p1.dist + speed * t + acceleration * t^2 / 2``, ``t = risk_time``
- ``is_speeding = speed > max_speed``, strictly

A value that needs a missing point, a zero divisor or a null term is null.
Only points of the same window count.

Copies of a stored row (same ``_id``) are removed inside the same
aggregation: the collected struct carries the id and is gathered as a set,
so copies collapse in the map-side partial aggregate (however many there
are) and no separate deduplication shuffle is needed.  A report stored again under
a new id keeps both points.  The id is carried as 64 bits of hash: it only has to
tell apart reports of one vehicle with the same time, distance and lane.  Groups are bounded by the window length, and the
shuffle is keyed by vehicle and window, so a busy road or vehicle still
spreads across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import event_time, safe_div
from roadlens.operators.reports import usable

WINDOW_SIZE = 30
WINDOW_SLIDE = 15
MAX_SPEED = 3.0
RISK_TIME = 0.5


def with_event_time(reports: DataFrame, col: str = "event_time") -> DataFrame:
    """Adds the event-time timestamp derived from ``unix_time``."""
    return reports.withColumn(col, event_time(F.col("unix_time")))


def window_points(
    reports: DataFrame,
    size: int = WINDOW_SIZE,
    slide: int = WINDOW_SLIDE,
    event_col: str = "event_time",
    streaming: bool = False,
) -> DataFrame:
    """Collected points per ``(highway, plate, window)``.

    ``reports`` must hold ``event_col`` (see :func:`with_event_time`).  The
    report-rule filter refers to the event-time column, so on a stream it
    stays above the watermark.  Returns ``highway, plate, window, pts``.
    """
    kept = reports.where(usable(event_col if streaming else None))
    id_hash = F.xxhash64("_id")
    if streaming:
        # Each report is copied for every window that holds it; the copies needn't have the text.
        kept, id_hash = kept.withColumn("_id", id_hash), F.col("_id")
    point = F.struct("unix_time", "dist", "lane", id_hash.alias("id"))
    return kept.groupBy(
        "highway", "plate", F.window(event_col, f"{size} seconds", f"{slide} seconds").alias("window")
    ).agg(F.collect_set(point).alias("pts"))


def position_of(pts: Column) -> Column:
    """The sorted list of ``{unix_time, dist, lane}`` of a collected set."""
    return F.transform(
        F.array_sort(pts),
        lambda p: F.struct(p["unix_time"].alias("unix_time"), p["dist"].alias("dist"), p["lane"].alias("lane")),
    )


def window_bounds(window: Column) -> list[Column]:
    return [
        F.unix_seconds(window["start"]).alias("window_start"),
        F.unix_seconds(window["end"]).alias("window_end"),
    ]


def trajectories_from_points(points: DataFrame) -> DataFrame:
    """``highway, plate, window_start, window_end, n_points, position``."""
    return points.select(
        "highway", "plate", *window_bounds(F.col("window")),
        F.size("pts").cast("long").alias("n_points"),
        position_of(F.col("pts")).alias("position"),
    )


def kinematics_from_points(points: DataFrame, max_speed: float = MAX_SPEED, risk_time: float = RISK_TIME,
                           keep_window: bool = False) -> DataFrame:
    """One kinematics row per collected group (see the module notes).

    ``keep_window`` keeps the ``window`` struct, which a stream needs to
    aggregate the rows again per window under the same watermark.
    """
    extra = ["window"] if keep_window else []
    pos = points.select(
        "highway", "plate", *extra, *window_bounds(F.col("window")),
        F.size("pts").cast("long").alias("n_points"),
        F.array_sort("pts").alias("pos"),
    )
    p = pos.select(
        "*",
        F.try_element_at("pos", F.lit(-1)).alias("p1"),
        F.try_element_at("pos", F.lit(-2)).alias("p2"),
        F.try_element_at("pos", F.lit(-3)).alias("p3"),
    )
    delta = F.col("p1.unix_time") - F.col("p2.unix_time")
    speeds = p.select(
        "highway", "plate", *extra, "window_start", "window_end", "n_points",
        F.col("p1.unix_time").alias("last_time"),
        F.col("p1.dist").alias("dist"),
        F.col("p1.lane").alias("lane"),
        delta.alias("delta_time"),
        safe_div(F.col("p1.dist").cast("double") - F.col("p2.dist"), delta).alias("speed"),
        safe_div(F.col("p2.dist").cast("double") - F.col("p3.dist"), F.col("p2.unix_time") - F.col("p3.unix_time")).alias("prev_speed"),
    )
    accel = speeds.withColumn("acceleration", safe_div(F.col("speed") - F.col("prev_speed"), F.col("delta_time")))
    return accel.select(
        "highway", "plate", *extra, "window_start", "window_end", "n_points", "last_time", "dist", "lane",
        "delta_time", "speed", "prev_speed",
        (F.col("speed") > F.lit(float(max_speed))).alias("is_speeding"),
        "acceleration",
        (
            F.col("dist").cast("double") + F.col("speed") * F.lit(float(risk_time))
            + F.col("acceleration") * F.lit(float(risk_time) * float(risk_time) / 2.0)
        ).alias("future_position"),
    )


def window_trajectories(reports: DataFrame, size: int = WINDOW_SIZE, slide: int = WINDOW_SLIDE) -> DataFrame:
    """Each vehicle's time-sorted points per highway and window."""
    return trajectories_from_points(window_points(with_event_time(reports), size, slide))


def vehicle_kinematics(
    reports: DataFrame,
    size: int = WINDOW_SIZE,
    slide: int = WINDOW_SLIDE,
    max_speed: float = MAX_SPEED,
    risk_time: float = RISK_TIME,
) -> DataFrame:
    """Speed, previous speed, acceleration, speeding flag and projected position."""
    return kinematics_from_points(window_points(with_event_time(reports), size, slide), max_speed, risk_time)


def tumbling_window_summary(reports: DataFrame, size: int = 60, max_speed: float = MAX_SPEED) -> DataFrame:
    """Vehicles and speeders per highway in non-overlapping windows of ``size`` seconds."""
    kin = vehicle_kinematics(reports, size=size, slide=size, max_speed=max_speed)
    return kin.groupBy("highway", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("vehicle_count"),
        F.count_if(F.col("speed") > F.lit(float(max_speed))).alias("speeding_count"),
        F.max("speed").alias("max_speed"),
    )
