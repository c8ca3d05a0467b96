"""Forecast of a vehicle's remaining time on a highway, learned from earlier trips.

After its first minute, a vehicle needs the cells that are left at its own
pace so far.  A minute says little about a vehicle that hardly moved, so its
pace is blended with the mean speed of the highway's earlier trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import FARTHEST
from roadlens.operators.trips import ORDER

TRIP = ["highway", "plate", "trip"]


def completed_trips(points: DataFrame, highways: DataFrame, after: float) -> DataFrame:
    """Trips of known highways that took longer than ``after`` seconds and ended with an exit."""
    last = F.max_by(F.struct("dist", "in_lane"), F.struct(*ORDER))
    trips = points.groupBy(*TRIP).agg(F.min("unix_time").alias("trip_start"), F.max("unix_time").alias("trip_end"),
                                      F.min_by("dist", F.struct(*ORDER)).cast("double").alias("first_dist"), last.alias("last"))
    done = trips.where(~F.col("last.in_lane") & (F.col("trip_end") - F.col("trip_start") > after) & (F.abs("trip_start") < FARTHEST))
    return done.join(highways.select("highway", "size"), "highway").withColumn("last_dist", F.col("last.dist").cast("double")).drop("last")


def arrival_forecast(points: DataFrame, highways: DataFrame, after: float = 60.0, share: float = 0.8, prior: float = 3.0) -> DataFrame:
    """``remaining`` and ``predicted`` seconds, ``after`` seconds into each trip that starts in the last part of the period.

    The first ``share`` of the period teaches: only trips that ended in it
    count.  ``prior`` is the weight, in seconds, of the mean speed learned from
    them (of all highways where one has none).
    """
    trips = completed_trips(points, highways, after)
    low, high = F.min("trip_start"), F.max("trip_start")
    cut = trips.agg((low + share * (high - low))).scalar()
    speed = F.greatest(F.sum(F.col("last_dist") - F.col("first_dist")) / F.sum(F.col("trip_end") - F.col("trip_start")), F.lit(0.01))
    earlier = trips.where(F.col("trip_end") < cut)
    usual = earlier.groupBy("highway").agg(speed.alias("usual"))
    overall = F.coalesce(earlier.agg(speed).scalar(), F.lit(1.0))

    asked = trips.where(F.col("trip_start") >= cut)
    # No report of a trip comes before its start, so only the last part's reports have to find theirs.
    seen = points.where(F.col("unix_time") >= cut).select(*TRIP, "unix_time", F.struct(*ORDER).alias("at")).join(asked, TRIP).where(F.col("unix_time") <= F.col("trip_start") + after)
    now = seen.groupBy(*TRIP, "trip_start", "trip_end", "first_dist", "size").agg(F.max("at").alias("now")).join(usual, "highway", "left")
    usual_speed = F.coalesce("usual", overall)
    pace = (F.greatest(F.col("now.dist") - F.col("first_dist"), F.lit(0.0)) + prior * usual_speed) / (F.col("now.unix_time") - F.col("trip_start") + prior)
    # The last report lies a little before the moment of the forecast.
    since = F.col("trip_start") + after - F.col("now.unix_time")
    left = F.greatest(F.col("size") - F.col("now.dist").cast("double"), F.lit(0.0)) / pace - since
    return now.select("highway", "plate", "trip_start", (F.col("trip_end") - F.col("trip_start") - after).alias("remaining"),
                      F.greatest(left, F.lit(0.0)).alias("predicted"))
