"""Collisions among vehicles that fell silent, and plates seen in two places at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import FARTHEST
from roadlens.operators.graph import components
from roadlens.operators.sequence import running_count, with_previous
from roadlens.sources.staged import saved

#: Two silent vehicles crashed together when they are this near in lane, distance and time.
LANES, CELLS, SECONDS = 1, 5, 40.0
SPOT = ["highway", "lane", "dist"]
BLOCK = 3600


def blocks(start: Column, end: Column) -> Column:
    """The time blocks that an interval touches."""
    return F.explode(F.sequence(F.floor(start / BLOCK), F.floor(end / BLOCK)))


def collision_log(suspects: DataFrame, highways: DataFrame, lanes: int = LANES, cells: int = CELLS, seconds: float = SECONDS) -> DataFrame:
    """One row per collision: a largest set of at least two suspects connected by nearness.

    Suspects at one spot whose times follow within ``seconds`` form a stay.
    Two stays at near spots are linked exactly when their time spans are that
    near.  The stays of a spot are apart in time, so links grow with the stays,
    also in a pile-up of very many vehicles.
    """
    known = suspects.join(highways.select("highway"), "highway", "left_semi").where(F.abs("trip_end") < FARTHEST).select(
        "highway", F.col("last_lane").alias("lane"), F.col("last_dist").alias("dist"), "trip_end", "plate", "trip_start")
    ordered = with_previous(known, SPOT, F.floor(F.col("trip_end") / BLOCK), ["trip_end", "plate", "trip_start"], ["trip_end"], prefix="_p_")
    new = F.col("_p_trip_end").isNull() | (F.col("trip_end") - F.col("_p_trip_end") > seconds)
    members = running_count(ordered.withColumn("new", new), "new", "turn").select(
        F.struct(*SPOT, "turn").alias("stay"), "trip_end", "plate")
    members = saved(members, "members")
    stays = members.groupBy("stay").agg(F.min("trip_end").alias("start"), F.max("trip_end").alias("end"))

    near = [(a, b) for a in range(lanes + 1) for b in range(-cells, cells + 1) if (a, b) > (0, 0)]
    spot = F.struct("stay.highway", F.col("stay.lane").cast("long").alias("lane"), F.col("stay.dist").cast("long").alias("dist"))
    around = stays.select("stay", "start", "end", F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in near])).alias("by")).select(
        F.struct("stay.highway", (F.col("stay.lane").cast("long") + F.col("by.a")).alias("lane"), (F.col("stay.dist").cast("long") + F.col("by.b")).alias("dist")).alias("spot"),
        F.col("stay").alias("other"), F.col("start").alias("from"), F.col("end").alias("to"), blocks(F.col("start") - seconds, F.col("end") + seconds).alias("block"))
    placed = stays.select(spot.alias("spot"), "stay", "start", "end", blocks(F.col("start"), F.col("end")).alias("block"))
    links = placed.join(around, ["spot", "block"]).where(
        (F.col("start") - F.col("to") <= seconds) & (F.col("from") - F.col("end") <= seconds)).select("stay", "other")
    roots = components(links, "stay", "other")
    groups = members.join(roots, F.col("stay") == F.col("node"), "left").groupBy(F.coalesce("root", "stay").alias("root"))
    first = F.min(F.struct("trip_end", "plate"))
    found = groups.agg(F.count("*").alias("members"), first.alias("first"), F.max("trip_end").alias("last_end"), F.count_distinct("plate").alias("vehicles"),
                       *[f(f"stay.{c}").alias(f"{c}_{side}") for c in ("lane", "dist") for f, side in ((F.min, "from"), (F.max, "to"))])
    return found.where("members > 1").select("root.highway", F.col("first.plate").alias("first_plate"), F.col("first.trip_end").alias("first_end"), "last_end", "vehicles",
                                             "lane_from", "lane_to", "dist_from", "dist_to")


def cloned_plates(trips: DataFrame, highways: DataFrame) -> DataFrame:
    """Pairs of trips of one plate that overlap in time on different known highways.

    Trips meet by plate and hour, so a plate with very many trips is spread
    over time, and a pair counts in the hour in which its overlap starts.
    """
    known = trips.join(highways.select("highway"), "highway", "left_semi").where(F.greatest(F.abs("trip_start"), F.abs("trip_end")) < FARTHEST)
    spans = known.select("plate", "highway", "trip_start", "trip_end", blocks(F.col("trip_start"), F.col("trip_end")).alias("block"))
    a, b = (spans.select("plate", "block", F.col("highway").alias(f"highway_{x}"), F.col("trip_start").alias(f"start_{x}"), F.col("trip_end").alias(f"end_{x}")) for x in "ab")
    start, end = F.greatest("start_a", "start_b"), F.least("end_a", "end_b")
    return a.join(b, ["plate", "block"]).where((F.col("highway_a") < F.col("highway_b")) & (start <= end) & (F.floor(start / BLOCK) == F.col("block"))).select(
        "plate", "highway_a", "start_a", "highway_b", "start_b", start.alias("overlap_start"), end.alias("overlap_end"))
