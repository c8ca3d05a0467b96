"""Traffic in space and time: speed, flow and density per road section and period.

A vehicle moves evenly between two reports of a trip.  Each movement is split
exactly at the borders of sections and periods, so its time and distance count
where and when they were spent.  A movement meets few sections and periods
(the road's at most), and their sums are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import FARTHEST
from roadlens.operators.graph import components
from roadlens.sources.staged import saved

SECTION = 50
PERIOD = 300
#: Cells per second below which traffic is congested: vehicles that drive at all cover a cell in two seconds.
SLOW = 0.5


def movements(points: DataFrame, highways: DataFrame) -> DataFrame:
    """Moves of known highways between consecutive reports of a trip: ``t0`` to ``t1``, ``d0`` to ``d1``, and the road's ``size``.

    Steps back and pairs with equal times are no movement.
    """
    moves = points.join(highways.select("highway", "size"), "highway").select(
        "highway", "plate", "trip", "size", F.col("prev_unix_time").alias("t0"), F.col("unix_time").alias("t1"),
        F.col("prev_dist").cast("double").alias("d0"), F.col("dist").cast("double").alias("d1"))
    return moves.where((F.col("t1") > F.col("t0")) & (F.col("d1") >= F.col("d0")) & (F.greatest(F.abs("t0"), F.abs("t1")) < FARTHEST))


def traffic_speed_map(points: DataFrame, highways: DataFrame, section: int = SECTION, period: int = PERIOD,
                      least: float = 0.01) -> DataFrame:
    """Vehicle seconds and cells covered per highway, section and period, with mean speed, density and flow.

    Sections begin every ``section`` cells, and the last one ends with the
    road.  Rows with under ``least`` vehicle seconds are left out.
    """
    moves = movements(points, highways).where((F.col("d0") < F.col("size")) & (F.col("d1") >= 0))
    first, last = F.floor(F.greatest("d0", F.lit(0.0)) / section), F.floor(F.least(F.col("d1"), F.col("size") - 1.0) / section)
    # Between the last cell's start and the road's end, d0 can lie beyond the last section's first cell.
    parts = moves.withColumn("part", F.explode(F.sequence(first, F.greatest(first, last)))).withColumn(
        "slot", F.explode(F.sequence(F.floor(F.col("t0") / period), F.floor(F.col("t1") / period))))
    begin = F.col("part") * section
    end = F.least(begin + section, F.col("size"))
    speed = (F.col("d1") - F.col("d0")) / (F.col("t1") - F.col("t0"))
    # All times count from t0, where they are most exact.
    enter = F.when(speed > 0, (F.greatest(begin, F.col("d0")) - F.col("d0")) / speed).otherwise(0.0)
    leave = F.when((speed > 0) & (end < F.col("d1")), (end - F.col("d0")) / speed).otherwise(F.col("t1") - F.col("t0"))
    start = F.col("slot") * period - F.col("t0")
    seconds = F.greatest(F.least(leave, start + period) - F.greatest(enter, start), F.lit(0.0))
    spent = parts.select("highway", begin.cast("int").alias("section"), (F.col("slot") * period).alias("period"), (end - begin).alias("length"),
                         seconds.alias("seconds"), (seconds * speed).alias("cells"))
    sums = spent.groupBy("highway", "section", "period", "length").agg(F.sum("seconds").alias("seconds"), F.sum("cells").alias("cells"))
    room = period * F.col("length")
    return sums.where(F.col("seconds") >= least).select(
        "highway", "section", "period", "seconds", "cells", (F.col("cells") / F.col("seconds")).alias("mean_speed"),
        (F.col("seconds") / room).alias("density"), (3600 * F.col("cells") / room).alias("flow"))


def congestion_events(speed_map: DataFrame, section: int = SECTION, period: int = PERIOD, slow: float = SLOW) -> DataFrame:
    """One row per stretch of slow traffic, followed through space and time, with the seconds that vehicles lost in it.

    ``speed_map`` is the result of :func:`traffic_speed_map`.  Its slow rows
    belong together where they touch: in neighbouring sections of a period or
    neighbouring periods of a section.  An event is named by its first part.
    ``delay`` compares the time spent with the highway's speed outside of
    slow parts; it is null where all traffic was slow.
    """
    parts = saved(speed_map.select("highway", "section", "period", "seconds", "cells", (F.round("mean_speed", 9) < slow).alias("slow")), "speed-map")
    free = parts.where(~F.col("slow")).groupBy("highway").agg((F.sum("cells") / F.sum("seconds")).alias("free_speed"))
    # Nodes are ordered by period, then section, so the root of a component is its first part.
    node = F.struct("highway", "period", "section")
    jams = parts.where("slow").select(node.alias("node"), "seconds", "cells")

    def beside(periods: int, sections: int) -> Column:
        return F.struct(F.col("node.highway").alias("highway"), (F.col("node.period") + periods).alias("period"),
                        (F.col("node.section") + sections).alias("section"))

    near = jams.select("node", F.explode(F.array(beside(0, section), beside(period, 0))).alias("other"))
    edges = near.join(jams.select(F.col("node").alias("other")), "other", "left_semi")
    roots = components(edges, "node", "other")
    events = jams.join(roots, "node", "left").groupBy(F.coalesce("root", "node").alias("first")).agg(
        F.max("node.period").alias("last_period"), F.min("node.section").alias("section_from"), F.max("node.section").alias("section_to"),
        F.count("*").alias("parts"), F.sum("seconds").alias("seconds"), F.sum("cells").alias("cells"))
    named = events.select(F.col("first.highway").alias("highway"), F.col("first.period").alias("first_period"),
                          F.col("first.section").alias("first_section"), *events.columns[1:])
    return named.join(free, "highway", "left").withColumn(
        "delay", F.col("seconds") - F.col("cells") / F.col("free_speed")).drop("free_speed")
