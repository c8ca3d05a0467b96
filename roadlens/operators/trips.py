"""Trips, sessions and vehicle state from the ordered reports of each vehicle.

A vehicle is ``(highway, plate)``.  Its reports (report rules applied) are
ordered by ``(unix_time, dist, lane)``; a new trip starts after an exit
report (``in_lane`` false) or after a gap of more than ``max_gap`` seconds.
Lookbacks run inside time blocks of each vehicle with the block boundary
carried through a small summary, so one vehicle with a huge number of
reports is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import epoch_floor
from roadlens.operators.reports import VEHICLE, kept_reports
from roadlens.operators.sequence import with_previous

TRIP_GAP = 40.0
BLOCK_SECONDS = 600
ORDER = ["unix_time", "dist", "lane", "_id"]


def vehicle_blocks(reports: DataFrame, cols: list[str], block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Reports under the report rules as one row per vehicle and time block: ``_key``, ``_block`` and ``points`` in order.

    A point has the columns of ``ORDER``, then ``cols``.  Copies of a stored
    row are equal, so the set holds them once; any number of them collapse
    before the shuffle, which is the only one that moves reports.
    One vehicle's reports of one block are held in memory together.
    """
    block = F.floor(F.col("unix_time") / F.lit(float(block_seconds))).cast("long")
    return kept_reports(reports).groupBy(F.struct(*VEHICLE).alias("_key"), block.alias("_block")).agg(
        F.sort_array(F.collect_set(F.struct(*ORDER, *cols))).alias("points"))


def _with_carry(blocks: DataFrame, carry: DataFrame) -> DataFrame:
    """Adds what ``carry`` says of each block.  It has a short row for each, so it is the side to hold in memory."""
    return blocks.join(carry.hint("shuffle_hash"), ["_key", "_block"], "left")


def trip_points(reports: DataFrame, max_gap: float = TRIP_GAP, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Reports with their trip number and the previous report of the same trip.

    Columns: the report, ``trip`` (1, 2, ... per vehicle), ``first_in_trip``,
    ``gap`` (seconds since the vehicle's previous report, any trip), and
    ``prev_unix_time``, ``prev_dist``, ``prev_lane`` (null on a trip's first
    report).  Rows are ordered within ``block_seconds`` slices of each
    vehicle, so a vehicle with very many reports still spreads over many tasks.
    """
    def starts(before: Column, point: Column) -> Column:
        return (before.isNull() | F.coalesce(before["in_lane"] == F.lit(False), F.lit(False))
                | (point["unix_time"] - before["unix_time"] > F.lit(float(max_gap))))

    # ``later``: where trips start after the block's first report, counted from 0.
    later = F.array_compact(F.transform("points", lambda p, i: F.when((i > 0) & starts(F.get("points", i - 1), p), i)))
    blocks = vehicle_blocks(reports, ["in_lane"], block_seconds).withColumn("later", later)
    ends = blocks.select("_key", "_block", F.get("points", F.lit(0)).alias("_first"),
                         F.element_at("points", -1).alias("_end"), F.size("later").cast("long").alias("_later"))
    across = Window.partitionBy("_key").orderBy("_block")
    entered = ends.withColumn("_before", F.lag("_end").over(across)).withColumn(
        "_new", starts(F.col("_before"), F.col("_first")).cast("long"))
    carry = entered.select("_key", "_block", "_before", (F.sum(F.col("_new") + F.col("_later")).over(across) - F.col("_later")).alias("_trip"))
    joined = _with_carry(blocks, carry).select(
        "_key", "points", "_trip", F.concat(F.array("_before"), "points").alias("befores"),
        F.concat(F.array(F.lit(0)), "later", F.array(F.size("points"))).alias("cuts"))
    # One row per trip and block, then one per report.
    parts = joined.select("*", F.posexplode(F.slice("cuts", F.lit(1), F.size("cuts") - 1)).alias("_nth", "_from"))
    length = F.get("cuts", F.col("_nth") + 1) - F.col("_from")
    pairs = F.arrays_zip(F.slice("points", F.col("_from") + 1, length).alias("p"), F.slice("befores", F.col("_from") + 1, length).alias("b"))
    rows = parts.select("_key", (F.col("_trip") + F.col("_nth")).alias("trip"), F.explode(pairs).alias("_pair")).select(
        "_key", "trip", F.col("_pair.p").alias("p"), F.col("_pair.b").alias("b"))
    flagged = rows.withColumn("first_in_trip", starts(F.col("b"), F.col("p")))
    return flagged.select(
        "_key.highway", "_key.plate", "p.unix_time", "p.lane", "p.dist", "p.in_lane", "p._id", "trip", "first_in_trip",
        (F.col("p.unix_time") - F.col("b.unix_time")).alias("gap"),
        *[F.when(~F.col("first_in_trip"), F.col(f"b.{c}")).alias(f"prev_{c}") for c in ("unix_time", "dist", "lane")],
    )


def trips_from_points(points: DataFrame) -> DataFrame:
    """One row per trip, with its last report's lane and the distance before it."""
    order = F.struct(*[F.col(c) for c in ORDER])
    agg = points.groupBy("highway", "plate", "trip").agg(
        F.min("unix_time").alias("trip_start"),
        F.max("unix_time").alias("trip_end"),
        F.count(F.lit(1)).alias("reports"),
        F.min_by("dist", order).alias("first_dist"),
        F.max_by(F.struct("dist", "lane", "in_lane", "prev_dist"), order).alias("_last"),
        F.count_if(F.col("prev_lane").isNotNull() & (F.col("prev_lane") != F.col("lane"))).alias("lane_changes"),
    )
    span = F.col("trip_end") - F.col("trip_start")
    return agg.select(
        "highway", "plate", "trip_start", "trip_end", "reports", "first_dist",
        F.col("_last.dist").alias("last_dist"),
        F.coalesce(F.col("_last.in_lane") == F.lit(False), F.lit(False)).alias("exited"),
        "lane_changes",
        F.when(span != 0, (F.col("_last.dist").cast("double") - F.col("first_dist")) / span).alias("mean_speed"),
        F.col("_last.lane").alias("last_lane"),
        F.coalesce(F.col("_last.prev_dist") == F.col("_last.dist"), F.lit(False)).alias("standstill"),
    )


def vehicle_trips(reports: DataFrame, max_gap: float = TRIP_GAP, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """One row per vehicle trip along a highway."""
    return trips_from_points(trip_points(reports, max_gap, block_seconds)).drop("last_lane", "standstill")


def backward_steps(points: DataFrame) -> DataFrame:
    """Consecutive reports of one trip where the distance went down."""
    return points.where(F.col("prev_dist").isNotNull() & (F.col("dist") < F.col("prev_dist"))).select(
        "highway", "plate", "unix_time", "prev_dist", "dist",
        (F.col("unix_time") == F.col("prev_unix_time")).alias("same_time"),
    )


def end_of_data(reports: DataFrame) -> DataFrame:
    """One row: the greatest time among reports kept by the report rules."""
    return kept_reports(reports).agg(F.max("unix_time").alias("end_of_data"))


def crash_suspects(trips: DataFrame, end: DataFrame, quiet: float = TRIP_GAP) -> DataFrame:
    """Trips that ended without an exit at least ``quiet`` seconds before the data ends."""
    limit = end.select(F.col("end_of_data") - F.lit(quiet)).scalar()
    return trips.where(~F.col("exited") & (F.col("trip_end") <= limit)).select(
        "highway", "plate", "trip_start", "trip_end", "last_lane", "last_dist", "standstill")


def lane_change_hotspots(points: DataFrame, band: int = 10) -> DataFrame:
    """Lane changes within trips per highway and band of ``band`` cells, where traffic weaves.

    A lane change is a consecutive report pair of one trip with different
    lanes; it is placed at the later report's distance.
    """
    changes = points.where(F.col("prev_lane").isNotNull() & (F.col("prev_lane") != F.col("lane")))
    start = (F.floor(F.col("dist") / F.lit(band)) * F.lit(band)).cast("int")
    return changes.groupBy("highway", start.alias("band_start")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("plate").alias("vehicles"))


def lane_change_rate(trips: DataFrame) -> DataFrame:
    """Trips, lane changes, cells travelled and lane changes per hundred cells, by highway and hour of the trip's start."""
    went = F.greatest(F.col("last_dist").cast("long") - F.col("first_dist"), F.lit(0))
    sums = trips.groupBy("highway", epoch_floor(F.col("trip_start"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("lane_changes").alias("lane_changes"), F.sum(went).alias("cells"))
    return sums.where(F.col("hour").isNotNull()).withColumn("rate", F.try_divide(100.0 * F.col("lane_changes"), F.col("cells").cast("double")))


def trip_time_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration of completed trips per highway."""
    done = trips.where(F.col("exited") & (F.col("trip_end") > F.col("trip_start")))
    q = F.percentile_approx(F.col("trip_end") - F.col("trip_start"), [0.5, 0.9, 0.99], accuracy)
    out = done.groupBy("highway").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select("highway", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def cell_throughput(points: DataFrame, highways: DataFrame) -> DataFrame:
    """Vehicles crossing the middle cell of each known highway, per minute."""
    mids = highways.select("highway", F.floor(F.col("size") / 2).cast("int").alias("mid"))
    cross = points.join(mids, "highway").where(
        F.col("prev_dist").isNotNull() & (F.col("prev_dist") < F.col("mid")) & (F.col("dist") >= F.col("mid")))
    minute = (F.floor(F.col("unix_time") / 60) * 60).cast("long")
    return cross.groupBy("highway", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("crossings"), F.count_distinct("plate").alias("vehicles"))


def reporting_gaps(reports: DataFrame, max_gap: float = TRIP_GAP) -> DataFrame:
    """Intervals between consecutive reports of each vehicle, gaps over ``max_gap`` left out."""
    blocks = vehicle_blocks(reports, [])
    ends = blocks.select("_key", "_block", F.element_at("points", -1).alias("_end"))
    carry = ends.select("_key", "_block", F.lag("_end.unix_time").over(Window.partitionBy("_key").orderBy("_block")).alias("_before"))
    steps = F.transform("points", lambda p, i: p["unix_time"] - F.when(i > 0, F.get("points", i - 1)["unix_time"]).otherwise(F.col("_before")))
    gaps = _with_carry(blocks, carry).select("_key.highway", F.explode(steps).alias("gap"))
    return gaps.where(F.col("gap").isNotNull() & (F.col("gap") <= F.lit(float(max_gap))))


def reporting_gap_quantiles(reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the reporting interval per highway."""
    q = F.percentile_approx("gap", [0.5, 0.95, 0.99], accuracy)
    out = reporting_gaps(reports).groupBy("highway").agg(
        F.count(F.lit(1)).alias("gaps"), q.alias("_q"), F.max("gap").alias("max_gap"))
    return out.select("highway", "gaps", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"), "max_gap")


def vehicle_state(reports: DataFrame, as_of: float | None = None, stall_after: float = 4.0,
                  clear_after: float = 40.0) -> DataFrame:
    """Each vehicle's state at ``as_of``: moving, stalled, cleared or exited.

    ``as_of`` defaults to the greatest kept report time.  A vehicle whose last
    report is an exit is ``exited``; otherwise it is ``moving`` up to
    ``stall_after`` seconds after its last report, ``stalled`` for a further
    ``clear_after`` seconds and ``cleared`` after that.
    """
    kept = kept_reports(reports)
    ref = kept.agg(F.max("unix_time")).scalar() if as_of is None else F.lit(float(as_of))
    scoped = kept.where(F.col("unix_time") <= ref)
    last = scoped.groupBy(*VEHICLE).agg(F.max(F.struct("unix_time", "dist", "lane", "in_lane")).alias("r"))
    age = ref - F.col("r.unix_time")
    state = (
        F.when(F.col("r.in_lane") == F.lit(False), "exited")
        .when(age <= F.lit(stall_after), "moving")
        .when(age <= F.lit(stall_after + clear_after), "stalled")
        .otherwise("cleared")
    )
    return last.select(
        "highway", "plate",
        F.col("r.unix_time").alias("last_time"), F.col("r.lane").alias("lane"), F.col("r.dist").alias("dist"),
        age.alias("age"), state.alias("state"),
    )


def state_changes(reports: DataFrame, stall_after: float = 4.0, clear_after: float = 40.0, late_after: float = 60.0) -> DataFrame:
    """``(highway, plate, since, state)`` for each change of a vehicle's state, its first one included.

    The states are those of :func:`vehicle_state`.  Reports stored more than
    ``late_after`` seconds after their time are skipped, and the log ends that
    long before the last arrival, so that later reports can't change it.
    """
    end = reports.agg(F.max(F.unix_micros("stored_at")) / F.lit(1_000_000.0) - F.lit(float(late_after))).scalar()
    timely = F.unix_micros("stored_at") / F.lit(1_000_000.0) - F.col("unix_time") <= F.lit(float(late_after))
    kept = kept_reports(reports).where(F.coalesce(timely, F.lit(True)) & (F.col("unix_time") < end))
    exited = F.coalesce(~F.col("in_lane"), F.lit(False))
    seen = kept.groupBy(*VEHICLE, "unix_time").agg(F.max_by(exited, F.struct("dist", "lane", "_id")).alias("exited"))
    # The end counts as one more moment of each vehicle, at which only silence can have changed its state.
    ends = kept.select(*VEHICLE).distinct().select(*VEHICLE, end.alias("unix_time"), F.lit(None).cast("boolean").alias("exited"))
    block = F.floor(F.col("unix_time") / F.lit(float(BLOCK_SECONDS))).cast("long")
    rows = with_previous(seen.unionByName(ends), VEHICLE, block, ["unix_time"], ["unix_time", "exited"], prefix="_p_")
    now, before, left = F.col("unix_time"), F.col("_p_unix_time"), F.col("_p_exited")
    stalled, cleared = before + F.lit(float(stall_after)), before + F.lit(float(stall_after + clear_after))
    new = before.isNull() | (F.col("exited") != left) | (~left & (stalled < now))

    def change(condition: Column, since: Column, state: Column) -> Column:
        return F.when(condition, F.struct(since.alias("since"), state.alias("state")))

    found = F.array(change(~left & (stalled < now), stalled, F.lit("stalled")), change(~left & (cleared < now), cleared, F.lit("cleared")),
                    change(F.col("exited").isNotNull() & new, now, F.when(F.col("exited"), "exited").otherwise("moving")))
    return rows.select(*VEHICLE, F.explode(F.array_compact(found)).alias("c")).select(*VEHICLE, "c.since", "c.state")


def highway_status(state: DataFrame) -> DataFrame:
    """Vehicles on the road, moving, suspected collisions and exits per highway."""
    s = F.col("state")
    return state.groupBy("highway").agg(
        F.count_if(s.isin("moving", "stalled")).alias("vehicles"),
        F.count_if(s == "moving").alias("moving"),
        F.count_if(s == "stalled").alias("collisions"),
        F.count_if(s == "exited").alias("exited"),
    )
