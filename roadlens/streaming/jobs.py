"""Live jobs over the position feed.

Every job takes a streaming DataFrame (any Spark source with the table's
schema), output and checkpoint locations and a trigger, starts the query and
returns it.  Restarting a job from the same checkpoint resumes where it
stopped: file sinks and :mod:`roadlens.streaming.sinks` writes are exactly
once, so no row is lost or written twice.

Lateness: a report is late when it reached the store (``stored_at``, or the
queue's ``received_at``) more than ``late_after`` seconds after its own
time; late reports are skipped by an explicit filter, so results do not
depend on how the stream is cut into batches.  Windows close by arrival
time, not by the senders' clocks: a sender whose clock runs ahead closes
nobody's windows.  The watermark runs ``WATERMARK_MARGIN`` seconds behind the
late rule, so a report that is not late is never dropped by state eviction
as long as the source delivers rows in store order, give or take the margin.

Heartbeats: a quiet stream never advances its watermark, so its last
windows never close.  Jobs with windows accept an optional ``heartbeats``
stream of ``unix_time`` values; each one moves the arrival clock forward and
is otherwise ignored.

State: a new job fixes its number of state partitions from the session when
its checkpoint is created; start it inside :func:`state_partitions` to size
that to the cluster and the batches rather than to a batch-tuned shuffle setting.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions.columns import event_time
from roadlens.operators.kinematics import (
    MAX_SPEED, WINDOW_SIZE, WINDOW_SLIDE, kinematics_from_points, window_points,
)
from roadlens.operators import alerts
from roadlens.operators.metrics import RSD
from roadlens.operators.reports import usable
from roadlens.sources import changes, wire
from roadlens.streaming import sinks

LATE_AFTER = 60.0
WATERMARK_MARGIN = 60
EVENT = "event_time"
CLOCK = "_arrival_clock"
STATE_ROWS = 500_000
#: Stored reports are a dozen bytes each, but some hundred for each of their windows when a task sorts them.
READ_BYTES = 8 * 1024 * 1024
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # To count the state's rows, each key would be looked up before it is written or removed.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Starts new stateful queries with their state on disk, so that open windows and seen ids need not fit into memory."""
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    for key, value in DISK_STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None, rows: int = 0) -> Iterator[int]:
    """Starts new stateful queries with ``n`` state partitions.

    By default they are as many as the cluster runs tasks at once, and more if
    ``rows``, the most that one batch may hold, would be over ``STATE_ROWS`` in each.
    Files are read in parts of ``READ_BYTES``, so that a task can sort its part in memory.

    A streaming query fixes its number of state partitions when its
    checkpoint is created and keeps it across restarts; the session settings
    are restored on exit.
    """
    n = n or max(spark.sparkContext.defaultParallelism, -(-rows // STATE_ROWS))
    settings = {"spark.sql.shuffle.partitions": str(n), "spark.sql.files.maxPartitionBytes": str(READ_BYTES)}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield n
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _start(df: DataFrame, checkpoint: str, trigger: dict, mode: str = "append", path: str | None = None,
           batch_fn=None, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    writer = writer.foreachBatch(batch_fn) if batch_fn is not None else writer.format("parquet").option("path", path)
    with disk_state(df.sparkSession):
        return writer.start()


def watermark_seconds(late_after: float = LATE_AFTER) -> int:
    return int(late_after) + WATERMARK_MARGIN


def not_late(arrived: Column, late_after: float = LATE_AFTER) -> Column:
    """False only for a row that arrived more than ``late_after`` s after its time."""
    arrived_s = F.unix_micros(arrived) / F.lit(1_000_000.0)
    return F.coalesce(arrived_s - F.col("unix_time") <= F.lit(late_after), F.lit(True))


def with_heartbeats(stream: DataFrame, heartbeats: DataFrame | None, arrived_col: str) -> DataFrame:
    """Adds heartbeat rows (only ``unix_time`` and the arrival time set) to a stream of reports."""
    if heartbeats is None:
        return stream
    beat = {"unix_time": F.col("unix_time"), arrived_col: event_time(F.col("unix_time"))}
    beats = heartbeats.select(*[
        beat.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in stream.schema.fields
    ])
    return stream.unionByName(beats)


def timed(stream: DataFrame, arrived_col: str, heartbeats: DataFrame | None, late_after: float) -> DataFrame:
    """Non-late reports with event time, under a watermark that follows their arrival; heartbeats included.

    The watermark observes the arrival time.  The event time carries the
    watermark's column metadata, so windows over it close by that clock.
    Event time refers to the clock, which keeps filters on it above the
    watermark, where heartbeats have been seen.
    """
    start = F.timestamp_seconds(F.lit(0))
    fresh = with_heartbeats(stream.where(not_late(F.col(arrived_col), late_after)), heartbeats, arrived_col)
    clocked = fresh.withColumn(CLOCK, F.greatest(F.col(arrived_col), start)).withWatermark(
        CLOCK, f"{watermark_seconds(late_after)} seconds")
    event = F.when(F.col(CLOCK) >= start, event_time(F.col("unix_time")))
    return clocked.select(*fresh.columns, event.alias(
        EVENT, metadata={"spark.watermarkDelayMs": 1000 * watermark_seconds(late_after)}))


def _window_summary(kin: DataFrame, max_speed: float) -> DataFrame:
    speeding = F.col("speed") > F.lit(float(max_speed))
    out = kin.groupBy("window").agg(
        F.count(F.lit(1)).alias("vehicle_count"),
        F.sort_array(F.collect_list(F.when(speeding, F.struct("plate", "speed")))).alias("speeding_vehicles"),
    )
    return out.select(
        F.unix_seconds(F.col("window.start")).alias("window_start"),
        F.unix_seconds(F.col("window.end")).alias("window_end"),
        "vehicle_count", "speeding_vehicles", F.size("speeding_vehicles").alias("speeding_count"),
    )


def window_summary_stream(timed_reports: DataFrame, size: int = WINDOW_SIZE, slide: int = WINDOW_SLIDE,
                          max_speed: float = MAX_SPEED) -> DataFrame:
    """Per-window speeding summary of a timed report stream (two chained aggregations)."""
    pts = window_points(timed_reports, size, slide, EVENT, streaming=True)
    kin = kinematics_from_points(pts, max_speed, keep_window=True)
    return _window_summary(kin, max_speed)


def to_console(df: DataFrame, trigger: dict | None = None, mode: str = "append", rows: int = 20) -> StreamingQuery:
    """Prints each micro-batch's output for watching a job by eye (no checkpoint, not durable)."""
    return (df.writeStream.format("console").outputMode(mode).option("numRows", rows).option("truncate", "false")
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


# --- running counts -----------------------------------------------------------

def running_counts_job(source: DataFrame, out: str, checkpoint: str, columns: dict[str, str],
                       trigger: dict | None = None, rsd: float = RSD, key: int | None = None,
                       keep: int = 60) -> StreamingQuery:
    """Approximate distinct counts from the start of the stream, replaced after every batch.

    ``columns`` maps output names to counted columns.  State is one sketch
    per count, kept in the checkpoint, so counts survive restarts.  With
    ``key`` the snapshot row carries ``_id = key``.  Of the snapshots written
    since the job started, the newest ``keep`` stay, for readers under way.
    """
    aggs = [F.approx_count_distinct(col, rsd).alias(name) for name, col in columns.items()]
    counts = source.agg(*aggs)
    if key is not None:
        counts = counts.select(F.lit(key).cast("int").alias("_id"), *columns.keys())

    written: list[str] = []

    def replace(batch: DataFrame, batch_id: int) -> None:
        written.append(sinks.write_batch(batch.coalesce(1), out, batch_id))
        if len(written) > keep:
            sinks.remove_attempt(batch.sparkSession, written.pop(0))

    return _start(counts, checkpoint, trigger or {"processingTime": "1 second"}, "complete", batch_fn=replace)


# --- windowed jobs --------------------------------------------------------------

def speeding_analysis_job(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                          heartbeats: DataFrame | None = None, size: int = WINDOW_SIZE, slide: int = WINDOW_SLIDE,
                          max_speed: float = MAX_SPEED, late_after: float = LATE_AFTER) -> StreamingQuery:
    """Per window: vehicle windows and the speeding vehicles, emitted once the window closes."""
    summary = window_summary_stream(timed(source, "stored_at", heartbeats, late_after), size, slide, max_speed)
    return _start(summary, checkpoint, trigger or {"processingTime": "1 second"}, path=out)


def kinematics_archive_job(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                           heartbeats: DataFrame | None = None, size: int = WINDOW_SIZE, slide: int = WINDOW_SLIDE,
                           max_speed: float = MAX_SPEED, late_after: float = LATE_AFTER) -> StreamingQuery:
    """Appends the kinematics rows of each closed window to a Parquet table."""
    pts = window_points(timed(source, "stored_at", heartbeats, late_after), size, slide, EVENT, streaming=True)
    kin = kinematics_from_points(pts, max_speed)
    return _start(kin, checkpoint, trigger or {"processingTime": "1 second"}, path=out)


def risk_summary_job(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                     heartbeats: DataFrame | None = None, size: int = WINDOW_SIZE, slide: int = WINDOW_SLIDE,
                     max_speed: float = MAX_SPEED, late_after: float = LATE_AFTER) -> StreamingQuery:
    """Per closed window: vehicle windows, speeders with their risk flag, and risky vehicles.

    Ranking vehicles within a lane is an analytic window, which a stream
    cannot evaluate directly.  In append mode every row of a window is
    emitted in the same micro-batch (the watermark is global), so the
    collision ranking and the summary run per batch on complete windows.
    """
    pts = window_points(timed(source, "stored_at", heartbeats, late_after), size, slide, EVENT, streaming=True)
    kin = kinematics_from_points(pts, max_speed)

    def summarise(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(alerts.risk_summary(alerts.collision_risk(batch), max_speed), out, batch_id)

    return _start(kin, checkpoint, trigger or {"processingTime": "1 second"}, batch_fn=summarise)


def provisional_speeding_alerts(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                                size: int = WINDOW_SIZE, slide: int = WINDOW_SLIDE, max_speed: float = MAX_SPEED,
                                late_after: float = LATE_AFTER) -> StreamingQuery:
    """Upserts the current speed of every vehicle window whose points changed, each trigger.

    The aggregation runs in update mode, so a window's row is written as soon
    as its points change instead of when it closes.  Rows go to an upsert
    log; :func:`alert_table` reads the current alerts from it.
    """
    pts = window_points(timed(source, "stored_at", None, late_after), size, slide, EVENT, streaming=True)
    kin = kinematics_from_points(pts, max_speed).select(
        "highway", "plate", "window_start", "window_end", "speed", "is_speeding")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, out, batch_id)

    return _start(kin, checkpoint, trigger or {"processingTime": "1 second"}, "update", batch_fn=upsert)


def alert_table(spark, out: str) -> DataFrame:
    """The current provisional alerts: latest state per vehicle window, speeding only."""
    view = sinks.read_upserted(spark, out, ["highway", "plate", "window_start"], keep=F.col("is_speeding"))
    return view.select("highway", "plate", "window_start", "window_end", "speed")


def stall_sessions_job(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                       heartbeats: DataFrame | None = None, gap: float = 4.0,
                       late_after: float = LATE_AFTER) -> StreamingQuery:
    """Activity sessions per vehicle, each ended by an exit or by silence.

    Reports at most ``gap`` seconds apart belong to one session.  A session
    is emitted once, when the watermark passes its end.
    """
    ev = timed(source, "stored_at", heartbeats, late_after).dropDuplicatesWithinWatermark(["_id"])
    kept = ev.where(usable(EVENT))
    gap_us = int(round(gap * 1_000_000)) + 1
    sessions = kept.groupBy("highway", "plate", F.session_window(EVENT, f"{gap_us} microseconds").alias("s")).agg(
        F.min("unix_time").alias("session_start"),
        F.max("unix_time").alias("session_end"),
        F.count(F.lit(1)).alias("reports"),
        F.max_by("in_lane", F.struct("unix_time", "dist", "lane", "_id")).alias("_last_in_lane"),
    )
    out_df = sessions.select(
        "highway", "plate", "session_start", "session_end", "reports",
        F.when(F.col("_last_in_lane") == F.lit(False), "exit").otherwise("silence").alias("ended_by"),
    )
    return _start(out_df, checkpoint, trigger or {"processingTime": "1 second"}, path=out)


def hourly_traffic_job(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                       heartbeats: DataFrame | None = None, late_after: float = LATE_AFTER) -> StreamingQuery:
    """Reports, exact distinct vehicles and exits per highway and hour, written once the hour closes.

    Exact distinct counts are two chained aggregations: per plate within the
    hour, then per hour.
    """
    ev = timed(source, "stored_at", heartbeats, late_after).dropDuplicatesWithinWatermark(["_id"])
    kept = ev.where(F.when(F.col(EVENT).isNotNull(), F.col("highway").isNotNull()).otherwise(F.lit(False)))
    per_plate = kept.groupBy("highway", F.window(EVENT, "1 hour").alias("window"), "plate").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("in_lane") == F.lit(False)).alias("x"))
    hourly = per_plate.groupBy("highway", "window").agg(
        F.sum("n").alias("reports"), F.count("plate").alias("vehicles"), F.sum("x").alias("exits"))
    result = hourly.select("highway", F.unix_seconds(F.col("window.start")).alias("hour"), "reports", "vehicles", "exits")
    return _start(result, checkpoint, trigger or {"processingTime": "1 second"}, path=out)


# --- ingestion ------------------------------------------------------------------

def append_job(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends each row of the stream to a Parquet table, exactly once."""
    return _start(source, checkpoint, trigger or {"processingTime": "1 second"}, path=out)


def dedupe_documents_job(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Passes each stored document id once, in whatever order and however late its copies come.

    Every id seen stays in the state, which is kept on disk.
    """
    return _start(source.dropDuplicates(["_id"]), checkpoint, trigger or {"processingTime": "1 second"}, path=out)


def ingest_wire_lines_job(source: DataFrame, out: str, quarantine: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Decodes raw lines; good rows go to ``out``, malformed ones with a reason to ``quarantine``.

    Each batch is read once for either table.  Keeping the parsed lines in
    between would take many times the room of the stored ones.
    """

    def split(batch: DataFrame, batch_id: int) -> None:
        good, bad = wire.split_lines(batch)
        sinks.write_batch(good, out, batch_id)
        sinks.write_batch(bad, quarantine, batch_id)

    return _start(source, checkpoint, trigger or {"processingTime": "1 second"}, batch_fn=split)


def ingest_change_feed_job(source: DataFrame, out: str, skipped: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Typed rows of insert and replace events with a full document; skipped events counted by reason.

    A resumed read repeats whole events; they are dropped by ``change_seq``,
    however late they come.  Every number seen stays in the state, on disk.
    """
    unique = source.dropDuplicates(["change_seq"])

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = changes.parse_events(batch).persist()
        keep = changes.has_document(F.col("_env")) & F.col("op").isin("insert", "replace")
        rows = parsed.where(keep).select(
            "change_seq", "cluster_time", changes.typed_document(F.col("_env.fullDocument")).alias("_d")
        ).select("change_seq", "cluster_time", "_d.*")
        skips = parsed.where(~keep).groupBy(F.col("op").alias("reason")).agg(
            F.count(F.lit(1)).alias("events"))
        sinks.write_batch(rows, out, batch_id)
        sinks.write_batch(skips, skipped, batch_id)
        parsed.unpersist()

    return _start(unique, checkpoint, trigger or {"processingTime": "1 second"}, batch_fn=write)


def upsert_by_id_job(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merges each batch into a table keyed by ``_id``; the latest ``stored_at`` wins.

    Batches are appended to an upsert log under their batch id (a re-run
    batch replaces its own folder); :func:`positions_by_id` reads the merged
    table.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, out, batch_id)

    return _start(source, checkpoint, trigger or {"processingTime": "1 second"}, batch_fn=merge)


def positions_by_id(spark, out: str) -> DataFrame:
    """The merged table of :func:`upsert_by_id_job`: one row per ``_id``."""
    cols = ["_id", "highway", "plate", "in_lane", "unix_time", "lane", "dist", "stored_at"]
    return sinks.read_upserted(spark, out, ["_id"], by=["stored_at", sinks.BATCH_COL]).select(*cols)


def live_alerts_from_wire_job(source: DataFrame, out: str, quarantine: str, checkpoint: str,
                              trigger: dict | None = None, heartbeats: DataFrame | None = None,
                              size: int = WINDOW_SIZE, slide: int = WINDOW_SLIDE, max_speed: float = MAX_SPEED,
                              late_after: float = LATE_AFTER) -> list[StreamingQuery]:
    """Raw queue lines to per-window speeding summaries, with malformed lines quarantined.

    Two queries share the source: a stateless one writing rejected lines, and
    the windowed summary over the good ones.  Every delivery counts, so
    redeliveries are distinct points.
    """
    trigger = trigger or {"processingTime": "1 second"}
    parsed = wire.parse_lines(source)
    bad = parsed.where(F.col("_line.reason").isNotNull()).select(
        "delivery_tag", "received_at", "value", F.col("_line.reason").alias("reason"))
    good = parsed.where(F.col("_line.reason").isNull()).select(
        F.col("delivery_tag").cast("string").alias("_id"), "received_at",
        "_line.highway", "_line.plate", "_line.unix_time", "_line.lane", "_line.dist", "_line.in_lane")
    summary = window_summary_stream(timed(good, "received_at", heartbeats, late_after), size, slide, max_speed)
    q_bad = _start(bad, f"{checkpoint}/quarantine", trigger, path=quarantine)
    q_sum = _start(summary, f"{checkpoint}/summary", trigger, path=out)
    return [q_bad, q_sum]


def change_feed_window_summary_job(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                                   heartbeats: DataFrame | None = None, size: int = WINDOW_SIZE,
                                   slide: int = WINDOW_SLIDE, max_speed: float = MAX_SPEED,
                                   late_after: float = LATE_AFTER) -> StreamingQuery:
    """The speeding summary straight off the store's change feed.

    Events carrying a document (insert, replace) become reports, one per
    distinct ``change_seq``; a report is late when the store applied it more
    than ``late_after`` seconds after its time.
    """
    parsed = changes.parse_events(source)
    docs = parsed.where(changes.has_document(F.col("_env")) & F.col("op").isin("insert", "replace")).select(
        "change_seq", "cluster_time", changes.typed_document(F.col("_env.fullDocument")).alias("_d"))
    rows = docs.select(
        F.col("change_seq"), F.col("change_seq").cast("string").alias("_id"), "cluster_time",
        "_d.highway", "_d.plate", "_d.unix_time", "_d.lane", "_d.dist", "_d.in_lane")
    ev = timed(rows, "cluster_time", heartbeats, late_after).dropDuplicatesWithinWatermark(["change_seq"])
    summary = window_summary_stream(ev, size, slide, max_speed)
    return _start(summary, checkpoint, trigger or {"processingTime": "1 second"}, path=out)
