"""Live jobs: stream equals batch, restarts neither lose nor repeat, snapshots are replaced."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators import alerts, kinematics, trips
from roadlens.schema import POSITION_REPORTS, WIRE_LINES
from roadlens.session import fresh_path
from roadlens.sources import wire
from roadlens.streaming import jobs, sinks, vehicle_log

NOW = {"availableNow": True}
BEATS = T.StructType([T.StructField("unix_time", T.DoubleType())])


@pytest.fixture(scope="module")
def staged(spark, smoke):
    """The smallest position table written as four files in store order."""
    root = fresh_path(spark, "staged")
    rep = spark.read.parquet(f"{smoke}/position_reports.parquet")
    ranked = rep.withColumn("_part", F.ntile(4).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("stored_at", "_id")))
    for part in range(1, 5):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{root}/all/part={part}")
    return root, rep


def _source(spark, path, max_files=1):
    return spark.readStream.schema(POSITION_REPORTS).option("maxFilesPerTrigger", max_files).parquet(path)


def _heartbeats(spark, root):
    spark.createDataFrame([], BEATS).write.mode("overwrite").parquet(f"{root}/beats")
    return spark.readStream.schema(BEATS).parquet(f"{root}/beats")


def _beat(spark, root):
    # A made-up heartbeat far past the data: it closes every window.
    spark.createDataFrame([(1.0e10,)], BEATS).write.mode("append").parquet(f"{root}/beats")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _batch_summary(rep):
    fresh = rep.where(jobs.not_late(F.col("stored_at")))
    return alerts.window_summary(kinematics.vehicle_kinematics(fresh))


def test_speeding_job_equals_batch_across_restarts(spark, staged):
    stage_root, rep = staged
    root = fresh_path(spark, "speeding_test")
    beats = _heartbeats(spark, root)
    for parts in ("part=[12]", "part=[34]"):
        src = _source(spark, f"{stage_root}/all/{parts}")
        jobs.speeding_analysis_job(src, f"{root}/out", f"{root}/ck", NOW, beats).awaitTermination()
    _beat(spark, root)
    src = _source(spark, f"{stage_root}/all/part=[1234]")
    jobs.speeding_analysis_job(src, f"{root}/out", f"{root}/ck", NOW, beats).awaitTermination()
    got = spark.read.parquet(f"{root}/out")
    assert got.count() == got.select("window_start").distinct().count()
    assert _rows(got) == _rows(_batch_summary(rep).select(*got.columns))


@pytest.mark.parametrize("seconds", [3600, 1e13, 1e300])
def test_fast_clock_closes_no_windows(spark, staged, seconds):
    """One sender's clock is an hour or absurdly far ahead; one file per batch, with a restart, still equals batch."""
    stage_root, rep = staged
    root = fresh_path(spark, "fast_clock_test")
    first = spark.read.parquet(f"{stage_root}/all/part=1").orderBy("stored_at", "_id").limit(1)
    # A made-up report for the test.
    ahead = first.withColumn("_id", F.lit("f" * 24)).withColumn("plate", F.lit("FASTCLK")).withColumn(
        "unix_time", F.unix_seconds("stored_at").cast("double") + seconds).select(*rep.columns)
    ahead.write.parquet(f"{root}/in/0")
    for part in range(1, 5):
        spark.read.parquet(f"{stage_root}/all/part={part}").write.parquet(f"{root}/in/{part}")
    beats = _heartbeats(spark, root)
    for files, last in (("[012]", False), ("[01234]", False), ("[01234]", True)):
        if last:
            _beat(spark, root)
        src = _source(spark, f"{root}/in/{files}")
        jobs.kinematics_archive_job(src, f"{root}/out", f"{root}/ck", NOW, beats).awaitTermination()
    got = spark.read.parquet(f"{root}/out")
    every = rep.unionByName(ahead).where(jobs.not_late(F.col("stored_at")))
    assert _rows(got) == _rows(kinematics.vehicle_kinematics(every).select(*got.columns))


def test_kinematics_archive_equals_batch(spark, staged):
    stage_root, rep = staged
    root = fresh_path(spark, "archive_test")
    beats = _heartbeats(spark, root)
    src = _source(spark, f"{stage_root}/all")
    jobs.kinematics_archive_job(src, f"{root}/out", f"{root}/ck", NOW, beats).awaitTermination()
    _beat(spark, root)
    jobs.kinematics_archive_job(_source(spark, f"{stage_root}/all"), f"{root}/out", f"{root}/ck", NOW, beats).awaitTermination()
    got = spark.read.parquet(f"{root}/out")
    want = kinematics.vehicle_kinematics(rep.where(jobs.not_late(F.col("stored_at"))))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_counts_survive_restart(spark, staged):
    stage_root, rep = staged
    root = fresh_path(spark, "counts_test")
    for parts in ("part=[12]", "part=[1234]"):
        src = _source(spark, f"{stage_root}/all/{parts}", max_files=2)
        jobs.running_counts_job(src, f"{root}/snap", f"{root}/ck", {"count": "plate"}, NOW, key=1).awaitTermination()
    snap = sinks.read_snapshot(spark, f"{root}/snap").collect()
    assert len(snap) == 1 and snap[0]["_id"] == 1
    exact = rep.where("plate is not null").select("plate").distinct().count()
    assert abs(snap[0]["count"] - exact) <= 0.15 * exact


def test_old_snapshots_go(spark, staged):
    stage_root, rep = staged
    root = fresh_path(spark, "snapshots_test")
    src = _source(spark, f"{stage_root}/all")
    jobs.running_counts_job(src, f"{root}/snap", f"{root}/ck", {"count": "plate"}, NOW, keep=2).awaitTermination()
    left = spark.read.option("basePath", f"{root}/snap").parquet(f"{root}/snap/batch=*")
    assert sorted(r.batch for r in left.collect()) == [2, 3]
    assert sinks.read_snapshot(spark, f"{root}/snap").count() == 1


def test_ingest_wire_lines_exactly_once(spark, smoke):
    root = fresh_path(spark, "wire_test")
    lines = spark.read.parquet(f"{smoke}/wire_lines.parquet")
    lines.repartition(3).write.parquet(f"{root}/in")
    for _ in range(2):
        src = spark.readStream.schema(WIRE_LINES).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
        jobs.ingest_wire_lines_job(src, f"{root}/good", f"{root}/bad", f"{root}/ck", NOW).awaitTermination()
    good = sinks.read_appended(spark, f"{root}/good")
    bad = sinks.read_appended(spark, f"{root}/bad")
    assert _rows(good) == _rows(wire.decode_lines(lines))
    assert _rows(bad) == _rows(wire.rejected_lines(lines))


def test_upsert_replay_changes_nothing(spark, staged):
    stage_root, rep = staged
    root = fresh_path(spark, "upsert_test")
    src = _source(spark, f"{stage_root}/all")
    jobs.upsert_by_id_job(src, f"{root}/log", f"{root}/ck", NOW).awaitTermination()
    before = _rows(jobs.positions_by_id(spark, f"{root}/log"))
    sinks.write_batch(rep.limit(50), f"{root}/log", 99)
    spark.read.parquet(sinks.batch_path(f"{root}/log", 0)).drop("attempt").write.parquet(f"{root}/copy0")
    sinks.write_batch(spark.read.parquet(f"{root}/copy0"), f"{root}/log", 0)
    after = _rows(jobs.positions_by_id(spark, f"{root}/log"))
    assert before == after == _rows(rep.dropDuplicates(["_id"]))


def test_stream_dedupe_in_any_order(spark, staged):
    """Newest files first, the first of them again at the end."""
    stage_root, rep = staged
    root = fresh_path(spark, "dedupe_test")
    for n, part in enumerate((4, 2, 3, 1, 4)):
        spark.read.parquet(f"{stage_root}/all/part={part}").coalesce(1).write.parquet(f"{root}/in/{n}")
        src = _source(spark, f"{root}/in/*")
        jobs.dedupe_documents_job(src, f"{root}/out", f"{root}/ck", NOW).awaitTermination()
    assert _rows(spark.read.parquet(f"{root}/out").select(*rep.columns)) == _rows(rep.dropDuplicates(["_id"]))


def test_compacted_upserts_read_the_same(spark, staged):
    stage_root, rep = staged
    root = fresh_path(spark, "compact_test")
    keys, by = ["_id"], ["stored_at", sinks.BATCH_COL]
    sinks.write_batch(rep.limit(300), f"{root}/log", 0)
    sinks.write_batch(rep.limit(600), f"{root}/log", 1)
    sinks.compact_upserts(spark, f"{root}/log", keys, f"{root}/base", by=by)
    sinks.write_batch(rep, f"{root}/log", 2)
    plain = sinks.read_upserted(spark, f"{root}/log", keys, by=by).select(*rep.columns)
    based = sinks.read_upserted(spark, f"{root}/log", keys, by=by, base=f"{root}/base").select(*rep.columns)
    assert _rows(plain) == _rows(based) == _rows(rep.dropDuplicates(["_id"]))


def test_late_report_is_dropped_and_windows_emitted_once(spark):
    """Batches at +31 s and +32 s, then +200 s, then a report for +33 s that arrives late."""
    import datetime as dt

    root = fresh_path(spark, "late_test")
    t0 = 1704067200.0

    def batch(name, plate, offset, stored_offset):
        # Made-up report for the test.
        stored = dt.datetime.fromtimestamp(t0 + stored_offset, tz=dt.timezone.utc).replace(tzinfo=None)
        row = (f"{name:0>24}", "Highway 1", plate, True, t0 + offset, 0, int(offset), stored)
        spark.createDataFrame([row], POSITION_REPORTS).coalesce(1).write.parquet(f"{root}/in/{name}")

    beats = _heartbeats(spark, root)
    for name, plate, offset, stored in (("a", "AAAAAAA", 31, 31), ("b", "AAAAAAA", 32, 32),
                                        ("c", "BBBBBBB", 200, 200), ("d", "AAAAAAA", 33, 201)):
        batch(name, plate, offset, stored)
        jobs.speeding_analysis_job(_source(spark, f"{root}/in/*"), f"{root}/out", f"{root}/ck", NOW, beats).awaitTermination()
        jobs.kinematics_archive_job(_source(spark, f"{root}/in/*"), f"{root}/kin", f"{root}/ck2", NOW, beats).awaitTermination()
    _beat(spark, root)
    jobs.speeding_analysis_job(_source(spark, f"{root}/in/*"), f"{root}/out", f"{root}/ck", NOW, beats).awaitTermination()
    jobs.kinematics_archive_job(_source(spark, f"{root}/in/*"), f"{root}/kin", f"{root}/ck2", NOW, beats).awaitTermination()
    got = {r.window_start - t0: r.vehicle_count for r in spark.read.parquet(f"{root}/out").collect()}
    assert sorted(got) == [15, 30, 180, 195]
    assert got[15] == 1 and got[30] == 1
    archived = spark.read.parquet(f"{root}/kin").where(F.col("plate") == "AAAAAAA").collect()
    assert {r.window_start - t0: r.n_points for r in archived} == {15: 2, 30: 2}


@pytest.mark.parametrize("stops", [["part=1", "part=2", "part=3", "part=4"], ["part=[1234]"]])
def test_vehicle_log_equals_batch_however_it_is_cut(spark, staged, stops):
    """One report's clock is a day ahead; the log is the same in one run as with a restart after each file."""
    stage_root, rep = staged
    root = fresh_path(spark, "vehicle_log_test")
    # Made-up: the first report of the feed, sent again by a vehicle of its own with a clock that runs ahead.
    first = rep.orderBy("stored_at").limit(1)
    ahead = first.withColumn("_id", F.lit("ahead")).withColumn("plate", F.lit("AHEAD01")).withColumn("unix_time", F.col("unix_time") + 86400)
    ahead.select(*[f.name for f in POSITION_REPORTS]).write.parquet(f"{root}/in")
    beats = _heartbeats(spark, root)

    def run(folder):
        vehicle_log.vehicle_log_job(_source(spark, folder), f"{root}/out", f"{root}/ck", NOW, beats).awaitTermination()

    run(f"{root}/in")
    for name in stops:
        spark.read.schema(POSITION_REPORTS).parquet(f"{stage_root}/all/{name}").coalesce(1).sortWithinPartitions("stored_at").write.mode("append").parquet(f"{root}/in")
        run(f"{root}/in")
    last = rep.agg(F.max(F.unix_micros("stored_at"))).first()[0] / 1e6
    spark.createDataFrame([(last + 1,)], BEATS).write.mode("append").parquet(f"{root}/beats")
    run(f"{root}/in")
    got = spark.read.parquet(f"{root}/out").where(F.col("since") < last - 60)
    assert _rows(got) == _rows(trips.state_changes(rep))


def test_vehicles_of_the_log_share_groups(spark, staged):
    """Each group of vehicles costs a call of Python; the log is the same with all of them in three."""
    stage_root, rep = staged
    root = fresh_path(spark, "vehicle_groups_test")
    beats = _heartbeats(spark, root)
    last = rep.agg(F.max(F.unix_micros("stored_at"))).first()[0] / 1e6
    for beat in (False, True):
        if beat:
            spark.createDataFrame([(last + 1,)], BEATS).write.mode("append").parquet(f"{root}/beats")
        vehicle_log.vehicle_log_job(_source(spark, f"{stage_root}/all", 2), f"{root}/out", f"{root}/ck", NOW, beats, groups=3).awaitTermination()
    assert _rows(spark.read.parquet(f"{root}/out").where(F.col("since") < last - 60)) == _rows(trips.state_changes(rep))


def test_vehicle_log_of_one_vehicle():
    """Reports at 0, 4 and 9 s, an exit at 60 s told twice, and a return at 70 s."""
    due = [(0.0, 1, 0, "a", False), (4.0, 2, 0, "b", False), (9.0, 3, 0, "c", False),
           (60.0, 8, 0, "d", False), (60.0, 9, 0, "e", True), (61.0, 9, 0, "f", True), (70.0, 0, 0, "g", False)]
    want = [(0.0, "moving"), (8.0, "stalled"), (9.0, "moving"), (13.0, "stalled"), (53.0, "cleared"), (60.0, "exited"),
            (70.0, "moving"), (74.0, "stalled")]
    assert vehicle_log.follow(None, None, due, 114.0, 4.0, 40.0) == ("stalled", 70.0, want)
    assert vehicle_log.follow("stalled", 70.0, [], 114.5, 4.0, 40.0) == ("cleared", 70.0, [(114.0, "cleared")])


def test_a_log_is_not_dealt_by_batch(spark, staged):
    """A batch of any size is read by as many tasks as it has files."""
    log = f"{fresh_path(spark, 'dealt_test')}/log"
    sinks.write_batch(staged[1].limit(10), log, 0)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = sinks.read_appended(spark, log)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_state_is_on_disk_and_sized_to_the_batches(spark, staged):
    root = fresh_path(spark, "state_test")
    staged[1].limit(50).write.parquet(f"{root}/in")
    source = spark.readStream.schema(staged[1].schema).parquet(f"{root}/in")
    with jobs.state_partitions(spark, rows=jobs.STATE_ROWS * 17 + 1) as n:
        assert n >= 18
    with jobs.state_partitions(spark, 2):
        jobs.stall_sessions_job(source, f"{root}/out", f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    assert "RocksDB" in "".join(r[0] for r in spark.read.text(f"{root}/checkpoint/offsets/0").collect())


def test_files_are_read_in_parts_that_a_task_can_sort(spark):
    """A report takes many times its stored size once it is sorted for each of its windows."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    with jobs.state_partitions(spark):
        assert int(spark.conf.get(key)) == jobs.READ_BYTES
    assert spark.conf.get(key) == before


def test_reports_are_copied_for_their_windows_without_their_ids_text(spark, staged):
    points = kinematics.window_points(kinematics.with_event_time(staged[1]), streaming=True)
    plan = points._jdf.queryExecution().executedPlan().toString()
    gathered = [line for line in plan.splitlines() if "partial_collect_set" in line]
    assert "xxhash64(_id" in plan and gathered and "xxhash64(_id" not in gathered[0]


def test_rows_on_disk_are_not_counted(spark):
    """Counting them would look up each key once more.  The session's own settings come back afterwards."""
    def settings():
        return [spark.conf.get(key, None) for key in jobs.DISK_STATE]

    before = settings()
    with jobs.disk_state(spark):
        assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"
    assert settings() == before
