"""Inferred-schema streams, the console sink and the headline row from stored snapshots."""

from roadlens.operators import metrics
from roadlens.session import fresh_path
from roadlens.sources.tables import stream_inferred, table_path
from roadlens.streaming import jobs


def test_stream_inferred_matches_batch(spark, smoke):
    path = table_path(smoke, "highways")
    stream = stream_inferred(spark, path)
    assert stream.isStreaming
    assert stream.schema == spark.read.parquet(path).schema
    root = fresh_path(spark, "inferred")
    q = stream.writeStream.format("parquet").option("path", f"{root}/out").option(
        "checkpointLocation", f"{root}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.read.parquet(f"{root}/out").count() == spark.read.parquet(path).count()


def test_console_sink_runs(spark, smoke):
    q = jobs.to_console(stream_inferred(spark, table_path(smoke, "highways")), {"availableNow": True}, rows=2)
    q.awaitTermination()
    assert q.exception() is None


def test_kpi_snapshot(spark):
    # Made-up count snapshots for the test.
    highways = spark.createDataFrame([(1, 48)], "_id int, count bigint")
    vehicles = spark.createDataFrame([], "_id int, count bigint")
    row = metrics.kpi_snapshot(spark, highways, vehicles, "2026-03-02 07:45:08").collect()[0]
    assert (row.highways, row.vehicles, row.updated) == (48, 0, "02/03/2026 07:45:08")
    none = metrics.kpi_snapshot(spark, None, None, "2026-03-02 07:45:08").collect()[0]
    assert (none.highways, none.vehicles) == (0, 0)


def test_sample_fraction(spark):
    est = metrics.sample_fraction(spark, 200_000).collect()[0].estimate
    assert abs(est - 3.14159) < 0.05


def test_stream_table_reads_a_folder_table(spark, smoke):
    from roadlens.sources.tables import read_table, stream_table

    root = fresh_path(spark, "folder_table")
    read_table(spark, smoke, "highways").repartition(3).write.parquet(f"{root}/highways.parquet")
    stream = stream_table(spark, root, "highways", max_files_per_trigger=1)
    q = stream.writeStream.format("parquet").option("path", f"{root}/out").option(
        "checkpointLocation", f"{root}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.read.parquet(f"{root}/out").count() == read_table(spark, smoke, "highways").count()
