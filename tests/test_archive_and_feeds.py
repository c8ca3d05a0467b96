"""Corrections of the archive, the feed in several formats, the stored headline counts, and the forecast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.operators.kinematics import vehicle_kinematics
from roadlens.operators.metrics import kpi_snapshot
from roadlens.plans import batch
from roadlens.session import fresh_path
from roadlens.sources import feeds
from roadlens.sources.tables import read_table
from roadlens.streaming import corrections
from roadlens.streaming.jobs import not_late


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_corrected_archive_equals_all_reports(spark, smoke):
    root, reports = fresh_path(spark, "corrections-test"), read_table(spark, smoke, "position_reports")
    # One vehicle's reports all come late, so the archive lacks it.
    reports = reports.withColumn("stored_at", F.when(F.col("plate") == reports.agg(F.min("plate")).first()[0], F.timestamp_seconds(F.lit(2e9))).otherwise(F.col("stored_at")))
    archive, log = f"{root}/archive", f"{root}/log"
    vehicle_kinematics(reports.where(not_late(F.col("stored_at")))).write.parquet(archive)
    want = vehicle_kinematics(reports)
    changed = corrections.correct_archive(reports, archive, log, 0)
    assert changed.count() == changed.select(*corrections.KEY).distinct().count() == corrections.late_windows(reports, 30, 15, 60.0).count() > 0
    assert {r["change"] for r in changed.collect()} == {"added", "replaced"}
    assert changed.where("(change = 'added') <> (was_speeding is null and old_speed is null) and change = 'added'").count() == 0
    merged = corrections.read_archive(spark, archive, log)
    assert rows(merged) == rows(want.select(*merged.columns))
    again = corrections.correct_archive(reports, archive, log, 1, before=log)
    assert again.where("change = 'added' or not (old_speed <=> speed)").count() == 0
    assert rows(corrections.read_archive(spark, archive, log)) == rows(merged)


def test_forecast_is_better_than_the_usual_time(spark, sf001):
    found = batch.arrival_forecast(spark, sf001).collect()
    mean = sum(r["remaining"] for r in found) / len(found)
    error, plain = (sum(abs(r["remaining"] - guess(r)) for r in found) for guess in (lambda r: r["predicted"], lambda r: mean))
    assert len(found) >= 50 and error < 0.3 * plain
    assert all(r["predicted"] >= 0 and r["remaining"] > 0 for r in found)


FAR = ["vehicle_kinematics", "hourly_highway_traffic", "hourly_distinct_vehicles_rollup", "late_report_audit", "vehicle_trips", "time_to_collision", "free_lanes",
       "traffic_speed_map", "lane_change_rate", "cloned_plates", "tick_snapshot", "reporting_gap_quantiles", "window_distinct_vehicles_approx"]


@pytest.fixture(scope="module")
def with_far_reports(spark, smoke):
    """The smallest tables with made-up reports of absurd times, lanes and distances on a highway of their own."""
    root, biggest = fresh_path(spark, "far"), 2**31 - 1
    at = dt.datetime(2026, 3, 2, 7)
    odd = [("far", t, lane, dist, True) for t in (1e13, 1e300, -1e300) for lane, dist in ((1, 1), (biggest, biggest))]
    odd += [("big", 1772434000.0 + i, biggest, d, True) for i, d in enumerate((-biggest, biggest, 0, biggest))]
    odd += [(f"b{k}", 1772434000.0 + 2 * i, biggest, 10 * k + 9 * i * (2 - k), True) for k in (0, 1) for i in range(5)]
    reports = read_table(spark, smoke, "position_reports")
    made = spark.createDataFrame([(f"made{i}", "Far road", *r, at) for i, r in enumerate(odd)], "_id string, highway string, plate string, unix_time double, lane int, dist int, in_lane boolean, stored_at timestamp")
    reports.unionByName(made).write.parquet(f"{root}/position_reports.parquet")
    highways = read_table(spark, smoke, "highways")
    highways.unionByName(spark.createDataFrame([("Far road", 3, 300, None)], highways.schema)).write.parquet(f"{root}/highways.parquet")
    return root


@pytest.mark.parametrize("name", FAR)
def test_absurd_reports_change_no_other_rows(spark, smoke, with_far_reports, name):
    query = getattr(batch, name)
    found = query(spark, with_far_reports)
    road = "highway_a" if "highway_a" in found.columns else "highway"
    assert rows(found.where(F.col(road) != "Far road")) == rows(query(spark, smoke))
    found.where(F.col(road) == "Far road").collect()


def test_text_feeds_are_stored_compressed(spark, smoke):
    path = f"{fresh_path(spark, 'packed_test')}/json"
    reports = spark.read.parquet(f"{smoke}/position_reports.parquet").limit(20)
    feeds.store_documents(reports, path, "json")
    assert all(name.endswith(".json.gz") for name in spark.read.text(path).inputFiles())
    assert feeds.read_feed(spark, path, "json").count() == 20
