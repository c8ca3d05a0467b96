"""Approximate counts and quantiles stay within their stated error of the exact values."""

import math

import pandas as pd
from pyspark.sql import functions as F

from roadlens.operators import metrics
from roadlens.plans import batch


def _close(estimate, exact, rel=0.15, slack=0):
    return abs(estimate - exact) <= max(rel * exact, slack)


def test_distinct_counts(spark, sf001):
    for approx, exact, col in (
        (batch.distinct_vehicles_approx, batch.distinct_vehicles_exact, "vehicles"),
        (batch.distinct_highways_approx, batch.distinct_highways_exact, "highways"),
    ):
        a = approx(spark, sf001).collect()[0][col]
        e = exact(spark, sf001).collect()[0][col]
        assert _close(a, e)


def test_hourly_rollup(spark, sf001):
    got = batch.hourly_distinct_vehicles_rollup(spark, sf001).toPandas()
    rep = spark.read.parquet(f"{sf001}/position_reports.parquet").where("plate is not null and unix_time is not null")
    hourly = rep.groupBy("highway", (F.floor(F.col("unix_time") / 3600) * 3600).cast("long").alias("hour")).agg(
        F.count_distinct("plate").alias("exact"))
    whole = rep.groupBy("highway").agg(F.count_distinct("plate").alias("exact")).withColumn("hour", F.lit(None).cast("long"))
    exact = hourly.unionByName(whole).toPandas()
    merged = got.merge(exact, on=["highway", "hour"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert all(_close(a, e, slack=2) for a, e in zip(merged["vehicles"], merged["exact"]))


def test_window_distinct(spark, sf001):
    got = batch.window_distinct_vehicles_approx(spark, sf001).toPandas()
    rep = spark.read.parquet(f"{sf001}/position_reports.parquet").where("plate is not null and unix_time is not null")
    pane = (F.floor(F.col("unix_time") / 15) * 15).cast("long")
    starts = rep.select("highway", "plate", F.explode(F.array(pane, pane - 15)).alias("window_start"))
    exact = starts.groupBy("highway", "window_start").agg(F.count_distinct("plate").alias("exact")).toPandas()
    merged = got.merge(exact, on=["highway", "window_start"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["window_end"] == merged["window_start"] + 30).all()
    assert all(_close(a, e, slack=2) for a, e in zip(merged["vehicles"], merged["exact"]))


def _rank_ok(values, answer, q):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    tol = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return ranks and any(abs(r - target) <= tol for r in ranks)


def test_gap_quantiles(spark, sf001):
    from roadlens.operators.trips import reporting_gaps

    rep = spark.read.parquet(f"{sf001}/position_reports.parquet")
    gaps = reporting_gaps(rep).toPandas()
    got = batch.reporting_gap_quantiles(spark, sf001).toPandas()
    for row in got.itertuples():
        values = gaps.loc[gaps.highway == row.highway, "gap"].tolist()
        assert row.gaps == len(values) and row.max_gap == max(values)
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _rank_ok(values, v, q)


def test_trip_quantiles(spark, sf001):
    trips = batch.vehicle_trips(spark, sf001).toPandas()
    done = trips[trips.exited & (trips.trip_end > trips.trip_start)]
    got = batch.trip_time_quantiles(spark, sf001).toPandas()
    for row in got.itertuples():
        values = (done.loc[done.highway == row.highway, "trip_end"] - done.loc[done.highway == row.highway, "trip_start"]).tolist()
        assert row.trips == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, v, q)


def test_dashboard_kpis(spark, sf001):
    rep = spark.read.parquet(f"{sf001}/position_reports.parquet")
    row = metrics.dashboard_kpis(rep).collect()[0]
    assert row.highways == rep.select("highway").distinct().count()
    assert row.vehicles == rep.where("plate is not null").select("plate").distinct().count()
    latest = rep.agg(F.max("stored_at")).collect()[0][0]
    assert row.updated == latest.strftime("%d/%m/%Y %H:%M:%S")
    empty = metrics.dashboard_kpis(rep, as_of="2000-01-01 00:00:00").collect()[0]
    assert (empty.highways, empty.vehicles, empty.updated) == (0, 0, "01/01/2000 00:00:00")


def test_lane_shares_sum_to_one(spark, sf001):
    shares = batch.lane_usage_share(spark, sf001).groupBy("highway").agg(F.sum("share").alias("s")).toPandas()
    assert ((shares.s - 1).abs() < 1e-9).all()


def test_window_speed_quantiles(spark, sf001):
    kin = batch.vehicle_kinematics(spark, sf001).where("speed is not null").toPandas()
    got = batch.window_speed_quantiles(spark, sf001).toPandas()
    groups = {k: g["speed"].tolist() for k, g in kin.groupby(["highway", "window_start"])}
    assert len(got) == len(groups)
    for row in got.itertuples():
        values = groups[(row.highway, row.window_start)]
        assert row.vehicles == len(values) and row.window_end == row.window_start + 30
        assert _rank_ok(values, row.p50, 0.5) and _rank_ok(values, row.p90, 0.9)
