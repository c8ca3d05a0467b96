"""Physical plans: no Python on the hot path, no cross products, pruned and filtered scans."""

import re

import pytest

from roadlens.plans import batch

PYTHON_ALLOWED = {"jam_clusters", "flow_speed_ahead"}
QUERIES = sorted(n for n in dir(batch) if not n.startswith("_") and callable(getattr(batch, n))
                 and n not in ("DataFrame", "SparkSession", "F", "read_table"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_cross_product_or_row_udf(spark, smoke, name):
    plan = _plan(getattr(batch, name)(spark, smoke))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_kinematics_scan_is_pruned_and_filtered(spark, smoke):
    plan = _plan(batch.vehicle_kinematics(spark, smoke))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("stored_at" not in s and "in_lane" not in s for s in schemas)
    assert "IsNotNull(plate)" in plan and "IsNotNull(unix_time)" in plan


def test_top_k_is_limited_before_shuffle(spark, smoke):
    assert "WindowGroupLimit" in _plan(batch.top_speeders_per_highway(spark, smoke))
    assert "WindowGroupLimit" in _plan(batch.congestion_hotspots(spark, smoke))
    assert "TakeOrderedAndProject" in _plan(batch.busiest_plates(spark, smoke))


def test_counts_are_one_pass(spark, smoke):
    plan = _plan(batch.distinct_vehicles_approx(spark, smoke))
    assert plan.count("FileScan") == 1 and "Exchange" in plan


@pytest.mark.parametrize("name, partial", [
    ("vehicle_kinematics", "partial_collect_set"),
    ("tick_snapshot", "partial_max"),
    ("vehicle_trips", "partial_collect_set"),
    ("dedupe_positions", "partial_min"),
])
def test_copies_collapse_before_the_shuffle(spark, smoke, name, partial):
    """A group of copies, however large, is reduced by a map-side partial aggregate."""
    plan = _plan(getattr(batch, name)(spark, smoke))
    assert partial in plan


@pytest.mark.parametrize("name", ["vehicle_trips", "backward_steps", "reporting_gap_quantiles"])
def test_branches_of_a_lookback_read_the_same_columns(spark, smoke, name):
    """Otherwise each branch would shuffle all reports once more."""
    assert len(set(re.findall(r"ReadSchema: struct<([^>]*)>", _plan(getattr(batch, name)(spark, smoke))))) == 1


@pytest.mark.parametrize("name", [
    "backward_steps", "reporting_gap_quantiles", "lane_change_hotspots", "crash_suspects", "trip_time_quantiles", "lane_change_rate", "congestion_events", "arrival_forecast",
])
def test_a_lookback_needs_no_shuffle_to_remove_copies(spark, smoke, name):
    """Copies are removed where the vehicle's reports are put in order, so the reports move once."""
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", _plan(getattr(batch, name)(spark, smoke)))
    assert keys and not any("_id#" in key for key in keys)


@pytest.mark.parametrize("name", ["traffic_speed_map", "cell_throughput"])
def test_branches_of_a_lookback_read_the_same_rows(spark, smoke, name):
    """A filter in only one of them would have all reports shuffled twice."""
    scans = [line for line in _plan(getattr(batch, name)(spark, smoke)).splitlines() if "unix_time:double" in line]
    assert len(scans) == 2 and len({re.search(r"PushedFilters: \[([^\]]*)", line)[1] for line in scans}) == 1


def test_quality_report_moves_flags_instead_of_values(spark, smoke):
    """Counting nulls needs no values of the documents."""
    assert not re.search(r"partial_first\((plate|unix_time|dist|in_lane)#", _plan(batch.data_quality_report(spark, smoke)))


def test_history_reads_the_feed_once(spark, smoke):
    """What is left to do after the events are parsed needs no text of theirs."""
    assert "body#" not in _plan(batch.position_document_history(spark, smoke))


def test_window_points_carry_ids_as_numbers(spark, smoke):
    """An id only tells apart reports that are equal otherwise, so its text needn't move."""
    assert re.search(r"partial_collect_set\([^\n]*xxhash64\(_id#", _plan(batch.vehicle_kinematics(spark, smoke)))
