"""Trips, vehicle states, lateness and data quality of a few reports, worked out by hand."""

import datetime as dt

import pytest

from roadlens.operators import quality, trips
from roadlens.schema import POSITION_REPORTS

START = 1_772_431_200
# Id, plate, still on the road, seconds after the start, lane, distance, seconds until it was stored.
ROWS = [
    ("a", "car", True, 0, 0, 0, 0.5), ("a", "car", True, 0, 0, 0, 0.5), ("b", "car", True, 2, 0, 4, 0.5),
    ("c", "car", True, 4, 1, 8, 66.0), ("d", "car", False, 6, 1, 8, 0.5), ("e", "car", True, 10, 0, 0, 0.5),
    ("f", "car", True, 51, 0, 3, 0.5), ("g", None, True, 52, 0, 3, 0.5), ("h", "bus", True, 50, 2, 7, 0.5),
]


@pytest.fixture(scope="module")
def reports(spark):
    rows = [{"_id": i, "highway": "A", "plate": plate, "in_lane": on, "unix_time": float(START + at), "lane": lane, "dist": dist,
             "stored_at": dt.datetime.fromtimestamp(START + at + wait, dt.timezone.utc)} for i, plate, on, at, lane, dist, wait in ROWS]
    return spark.createDataFrame(rows, POSITION_REPORTS)


def test_trips(reports):
    """An exit ends the first trip, a gap of 41 s the second."""
    got = trips.vehicle_trips(reports).orderBy("trip_start").select(
        "plate", "trip_start", "trip_end", "reports", "first_dist", "last_dist", "exited", "lane_changes", "mean_speed").collect()
    assert [(r[0], r[1] - START, r[2] - START, *r[3:]) for r in got] == [
        ("car", 0, 6, 4, 0, 8, True, 1, 8 / 6), ("car", 10, 10, 1, 0, 0, False, 0, None),
        ("bus", 50, 50, 1, 7, 7, False, 0, None), ("car", 51, 51, 1, 3, 3, False, 0, None)]


@pytest.mark.parametrize("at, states", [
    (8, {"car": "exited"}), (None, {"car": "moving", "bus": "moving"}), (54.5, {"car": "moving", "bus": "stalled"}),
    (94, {"car": "stalled", "bus": "stalled"}), (95, {"car": "stalled", "bus": "cleared"})])
def test_vehicle_state(reports, at, states):
    found = trips.vehicle_state(reports, None if at is None else START + at).collect()
    assert {r.plate: r.state for r in found} == states


def test_state_changes(reports):
    """The log ends 60 s before the last arrival, 70 s after the start; the report stored 66 s late doesn't count."""
    found = trips.state_changes(reports).orderBy("since").collect()
    assert [(r.plate, r.since - START, r.state) for r in found] == [("car", 0, "moving"), ("car", 6, "exited")]


def test_late_report_audit(reports):
    """One report comes 66 s late, after others with later times."""
    assert [tuple(r) for r in quality.late_report_audit(reports).collect()] == [("A", START, 8, 1, 66.0, 1)]


def test_data_quality_report(spark, reports):
    """Nine rows of eight documents: one without a plate, one in a third lane where there are two."""
    highways = spark.createDataFrame([("A", 2, 100, 3.0)], "highway string, lanes int, size int, speed_limit double")
    found = quality.data_quality_report(reports, highways, trips.trip_points(reports)).first().asDict()
    assert {k: v for k, v in found.items() if v} == {"highway": "A", "rows": 9, "documents": 8, "null_plate": 1, "bad_lane": 1}
