"""Hand-checked trajectories: null rules, the strict speeding threshold, collision risk."""

import pytest

from roadlens.operators import alerts, kinematics
from roadlens.schema import POSITION_REPORTS

T0 = 1704067200.0
# Made-up reports for the test: (plate, highway number, [(seconds after T0, lane, dist), ...]).
TRAJECTORIES = [
    ("AAAAAAA", 1, [(4, 0, 12), (0, 0, 0), (2, 0, 4)]),
    ("BBBBBBB", 1, [(0, 0, 11), (2, 0, 12), (4, 0, 13)]),
    ("CCCCCCC", 1, [(2, 1, 0), (4, 1, 6)]),
    ("DDDDDDD", 1, [(4, 2, 1)]),
    ("EEEEEEE", 1, [(4, 3, 5), (4, 3, 7)]),
    ("FFFFFFF", 1, [(0, 4, 9), (2, 4, 10), (4, 4, 9)]),
    ("GGGGGGG", 2, [(0, 0, 190), (2, 1, 195), (4, 1, 200)]),
]
EXPECTED = {
    "AAAAAAA": (4.0, 1.0, 14.125, True, True),
    "BBBBBBB": (0.5, 0.0, 13.25, False, False),
    "CCCCCCC": (3.0, None, None, False, False),
    "DDDDDDD": (None, None, None, None, False),
    "EEEEEEE": (None, None, None, None, False),
    "FFFFFFF": (-0.5, -0.5, 8.6875, False, False),
    "GGGGGGG": (2.5, 0.0, 201.25, False, False),
}


@pytest.fixture(scope="module")
def reports(spark):
    rows = []
    n = 0
    for plate, hw, pts in TRAJECTORIES:
        for dt, lane, dist in pts:
            n += 1
            rows.append((f"{n:024x}", f"Highway {hw}", plate, dist < 200, T0 + dt, lane, dist, None))
    # An exact copy of one stored row: it must count once.
    rows.append(rows[0])
    return spark.createDataFrame(rows, POSITION_REPORTS)


def test_golden_values(reports):
    kin = kinematics.vehicle_kinematics(reports)
    risk = {(r.plate, r.window_start): r.is_risky for r in alerts.collision_risk(kin).collect()}
    rows = kin.collect()
    assert len(rows) == 14
    for r in rows:
        assert r.window_start in (T0 - 15, T0)
        speed, accel, future, speeding, risky = EXPECTED[r.plate]
        assert r.speed == speed
        assert r.acceleration == accel
        assert r.future_position == future
        assert r.is_speeding == speeding
        assert risk[(r.plate, r.window_start)] == risky


def test_copy_counts_once(reports):
    kin = kinematics.vehicle_kinematics(reports)
    a = [r for r in kin.collect() if r.plate == "AAAAAAA"]
    assert {r.n_points for r in a} == {3}


def test_window_summaries(reports):
    kin = kinematics.vehicle_kinematics(reports)
    per_window = alerts.window_summary(kin).collect()
    assert len(per_window) == 2
    for w in per_window:
        assert (w.vehicle_count, w.speeding_count) == (7, 1)
    total = alerts.global_summary(kin).collect()[0]
    assert (total.vehicle_count, total.speeding_count) == (14, 2)
    risk = alerts.risk_summary(alerts.collision_risk(kin)).collect()
    assert {r.risky_count for r in risk} == {1}


def test_empty_global_summary(spark, reports):
    kin = kinematics.vehicle_kinematics(reports.limit(0))
    row = alerts.global_summary(kin).collect()[0]
    assert (row.vehicle_count, row.speeding_vehicles, row.speeding_count) == (0, [], 0)


def test_window_edges(spark):
    # A made-up report exactly on a window boundary lies in the windows starting there and 15 s before.
    df = spark.createDataFrame([("x", "Highway 1", "ZZZZZZZ", True, T0 + 30, 0, 1, None)], POSITION_REPORTS)
    starts = sorted(r.window_start for r in kinematics.window_trajectories(df).collect())
    assert starts == [T0 + 15, T0 + 30]


def test_order_does_not_matter(spark, reports):
    a = kinematics.vehicle_kinematics(reports).collect()
    b = kinematics.vehicle_kinematics(reports.repartition(5).orderBy("unix_time", ascending=False)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
