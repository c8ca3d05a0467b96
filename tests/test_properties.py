"""Properties: the wire codec round-trips generated reports; constant velocity means zero acceleration."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.operators import kinematics
from roadlens.schema import POSITION_REPORTS
from roadlens.sources import wire

NAMES = st.text(alphabet=st.characters(blacklist_characters=",", blacklist_categories=("Cs",)), min_size=1, max_size=30)
REPORT = st.tuples(
    NAMES, NAMES,
    st.floats(min_value=-1e9, max_value=4e9, allow_nan=False, allow_infinity=False),
    st.integers(min_value=-2**31, max_value=2**31 - 1),
    st.integers(min_value=-2**31, max_value=2**31 - 1),
    st.booleans(),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(REPORT, min_size=1, max_size=40))
def test_encode_then_decode(spark, reports):
    # Made-up reports generated for the test.
    rows = [(f"{i:024x}", hw, plate, flag, t, lane, dist, None) for i, (hw, plate, t, lane, dist, flag) in enumerate(reports)]
    df = spark.createDataFrame(rows, POSITION_REPORTS)
    lines = wire.encode_reports(df).withColumn("delivery_tag", F.lit(0)).withColumn("received_at", F.lit(None))
    back = {r._id: r for r in wire.decode_lines(lines, keep=("_id",)).collect()}
    assert len(back) == len(rows)
    for _id, hw, plate, flag, t, lane, dist, _ in rows:
        r = back[_id]
        assert (r.highway, r.plate, r.lane, r.dist, r.in_lane) == (hw, plate, lane, dist, flag)
        assert abs(r.unix_time - t) <= 1e-6 + abs(t) * 1e-15


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=-5, max_value=9), st.integers(min_value=0, max_value=100),
       st.sampled_from([1.0, 2.0, 2.5]))
def test_constant_velocity(spark, cells_per_report, start, interval):
    # A made-up vehicle moving at constant speed.
    t0 = 1704067200.0
    rows = [(f"{i:024x}", "H", "CONSTNT", True, t0 + i * interval, 1, start + i * cells_per_report, None) for i in range(12)]
    kin = kinematics.vehicle_kinematics(spark.createDataFrame(rows, POSITION_REPORTS)).collect()
    speed = cells_per_report / interval
    for r in kin:
        if r.n_points >= 3:
            assert r.speed == speed and r.prev_speed == speed and r.acceleration == 0.0
            assert r.future_position == r.dist + 0.5 * speed
