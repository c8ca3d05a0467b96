"""The command line runs a query over a folder and writes its result."""

from roadlens.__main__ import main
from roadlens.session import fresh_path


def test_runs_a_query(spark, smoke):
    out = fresh_path(spark, "cli")
    assert main(["speeding_vehicles", smoke, out]) == 0
    assert spark.read.parquet(out).columns == ["highway", "plate", "window_start", "window_end", "speed"]
