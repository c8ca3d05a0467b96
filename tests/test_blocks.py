"""Block-wise lookbacks give the same answer whatever the block size."""

from pathlib import Path

import duckdb

from roadlens.operators import trips
from roadlens.plans import batch
from tests.compare import diff

SQL_DIR = Path(batch.__file__).resolve().parent / "sql"


def _duck(base, name):
    con = duckdb.connect()
    for t in ["position_reports", "highways"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()


def test_late_audit_with_one_second_blocks(spark, odd):
    from roadlens.operators import quality

    rep = spark.read.parquet(f"{odd}/position_reports.parquet")
    got = quality.late_report_audit(rep, bucket_seconds=1).collect()
    a, b = diff(got, _duck(odd, "late_report_audit"))
    assert not a and not b
