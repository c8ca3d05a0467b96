"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

from pathlib import Path

import duckdb
import pytest

from roadlens.plans import batch
from tests.compare import diff

SQL_DIR = Path(batch.__file__).resolve().parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
TABLES = ["position_reports", "highways", "wire_lines", "position_changes"]


def _duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _check(spark, base, name):
    result = getattr(batch, name)(spark, base)
    cur = _duck(base).execute((SQL_DIR / f"{name}.sql").read_text())
    assert result.columns == [d[0] for d in cur.description]
    only_spark, only_duck = diff(result.collect(), cur.fetchall())
    assert not only_spark and not only_duck, (list(only_spark.items())[:3], list(only_duck.items())[:3])


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
