"""Run one query over a folder of tables and write its result as Parquet.

    python -m roadlens --list
    python -m roadlens QUERY TABLES_FOLDER OUTPUT_FOLDER [--show N]

Under ``spark-submit`` the cluster's session is used; run directly, a local
session is started.  The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from roadlens.plans import batch, live
from roadlens.session import LOCAL_CONF

MODULES = (batch, live)


def available() -> dict[str, str]:
    """Query names and their one-line descriptions."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                out[name] = (inspect.getdoc(fn) or "").split("\n")[0]
    return dict(sorted(out.items()))


def find(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and inspect.isfunction(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name} (see --list)")


def session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName("roadlens")
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m roadlens", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding position_reports.parquet and the other tables")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    parser.add_argument("--show", type=int, default=0, help="also print this many result rows")
    args = parser.parse_args(argv)
    if args.list:
        for name, doc in available().items():
            print(f"{name}: {doc}")
        return 0
    if not (args.query and args.tables and args.output):
        parser.error("QUERY, TABLES_FOLDER and OUTPUT_FOLDER are required")
    fn = find(args.query)
    spark = session()
    result = fn(spark, args.tables)
    result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
