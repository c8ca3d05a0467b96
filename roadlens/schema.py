"""Schemas of the position feed and its derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

POSITION_REPORTS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("highway", T.StringType()),
    T.StructField("plate", T.StringType()),
    T.StructField("in_lane", T.BooleanType()),
    T.StructField("unix_time", T.DoubleType()),
    T.StructField("lane", T.IntegerType()),
    T.StructField("dist", T.IntegerType()),
    T.StructField("stored_at", T.TimestampType()),
])

HIGHWAYS = T.StructType([
    T.StructField("highway", T.StringType()),
    T.StructField("lanes", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("speed_limit", T.DoubleType()),
])

WIRE_LINES = T.StructType([
    T.StructField("delivery_tag", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

POSITION_CHANGES = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("cluster_time", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLE_SCHEMAS = {
    "position_reports": POSITION_REPORTS,
    "highways": HIGHWAYS,
    "wire_lines": WIRE_LINES,
    "position_changes": POSITION_CHANGES,
}

POINT = T.StructType([
    T.StructField("unix_time", T.DoubleType()),
    T.StructField("dist", T.IntegerType()),
    T.StructField("lane", T.IntegerType()),
])

# The six fields a vehicle sends, in wire order.
WIRE_FIELDS = ["highway", "plate", "unix_time", "lane", "dist", "in_lane"]
