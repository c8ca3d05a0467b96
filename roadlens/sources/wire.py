"""The wire format: one report per line, ``highway,plate,unix_time,lane,dist,in_lane``.

Decoding is a pure column expression, so it runs inside whole-stage codegen
on batch tables and on streams alike.  A line is good when it splits on every
comma into exactly six fields, highway and plate are non-empty (kept exactly,
never trimmed), ``unix_time`` is a finite decimal number written without
spaces, ``lane`` and ``dist`` are whole numbers in int range (spaces around
them allowed) and ``in_lane`` is exactly ``True`` or ``False``.  Every other
line is rejected with the first failing check, so bad messages are kept for
inspection instead of stopping ingestion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Checks in the order they are applied; the first failing one is the reason.
REJECT_REASONS = ["fields", "highway", "plate", "unix_time", "lane", "dist", "in_lane"]

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_WHOLE = r"^ *[+-]?[0-9]+ *\z"


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def parse_line(value: Column) -> Column:
    """A struct with the typed fields of a line and ``reason`` (null when good)."""
    parts = F.split(value, ",", -1)
    highway, plate, t_txt, lane_txt, dist_txt, in_lane_txt = (_field(parts, i) for i in range(6))
    unix_time = F.when(t_txt.rlike(_DECIMAL), t_txt.try_cast("double"))
    lane = F.when(lane_txt.rlike(_WHOLE), F.trim(lane_txt).try_cast("int"))
    dist = F.when(dist_txt.rlike(_WHOLE), F.trim(dist_txt).try_cast("int"))
    in_lane = F.when(in_lane_txt == "True", F.lit(True)).when(in_lane_txt == "False", F.lit(False))
    finite = unix_time.isNotNull() & (F.abs(unix_time) < F.lit(float("inf")))
    reason = (
        F.when(F.size(parts) != 6, "fields")
        .when(highway == "", "highway")
        .when(plate == "", "plate")
        .when(~finite, "unix_time")
        .when(lane.isNull(), "lane")
        .when(dist.isNull(), "dist")
        .when(in_lane.isNull(), "in_lane")
    )
    return F.struct(
        highway.alias("highway"),
        plate.alias("plate"),
        unix_time.alias("unix_time"),
        lane.alias("lane"),
        dist.alias("dist"),
        in_lane.alias("in_lane"),
        reason.alias("reason"),
    )


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds a ``_line`` struct holding the parsed fields and the reject reason."""
    return lines.withColumn("_line", parse_line(F.col(value_col)))


def decode_lines(lines: DataFrame, keep: tuple[str, ...] = ("delivery_tag", "received_at")) -> DataFrame:
    """Typed position rows of the good lines; ``keep`` columns are carried along."""
    parsed = parse_lines(lines)
    return parsed.where(F.col("_line.reason").isNull()).select(
        *keep,
        "_line.highway", "_line.plate", "_line.unix_time", "_line.lane", "_line.dist", "_line.in_lane",
    )


def rejected_lines(lines: DataFrame, keep: tuple[str, ...] = ("delivery_tag", "received_at", "value")) -> DataFrame:
    """Every line that is not good, unchanged, with the first failing check."""
    parsed = parse_lines(lines)
    return parsed.where(F.col("_line.reason").isNotNull()).select(*keep, F.col("_line.reason").alias("reason"))


def split_lines(lines: DataFrame, keep: tuple[str, ...] = ("delivery_tag", "received_at")) -> tuple[DataFrame, DataFrame]:
    """``(good, rejected)`` from one parse of the lines."""
    parsed = parse_lines(lines)
    good = parsed.where(F.col("_line.reason").isNull()).select(
        *keep, "_line.highway", "_line.plate", "_line.unix_time", "_line.lane", "_line.dist", "_line.in_lane",
    )
    bad = parsed.where(F.col("_line.reason").isNotNull()).select(
        *keep, "value", F.col("_line.reason").alias("reason"),
    )
    return good, bad


def encode_line(highway: Column, plate: Column, unix_time: Column, lane: Column, dist: Column, in_lane: Column) -> Column:
    """The wire line of one report, or null when it cannot be written faithfully.

    ``unix_time`` is written in plain decimal notation with exactly six
    digits after the point; ``in_lane`` as ``True`` or ``False``.  Rows with a
    null field or a comma in highway or plate give null, since the line
    would not decode back to the same values.
    """
    time_txt = unix_time.try_cast("decimal(38,6)").cast("string")
    ok = (
        highway.isNotNull() & plate.isNotNull() & unix_time.isNotNull() & lane.isNotNull()
        & dist.isNotNull() & in_lane.isNotNull() & time_txt.isNotNull()
        & ~highway.contains(",") & ~plate.contains(",")
    )
    text = F.concat_ws(
        ",", highway, plate, time_txt, lane.cast("string"), dist.cast("string"),
        F.when(in_lane, "True").otherwise("False"),
    )
    return F.when(ok, text)


def encode_reports(reports: DataFrame) -> DataFrame:
    """``(_id, value)`` for each stored document that can be written as a line."""
    docs = reports.dropDuplicates(["_id"])
    return docs.select(
        "_id",
        encode_line(F.col("highway"), F.col("plate"), F.col("unix_time"), F.col("lane"), F.col("dist"), F.col("in_lane")).alias("value"),
    ).where(F.col("value").isNotNull())
