"""Wire-line decoding, rejection reasons and the encode/decode round trip."""

from pyspark.sql import functions as F

from roadlens.plans import batch
from roadlens.sources import wire

# Made-up lines for the test, each with the expected reject reason (None = good).
LINES = [
    ("Highway 1,AAAAAAA,1704067200.25,0,4,True", None),
    ("Highway 2,GGGGGGG,1704067204.0,1,200,False", None),
    ("Highway 1,AAAAAAA,1704067200.25, 3 ,4,True", None),
    ("Highway 1,AAAAAAA,-1.5e3,-1,+4,True", None),
    ("Highway 1,AAAAAAA,1704067200.25,0,4", "fields"),
    ("Highway 1, North,AAAAAAA,1704067200.25,0,4,True", "fields"),
    ("", "fields"),
    (",AAAAAAA,1704067200.25,0,4,True", "highway"),
    ("Highway 1,,1704067200.25,0,4,True", "plate"),
    ("Highway 1,AAAAAAA,NaN,0,4,True", "unix_time"),
    ("Highway 1,AAAAAAA,inf,0,4,True", "unix_time"),
    ("Highway 1,AAAAAAA,1e999,0,4,True", "unix_time"),
    ("Highway 1,AAAAAAA, 1.5,0,4,True", "unix_time"),
    ("Highway 1,AAAAAAA,-,0,4,True", "unix_time"),
    ("Highway 1,AAAAAAA,1704067200.25,x,4,True", "lane"),
    ("Highway 1,AAAAAAA,1704067200.25,1.0,4,True", "lane"),
    ("Highway 1,AAAAAAA,1704067200.25,,4,True", "lane"),
    ("Highway 1,AAAAAAA,1704067200.25,0,99999999999,True", "dist"),
    ("Highway 1,AAAAAAA,1704067200.25,0,4,true", "in_lane"),
    ("Highway 1,AAAAAAA,1704067200.25,0,4,None", "in_lane"),
]


def test_reasons(spark):
    df = spark.createDataFrame([(i, None, v) for i, (v, _) in enumerate(LINES)],
                               "delivery_tag bigint, received_at timestamp, value string")
    got = {r.delivery_tag: r.reason for r in wire.rejected_lines(df).collect()}
    good = {r.delivery_tag for r in wire.decode_lines(df).collect()}
    for i, (_, reason) in enumerate(LINES):
        if reason is None:
            assert i in good and i not in got
        else:
            assert got.get(i) == reason, LINES[i]


def test_decoded_values(spark):
    df = spark.createDataFrame([(1, None, LINES[2][0])], "delivery_tag bigint, received_at timestamp, value string")
    r = wire.decode_lines(df).collect()[0]
    assert (r.highway, r.plate, r.unix_time, r.lane, r.dist, r.in_lane) == (
        "Highway 1", "AAAAAAA", 1704067200.25, 3, 4, True)


def test_partition_of_deliveries(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/wire_lines.parquet")
    good = batch.decode_wire_lines(spark, sf001).select("delivery_tag")
    bad = batch.rejected_wire_lines(spark, sf001).select("delivery_tag")
    both = good.unionByName(bad)
    assert both.count() == lines.count() == both.distinct().count()


def test_round_trip(spark, sf001):
    reports = spark.read.parquet(f"{sf001}/position_reports.parquet").dropDuplicates(["_id"])
    encoded = batch.encode_wire_lines(spark, sf001)
    decoded = wire.decode_lines(encoded.withColumn("delivery_tag", F.lit(0)).withColumn("received_at", F.lit(None)),
                                keep=("_id",))
    assert decoded.count() == encoded.count()
    joined = decoded.alias("d").join(reports.alias("r"), "_id")
    bad = joined.where(
        (F.col("d.highway") != F.col("r.highway")) | (F.col("d.plate") != F.col("r.plate"))
        | (F.col("d.lane") != F.col("r.lane")) | (F.col("d.dist") != F.col("r.dist"))
        | (F.col("d.in_lane") != F.col("r.in_lane"))
        | (F.abs(F.col("d.unix_time") - F.col("r.unix_time")) > 1e-6))
    assert bad.count() == 0
    assert encoded.where(~F.col("value").rlike(r"^[^,]*,[^,]*,-?[0-9]+\.[0-9]{6},-?[0-9]+,-?[0-9]+,(True|False)$")).count() == 0
