"""Change-feed decoding."""

from roadlens.operators import quality
from roadlens.sources import changes

# Made-up change events for the test.
EVENTS = [
    (1, '{"operationType":"insert","fullDocument":{"_id":"a","highway":"Highway 1","plate":"AAAAAAA",'
        '"in_lane":"True","unix_time":"1704067200.25","lane":0,"dist":4}}'),
    (2, '{"operationType":"replace","fullDocument":{"_id":"b","highway":"Estrada do A\\u00e7ude",'
        '"plate":"BBBBBBB","in_lane":"False","unix_time":1704067201.5,"lane":"2","dist":null}}'),
    (3, '{"operationType":"delete","documentKey":{"_id":"a"}}'),
    (4, '{"operationType":"insert","fullDocument":{"_id":"c","highway":"H'),
    (4, '{"operationType":"insert","fullDocument":{"_id":"c","highway":"H'),
    (5, '{"operationType":"insert","fullDocument":{"_id":"d","highway":"H","plate":"P","unix_time":"NaN","lane":1.5}}'),
]


def _events(spark):
    return spark.createDataFrame([(s, None, b) for s, b in EVENTS], "change_seq bigint, cluster_time timestamp, body string")


def test_unwrap(spark):
    rows = {r.change_seq: r for r in changes.unwrap_events(_events(spark)).collect()}
    assert set(rows) == {1, 2, 5}
    assert (rows[1].unix_time, rows[1].lane, rows[1].dist, rows[1].in_lane) == (1704067200.25, 0, 4, True)
    assert (rows[2].highway, rows[2].lane, rows[2].dist, rows[2].in_lane) == ("Estrada do Açude", 2, None, False)
    assert (rows[5].unix_time, rows[5].lane, rows[5].in_lane) == (None, None, None)


def test_op_counts(spark):
    got = {r.op: (r.events, r.rows, r.with_document) for r in quality.change_feed_op_counts(_events(spark)).collect()}
    assert got == {"insert": (2, 2, 2), "replace": (1, 1, 1), "delete": (1, 1, 0), "invalid": (1, 2, 0)}


def test_only_strict_json_with_a_document_object_counts(spark):
    # Made-up and partly corrupted bodies for the test.
    good = '{"operationType":"insert","fullDocument":{"_id":"a","dist":-2147483648,"unix_time":"12d"}}'
    bodies = [good, good + " \n", good + " more", good + "} more", good + "] more", good + ',"b":1', good + "," + good,
              good.replace('"', "'"), '{"operationType":"insert","fullDocument":"{text"}', "[" + good + "]", "5", "", None]
    events = spark.createDataFrame(list(enumerate(bodies)), "change_seq bigint, body string")
    rows = changes.unwrap_events(events).orderBy("change_seq").collect()
    assert [(r.change_seq, r.dist, r.unix_time) for r in rows] == [(0, -2147483648, None), (1, -2147483648, None)]
    ops = {r.change_seq: r.op for r in changes.parse_events(events).collect()}
    assert [n for n, op in ops.items() if op == "insert"] == [0, 1, 8]
