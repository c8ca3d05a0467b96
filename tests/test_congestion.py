"""Congestion events of a made-up speed map against a plain flood fill."""

import random

import pytest

from roadlens.operators.traffic_map import congestion_events

MAP = "highway string, section int, period long, seconds double, cells double, mean_speed double"


def flood(rows):
    free = {}
    for road, _, _, seconds, cells, speed in rows:
        if round(speed, 9) >= 0.5:
            total = free.setdefault(road, [0.0, 0.0])
            total[0] += seconds
            total[1] += cells
    left = {(r[0], r[2], r[1]): r for r in rows if round(r[5], 9) < 0.5}
    while left:
        first = min(left)
        event, edge = [left.pop(first)], [first]
        while edge:
            road, period, section = edge.pop()
            for key in ((road, period + 300, section), (road, period - 300, section), (road, period, section + 50), (road, period, section - 50)):
                if key in left:
                    event.append(left.pop(key))
                    edge.append(key)
        seconds, cells = sum(r[3] for r in event), sum(r[4] for r in event)
        delay = seconds - cells * free[first[0]][0] / free[first[0]][1] if first[0] in free else None
        sections = [r[1] for r in event]
        yield *first, max(r[2] for r in event), min(sections), max(sections), len(event), seconds, cells, delay


def test_events_against_a_flood_fill(spark):
    draw = random.Random(4)
    rows = []
    for road in "AB":
        for period in range(-600, 6000, 300):
            for section in range(0, 1000, 50):
                if draw.random() < 0.9:
                    seconds, speed = draw.uniform(1, 90), draw.choice([0.0, 0.2, 0.4, 0.5 - 1e-12, 0.9, 2.0])
                    rows.append((road, section, period, seconds, seconds * speed, speed))
    rows += [("only slow", 0, 0, 10.0, 1.0, 0.1), ("only slow", 100, 0, 10.0, 1.0, 0.1), ("free", 0, 0, 10.0, 20.0, 2.0)]
    table = spark.createDataFrame(rows, MAP)
    got = sorted(tuple(r) for r in congestion_events(table).collect())
    want = sorted(flood(rows))
    assert len(got) == len(want) > 20
    for a, b in zip(got, want):
        assert a[:7] == b[:7] and a[7:9] == pytest.approx(b[7:9])
        assert (a[9] is None and b[9] is None) or a[9] == pytest.approx(b[9])
    assert congestion_events(table.limit(0)).count() == 0
