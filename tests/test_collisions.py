"""Collisions among made-up silent vehicles against a plain search of all pairs."""

import random

from roadlens.operators.collisions import collision_log


def brute(suspects, known):
    rows = [s for s in suspects if s[0] in known]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if a[0] == b[0] and abs(a[4] - b[4]) <= 1 and abs(a[5] - b[5]) <= 5 and abs(a[3] - b[3]) <= 40:
                root[top(i)] = top(j)
    groups = {}
    for i, row in enumerate(rows):
        groups.setdefault(top(i), []).append(row)
    for g in groups.values():
        if len(g) > 1:
            first = min((r[3], r[1]) for r in g)
            lanes, dists = [r[4] for r in g], [r[5] for r in g]
            yield g[0][0], first[1], first[0], max(r[3] for r in g), len({r[1] for r in g}), min(lanes), max(lanes), min(dists), max(dists)


def test_collisions_against_all_pairs(spark):
    draw = random.Random(6)
    suspects = [("A", f"jam{i % 250}", 0.0, 10_000 + draw.random() * 3000, draw.randint(0, 2), 150) for i in range(300)]
    suspects += [(draw.choice("ABC"), f"p{i}", 0.0, draw.randint(0, 20_000) / 2, draw.randint(0, 4), draw.randint(0, 300)) for i in range(900)]
    suspects += [("B", "edge", 0.0, 3600.0, 0, 2**31 - 1), ("B", "near", 0.0, 3640.0, 1, 2**31 - 6), ("B", "far", 0.0, 1e13, 0, 5)]
    table = spark.createDataFrame(suspects, "highway string, plate string, trip_start double, trip_end double, last_lane int, last_dist int")
    highways = spark.createDataFrame([("A", 5, 300), ("B", 5, 300)], "highway string, lanes int, size int")
    found = sorted(tuple(r) for r in collision_log(table, highways).collect())
    assert found == sorted(brute(suspects, "AB")) and len(found) > 20
    assert collision_log(table.limit(0), highways).count() == 0
