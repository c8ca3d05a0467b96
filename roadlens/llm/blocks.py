"""Comparing the texts of large families in blocks, without a row for each pair.

A family is a set of texts any two of which may be similar.  It is dealt into
blocks of bounded size, and one task compares all texts of two blocks at once:
what two texts share is a product of matrices.  Texts that are known to belong
together are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm import wordhash

#: Texts and bytes of a block.
ROWS, BYTES = 2048, 8 << 20
#: Columns of the matrices multiplied at once.
COLUMNS = 2048
#: A token is multiplied if more than one in so many pairs of texts share it: adding up one pair costs as much.
FREQUENT = 100
#: Shared tokens added at once.
MEETINGS = 1 << 22

#: From texts (bytes and bounds) to their distinct tokens, a weight for each, and the tokens per text.
Tokens = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
#: From shared weight and both whole weights to whether two texts are similar.
Rule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def shared_weights(tokens: np.ndarray, weights: np.ndarray, rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Matrix of the weight that each text of ``left`` shares with each of ``right``.

    Tokens of many texts are multiplied as matrices.  The others, by far the
    most, are only added where they meet.
    """
    known, column = np.unique(tokens, return_inverse=True)
    place = [np.full(rows.max(initial=-1) + 1, -1) for _ in range(2)]
    sides = []
    for at, texts in zip(place, (left, right)):
        at[texts] = np.arange(len(texts))
        sides.append(np.flatnonzero(at[rows] >= 0))
    counts = [np.bincount(column[side], minlength=len(known)) for side in sides]
    meetings = counts[0] * counts[1]
    out = np.zeros((len(left), len(right)), np.float32)
    often = meetings * FREQUENT > out.size
    both = np.flatnonzero(often)
    for start in range(0, len(both), COLUMNS):
        slot = np.full(len(known), -1)
        slot[both[start:start + COLUMNS]] = np.arange(len(both[start:start + COLUMNS]))
        parts = []
        for at, side, texts in zip(place, sides, (left, right)):
            mine = side[slot[column[side]] >= 0]
            part = np.zeros((len(texts), min(COLUMNS, len(both) - start)), np.float32)
            part[at[rows[mine]], slot[column[mine]]] = 1 if parts else weights[mine]
            parts.append(part)
        out += parts[0] @ parts[1].T

    mine = sides[0][((meetings > 0) & ~often)[column[sides[0]]]]
    others = sides[1][np.argsort(column[sides[1]], kind="stable")]
    first = (np.cumsum(counts[1]) - counts[1])[column[mine]]
    times = counts[1][column[mine]]
    ends = np.append(0, np.cumsum(times))
    i = 0
    while i < len(mine):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + MEETINGS, "right")) - 1)
        n = times[i:j]
        met = others[np.repeat(first[i:j] - ends[i:j], n) + np.arange(ends[i], ends[j])]
        cells = np.repeat(place[0][rows[mine[i:j]]] * len(right), n) + place[1][rows[met]]
        out += np.bincount(cells, np.repeat(weights[mine[i:j]], n), out.size).reshape(out.shape)
        i = j
    return out


def joining(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Which of the links ``(a, b)`` between groups are enough to join all that they join."""
    above: dict = {}

    def top(x):
        while above.get(x, x) != x:
            above[x] = x = above.get(above[x], above[x])
        return x

    chosen = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = top(x), top(y)
        if x != y:
            above[x] = y
            chosen.append(i)
    return chosen


def links_in_families(texts: DataFrame, tokens: Tokens, similar: Rule) -> DataFrame:
    """``(id, head)`` links that join all similar texts of ``(id, root, family, text)``.

    Texts with equal roots already belong together.  The work grows with the
    texts outside of a family's largest group times all of its texts.
    """
    groups = texts.groupBy("family", "root").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size"))
    total = groups.groupBy("family").agg(F.max(F.struct("n", "root", "size")).alias("top"), F.sum("n").alias("n"), F.sum("size").alias("size"))

    def blocks(n, size):
        return F.ceil(F.greatest(n / ROWS, size / BYTES, F.lit(1e-9))).cast("int")

    shape = total.where("n > top.n").select("family", F.col("top.root").alias("largest"), blocks(F.col("top.n"), F.col("top.size")).alias("inner"),
                                            blocks(F.col("n") - F.col("top.n"), F.col("size") - F.col("top.size")).alias("outer"))
    inside = F.col("root") == F.col("largest")
    dealt = texts.join(shape, "family").withColumn("block", F.when(inside, F.pmod(F.xxhash64("id"), "inner")).otherwise(
        F.col("inner") + F.pmod(F.xxhash64("id"), "outer")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.when(inside, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)))
    kind = texts.schema["id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        data, bounds = wordhash.utf8(table["text"].combine_chunks())
        found, weights, sizes = tokens(data, bounds)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        block, roots = table["block"].to_numpy(), np.unique(table["root"].to_numpy(), return_inverse=True)[1]
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        whole = np.bincount(rows, weights, len(sizes))
        shared = shared_weights(found, weights, rows, left, right)
        a, b = np.nonzero(similar(shared, whole[left][:, None], whole[right][None, :]) & (roots[left][:, None] != roots[right][None, :]))
        a, b = left[a], right[b]
        _, one = np.unique(roots[a] * len(roots) + roots[b], return_index=True)
        one = one[joining(roots[a[one]], roots[b[one]])]
        ids = table["id"].combine_chunks()
        return pa.table({"id": ids.take(pa.array(a[one])), "head": ids.take(pa.array(b[one]))})

    pairs = met.groupBy("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return pairs.applyInArrow(compare, f"id {kind}, head {kind}")
