"""Mixing sources to target weights, in blocks of words.

Each source's documents form one long row of words, cut into blocks of fixed
length.  The mix is a number of slots, dealt to output shards.  A shard's
counts per source are multinomial draws given the sources' totals, so the
whole mix lands on its targets.  A slot finds its block through a
pseudorandom permutation of the source's blocks, and a join by block index
brings the words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm import wordhash
from roadlens.sources.staged import saved

WEIGHTS = (5, 2, 1)
#: Words of the mix per word of the input, and the most often that a source may be used.
SHARE, PASSES = 1.5, 2.0
BLOCK = 256
SLOTS_PER_SHARD = 4096
#: Documents of one source that are added up in one task.
GROUP = 20_000


def word_count(text: str) -> Column:
    """Number of words between ASCII white space."""
    plain = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", " " * 5)
    return F.size(F.array_remove(F.split(plain, " "), "")).cast("long")


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, passes: float = PASSES) -> list[float]:
    """Words to take of each source: by weight, but at most ``passes`` times its size.

    What a full source can't take goes to the others by weight.
    """
    weight = [w for _, w in zip(sizes, cycle(weights))]
    out, left = [0.0] * len(sizes), share * sum(sizes)
    free = [i for i, n in enumerate(sizes) if n]
    while free:
        unit = left / sum(weight[i] for i in free)
        full = [i for i in free if weight[i] * unit > passes * sizes[i]]
        for i in full or free:
            out[i] = passes * sizes[i] if full else weight[i] * unit
        left -= sum(out[i] for i in full)
        free = [i for i in free if full and i not in set(full)]
    return out


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed pseudorandom permutation of 0..n-1, at ``index``: a four-round Feistel network.

    The network permutes a power of four that is at least n; an image beyond n
    is mapped again until it falls below.
    """
    half = np.uint64(max(1, (int(n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            left, right = right, left ^ (wordhash.mix(right + np.uint64((key * 4 + turn + 1) * wordhash.BASE % (1 << 64))) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def shard_counts(totals: np.ndarray, shard: int, shards: int, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source in a shard, and in all shards before it.

    Halving the range of shards again and again, each half gets a random draw
    of what is left.  Any shard repeats the same few draws, so none needs the
    others' results.
    """
    low, high, left, before = 0, shards, totals.copy(), np.zeros_like(totals)
    while high - low > 1:
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(left, min((middle - low) * size, left.sum()), method="marginals")
        if shard < middle:
            high, left = middle, draw
        else:
            low, left, before = middle, left - draw, before + draw
    return left, before


def word_offsets(docs: DataFrame) -> DataFrame:
    """Adds ``offset``, the words of the source before each ``(id, source, size)`` row, and ``row``, a key.

    A source's rows are spread over groups by a hash, added up within each
    group and shifted by the groups before, so a large source uses many tasks.
    """
    groups = max(1, docs.count() // GROUP)
    spread = docs.withColumn("part", F.pmod(F.xxhash64("id", "size"), F.lit(groups)))
    within = Window.partitionBy("source", "part").orderBy("id", "size")
    ahead = spread.select("*", F.row_number().over(within).alias("at"), (F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("inner"))
    sums = spread.groupBy("source", "part").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select(F.col("source").alias("of"), F.col("part").alias("group"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    joined = ahead.join(shifts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("group")))
    return joined.select("id", "source", "size", (F.col("inner") + F.col("shift")).alias("offset"), F.struct("source", "part", "at").alias("row"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the pieces of the mix.

    The first table has one row per document: ``(row, id, size, source_size,
    target)``.  The second has the mix, shard by shard and slot by slot:
    ``(shard, slot, row, id, start_word, n_words)``.  Sources are taken in code
    point order with the null source last.  Empty and null texts have no words
    and appear in no piece.  The last block that a source gives is cut where
    its target is reached.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"))
    rows = saved(word_offsets(saved(sized, "sizes")), "offsets")
    found = rows.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r["n"] for r in found]
    wanted = targets(sizes, weights, share)
    spark = docs.sparkSession
    kind = docs.schema[source_col].dataType.simpleString()
    sources = spark.createDataFrame([(r["source"], i, r["n"], t) for i, (r, t) in enumerate(zip(found, wanted))],
                                    f"of {kind}, number long, source_size long, target double")
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("of")))

    words, blocks = np.array([round(t) for t in wanted], np.int64), -(-np.array(sizes, np.int64) // block)
    whole = np.array(sizes, np.int64)
    # Slots of full passes over the source, then those of the last one.
    slots = np.where(whole > 0, words // np.maximum(whole, 1) * blocks + -(-(words % np.maximum(whole, 1)) // block), 0)
    shards = max(1, -(-int(slots.sum()) // SLOTS_PER_SHARD))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (x for batch in batches for x in batch.column(0).to_pylist()):
            counts, before = shard_counts(slots, shard, shards, SLOTS_PER_SHARD)
            order, done = np.random.default_rng([1, shard]).permutation(int(counts.sum())), 0
            for i in np.flatnonzero(counts):
                n, total = int(blocks[i]), int(whole[i])
                at = before[i] + np.arange(counts[i])
                turn, step = at // n, at % n
                # The last block can be short, so it comes last in every pass.
                index = step.copy()
                for one in np.unique(turn):
                    mine = (turn == one) & (step < n - 1)
                    index[mine] = permuted(step[mine], n - 1, int(i) * 1000 + int(one))
                length = np.where(index == n - 1, total - (n - 1) * block, block)
                passed = turn * total + step * block
                take = np.clip(words[i] - passed, 0, length)
                slot = order[done:done + len(at)]
                done += len(at)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), shard)), pa.array(slot), pa.array(np.full(len(at), i)), pa.array(index), pa.array(take)],
                                                 ["shard", "slot", "number", "block", "take"])

    dealt = spark.range(shards).mapInArrow(deal, "shard long, slot long, number long, block long, take long").where("take > 0")
    first, last = (F.floor(F.col(c) / block) for c in ("offset", "end"))
    cut = rows.where("size > 0").withColumn("end", F.col("offset") + F.col("size") - 1).select(
        "row", "id", "number", "offset", "size", F.explode(F.sequence(first, last)).alias("block"))
    begin, stop = F.col("block") * block, F.col("block") * block + F.col("take")
    start = F.greatest("offset", begin)
    # Spark underestimates the slots, which grow with the corpus, and would send them to all executors.
    pieces = cut.join(dealt.hint("merge"), ["number", "block"]).select(
        "shard", "slot", "row", "id", (start - F.col("offset")).alias("start_word"),
        (F.least(F.col("offset") + F.col("size"), stop) - start).alias("n_words")).where("n_words > 0")
    return rows.select("row", "id", "size", "source_size", "target"), pieces


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """``docs`` with each text replaced by the passages that the mix takes of it.

    A document taken whole once keeps its text as it is; one taken again has
    its passages once more, after a line break.  Documents of which nothing is
    taken are left out, also those without words.  ``n_chars``, where there is
    such a column, is brought up to date.  Rows count by id and content: those
    without an id stay apart, repeated rows count once.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col, source_col).alias("content"))
    unique = docs.select(key.alias("unmixed_id"), F.struct(*docs.columns).alias("whole")).dropDuplicates(["unmixed_id"])
    _, pieces = mix(unique.select("unmixed_id", F.col(f"whole.{text_col}").alias("text"), F.col(f"whole.{source_col}").alias("source")),
                    "unmixed_id", "text", "source", **options)
    spans = pieces.groupBy(F.col("id").alias("mixed_id")).agg(F.sort_array(F.collect_list(F.struct("start_word", "n_words"))).alias("taken"))
    both = unique.join(spans, F.col("mixed_id") == F.col("unmixed_id"))

    @F.pandas_udf("string")
    def passages(texts: pd.Series, taken: pd.Series) -> pd.Series:
        return pd.Series([cut(text, [(s["start_word"], s["n_words"]) for s in spans]) for text, spans in zip(texts, taken)])

    text = passages(F.col(f"whole.{text_col}"), F.col("taken"))
    mixed = both.select(text.alias("mixed_text"), "whole").select([
        F.col("mixed_text").alias(c) if c == text_col else F.length("mixed_text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"whole.{c}")
        for c in docs.columns])
    return mixed


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """The text's words in ``spans`` (first word, number), with the white space between them.

    Spans that follow on each other are joined; those of a second pass over
    the text come after the first pass.
    """
    passes: list[list[list[int]]] = []
    for start, n in sorted(spans):
        for runs in passes:
            if runs[-1][1] <= start:
                break
        else:
            passes.append(runs := [[start, start]])
        if runs[-1][1] == start:
            runs[-1][1] = start + n
        else:
            runs.append([start, start + n])
    words = [m.span() for m in re.finditer(r"[^ \t-\r]+", text)]
    if passes == [[[0, len(words)]]]:
        return text
    return "\n".join(text[words[a][0]:words[b - 1][1]] for runs in passes for a, b in runs)
