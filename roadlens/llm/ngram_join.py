"""Exact Jaccard join of documents on their runs of five words, as connected components.

The shingles of all texts have one order, rare ones first.  Two similar sets
share one of their first shingles, and more of them the further one looks.  A
rare shingle is a key by itself.  Common ones are weak evidence, so they are
divided into classes and count only in twos: looking so far that more are
shared than there are classes, two of them lie in one class.  Texts with a key
in common are then verified, first with one of them, and in blocks where that
leaves several groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm import wordhash
from roadlens.llm.blocks import links_in_families
from roadlens.operators.graph import components
from roadlens.sources.staged import saved

WORDS = 5
#: Shingles are counted in so many hashed slots, dealt into parts of PART.  The counts only order
#: the shingles and tell common ones, so slots shared by chance cost time but no links.
SLOTS, PART = 1 << 24, 1 << 16
#: A shingle is common from this count on, and from four times the mean slot.
COMMON = 500
#: Texts whose shingles are told apart at once: their number takes 12 bits of a key.
ROWS = 1 << 12
#: Least bits of a set's digest.  Each tells whether the shingles that fall on it are odd in number.
BITS = 1 << 10


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (52-bit hashes) of each text, ascending, and their number per text."""
    hashes, _, _, counts = wordhash.words(data, bounds, codes=wordhash.FOLDED)
    found, per_text = wordhash.shingles(hashes, counts, WORDS)
    sets, sizes = [found[:0]], [per_text[:0]]
    ends = np.append(0, np.cumsum(per_text))
    for i in range(0, len(per_text), ROWS):
        many = per_text[i:i + ROWS]
        rows = np.repeat(np.arange(len(many), dtype=np.uint64), many)
        keys = np.unique((rows << np.uint64(52)) | (found[ends[i]:ends[i + len(many)]] >> np.uint64(12)))
        sets.append(keys & np.uint64((1 << 52) - 1))
        sizes.append(np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=len(many)))
    return np.concatenate(sets), np.concatenate(sizes)


def slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SLOTS - 1)).astype(np.int64)


def graded(counts: np.ndarray | float) -> np.ndarray:
    """Counts on a logarithmic scale that fits into a byte."""
    return np.minimum(8 * np.log2(1 + np.asarray(counts, float)), 255).astype(np.uint8)


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How often each slot's shingles occur in all texts, :func:`graded`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.uint8)
        for batch in batches:
            data, bounds = wordhash.utf8(batch.column(0))
            for i, j in wordhash.slices(bounds):
                hashes, _, _, counts = wordhash.words(data, bounds[i:j + 1], codes=wordhash.FOLDED)
                found, times = np.unique(slot(wordhash.shingles(hashes, counts, WORDS)[0] >> np.uint64(12)), return_counts=True)
                total[found] = np.minimum(total[found] + times, 255)
        if total.any():
            yield parts({part: total[part * PART:(part + 1) * PART] for part in range(SLOTS // PART)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(values.as_buffer(), np.uint8).astype(np.int64)
        yield parts({part: graded(values) for part, values in sums.items()})

    def parts(values: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(values), pa.int64()), pa.array([v.tobytes() for v in values.values()], pa.binary())], ["part", "counts"])

    kind = "part long, counts binary"
    rows = texts.select("text").mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).toArrow()
    total = np.zeros((SLOTS // PART, PART), np.uint8)
    for part, counts in zip(rows["part"].to_pylist(), rows["counts"]):
        total[part] = np.frombuffer(counts.as_buffer(), np.uint8)
    return total.ravel()


def join_keys(found: np.ndarray, sizes: np.ndarray, counts: np.ndarray, common: float) -> tuple[np.ndarray, np.ndarray]:
    """Text and key of each entry: any two similar texts that differ have a key in common."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    often = counts[slot(found)]
    order = np.lexsort((found, often, rows))
    found, often = found[order], often[order]
    at = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # Similar sets share at least four fifths of the larger one.
    spare = (sizes - -(-4 * sizes // 5))[rows]
    rare = often < common
    single = rare & (at <= spare)
    texts, keys = [rows[single]], [wordhash.mix(found[single])]
    octave = np.frexp(np.maximum(sizes, 1))[1] - 1
    # A set just above a power of two can be similar to one below it, so it has the keys of both sides.
    for below in (0, 1):
        level = octave[rows] - below
        classes = np.maximum(1, 1 << np.maximum(level - 3, 0))
        near = (below == 0) | (4 * sizes[rows] < 5 << np.maximum(octave[rows], 0))
        mine = np.flatnonzero(~rare & near & (at <= spare + classes))
        cls = ((found[mine] >> np.uint64(20)) % classes[mine].astype(np.uint64)).astype(np.int64)
        order = np.lexsort((found[mine], cls, rows[mine]))
        mine, cls = mine[order], cls[order]
        step = 1
        while step < len(mine):
            two = (rows[mine[step:]] == rows[mine[:-step]]) & (cls[step:] == cls[:-step])
            if not two.any():
                break
            a, b = mine[:-step][two], mine[step:][two]
            texts.append(rows[a])
            keys.append(wordhash.mix(found[a] * wordhash.SHINGLE[0] + found[b] * wordhash.SHINGLE[1] + level[a].astype(np.uint64)))
            step += 1
    return np.concatenate(texts), np.concatenate(keys)


def parities(found: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digest of each set as 64-bit numbers, and how many each has: two sets differ in at least as many shingles as digest bits.

    A digest has a power of two of bits, no fewer than its set has shingles, so that long texts are told apart too.
    """
    lengths = np.maximum(BITS, 1 << np.frexp(np.maximum(sizes, 1) - 0.5)[1].astype(np.int64))
    ends, out = np.append(0, np.cumsum(sizes)), [np.zeros(0, np.int64)]
    for i in range(0, len(sizes), ROWS):
        many, length = sizes[i:i + ROWS], lengths[i:i + ROWS]
        bit = (found[ends[i]:ends[i + len(many)]] >> np.uint64(24)).astype(np.int64) & np.repeat(length - 1, many)
        odd = np.bincount(np.repeat(np.cumsum(length) - length, many) + bit, minlength=length.sum()) & 1
        out.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
    return np.concatenate(out), lengths // 64


def signatures(texts: DataFrame, counts: np.ndarray, common: float) -> DataFrame:
    """``(id, n, low, high, keys, bits)`` of each text: its shingles' number, a 128-bit sum of them, its keys and its digest."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = wordhash.utf8(batch.column(1))
            for i, j in wordhash.slices(bounds):
                found, sizes = shingle_sets(data, bounds[i:j + 1])
                ends = np.append(0, np.cumsum(sizes))
                sums = [np.append(np.uint64(0), np.cumsum(wordhash.mix(found * s))) for s in wordhash.SHINGLE[:2]]
                text, keys = join_keys(found, sizes, counts, common)
                keys = keys[np.argsort(text, kind="stable")].view(np.int64)
                cuts = np.append(0, np.cumsum(np.bincount(text, minlength=j - i))).astype(np.int32)
                bits, lengths = parities(found, sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(sizes.astype(np.int64)), *[pa.array((s[ends[1:]] - s[ends[:-1]]).view(np.int64)) for s in sums],
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.array(bits))],
                    ["id", "n", "low", "high", "keys", "bits"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"id {kind}, n long, low long, high long, keys array<long>, bits array<long>")


def similar(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether ``shared / (a + b - shared)`` is at least 0.8, in whole numbers."""
    return 9 * np.asarray(shared, float) >= 4 * (a + b)


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found, sizes = shingle_sets(data, bounds)
    return found, np.ones(len(found)), sizes


def possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(id, head)`` whose digests allow them to be similar: all that are, and few others."""
    one = sets.select("id", "n", "bits")
    both = pairs.join(one, "id").join(one.toDF("head", "other_n", "other_bits"), "head")
    both = both.where(5 * F.least("n", "other_n") >= 4 * F.greatest("n", "other_n"))
    length = F.least(F.size("bits"), F.size("other_bits"))

    def folded(bits: str) -> Column:
        # Sets of nearly equal size have digests of one length, or one is twice as long.
        halves = F.zip_with(F.slice(bits, 1, length), F.slice(bits, length + 1, length), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > length, halves).otherwise(F.col(bits))

    apart = F.aggregate(F.zip_with(folded("bits"), folded("other_bits"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda a, b: a + b)
    return both.where(9 * apart <= F.col("n") + F.col("other_n")).select("id", "head").distinct()


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(id, head)`` that are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data, bounds), (others, ends) = wordhash.utf8(batch.column(2)), wordhash.utf8(batch.column(3))
            keep = np.zeros(batch.num_rows, bool)
            for start, stop in wordhash.slices(bounds + ends):
                for i in range(start, stop, ROWS):
                    j = min(i + ROWS, stop)
                    (x, n), (y, m) = shingle_sets(data, bounds[i:j + 1]), shingle_sets(others, ends[i:j + 1])
                    x, y = (z | (np.repeat(np.arange(j - i, dtype=np.uint64), k) << np.uint64(52)) for z, k in ((x, n), (y, m)))
                    both = np.intersect1d(x, y, assume_unique=True) >> np.uint64(52)
                    keep[i:j] = similar(np.bincount(both.astype(np.int64), minlength=j - i), n, m)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["id", "head"]).filter(pa.array(keep))

    kind = pairs.schema["id"].dataType.simpleString()
    both = pairs.join(texts, "id").join(texts.select(F.col("id").alias("head"), F.col("text").alias("other")), "head")
    return both.select("id", "head", "text", "other").mapInArrow(compare, f"id {kind}, head {kind}")


def ngram_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", common: int = COMMON) -> DataFrame:
    """``(id, n_shingles, component_id)`` of each document: the smallest id that links lead to.

    Documents are linked when their sets of distinct five-word runs have a
    Jaccard similarity of 0.8 or more.  Words lie between ASCII white space,
    capitals A-Z count as small letters.  A text of one to four words has one
    run of all its words; null, empty and blank texts have none and no links.
    Rows without an id are left out.  Those that share one give one row, with
    the largest set and the smallest component of their texts.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts = shingle_counts(texts)
    signed = saved(signatures(texts, counts, graded(max(common, 4 * 2 ** (counts.mean() / 8)))), "signed")
    sets = saved(signed.where("n > 0").groupBy("low", "high").agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n", "keys", "bits")]), "sets")
    entries = sets.select("id", F.explode("keys").alias("key"))
    crowded = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = saved(entries.join(crowded, "key"), "entries")
    # The text that shares most keys is likely the one that others were copied from.
    ranks = saved(entries.groupBy("id").agg(F.sum("n").alias("rank")), "ranks")
    heads = entries.join(ranks, "id").groupBy("key").agg(F.max(F.struct("rank", "id"))["id"].alias("head"))
    entries = saved(entries.join(heads, "key").select("key", "id", "head"), "headed")
    pairs = saved(possible(entries.where("id <> head").select("id", "head").distinct(), sets), "pairs")
    named = saved(pairs.select("id").union(pairs.select("head")).distinct(), "named")
    near = saved(verified(pairs, texts.join(named, "id", "left_semi").distinct()), "links")
    roots = components(near, "id", "head")
    # All of a key's texts were compared with its head.  Others of different groups are still to be compared.
    placed = entries.where("id <> head").join(roots.toDF("id", "root"), "id", "left").select("key", "id", F.coalesce("root", "id").alias("root"))
    placed = saved(placed, "placed")
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("id").alias("first")).where("low < high")
    apart = saved(placed.join(mixed, "key").select("id", "root", "first"), "apart")
    families = components(apart.select("id", "first"), "id", "first").toDF("id", "family")
    placed = saved(apart.select("id", "root").distinct().join(families, "id"), "families")
    more = links_in_families(saved(texts.join(placed, "id").distinct(), "texts"), tokens, similar)
    roots = components(near.unionByName(more), "id", "head")
    classes = sets.select("low", "high", F.col("id").alias("node")).join(roots, "node", "left")
    return signed.join(classes, ["low", "high"], "left").groupBy("id").agg(
        F.max("n").alias("n_shingles"), F.min(F.coalesce("root", "node", "id")).alias("component_id")).withColumnRenamed("id", id_col)
