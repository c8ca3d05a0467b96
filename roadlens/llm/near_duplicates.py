"""Near-duplicate documents: consistent weighted sampling over TF-IDF shingles.

Each document is the weighted set of its runs of five words.  Improved
consistent weighted sampling draws samples that two documents share with a
probability equal to their weighted Jaccard similarity.  Bands of samples
propose pairs, which are then compared exactly.  Where several groups share a
band, their documents are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm import wordhash
from roadlens.llm.blocks import Tokens, links_in_families
from roadlens.operators.graph import components
from roadlens.sources.staged import saved

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 10, 3
#: Shingles are counted in this many hashed slots.  The table stays this small at any
#: number of documents: only shingles found in a few percent of them stand out.
SLOTS = 1 << 14
#: Of the samples, so many agree for all but 2 in 10,000 pairs at the similarity sought.
LEAST_EQUAL = 15
VARIATES = 1 << 16


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles (44-bit hashes, ascending by text), their counts, and distinct ones per text."""
    hashes, _, _, counts = wordhash.words(data, bounds)
    found, per_text = wordhash.shingles(hashes, counts, WORDS)
    rows = np.repeat(np.arange(len(per_text), dtype=np.uint64), per_text)
    keys, times = np.unique((rows << np.uint64(44)) | (found >> np.uint64(20)), return_counts=True)
    sizes = np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=len(per_text))
    return keys & np.uint64((1 << 44) - 1), times, sizes


def slots(shingles: np.ndarray, size: int = SLOTS) -> np.ndarray:
    return (shingles & np.uint64(size - 1)).astype(np.int64)


def frequencies(docs: DataFrame, text_col: str, size: int = SLOTS) -> tuple[np.ndarray, int]:
    """In how many documents each of ``size`` slots has a shingle, and the number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(size, np.int64), 0
        for batch in batches:
            data, bounds = wordhash.utf8(batch.column(0))
            for i, j in wordhash.slices(bounds):
                found, _, sizes = shingle_sets(data, bounds[i:j + 1])
                seen = np.unique(np.repeat(np.arange(len(sizes)), sizes) * size + slots(found, size))
                np.add.at(total, seen % size, 1)
                rows += j - i
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(total[held], rows))], ["slot", "n"])

    rows = docs.select(text_col).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    slot, n = rows["slot"].to_numpy(), rows["n"].to_numpy()
    frequency = np.zeros(size, np.int32)
    frequency[slot[slot >= 0]] = n[slot >= 0]
    return frequency, int(n[slot < 0].sum())


def shingle_weights(docs: DataFrame, text_col: str) -> np.ndarray:
    """Inverse document frequency of each slot, over all documents.

    The square root keeps a large family of near copies from lowering the
    weight of its own shingles so far that its members look unlike.
    """
    frequency, documents = frequencies(docs, text_col)
    return np.sqrt(1 + np.log((1 + documents) / (1 + frequency))).astype(np.float32)


def sample(found: np.ndarray, weights: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """``k`` consistent weighted samples of each text with shingles, as 32-bit values."""
    held = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[held]
    lengths, logs = sizes[held], np.log(weights)
    out = np.zeros((len(sizes), k), np.int32)
    draw = np.random.default_rng(2024)
    for i in range(k):
        r, c = (draw.gamma(2, 1, VARIATES).astype(np.float32) for _ in range(2))
        beta, odd = draw.random(VARIATES, np.float32), np.uint64(int(draw.integers(1, 1 << 62)) * 2 + 1)
        at = ((found * odd) >> np.uint64(48)).astype(np.int64)
        step = r[at]
        level = np.floor(logs / step + beta[at])
        cost = np.log(c)[at] - step * (level - beta[at] + 1)
        least = np.minimum.reduceat(cost, starts)
        winner = np.flatnonzero(cost == np.repeat(least, lengths))
        # Ties go to the smallest shingle, which comes first.
        winner = winner[np.searchsorted(winner, starts)]
        out[held, i] = (wordhash.mix(found[winner] * odd + level[winner].astype(np.int64).astype(np.uint64)) >> np.uint64(33)).astype(np.int32)
    return out


def signatures(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(id, digest, samples)`` of ``(id, digest, text)``; texts without words have null samples."""
    k = BANDS * ROWS

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = wordhash.utf8(batch.column(2))
            for i, j in wordhash.slices(bounds):
                found, times, sizes = shingle_sets(data, bounds[i:j + 1])
                drawn = sample(found, weights[slots(found)] * times.astype(np.float32), sizes, k) if len(found) else np.zeros((j - i, k), np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, (j - i) * k + 1, k, dtype=np.int32)), pa.array(drawn.ravel()), mask=pa.array(sizes == 0))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i), lists], ["id", "digest", "samples"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, digest string, samples array<int>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """The ``(id, head)`` whose whole texts have a weighted Jaccard similarity of ``threshold``."""
    def keyed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, times, sizes = shingle_sets(data, bounds)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        return (rows.astype(np.uint64) << np.uint64(44)) | found, times * weights[slots(found)], rows

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data, bounds), (others, ends) = wordhash.utf8(batch.column(2)), wordhash.utf8(batch.column(3))
            keep = np.zeros(batch.num_rows, bool)
            for i, j in wordhash.slices(bounds + ends):
                (x, p, rows), (y, q, other_rows) = keyed(data, bounds[i:j + 1]), keyed(others, ends[i:j + 1])
                _, at, other_at = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                shared = np.bincount(rows[at], np.minimum(p[at], q[other_at]), j - i)
                whole = np.bincount(rows, p, j - i) + np.bincount(other_rows, q, j - i)
                keep[i:j] = shared >= threshold * (whole - shared) - 1e-6
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["id", "head"]).filter(pa.array(keep))

    kind = pairs.schema["id"].dataType.simpleString()
    both = pairs.join(texts, "id").join(texts.select(F.col("id").alias("head"), F.col("text").alias("other")), "head")
    return both.select("id", "head", "text", "other").mapInArrow(compare, f"id {kind}, head {kind}")


def weighted_tokens(weights: np.ndarray) -> Tokens:
    """Shingles with their weights, each as often as its text has it."""
    def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, times, sizes = shingle_sets(data, bounds)
        turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        return np.repeat(found, times) + (turn.astype(np.uint64) << np.uint64(44)), np.repeat(weights[slots(found)], times), np.bincount(
            rows, times, len(sizes)).astype(np.int64)
    return tokens


def links(signed: DataFrame, docs: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """Verified ``(id, head)`` links that join all similar texts with a band in common.

    The members of a bucket are first compared with one of them, the head: the
    one with the most neighbours, likely the text the others were copied
    from.  That joins large families without all their pairs.  Where a bucket
    then still holds members of two groups, these are compared in blocks.
    """
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.slice("samples", i * ROWS + 1, ROWS)))
    members = signed.where("samples is not null").select("id", "samples", bands.alias("bands"))
    entries = members.select("id", F.explode("bands").alias("key"))
    crowded = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = saved(entries.join(crowded, "key"), "entries")
    ranks = saved(entries.groupBy("id").agg(F.sum("n").alias("rank")), "ranks")
    side = saved(signed.join(ranks.select("id"), "id", "left_semi").select("id", "samples"), "samples")
    texts = saved(docs.join(ranks.select("id"), "id", "left_semi").select("id", "text"), "texts")
    heads = entries.join(ranks, "id").groupBy("key").agg(F.max(F.struct("rank", "id"))["id"].alias("head"))
    pairs = entries.join(heads, "key").where("id <> head").select("id", "head").distinct()
    agree = F.size(F.filter(F.zip_with("samples", "others", lambda x, y: x == y), lambda same: same))

    def similar(pairs: DataFrame) -> DataFrame:
        close = pairs.join(side, "id").join(side.toDF("head", "others"), "head").where(agree >= LEAST_EQUAL).select("id", "head")
        return similar_pairs(close, texts, weights, threshold)

    roots = components(saved(similar(pairs), "links"), "id", "head")
    placed = saved(entries.join(roots.withColumnRenamed("node", "id"), "id", "left").select("key", "id", F.coalesce("root", "id").alias("root")), "placed")
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("id").alias("first")).where("low < high")
    apart = saved(placed.join(mixed, "key").select("id", "root", "first").distinct(), "apart")
    families = components(apart.select("id", "first"), "id", "first").toDF("id", "family")
    rows = apart.select("id", "root").distinct().join(families, "id").join(texts, "id")
    more = links_in_families(rows, weighted_tokens(weights), lambda shared, a, b: shared >= threshold * (a + b - shared) - 1e-4)
    return roots.where("node <> root").toDF("id", "head").unionByName(more)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = SIMILARITY) -> DataFrame:
    """``(id, class_id)`` for each document id: the smallest id of its group of near copies.

    Documents with equal texts, and those linked by a weighted Jaccard
    similarity of ``threshold`` or more, form a group.  A null text counts as
    empty; texts without words only match equal texts.  Rows with a null id are left out,
    repeated ids give one row (the smallest class of their texts).
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id is not null")
    weights = shingle_weights(rows, "text")
    signed = saved(signatures(rows.select("id", F.md5("text").alias("digest"), "text"), weights), "signed")
    firsts = signed.groupBy("digest").agg(F.min("id").alias("id"), F.first("samples").alias("samples"))
    # A repeated id can stand for several texts; links then hold for the id.
    firsts = firsts.groupBy("id").agg(F.max("samples").alias("samples"))
    edges = saved(links(firsts, rows, weights, threshold).distinct(), "edges")
    roots = components(edges, "id", "head")
    classes = signed.groupBy("digest").agg(F.min("id").alias("node")).join(roots, "node", "left")
    return signed.select("id", "digest").join(classes, "digest").groupBy("id").agg(
        F.min(F.coalesce("root", "node")).alias("class_id")).withColumnRenamed("id", id_col)
