"""Benchmark passages inside documents: windows laid by shared runs of words, exact check.

All steps are DataFrame functions.  A document's window is as long as a
benchmark item and lies where the two share at least one run of five words;
any window similar to an item does.  Each window is compared with every item
that it shares a run with, by weighted shingle similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.sources.staged import saved

WORDS = 5
SIMILARITY = 0.8
#: Shingle rows of the benchmark up to which they are sent to all executors (about 50 bytes each).
BROADCAST_ROWS = 2_000_000


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word, in order."""
    plain = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", " " * 5)
    return F.transform(F.array_remove(F.split(plain, " "), ""), lambda w: F.xxhash64(w))


def with_shingles(texts: DataFrame) -> DataFrame:
    """One row for each run of five of ``words``: its position ``i`` and hash ``shingle``."""
    runs = texts.select("*", F.posexplode("words").alias("i", "word")).where(F.col("i") <= F.size("words") - WORDS)
    return runs.withColumn("shingle", F.xxhash64(*[F.get("words", F.col("i") + j) for j in range(WORDS)])).drop("word")


def shingles(words: Column) -> Column:
    """The same hashes as an array, for single windows."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - WORDS), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(WORDS)]))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """``(id, item, start_word, n_words, similarity)`` of each benchmark item found in a document.

    Similarity is the weight of the shared shingles over the mean weight of
    both sides' shingles; a shingle that several item texts share weighs less.  The
    best window counts.  Null and empty texts hold nothing; items under five
    words are too short to tell and are never found.  Rows with equal ids
    count as one document.
    """
    items = benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("words")).where(
        F.size("words") >= WORDS).withColumn("same", F.xxhash64("words")).distinct()
    known = with_shingles(items).select("item", F.size("words").alias("length"), F.col("i").alias("at"), "shingle", "same")
    shared = known.groupBy("shingle").agg(F.count_distinct("same").alias("items"))
    weighed = known.join(shared, "shingle").groupBy("item", "length", "shingle").agg(F.first("items").alias("items"))
    weight = 1 / F.col("items")
    whole = weighed.groupBy("item").agg(F.sum(weight).alias("whole"))
    items = saved(weighed.join(whole, "item").select("item", "shingle", weight.alias("weight"), "whole"), "items")
    places = known.select("shingle", "at", "length").distinct()
    places = F.broadcast(places) if places.count() <= BROADCAST_ROWS else places
    items = F.broadcast(items) if items.count() <= BROADCAST_ROWS else items

    texts = docs.select(F.col(id_col).alias("id"), word_hashes(F.col(text_col)).alias("words"))
    runs = with_shingles(texts)
    begin = F.greatest(F.lit(0), F.least(F.col("i") - F.col("at"), F.size("words") - F.col("length")))
    windows = runs.join(places, "shingle").select("id", begin.alias("start"), "length", "words").select(
        "id", "start", F.slice("words", F.col("start") + 1, F.col("length")).alias("window")).distinct()
    own = F.array_distinct(shingles(F.col("window")))
    # Rows with equal ids can have different windows at one place, which the hash tells apart.
    windows = saved(windows.select("id", "start", F.size("window").alias("length"), F.xxhash64("window").alias("hash"), own.alias("own")), "windows")
    met = windows.select("id", "start", "length", "hash", F.size("own").alias("size"), F.explode("own").alias("shingle")).join(items, "shingle")
    measured = met.groupBy("id", "item", "start", "length", "hash", "size", "whole").agg(F.sum("weight").alias("shared"), F.count("*").alias("both")).withColumn(
        "others", F.col("size") - F.col("both"))
    similarity = 2 * F.col("shared") / (F.col("whole") + F.col("shared") + F.col("others"))
    best = measured.select("id", "item", F.struct(similarity.alias("s"), (-F.col("start")).alias("at"), "length").alias("m")).where(
        F.col("m.s") >= threshold).groupBy("id", "item").agg(F.max("m").alias("m"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("m.at")).alias("start_word"),
                       F.col("m.length").alias("n_words"), F.col("m.s").alias("similarity"))
