"""Prepares a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  Its
result is written and read again before the next stage, which so works on
everything that was kept.  ``folder`` holds the tables beside the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import decontamination, mixing, near_duplicates, queries, token_files, toxicity
from roadlens.llm.tables import read
from roadlens.sources.staged import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the toxicity model rejects."""
    model = toxicity.train(docs, read(spark, folder, "labels"))
    return toxicity.keep_clean(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of exact and near copies: the one with the smallest id.

    Of rows that share an id, one stays.  Rows without an id stay.
    """
    classes = near_duplicates.near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    keys = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    repeated = saved(keys, "repeated")
    kept = docs.join(classes, "doc_id", "left_semi")
    once = kept.join(repeated, "doc_id", "left_anti")
    first = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(first).unionByName(docs.where("doc_id is null"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a passage of the benchmark.  Each row counts by its id and text, also without an id."""
    def key(id: str, text: str) -> Column:
        return F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("content"))

    rows = docs.select(key("doc_id", "text").alias("leaked"), "text")
    found = decontamination.benchmark_passages(rows, read(spark, folder, "benchmark"), "leaked").select("leaked").distinct()
    return docs.join(found, key("doc_id", "text") == found["leaked"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Brings the sources to their target shares: each document holds the words that the mix takes of it."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the corpus as token-id files and returns what was read back from them."""
    return token_files.token_files(docs, queries.tokenizer_path("word_bpe_49k.json"), queries.END_ID, by_word=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder`` and returns the last one's result."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
