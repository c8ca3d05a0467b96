"""Ready-made queries ``(spark, folder) -> DataFrame`` over a folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (
    decontamination, mixing, near_duplicates, ngram_join, periodic_runs, personal_data, ranked_search, repeats, token_counts, token_files, toxicity,
)
from roadlens.llm.tables import read

#: The end-of-document id appended by :func:`token_id_files`.
END_ID = 2


def tokenizer_path(name: str) -> str:
    """A public tokenizer's file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of exact and near copies, to keep one document per group."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with its place and similarity."""
    return decontamination.benchmark_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, against the source's target."""
    rows, pieces = mixing.mix(read(spark, folder, "documents"))
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return rows.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes all documents into token-id files and checks them by reading each one back."""
    return token_files.token_files(read(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), END_ID, by_word=True)


def held_out() -> Column:
    """True for the third of the documents whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score and decision, with the number of toxic words found."""
    docs = read(spark, folder, "documents")
    model = toxicity.train(docs, read(spark, folder, "labels").where(~held_out()))
    return toxicity.toxic_spans(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= toxicity.REJECT).cast("int").alias("predicted"), F.size("spans").alias("n_toxic_words"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of each document, to plan a training run's size."""
    return token_counts.token_counts(read(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts by kind, and all spans as text."""
    docs = read(spark, folder, "documents")
    found = personal_data.personal_spans(docs, personal_data.train(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["base"])
    counts = [F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages that occur more than once, with a hash of the rest."""
    rest = repeats.remove_repeats(read(spark, folder, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its longest one, and hashes of all runs and of the text without repeats."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("run"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = F.col("run.length"), -F.col("run.period")
    return rows.select("doc_id", "n_runs", (-F.col("run.start")).alias("start"), length.alias("length"), period.alias("period"),
                       F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item's words best, to see what the corpus knows of it."""
    return ranked_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of distinct five-word runs, and its group of documents that share most of them."""
    return ngram_join.ngram_join(read(spark, folder, "documents"))
