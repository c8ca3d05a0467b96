"""I-Match fingerprints: documents as the mid-frequency terms that they hold.

All steps are DataFrame functions.  Terms in a band of inverse document
frequency form the lexicon, which is divided into random subsets of several
sizes: small ones suit long documents, large ones short documents.  For each
subset, a document's distinct terms are sorted and hashed.  Equal texts have
equal fingerprints, and an edit only changes the subsets whose terms it
touches, so the share of equal hashes tells how alike two documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.sources.staged import saved

#: Subsets of LEVELS sizes, each half of the one before, and CELLS of each size.
LEVELS, CELLS = 6, 16
SUBSETS = LEVELS * CELLS
#: Hex digits of each subset's hash.
WIDTH = 4
#: Shares of all texts, families of copies counted once, that hold a term of the lexicon.  Few terms can be in so many texts:
#: at most the mean number of distinct terms over the lower share, at any number of documents.
BAND = (0.001, 0.05)
#: Lexicon rows up to which it is sent to all executors (16 bytes each).
BROADCAST_ROWS = 5_000_000


def terms(text: Column) -> Column:
    """Distinct words of a text, between ASCII white space."""
    plain = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", " " * 5)
    return F.array_distinct(F.array_remove(F.split(plain, " "), ""))


def family(text: Column) -> Column:
    """The smallest hash of a text's runs of five words, which near copies mostly share; of all words where there are fewer."""
    plain = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", " " * 5)
    words = F.array_remove(F.split(plain, " "), "")

    def least(words: Column) -> Column:
        runs = F.sequence(F.lit(0), F.size(words) - 5)
        return F.when(F.size(words) < 5, F.xxhash64(words)).otherwise(
            F.array_min(F.transform(runs, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(5)]))))

    # One more lambda, so that the words are split once.
    return F.transform(F.array(words), least)[0]


def lexicon(docs: DataFrame, text_col: str = "text", band: tuple[float, float] = BAND) -> DataFrame:
    """Words held by a share of the texts within ``band``: their hash ``term`` and random ``subset``.

    A family of copies and near copies counts as one text, each member for its
    share, so a text that very many documents repeat keeps its words.
    """
    texts = docs.select(family(F.col(text_col)).alias("family"), text_col)
    families = saved(texts.groupBy("family").agg(F.count("*").alias("members")), "families")
    n, copies = families.count(), saved(families.where("members > 1"), "copies")
    words = texts.join(copies, "family", "left").select((1 / F.coalesce("members", F.lit(1))).alias("share"), F.explode(terms(F.col(text_col))).alias("word"))
    held = words.groupBy(F.xxhash64("word").alias("term")).agg(F.round(F.sum("share"), 6).alias("n"))
    return saved(held.where((F.col("n") >= max(2, band[0] * n)) & (F.col("n") <= max(2, band[1] * n))).select("term", subset(F.col("term")).alias("subset")), "lexicon")


def subset(term: Column) -> Column:
    """Each level gets half of the terms that the levels before it left over."""
    level = sum((F.pmod(term, F.lit(2 ** i)) == 0).cast("int") for i in range(1, LEVELS))
    return level * CELLS + F.pmod(F.shiftright(term, 32), F.lit(CELLS)).cast("int")


def fingerprint(found: Column) -> Column:
    """One piece for each subset of which the text has terms: the subset, then the hash of its sorted terms.

    ``found`` is the sorted ``array<struct<subset, term>>``.
    """
    def piece(got: Column) -> Column:
        return F.when(got["subset"] < 0, "").otherwise(F.concat(
            F.lpad(F.hex(got["subset"]), 2, "0"), F.right(F.lpad(F.hex(got["hash"]), WIDTH, "0"), F.lit(WIDTH))))

    def step(got: Column, t: Column) -> Column:
        same = got["subset"] == t["subset"]
        return F.struct(t["subset"].alias("subset"), F.xxhash64(F.when(same, got["hash"]).otherwise(0), t["term"]).alias("hash"),
                        F.when(same, got["text"]).otherwise(F.concat(got["text"], piece(got))).alias("text"))

    start = F.struct(F.lit(-1).alias("subset"), F.lit(0).cast("long").alias("hash"), F.lit("").alias("text"))
    return F.aggregate(found, start, step, lambda got: F.concat(got["text"], piece(got)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets of which either document has a term; 1 for two without any."""
    def pieces(x: Column, width: int) -> Column:
        at = F.when(F.length(x) > 0, F.sequence(F.lit(1), F.length(x), F.lit(2 + WIDTH))).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.substring(x, i, F.lit(width)))

    used = F.size(F.array_union(pieces(a, 2), pieces(b, 2)))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(pieces(a, 2 + WIDTH), pieces(b, 2 + WIDTH))) / used)


def fingerprints(docs: DataFrame, keys: list[str], text_cols: list[str], words: DataFrame) -> DataFrame:
    """``keys`` with a fingerprint of each text column, named ``<column>_fingerprint``.

    ``keys`` must identify a row; rows that share them count as one document.
    ``words`` is the :func:`lexicon`.  Null and empty texts have no terms.  The
    terms are grouped by ``keys`` without a shuffle where the input is already
    partitioned by some of them.
    """
    words = F.broadcast(words) if words.count() <= BROADCAST_ROWS else words
    # One row per term and column; a row without term keeps documents that have none.
    tagged = F.concat(F.array(F.struct(F.lit(-1).alias("side"), F.lit(0).cast("long").alias("term"))), *[
        F.transform(terms(F.col(c)), lambda w: F.struct(F.lit(i).alias("side"), F.xxhash64(w).alias("term"))) for i, c in enumerate(text_cols)])
    rows = docs.select(*keys, F.inline(tagged))
    held = rows.join(words.select(F.col("term").alias("known"), "subset"), F.col("term") == F.col("known"), "left").where("side < 0 or known is not null")
    lists = held.groupBy(*keys).agg(*[F.sort_array(F.collect_set(F.when(F.col("side") == i, F.struct("subset", "term")))).alias(c) for i, c in enumerate(text_cols)])
    return lists.select(*keys, *[fingerprint(F.col(c)).alias(f"{c}_fingerprint") for c in text_cols])
