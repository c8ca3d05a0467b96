"""Ranked lexical search: the best documents for each query text, term by term.

One pass over the documents counts in how many each query term occurs, another
scores them.  Each task indexes its documents piece by piece and works through
a query's terms from the rarest on.  A document gets an accumulator when its
first term is met.  Once the terms that are left can't lift a new document to
the query's best scores so far, no more accumulators are created, and those
that exist are completed exactly.  Queries come in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm import wordhash

BEST = 20
#: Queries that are sent to all tasks at once.
QUERIES = 5000
#: Bytes of text that are indexed at once.
PIECE = 16 * wordhash.SEGMENT
#: A term's weight grows with its rarity.  A score's saturation depends on the text's length.
WEIGHT, SCALE, SATURATION, LENGTH_SHARE = 1000, 1_000_000_000, 12, 25


def terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms (letters, digits and all beyond ASCII; capitals A-Z as small ones), and their number per text."""
    hashes, _, _, counts = wordhash.words(data, bounds, wordhash.PUNCTUATION, wordhash.FOLDED)
    return hashes, counts


def known_terms(hashes: np.ndarray, counts: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term (its place in ``known``), text and number of occurrences, by term and text."""
    at = np.searchsorted(known, hashes)
    held = known[np.minimum(at, len(known) - 1)] == hashes
    pairs, times = np.unique(at[held] * len(counts) + np.repeat(np.arange(len(counts)), counts)[held], return_counts=True)
    return pairs // len(counts), pairs % len(counts), times


def corpus_counts(docs: DataFrame, text_col: str, known: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each of ``known``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 2, np.int64)
        for batch in batches:
            data, bounds = wordhash.utf8(batch.column(0))
            for i, j in wordhash.slices(bounds):
                hashes, counts = terms(data, bounds[i:j + 1])
                total[:-2] += np.bincount(known_terms(hashes, counts, known)[0], minlength=len(known))
                total[-2:] += np.count_nonzero(counts), counts.sum()
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    rows = docs.select(text_col).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(known) + 2, np.int64)
    total[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


def best_of_piece(query: tuple[np.ndarray, np.ndarray], firsts: np.ndarray, texts: np.ndarray, parts: np.ndarray,
                  tops: np.ndarray, sums: np.ndarray, least: int, best: int) -> np.ndarray:
    """Texts that can be among the query's best, with their exact scores in ``sums``.

    ``query`` has terms, rarest first, and the weight of each.  ``firsts`` says
    where a term's entries begin in ``texts`` and ``parts``; ``tops`` is its largest part.
    """
    places, weights = query
    present = firsts[places + 1] > firsts[places]
    places, weights = places[present], weights[present]
    left = np.append(np.cumsum((weights * tops[places])[::-1])[::-1], 0)
    sums[:] = 0
    growing, met, bar = True, 0, least
    for k, (term, weight) in enumerate(zip(places, weights)):
        mine = slice(firsts[term], firsts[term + 1])
        there, gain = texts[mine], weight * parts[mine]
        if growing and left[k] < bar:
            growing = False
        if not growing:
            old = sums[there] > 0
            there, gain = there[old], gain[old]
        sums[there] += gain
        if growing:
            met += len(there)
            if met >= best and left[k + 1] >= bar:
                # Partial scores only grow, so the best ones so far are a bar already.
                bar = max(bar, int(np.partition(sums, -best)[-best]) if len(sums) >= best else 0)
    return np.flatnonzero(sums >= max(bar, 1))


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text", best: int = BEST) -> DataFrame:
    """``(query, rank, id, score)``: the ``best`` documents of each query with a score above 0.

    Equal scores are ranked by id.  Null and empty texts have no terms.  Rows
    without an id count for the statistics but are never returned.  Several
    texts of one query id are searched for together, repeated rows once.
    """
    rows = queries.where(F.col(query_col).isNotNull()).select(F.col(query_col).alias("query"), F.coalesce(query_text_col, F.lit("")).alias("text")).distinct()
    blocks = max(1, -(-rows.select("query").distinct().count() // QUERIES))
    found = [search_block(docs, rows.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == b), id_col, text_col, best) for b in range(blocks)]
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), id_col)
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("query").alias(query_col), "rank", id_col, "score")


def search_block(docs: DataFrame, rows: DataFrame, id_col: str, text_col: str, best: int) -> DataFrame:
    """Candidates ``(query, id, score)`` of some queries: all of their best documents, and few others."""
    table = rows.toArrow()
    names, at = np.unique(table["query"].to_numpy(), return_inverse=True)
    hashes, counts = terms(*wordhash.utf8(table["text"].combine_chunks()))
    known = np.unique(hashes)
    schema = f"query {rows.schema['query'].dataType.simpleString()}, `{id_col}` {docs.schema[id_col].dataType.simpleString()}, score long"
    if not len(known):
        return docs.sparkSession.createDataFrame([], schema)
    texts, words, held = corpus_counts(docs, text_col, known)
    rarity = np.array([math.floor(WEIGHT * math.log((2 * texts + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    pairs, times = np.unique(np.repeat(at, counts) * len(known) + np.searchsorted(known, hashes), return_counts=True)
    asked = []
    for q in range(len(names)):
        mine = slice(*np.searchsorted(pairs, [q * len(known), (q + 1) * len(known)]))
        place = pairs[mine] % len(known)
        order = np.argsort(held[place], kind="stable")
        asked.append((place[order], (rarity[place] * times[mine])[order]))
    names = pa.array(names, table.schema.field("query").type)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The scores that a document must reach to be among a query's best of this task.
        scores = np.zeros((len(asked), best), np.int64)
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            data, bounds = wordhash.utf8(batch.column(1))
            for i, j in wordhash.slices(bounds, PIECE):
                hashes, counts = terms(data, bounds[i:j + 1])
                term, text, times = known_terms(hashes, counts, known)
                length = 100 - LENGTH_SHARE + (LENGTH_SHARE * counts * texts) // max(words, 1)
                parts = (SCALE * times) // (1000 * times + SATURATION * length[text])
                firsts = np.searchsorted(term, np.arange(len(known) + 1))
                tops = np.zeros(len(known), np.int64)
                np.maximum.at(tops, term, parts)
                sums, ids = np.zeros(j - i, np.int64), batch.column(0).slice(i, j - i)
                number, place, value = [], [], []
                for q, query in enumerate(asked):
                    good = best_of_piece(query, firsts, text, parts, tops, sums, int(scores[q, 0]), best)
                    if len(good) > best:
                        bar = np.partition(sums[good], -best)[-best]
                        good = good[sums[good] >= bar]
                    if len(good):
                        # Copies have equal scores: the smallest ids count.
                        order = pa.RecordBatch.from_arrays([pa.array(-sums[good]), ids.take(pa.array(good))], ["s", "id"]).sort_by([("s", "ascending"), ("id", "ascending")])
                        mine = pa.array(-order.column(0).to_numpy()[:best])
                        number.append(np.full(len(mine), q))
                        place.append(order.column(1)[:best])
                        value.append(mine)
                        scores[q] = np.sort(np.concatenate([scores[q], mine.to_numpy()]))[-best:]
                if number:
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(np.concatenate(number))), pa.concat_arrays(place), pa.concat_arrays(value)], ["query", id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(score, schema)
