"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist for documents, not for words, so word labels are derived: in a
toxic document, the words that occur in many different contexts of toxic
documents and hardly in others, or share their first letters with such words.  A two-state chain is trained on them.  Its
forward-backward marginals give each word's chance of being toxic; their sum
and maximum give the document's score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm import wordhash

#: At most so many labelled documents of each class are fitted on.
SAMPLE = 1000
#: At most so many chains of these documents train the chain's weights.
CHAINS = 8000
#: Words per chain; longer texts are cut into as many chains as they need.
LENGTH = 32
#: A seed word has so many different words before it in toxic documents (at least, and
#: as a share of these documents), and is so many times as common there as in the others.
CONTEXTS, SHARE, RATIO = 8, 0.05, 12
REJECT = 0.7
#: Beginnings of words, in UTF-8 bytes, that can mark toxic words as the whole word can.
PREFIXES = (8, 7, 6, 5, 4)


def terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and its beginnings, without case and punctuation; see :func:`wordhash.words`."""
    return wordhash.words(data, bounds, wordhash.PUNCTUATION, wordhash.FOLDED, PREFIXES)


@dataclass
class Model:
    """``words``: sorted hashes of the seed terms; feature 0 stands for any other word."""

    words: np.ndarray
    emission: np.ndarray
    near: np.ndarray
    transition: np.ndarray
    start: np.ndarray
    document: np.ndarray

    def features(self, hashes: np.ndarray) -> np.ndarray:
        """The seed term of each word: itself, else its longest beginning that is one."""
        found = np.zeros(len(hashes), np.int64)
        for term in hashes.T if len(self.words) else ():
            at = np.minimum(np.searchsorted(self.words, term), len(self.words) - 1)
            found = np.where((found == 0) & (self.words[at] == term), at + 1, found)
        return found


def potentials(model: Model, x: np.ndarray) -> np.ndarray:
    """Log potentials ``(chains, words, 2)``: a word's own weight and those of its neighbours."""
    score = model.emission[x]
    score[:, 1:] += model.near[np.minimum(x[:, :-1], 1)]
    score[:, :-1] += model.near[np.minimum(x[:, 1:], 1)]
    return score


def marginals(model: Model, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State marginals ``(chains, words, 2)`` and summed transition marginals, by forward-backward.

    ``real`` marks the words of each chain; the rest is padding at its end.
    """
    score, (n, length) = potentials(model, x), x.shape
    moves = np.exp(model.transition)
    local = np.exp(score - score.max(axis=2, keepdims=True))
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] * np.exp(model.start)
    ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ moves) * local[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (back[:, t + 1] * local[:, t + 1]) @ moves.T
        back[:, t] = np.where(real[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
    state = ahead * back
    state /= state.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * moves * (local * back)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return state * real[..., None], (pairs * real[:, 1:, None, None]).sum(axis=(0, 1))


def seeds(hashes: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Terms that mark toxic documents, judged by the different words before them.

    Copies of one document repeat the same contexts, so a family of copies
    with one label can't make its whole vocabulary toxic.
    """
    label = np.repeat(toxic == 1, counts)
    before = np.append(np.uint64(0), hashes[:-1, 0]) if len(hashes) else hashes[:, 0]
    least, share = max(CONTEXTS, SHARE * toxic.sum()), max(toxic.sum(), 1) / max((1 - toxic).sum(), 1)
    found = []
    for term in hashes.T:
        known, times = np.unique(term[label & (term > 0)], return_counts=True)
        known = known[times >= least]
        contexts = []
        for side in (label, ~label):
            held = side & np.isin(term, known)
            _, first = np.unique(wordhash.mix(term[held]) + before[held], return_index=True)
            contexts.append(np.bincount(np.searchsorted(known, term[held][first]), minlength=len(known)))
        found.append(known[(contexts[0] >= least) & (contexts[0] >= RATIO * share * (contexts[1] + 0.5))])
    return np.unique(np.concatenate(found))


def chains(features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts each text's words into chains: word positions, which of them are real, and the text of each chain."""
    per_text = -(-counts // LENGTH)
    text = np.repeat(np.arange(len(counts)), per_text)
    order = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    first = (np.cumsum(counts) - counts)[text] + order * LENGTH
    at = first[:, None] + np.arange(LENGTH)
    real = at < np.cumsum(counts)[text][:, None]
    return np.where(real, at, 0), real, text


def evidence(model: Model, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Per text, the expected number and the highest chance of toxic words; byte spans of likely toxic words.

    A chain without seed words has the same marginals as any other such chain
    of its length, so these are computed once.
    """
    hashes, begin, end, counts = terms(data, bounds)
    found = model.features(hashes)
    at, real, text = chains(found, counts)
    x = np.where(real, found[at], 0)
    plain = np.zeros((LENGTH, LENGTH), np.int64)
    idle = marginals(model, plain, np.tri(LENGTH, dtype=bool))[0][..., 1]
    used = real.sum(axis=1)
    total, most = idle.sum(axis=1)[used - 1], idle.max(axis=1)[used - 1]
    hot = np.flatnonzero(x.any(axis=1))
    spans: list[np.ndarray] = [np.zeros((0, 2), np.int64)] * len(counts)
    if len(hot):
        p = marginals(model, x[hot], real[hot])[0][..., 1]
        total[hot], most[hot] = p.sum(axis=1), p.max(axis=1)
        row, col = np.nonzero(p >= 0.5)
        where, owner = at[hot[row], col], text[hot[row]]
        for one in np.unique(owner):
            mine = where[owner == one]
            spans[one] = np.stack([begin[mine], end[mine]], axis=1)
    out = np.zeros((len(counts), 2))
    np.add.at(out[:, 0], text, total)
    np.maximum.at(out[:, 1], text, most)
    return out, spans


def document_features(found: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(found)), found[:, 1], np.log1p(found[:, 0])], axis=1)


def fit(texts: list[str], toxic: np.ndarray, weights: np.ndarray, steps: int = 150) -> Model:
    """Fits the chain on derived word labels, then the document score on the marginals.

    ``weights`` restores the classes' true shares, from which the sample departs.
    """
    data, bounds = wordhash.utf8(pa.array(texts, pa.large_string()))
    hashes, _, _, counts = terms(data, bounds)
    words = seeds(hashes, counts, toxic)
    model = Model(words, np.zeros((len(words) + 1, 2)), np.zeros((2, 2)), np.zeros((2, 2)), np.zeros(2), np.zeros(3))
    found = model.features(hashes)
    del hashes
    at, real, text = chains(found, counts)
    x = np.where(real, found[at], 0)
    chosen = np.flatnonzero(x.any(axis=1) | (np.arange(len(x)) % 50 == 0))
    chosen = np.random.default_rng(5).permutation(chosen)[:CHAINS]
    if len(chosen):
        x, real, y = x[chosen], real[chosen], ((x[chosen] > 0) & (toxic[text[chosen]] == 1)[:, None]).astype(int)
        target = np.eye(2)[y] * real[..., None]
        moved = np.zeros((2, 2))
        np.add.at(moved, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), 1)
        sizes = max(real.sum(), 1)
        seen = {k: [np.zeros_like(getattr(model, k)) for _ in range(2)] for k in ("emission", "near", "transition", "start")}
        for step in range(1, steps + 1):
            state, pairs = marginals(model, x, real)
            error = target - state
            slope = {k: np.zeros_like(getattr(model, k)) for k in seen}
            np.add.at(slope["emission"], x, error)
            np.add.at(slope["near"], np.minimum(x[:, :-1], 1), error[:, 1:])
            np.add.at(slope["near"], np.minimum(x[:, 1:], 1), error[:, :-1])
            slope["transition"], slope["start"] = moved - pairs, error[:, 0].sum(axis=0)
            for k, (mean, square) in seen.items():
                g = slope[k] / sizes - 1e-6 * getattr(model, k)
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                getattr(model, k)[...] += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    parts = [evidence(model, data, bounds[i:j + 1])[0] for i, j in wordhash.slices(bounds, wordhash.SEGMENT)]
    held = document_features(np.concatenate([np.zeros((0, 2)), *parts]))
    for _ in range(30):
        p = 1 / (1 + np.exp(-held @ model.document))
        curve = (held * (weights * p * (1 - p))[:, None]).T @ held + 1e-2 * np.eye(3)
        model.document += np.linalg.solve(curve, held.T @ (weights * (toxic - p)) - 1e-2 * model.document)
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample: int = SAMPLE) -> Model:
    """Fits a model on up to ``sample`` different labelled documents of each class, chosen by a hash of their ids."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(label_col).cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    # Hashes are spread evenly, so far more than ``sample`` of a class lie below its cut.
    cuts = {y: min(2 ** 63 - 1, 2 ** 64 * (2 * sample + 100) // n - 2 ** 63) for y, n in sizes.items()}
    low = known.where(F.xxhash64("id") <= F.when(F.col("toxic") == 1, cuts.get(1, 0)).otherwise(cuts.get(0, 0)))
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "id")
    chosen = low.withColumn("at", F.row_number().over(order)).where(F.col("at") <= sample).select("id", "toxic")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").toArrow().to_pandas().drop_duplicates("text").sort_values("id", kind="stable")
    toxic, many = rows["toxic"].to_numpy(np.int64), Counter(rows["toxic"])
    weights = np.array([sizes[y] / many[y] for y in toxic], float)
    return fit(rows["text"].tolist(), toxic, weights / weights.mean() if len(weights) else weights)


def toxic_spans(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, spans)`` per row: the chance that the document is toxic, and its toxic words.

    Spans are code points, end exclusive.  Null and empty texts have no spans
    and the score of a text without evidence.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = wordhash.utf8(batch.column(1))
            for i, j in wordhash.slices(bounds):
                found, spans = evidence(model, data, bounds[i:j + 1])
                p = 1 / (1 + np.exp(-document_features(found) @ model.document))
                texts = []
                for row, one in enumerate(spans):
                    if len(one):
                        # Code points before a byte: all bytes but continuation bytes.
                        before = np.cumsum((data[bounds[i + row]:bounds[i + row + 1]] & 0xC0) != 0x80)
                        one = before[one - bounds[i + row] - 1] * (one > bounds[i + row])
                    texts.append([{"start": int(a), "end": int(b)} for a, b in one])
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(p), pa.array(texts, kind)], [id_col, "score", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double, spans array<struct<start:long,end:long>>")


def keep_clean(docs: DataFrame, model: Model, text_col: str = "text", reject: float = REJECT) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``reject``, unchanged, in one pass and without a shuffle."""
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = wordhash.utf8(batch.column(place))
            for i, j in wordhash.slices(bounds):
                p = 1 / (1 + np.exp(-document_features(evidence(model, data, bounds[i:j + 1])[0]) @ model.document))
                yield batch.slice(i, j - i).filter(pa.array(p < reject))

    return docs.mapInArrow(keep, docs.schema)
