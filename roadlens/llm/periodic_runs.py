"""Periodic runs: stretches of words that repeat with a fixed period, such as looping text.

Each pair of equal words ``lag`` apart lies on the diagonal of that lag, and a
run is a diagonal on which enough words match in a row.  Only diagonals that
can end in a run are opened.  A run of the least length holds six words that
came ``lag`` words before as well, and one with a long period holds longer such
groups, so diagonals start where a whole group of words has an earlier
occurrence.  Each one's match length then tells whether it gives a run.  A text
of one word repeated a million times opens few diagonals too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm import wordhash

#: Words of the shortest run; it also has at least two periods.
LEAST = 12
RUNS = "array<struct<start:long,length:long,period:long>>"


def match_lengths(sums: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on (``a < b``), ``limit`` at most."""
    scale = wordhash.powers(wordhash.BASE, len(sums))[b - a]
    found = np.zeros(len(a), np.int64)
    step = 1 << int(limit.max(initial=0)).bit_length()
    while step:
        more = np.minimum(found + step, limit)
        same = (sums[a + more] - sums[a]) * scale == sums[b + more] - sums[b]
        found = np.where(same & (found + step <= limit), more, found)
        step >>= 1
    return found


def near_lags(key: np.ndarray, place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags below ``2 * size`` of earlier occurrences of groups of ``size`` words."""
    later, lags = [], []
    for k in range(1, 2 * size):
        lag = np.where(key[k:] == key[:-k], place[k:] - place[:-k], 2 * size)
        near = lag < 2 * size
        if not near.any():
            break
        later.append(place[k:][near])
        lags.append(lag[near])
    return np.concatenate([place[:0], *later]), np.concatenate([place[:0], *lags])


def far_lags(key: np.ndarray, place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for lags from ``size`` to below ``2 * size``, but only where a diagonal can begin.

    Occurrences at most half a group apart form a chain with a short period.
    Two chains meet on many diagonals, each of which begins at the first
    occurrence of one of the two.
    """
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (place[1:] - place[:-1] > size // 2)
    chain, first = np.cumsum(new) - 1, np.flatnonzero(new)
    later, lags = [], []
    for step in (-3, -2, -1, 1, 2, 3):
        other = chain + step
        met = (other >= 0) & (other < len(first))
        there = first[other[met]]
        same = key[there] == key[met]
        a, b = place[met][same], place[there][same]
        lag = np.abs(a - b)
        near = (lag >= size) & (lag < 2 * size)
        later.append(np.maximum(a, b)[near])
        lags.append(lag[near])
    return np.concatenate(later), np.concatenate(lags)


def find_runs(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of each run, by start and period.

    ``words`` holds the word hashes of all texts, ``counts`` the number of words of each.
    """
    ends = np.cumsum(counts)
    end, begin = np.repeat(ends, counts), np.repeat(ends - counts, counts)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * wordhash.powers(wordhash.BASE, len(words)), out=sums[1:])
    size, found = LEAST // 2, [np.zeros((3, 0), np.int64)]
    place = np.arange(len(words))
    while True:
        place = place[place + size <= end[place]]
        key = wordhash.mix((sums[place + size] - sums[place]) * wordhash.powers(wordhash.INVERSE, len(sums))[place])
        key = wordhash.mix(key + end[place].astype(np.uint64))
        order = np.argsort(key, kind="stable")
        key = key[order]
        again = np.zeros(len(key) + 1, bool)
        again[1:-1] = key[1:] == key[:-1]
        again = again[1:] | again[:-1]
        key, place = key[again], place[order][again]
        if not len(place):
            break
        later, lag = near_lags(key, place, size) if size == LEAST // 2 else far_lags(key, place, size)
        earlier = later - lag
        opens = (earlier == begin[earlier]) | (words[earlier - 1] != words[later - 1])
        later, lag, earlier = later[opens], lag[opens], earlier[opens]
        length = lag + match_lengths(sums, earlier, later, end[later] - later)
        whole = length >= np.maximum(LEAST, 2 * lag)
        found.append(np.stack([earlier, length, lag])[:, whole])
        place = np.sort(place)
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    # A multiple of a run's period gives the same stretch again.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse(text: bytes, runs: np.ndarray) -> bytes:
    """The words of ``text``, one space apart, with only the first period of each run."""
    words = text.split()
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` for each row: its periodic runs, and its text without their repeats.

    A run has at least ``LEAST`` words and two periods, and no neighbouring
    word continues it.  Words are numbered from 0 and lie between ASCII white
    space.  Null and empty texts have no runs and an empty rest.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = wordhash.utf8(batch.column(1))
            for i, j in wordhash.slices(bounds):
                hashes, _, _, counts = wordhash.words(data, bounds[i:j + 1])
                start, length, period = find_runs(hashes, counts)
                firsts = np.cumsum(counts) - counts
                cuts = np.append(np.searchsorted(start, firsts), len(start))
                runs = np.stack([start - np.repeat(firsts, np.diff(cuts)), length, period], axis=1)
                rest = [collapse(data[bounds[i + k]:bounds[i + k + 1]].tobytes(), runs[cuts[k]:cuts[k + 1]]) for k in range(j - i)]
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(c), pa.int64()) for c in runs.T], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), lists, pa.array(rest, pa.binary()).cast(pa.string())],
                                                 [id_col, "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {kind}, runs {RUNS}, collapsed string")
