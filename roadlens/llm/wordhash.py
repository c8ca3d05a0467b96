"""64-bit hashes of the words and word shingles of Arrow text columns, with numpy.

A word's hash is a polynomial over its bytes modulo 2**64.  Prefix sums give
the hash of every word of a batch in a few passes, whatever the texts'
lengths; long batches are worked through in segments to bound memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Separators for words stripped of ASCII punctuation; bytes of other scripts belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
#: The same codes with ASCII capitals equal to small letters.
FOLDED = CODES.copy()
FOLDED[65:91] = CODES[97:123]
SHINGLE = np.random.default_rng(11).integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SEGMENT + 4096), base, np.uint64)
        have[0] = 1
        have = _powers[base] = np.cumprod(have)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each hash over all its 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


def slices(bounds: np.ndarray, size: int = 4 * SEGMENT) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``size`` bytes each, and at least one row."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, min(end, rows)
        row = end


def words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACES,
          codes: np.ndarray = CODES, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte (within ``data``) of each word, and the number of words per text.

    With ``prefixes``, the hashes have a second axis: the word, then its first
    so many bytes for each of them, 0 where the word is no longer than that.
    """
    first, last = int(bounds[0]), int(bounds[-1])
    found, low = [], first
    while low < last:
        high = min(low + SEGMENT, last)
        if high < last:
            # A segment ends where a word does: at a separator or at the end of a text.
            edge = bounds[np.searchsorted(bounds, high)]
            gap = high
            while gap < edge and not separators[data[gap:gap + SEGMENT]].any():
                gap += SEGMENT
            high = int(min(edge, gap + separators[data[gap:gap + SEGMENT]].argmax() if gap < edge else edge))
        part = data[low:high]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~separators[part]
        cut = np.zeros(len(part) + 1, bool)
        near = bounds[np.searchsorted(bounds, low):np.searchsorted(bounds, high, "right")]
        cut[near - low] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * powers(BASE, len(part)), out=sums[1:])
        scale = powers(INVERSE, len(part) + 1)[starts]
        hashes = mix((sums[ends] - sums[starts]) * scale)
        if prefixes:
            cuts = [np.where(starts + k < ends, mix((sums[np.minimum(starts + k, ends)] - sums[starts]) * scale) ^ np.uint64(k), np.uint64(0)) for k in prefixes]
            hashes = np.stack([hashes, *cuts], axis=1)
        found.append((hashes, starts + low, ends + low))
        low = high
    if not found:
        empty = np.zeros(0, np.int64)
        return np.zeros((0, 1 + len(prefixes)) if prefixes else 0, np.uint64), empty, empty, np.zeros(len(bounds) - 1, np.int64)
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    return hashes, starts, ends, np.diff(np.searchsorted(starts, bounds))


def shingles(hashes: np.ndarray, counts: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, and their number per text.

    A text of fewer words has one shingle, of all its words; one without words has none.
    """
    last = np.cumsum(counts)
    end, begin = np.repeat(last, counts), np.repeat(last - counts, counts)
    at = np.arange(len(hashes))
    sums = hashes * SHINGLE[0]
    for j in range(1, n):
        if len(hashes) > j:
            sums[:-j] += np.where(at[:-j] + j < end[:-j], hashes[j:] * SHINGLE[j], np.uint64(0))
    keep = (at + n <= end) | (at == begin)
    return mix(sums[keep]), np.where(counts, np.maximum(counts - n + 1, 1), 0)
