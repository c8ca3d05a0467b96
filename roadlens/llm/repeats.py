"""Long passages that occur more than once, found by sorting suffixes.

A byte is repeated when a string of LENGTH bytes covers it that also starts
elsewhere.  Sorting the suffix at every byte would move two hundred times the
text, so most suffixes are settled before the sort:

- Every window of LENGTH bytes has an anchor: the position in it whose next
  GRAM bytes have the smallest hash.  Equal windows have equal anchors.
- An anchor that occurs once proves its windows unique.  Where all text around
  an anchor, over all its windows, occurs again, all of them are repeated.
- The other windows are suffixes to sort.  Spark samples splitters and deals
  them out by their leading bytes; tasks sort their ranges and compare
  neighbours, then the first and last suffixes of all ranges are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm import wordhash
from roadlens.sources.staged import saved

LENGTH, GRAM = 200, 64
SPAN = LENGTH - GRAM + 1
PLACE = 24
SEGMENT = 1 << 20


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima of blocks in both directions."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def running_hashes(part: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(wordhash.CODES[part] * wordhash.powers(wordhash.BASE, len(part)), out=sums[1:])
    return sums


def hashed(sums: np.ndarray, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
    """Hashes of the byte strings between ``start`` and ``stop``."""
    return wordhash.mix((sums[stop] - sums[start]) * wordhash.powers(wordhash.INVERSE, len(sums))[start])


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first and last window start, hashes of the anchor and of all their text."""
    found = [np.zeros((5, 0), np.int64)]
    first, last = int(bounds[0]), int(bounds[-1])
    for low in range(first, last - LENGTH + 1, SEGMENT):
        high = min(low + SEGMENT, last - LENGTH + 1)
        sums = running_hashes(data[low:high + LENGTH - 1])
        grams = len(sums) - GRAM
        hashes = hashed(sums, slice(0, grams), slice(GRAM, GRAM + grams))
        low_bits = np.uint64((1 << PLACE) - 1)
        at = (sliding_least((hashes & ~low_bits) | np.arange(grams, dtype=np.uint64), SPAN) & low_bits).astype(np.int64)
        whole = np.ones(high - low, bool)
        for end in bounds[np.searchsorted(bounds, low, "right"):np.searchsorted(bounds, high + LENGTH, "right")]:
            whole[max(0, end - LENGTH + 1 - low):max(0, end - low)] = False
        at[~whole] = -1
        begin = np.flatnonzero(np.diff(at, prepend=-2))
        stop = np.append(begin[1:], len(at)) - 1
        used = at[begin] >= 0
        begin, stop = begin[used], stop[used]
        place = at[begin]
        text = np.searchsorted(bounds, begin + low, "right") - 1
        around = hashed(sums, begin, stop + LENGTH) + (place - begin).astype(np.uint64)
        found.append(np.stack([text, begin + low - bounds[text], stop + low - bounds[text], hashes[place].view(np.int64), around.view(np.int64)]))
    return tuple(np.concatenate(found, axis=1))


def anchor_runs(texts: DataFrame) -> DataFrame:
    """``(id, digest, first, last, gram, around)`` of ``(id, digest, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = wordhash.utf8(batch.column(2))
            for i, j in wordhash.slices(bounds):
                text, first, last, gram, around = anchors(data, bounds[i:j + 1])
                rows = pa.array(text + i)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(gram), pa.array(around)],
                                                 ["id", "digest", "first", "last", "gram", "around"])

    return texts.mapInArrow(run, "id long, digest int, first int, last int, gram long, around long")


def suffixes(texts: DataFrame) -> DataFrame:
    """``(id, digest, start, lead, name)``: the leading bytes and a hash of each window to be sorted.

    ``texts`` has ``open``, the runs of windows of each text.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = wordhash.utf8(batch.column(2))
            lists = batch.column(3)
            for row in range(batch.num_rows):
                part = data[bounds[row]:bounds[row + 1]]
                runs = lists[row].values
                first, last = (runs.field(c).to_numpy() for c in (0, 1))
                lengths = last - first + 1
                start = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                sums = running_hashes(part)
                lead = np.zeros(len(start), np.uint32)
                for i in range(4):
                    lead = (lead << np.uint32(8)) | part[start + i]
                n = len(start)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.full(n, row))), batch.column(1).take(pa.array(np.full(n, row))), pa.array(start.astype(np.int32)),
                                                  pa.array(lead.view(np.int32)), pa.array(hashed(sums, start, start + LENGTH).view(np.int64))], ["id", "digest", "start", "lead", "name"])

    return texts.mapInArrow(cut, "id long, digest int, start int, lead int, name long")


def repeated_suffixes(found: DataFrame) -> DataFrame:
    """``(id, digest, start)`` of the suffixes whose first LENGTH bytes occur more than once.

    The order goes on to ``start``, so many equal suffixes can fill several
    ranges.  Within a range, equal ones are neighbours.  A lone one can only
    have its like in another range if it is the first or last of its own.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, edge = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            lead, name = rows.column(3).to_numpy(), rows.column(4).to_numpy()
            same = (lead[1:] == lead[:-1]) & (name[1:] == name[:-1])
            like = np.append(same, False) | np.insert(same, 0, known if held is not None else False)
            # The last row waits for its next neighbour.
            out = np.zeros(rows.num_rows, bool)
            out[0] = edge
            keep = (like | out)[:-1]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(like)], [*rows.schema.names, "like"]).slice(0, rows.num_rows - 1).filter(pa.array(keep))
            known, edge, held = bool(like[-1]), edge and rows.num_rows == 1, rows.slice(rows.num_rows - 1)
        if held is not None:
            yield pa.RecordBatch.from_arrays([*held.columns, pa.array([known])], [*held.schema.names, "like"])

    ordered = found.repartitionByRange("lead", "name", "start", "id").sortWithinPartitions("lead", "name")
    marked = saved(ordered.mapInArrow(compare, "id long, digest int, start int, lead int, name long, like boolean"), "suffixes")
    # Two rows of each range at most are left to compare, with all edges.
    lone = marked.where("not like")
    ends = marked.join(F.broadcast(lone.select("lead", "name").distinct()), ["lead", "name"]).groupBy("lead", "name").agg(F.count("*").alias("n")).where("n > 1")
    return marked.where("like").select("id", "digest", "start").unionByName(lone.join(ends, ["lead", "name"], "left_semi").select("id", "digest", "start"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` per row; ``kept`` are the bytes that no repeated passage covers.

    Texts are UTF-8 bytes; a null text is empty.  Passages end with their text.
    All copies of a passage go, also the first, and also those within one text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"), (F.crc32(text.cast("binary")) - 2**31).cast("int").alias("digest"), text.alias("text"), F.col(id_col).isNull().alias("unnamed"))
    runs = anchor_runs(texts.select("id", "digest", "text"))
    alike = runs.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("id", "digest", "first")).alias("one"))
    grams = alike.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).where("total > 1")
    known = alike.join(grams, "gram").select("gram", "around", "n", "one", "kinds")
    # Of equal surroundings, one stands for all in the sort.
    sort = (F.col("kinds") > 1) & (F.struct("id", "digest", "first") == F.col("one"))
    marked = saved(runs.join(known, ["gram", "around"]).select("id", "digest", "first", "last", (F.col("n") > 1).alias("settled"), sort.alias("sort")).where("settled or sort"), "runs")
    unsettled = marked.where("sort").groupBy("id", "digest").agg(F.collect_list(F.struct("first", "last")).alias("open"))
    starts = repeated_suffixes(suffixes(texts.select("id", "digest", "text").join(unsettled, ["id", "digest"])))
    spans = marked.where("settled").select("id", "digest", "first", "last").unionByName(starts.select("id", "digest", F.col("start").alias("first"), F.col("start").alias("last")))
    covered = spans.groupBy("id", "digest").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = wordhash.utf8(batch.column(1))
            sizes, kept = [], []
            for row in range(batch.num_rows):
                part, spans = data[bounds[row]:bounds[row + 1]], batch.column(2)[row]
                if spans.is_valid:
                    change = np.zeros(len(part) + 1, np.int32)
                    np.add.at(change, spans.values.field(0).to_numpy(), 1)
                    np.add.at(change, spans.values.field(1).to_numpy() + LENGTH, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    sizes.append((len(part), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
                    part = part[~gone]
                else:
                    sizes.append((len(part), 0, 0))
                kept.append(part.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(x, pa.int64()) for x in zip(*sizes)], pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(covered, ["id", "digest"], "left").select(F.when(~F.col("unnamed"), F.col("id")).alias("id"), "text", "spans")
    return joined.mapInArrow(keep, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
