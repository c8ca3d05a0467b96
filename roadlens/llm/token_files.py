"""Token-id files: raw id payloads with a minimal perfect hash index by document key.

Documents are written in ascending id order to shards.  A shard is two files:
``NAME.bin`` holds the ids as little-endian integers, document after document;
``NAME.npz`` holds the index.  The index maps a key to a slot without
collisions among the shard's keys, and stores a fingerprint per slot, so a
lookup takes constant time and tells a key that isn't there.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm import wordhash
from roadlens.sources.staged import saved
from roadlens.session import fresh_path

#: Words whose ids each Python worker keeps, to encode repeated words once.
CACHE_WORDS = 800_000
#: New words are encoded in lines of so many, which costs less than one call's result for each.
LINE = 200
_encoders: dict[tuple[str, bool], Encoder] = {}


def open_store(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of ``path`` (a local path or a URI) and the path on it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (pa.fs.LocalFileSystem(), path) if path.startswith("/") else pa.fs.FileSystem.from_uri(path)


class Encoder:
    """Encodes UTF-8 texts with a ``tokenizers`` file.

    ``by_word`` is for tokenizers that drop white space and whose rules never
    reach across it: each different word is then encoded once and remembered.
    """

    def __init__(self, file: str, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.by_word, self.known = Tokenizer.from_file(file), by_word, {}
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def ids(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, self.dtype).tobytes()

    def learn(self, words: list[bytes]) -> None:
        """Remembers the ids of each word; where a token starts in the line tells its word."""
        texts = [w.decode() for w in words]
        for i in range(0, len(texts), LINE):
            line = texts[i:i + LINE]
            found = self.tokenizer.encode(" ".join(line), add_special_tokens=False)
            starts = np.array([start for start, _ in found.offsets], np.int64)
            ends = np.searchsorted(starts, np.cumsum([len(w) + 1 for w in line])) * self.dtype.itemsize
            ids, at = np.array(found.ids, self.dtype).tobytes(), 0
            for word, end in zip(words[i:i + LINE], ends.tolist()):
                self.known[word], at = ids[at:end], end

    def encode(self, text: bytes) -> bytes:
        if not self.by_word:
            return self.ids(text)
        words, known = text.split(), self.known
        new = list(set(words).difference(known))
        if len(known) + len(new) > CACHE_WORDS:
            known.clear()
            new = list(set(words))
        self.learn(new)
        return b"".join(map(known.__getitem__, words))


def encoder(file: str, by_word: bool) -> Encoder:
    """One encoder per Python worker, kept for its next task."""
    if (file, by_word) not in _encoders:
        _encoders[file, by_word] = Encoder(file, by_word)
    return _encoders[file, by_word]


def key_hashes(ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
    return wordhash.mix(wordhash.mix(ids.astype(np.int64).view(np.uint64) + np.uint64(1)) + copies.astype(np.uint64) * np.uint64(wordhash.BASE))


class PerfectHash:
    """Maps each of n different 64-bit keys to its own slot below n.

    Keys that fall alone on a position of a level's bit table stay there; the
    others go to the next level.  A slot is the number of set bits before.
    """

    def __init__(self, tables: list[np.ndarray]):
        self.tables = tables
        self.before = np.cumsum([0, *[t.sum() for t in tables]])
        self.ranks = [np.cumsum(t) - 1 for t in tables]

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (wordhash.mix(keys + np.uint64((level + 1) * wordhash.BASE % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        tables = []
        while len(keys):
            size = 2 * len(keys) + 1
            at = cls.place(keys, len(tables), size)
            alone = np.bincount(at, minlength=size) == 1
            tables.append(alone)
            keys = keys[~alone[at]]
        return cls(tables)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 where no key can be; a stranger may get any slot."""
        out = np.full(len(keys), -1)
        for level, table in enumerate(self.tables):
            at = self.place(keys, level, len(table))
            out = np.where((out < 0) & table[at], self.before[level] + self.ranks[level][at], out)
        return out


class Shard:
    """Read access to one shard."""

    def __init__(self, path: str):
        store, path = open_store(path)
        with store.open_input_file(path + ".npz") as f:
            held = np.load(io.BytesIO(f.read()))
            self.dtype = np.dtype(str(held["dtype"]))
            self.prints, self.starts, self.lengths = held["prints"], held["starts"], held["lengths"]
            bits = np.unpackbits(held["bits"]).astype(bool)
            self.hash = PerfectHash(np.split(bits[:held["sizes"].sum()], np.cumsum(held["sizes"])[:-1]) if len(held["sizes"]) else [])
        self.payload = store.open_input_file(path + ".bin")

    def find(self, ids: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each document's ids start in the shard, and their number; -1 and 0 for unknown keys."""
        keys = key_hashes(ids, copies)
        slots = self.hash.slots(keys)
        known = (slots >= 0) & (self.prints[slots] == (keys >> np.uint64(32)).astype(np.uint32)) if len(self.prints) else np.zeros(len(keys), bool)
        return np.where(known, self.starts[slots], -1) if known.any() else np.full(len(keys), -1), np.where(known, self.lengths[slots], 0) if known.any() else np.zeros(len(keys), int)

    def read(self, start: int, length: int) -> np.ndarray:
        self.payload.seek(int(start) * self.dtype.itemsize)
        return np.frombuffer(self.payload.read(int(length) * self.dtype.itemsize), self.dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, by_word: bool = False,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes all documents under ``folder`` and returns its catalogue: ``(id, copy, shard, first)``.

    Each text's ids end with ``end_id``; a null or empty text has only that.
    Rows that share an id are told apart by ``copy`` (0, 1, ...).  A null id
    sorts first and is kept under the key of the smallest integer.  ``first``
    orders the shards.  A repeated or lost task writes files of a new name,
    and the catalogue names only those of tasks that succeeded.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, store, codes = f"{folder}/{uuid.uuid4().hex}", None, encoder(tokenizer_file, by_word)
        end, keys, lengths, last, copy, first = np.array([end_id], codes.dtype).tobytes(), [], [], None, 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if store is None:
                store, path = open_store(shard)
                store.create_dir(str(PurePosixPath(path).parent))
                payload = store.open_output_stream(path + ".bin")
            ids = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
            first = int(ids[0]) if first is None else first
            copies = np.zeros(len(ids), np.int64)
            for row, (one, text) in enumerate(zip(ids.tolist(), batch.column(1))):
                copy = copy + 1 if one == last else 0
                last, copies[row] = one, copy
                found = codes.encode(text.as_buffer().to_pybytes() if text.is_valid else b"") + end
                payload.write(found)
                lengths.append(len(found) // codes.dtype.itemsize)
            keys.append(key_hashes(ids, copies))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(copies), pa.array([shard] * len(ids)), pa.array([first] * len(ids))], ["id", "copy", "shard", "first"])
        if store is not None:
            payload.close()
            hashes, sizes = np.concatenate(keys), np.array(lengths)
            table = PerfectHash.build(hashes)
            slots = table.slots(hashes)
            held = {"prints": (hashes >> np.uint64(32)).astype(np.uint32), "starts": np.cumsum(sizes) - sizes, "lengths": sizes}
            ordered = {k: np.empty_like(v) for k, v in held.items()}
            for k, v in held.items():
                ordered[k][slots] = v
            index = io.BytesIO()
            np.savez(index, dtype=codes.dtype.str, sizes=np.array([len(t) for t in table.tables], np.int64),
                     bits=np.packbits(np.concatenate(table.tables)), **ordered)
            with store.open_output_stream(path + ".npz") as f:
                f.write(index.getvalue())

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return saved(ordered.mapInArrow(write, "id long, copy long, shard string, first long"), "catalogue")


def read_documents(catalogue: DataFrame) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of each catalogued document, looked up and read from the files.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, name = None, None
        for batch in batches:
            frame = batch.to_pandas()
            ids = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
            for path, rows in frame.groupby("shard", sort=False).indices.items():
                if path != name:
                    shard, name = Shard(path), path
                starts, lengths = shard.find(ids[rows], frame["copy"].to_numpy()[rows])
                sums = [zlib.crc32(shard.read(s, n).astype("<u4").tobytes()) for s, n in zip(starts, lengths)]
                picked = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([picked.column(0), picked.column(2), picked.column(3), pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64())],
                                                 ["id", "shard", "first", "at", "n_tokens", "ids_crc32"])

    found = saved(catalogue.repartition("shard").sortWithinPartitions("shard", "id", "copy").mapInArrow(
        read, "id long, shard string, first long, at long, n_tokens long, ids_crc32 long"), "read")
    # One row per shard, so one ordered window over them stays small.
    sizes = found.groupBy("shard", "first").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("first", "shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return found.join(bases, "shard").select("id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_files(docs: DataFrame, tokenizer_file: str, end_id: int, by_word: bool = False) -> DataFrame:
    """Writes ``docs`` to new files under the shared folder and reads every document back by its key."""
    folder = fresh_path(docs.sparkSession, "tokens")
    return read_documents(write_token_files(docs, folder, tokenizer_file, end_id, by_word)).withColumnRenamed("id", "doc_id")
