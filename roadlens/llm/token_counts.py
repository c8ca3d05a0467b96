"""Token counts under a unigram vocabulary, by dynamic programming on a shared trie.

The best segmentation of a word extends the best ones of its beginnings.  A
trie of all words seen keeps, for each beginning, the best score and its
number of tokens, so words that begin alike share that work and each word's
count is read off its last node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Trie nodes and whole words that a Python worker keeps; beyond that it starts afresh.
NODES, WORDS = 1_000_000, 1_000_000
SPACE = "\u2581"
_tries: dict[str, Trie] = {}


def load_pieces(file: str) -> dict[str, float]:
    """Pieces of a ``sentencepiece`` file with log probabilities.

    A byte-pair file only ranks its pieces; by Zipf's law, the piece of rank r
    then has a probability in proportion to 1 / r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=file)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    scores = {p: s for p, s in scores.items() if p.strip(SPACE) or p == SPACE}
    if all(float(s).is_integer() for s in scores.values()):
        total = math.log(sum(1 / (1 - s) for s in scores.values()))
        return {p: -math.log(1 - s) - total for p, s in scores.items()}
    return scores


class Trie:
    """Best score and token count of every beginning of the words inserted.

    A character that no piece covers costs one token per UTF-8 byte, each less
    likely than any piece.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces, self.longest = pieces, max(map(len, pieces), default=1)
        self.byte = min(pieces.values(), default=0.0) - 10
        self.words: dict[bytes, int] = {}
        self.clear()

    def clear(self) -> None:
        self.next: dict[tuple[int, str], int] = {}
        self.scores, self.counts = [0.0], [0]

    def insert(self, word: str) -> int:
        """Adds a word and returns its number of tokens."""
        text, path, node = SPACE + word, [0], 0
        for end, char in enumerate(text, 1):
            child = self.next.get((node, char))
            if child is None:
                width = len(char.encode("utf-8", "surrogatepass"))
                best, count = self.scores[node] + width * self.byte, self.counts[node] + width
                for start in range(max(0, end - self.longest), end):
                    piece = self.pieces.get(text[start:end])
                    if piece is not None and self.scores[path[start]] + piece > best:
                        best, count = self.scores[path[start]] + piece, self.counts[path[start]] + 1
                child = self.next[node, char] = len(self.scores)
                self.scores.append(best)
                self.counts.append(count)
            path.append(node := child)
        return self.counts[node]

    def count(self, text: bytes) -> tuple[int, int]:
        """Number of words and of tokens of a UTF-8 text."""
        words, known = text.split(), self.words
        new = set(words).difference(known)
        if len(known) + len(new) > WORDS:
            known.clear()
            new = set(words)
        for word in sorted(new):
            if len(self.scores) > NODES:
                self.clear()
            known[word] = self.insert(word.decode("utf-8", "replace"))
        return len(words), sum(map(known.__getitem__, words))


def trie(file: str) -> Trie:
    """One trie per Python worker, kept for its next task."""
    if file not in _tries:
        _tries[file] = Trie(load_pieces(file))
    return _tries[file]


def token_counts(docs: DataFrame, file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_tokens)`` per row; words stand between ASCII white space.

    Null and empty texts have none.  Rows stay where they are: nothing is
    shuffled, so repeated and long texts need no special care.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = trie(file)
        for batch in batches:
            found = np.array([known.count(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in batch.column(1)], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found[:, 0]), pa.array(found[:, 1])], [id_col, "n_words", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, docs[text_col].cast("binary").alias("text_bytes")).mapInArrow(count, f"`{id_col}` {kind}, n_words long, n_tokens long")
