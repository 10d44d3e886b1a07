"""Greedy word-piece counts by a linear longest-match automaton.

Word pieces are cut greedily: from the left, always the longest piece in the
vocabulary.  The vocabulary is a trie.  Where no branch fits the next byte, a
failure link leads to the node at which matching goes on, and a stored number says
how many pieces that jump completes.  So a word's count takes one pass over its
bytes, and no piece is ever built.

The vocabulary is that of a byte-level tokenizer: pieces at a word's start hold
the space before it, and every byte is a piece, so each text can be cut.

Defined cases: NULL, empty and blank texts have no words and no pieces; words
are runs of bytes that are no ASCII white space; rows are counted one by one, so ids
may repeat or be NULL; an empty table gives an empty result; extra columns are
ignored.
"""

from __future__ import annotations

import hashlib
import json
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.llm import texts as X
from moraflow.llm.byte_pairs import byte_symbols, read_vocabulary
from moraflow.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
WORDS_KEPT = 1 << 18


class PieceCounter:
    """Counts greedy pieces of byte strings; every single byte must be one."""

    def __init__(self, pieces: Iterable[bytes]):
        self.branches: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for b in piece:
                if b not in self.branches[node]:
                    self.branches[node][b] = len(self.branches)
                    self.branches.append({})
                    whole.append(False)
                node = self.branches[node][b]
            whole[node] = True
        if any(not whole[self.branches[0].get(b, 0)] for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        # link[v]: where to go on if v has no fitting branch; done[v]: how many
        # pieces are complete by then.
        self.link, self.done = [0] * len(whole), [0] * len(whole)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for b, node in self.branches[parent].items():
                queue.append(node)
                if whole[node]:
                    self.link[node], self.done[node] = 0, 1
                    continue
                at, done = self.link[parent], self.done[parent]
                while b not in self.branches[at]:
                    at, done = self.link[at], done + self.done[at]
                self.link[node], self.done[node] = self.branches[at][b], done
        self.known: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        """Number of pieces of one word."""
        branches, link, done = self.branches, self.link, self.done
        node = total = 0
        for b in word:
            while b not in branches[node]:
                total += done[node]
                node = link[node]
            node = branches[node][b]
        while node:
            total += done[node]
            node = link[node]
        return total

    def count_text(self, text: bytes) -> tuple[int, int]:
        """Words and pieces of a text."""
        words, known, total = text.split(), self.known, 0
        for word in words:
            n = known.get(word)
            if n is None:
                if len(known) >= WORDS_KEPT:
                    known.clear()
                n = known[word] = self.count(b" " + word)
            total += n
        return len(words), total


def vocabulary_bytes(definition: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer definition as plain bytes."""
    spec = json.loads(definition)
    value = {s: b for b, s in enumerate(byte_symbols())}
    special = {t["content"] for t in spec.get("added_tokens", [])}
    return [bytes(value[c] for c in piece) for piece in spec["model"]["vocab"] if piece not in special]


_loaded: dict[str, PieceCounter] = {}


def _counter(definition: str) -> PieceCounter:
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = PieceCounter(vocabulary_bytes(definition))
    return _loaded[key]


def count_pieces(documents: DataFrame, definition: str) -> DataFrame:
    """doc_id, n_words and n_pieces of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            for block in X.blocks(batch["text"]):
                counts = [counter.count_text(block.text(k)) for k in range(len(block))]
                words, pieces = zip(*counts)
                ids = batch["doc_id"].slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(words, pa.int64()), pa.array(pieces, pa.int64())], names=["doc_id", "n_words", "n_pieces"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the pieces of every document, with a vocabulary in TOKENIZER_DIR."""
    return count_pieces(read_table(spark, tables_dir, "documents"), read_vocabulary(name=VOCABULARY))
