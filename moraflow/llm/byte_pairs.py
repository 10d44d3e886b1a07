"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

Each word is merged on a contiguous array of ranks: part boundaries lie beside
the rank of the pair that starts at each part.  The smallest rank is found by
scanning, its boundary is deleted, and the ranks of the two neighbouring pairs
are looked up again.  Words are short, so a scan beats a heap.  Each task keeps
the ids of words it has met, up to a fixed number.

The vocabulary file is read by the caller and travels to the tasks as text, so
executors need no copy of it.

Defined cases: NULL counts as the empty text, which has no ids; a special
token's own string in a text becomes its id, as in the tokenizers library; rows
are encoded one by one, so ids of rows may repeat or be NULL; an empty table gives
an empty result; extra input columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.llm import texts as X
from moraflow.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
WORDS_KEPT = 1 << 17
#: Words of more bytes than this are merged sweep by sweep.
SHORT = 128
_NONE = 1 << 30


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: itself where Latin-1 prints it, else one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {b: chr(b) for b in printed}
    symbols |= {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in symbols)}
    return [symbols[b] for b in range(256)]


class BytePairs:
    """Encoder and decoder for a vocabulary with word ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.final = [vocab[s + self.end] for s in symbols]
        # (left id, right id) -> (rank, merged id), keyed by one integer.
        self.merges = {(vocab[a] << 20) | vocab[b]: (rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        self.pieces = {i: s for s, i in [*vocab.items(), *self.special.items()]}
        self.split = regex.compile("|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)))
        self.white = regex.compile(r"\p{White_Space}+")
        self.controls = re.compile("[\x1c-\x1f]")
        pattern = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.word = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word's bytes."""
        parts = [self.inner[b] for b in word[:-1]]
        parts.append(self.final[word[-1]])
        none, get = (_NONE, 0), self.merges.get
        if len(parts) > SHORT:
            return self._merge_long(parts)
        pairs = [get((a << 20) | b, none) for a, b in zip(parts, parts[1:])]
        while pairs:
            best = min(pairs)
            if best is none:
                break
            k = pairs.index(best)
            parts[k] = best[1]
            del parts[k + 1], pairs[k]
            if k < len(pairs):
                pairs[k] = get((parts[k] << 20) | parts[k + 1], none)
            if k:
                pairs[k - 1] = get((parts[k - 1] << 20) | parts[k], none)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a long word: one sweep applies the smallest rank
        everywhere, and ends early should it lead to a smaller one."""
        none, get = (_NONE, 0), self.merges.get
        while True:
            best = min((get((a << 20) | b, none) for a, b in zip(parts, parts[1:])), default=none)
            if best is none:
                return parts
            merged, k = [], 0
            while k < len(parts):
                if k + 1 < len(parts) and get((parts[k] << 20) | parts[k + 1], none) == best:
                    merged.append(best[1])
                    k += 2
                    near = [(merged[-2] << 20) | best[1]] if len(merged) > 1 else []
                    near += [(best[1] << 20) | parts[k]] if k < len(parts) else []
                    if any(get(pair, none) < best for pair in near):
                        merged += parts[k:]
                        break
                else:
                    merged.append(parts[k])
                    k += 1
            parts = merged

    def _chunk(self, chunk: str) -> bytes:
        """The ids of a run of characters without white space, whose words are
        cut and merged once and then kept."""
        ids = self.known.get(chunk)
        if ids is None:
            if len(self.known) >= WORDS_KEPT:
                self.known.clear()
            # Characters are lower-cased one by one: a capital sigma has one form.
            plain = unicodedata.normalize("NFC", chunk).replace("\u03a3", "\u03c3").lower()
            parts = [i for w in self.word.findall(plain) for i in self.merge(w.encode())]
            ids = self.known[chunk] = np.array(parts, "<u4").tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids as unsigned 32-bit integers."""
        return np.frombuffer(self._encode(text), "<u4")

    def _encode(self, text: str) -> bytes:
        if not any(s in text for s in self.special):
            return self._plain(text)
        out, at = [], 0
        for m in self.split.finditer(text):
            out += [self._plain(text[at : m.start()]), np.array([self.special[m[0]]], "<u4").tobytes()]
            at = m.end()
        return b"".join([*out, self._plain(text[at:])])

    def _plain(self, text: str) -> bytes:
        # No word crosses white space. Python also splits at four control
        # characters that the vocabulary's own rules count as symbols.
        chunks = self.white.split(text) if self.controls.search(text) else text.split()
        chunk = self._chunk
        return b"".join([chunk(c) for c in chunks])

    def decode(self, ids: np.ndarray) -> str:
        """The pieces of ids with a space between them, special tokens kept."""
        return " ".join(map(self.pieces.__getitem__, ids.tolist()))


_loaded: dict[str, BytePairs] = {}


def _codec(definition: str) -> BytePairs:
    """One codec per worker process, so that its known words serve all tasks."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = BytePairs(definition)
    return _loaded[key]


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A tokenizer definition from ``folder``, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """The documents with ``ids`` array<int>, the tokens of their texts, and
    ``decoded``, the text that these ids stand for.  Columns that the documents have
    under these names give way."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at, texts in _slices(batch["text"]):
                encoded = [codec.encode(t) for t in texts]
                offsets = np.concatenate([[0], np.cumsum([len(e) for e in encoded])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, "<u4"), *encoded]).view(np.int32))
                part = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, ids, pa.array([codec.decode(e) for e in encoded], pa.string())], names=[*part.schema.names, "ids", "decoded"]
                )

    kept = documents.drop("ids", "decoded")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields), "ids array<int>, decoded string"])
    return kept.mapInArrow(run, schema)


def _slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    for block in X.blocks(column):
        yield block.first_row, [t or "" for t in column.slice(block.first_row, len(block)).to_pylist()]


def token_digests(documents: DataFrame, definition: str) -> DataFrame:
    """Token counts, with digests of the ids and of the text decoded from them,
    computed where they are made so that neither leaves its task."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at, texts in _slices(batch["text"]):
                rows = []
                for text in texts:
                    ids = codec.encode(text)
                    rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
                counts, ids_digest, text_digest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), pa.array(counts, pa.int64()), pa.array(ids_digest), pa.array(text_digest)],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with the vocabulary in TOKENIZER_DIR."""
    return token_digests(read_table(spark, tables_dir, "documents"), read_vocabulary())
