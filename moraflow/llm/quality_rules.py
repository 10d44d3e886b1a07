"""Quality rules: plain text statistics, then a calibrated classifier.

A text fails the base rules if it has under 50 words or if over half of its
words lie in three-word windows that occur twice or more.  The others are
judged by a logistic regression over hashed word and character n-grams, trained
on labelled documents, against a fixed threshold of its calibrated chance.

Defined cases: a NULL or blank text has no words and fails the base rules; rows
are judged one by one, so repeated rows and repeated ids get equal verdicts;
a NULL label counts as absent; without labels every text that passes the base
rules is kept; an empty table gives an empty result.  Extra columns of the
input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.llm import linear, texts as X
from moraflow.sources.tables import read_table

FEATURE_BITS = 18
GRAM_BYTES = 5
#: Bytes of the word beginnings that count: they show a stem under any ending.
STEM_BYTES = (4, 5)
#: Weight of word and character n-grams, which are counted per word and per byte.
WORD_SCALE, GRAM_SCALE = 30.0, 30.0
#: At most about so many labelled documents train the classifier.
MAX_LABELLED = 12_000
#: A text is kept from this calibrated chance of being good upwards.
MIN_CHANCE = 0.5
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
REG = 3e-5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_U = np.uint64
RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, good_chance double"
)


def statistics(block: X.Block) -> dict[str, np.ndarray]:
    """The base counts of every text in a block."""
    n, data = len(block), block.data
    words, lines = X.words(block), X.lines(block)
    sums = X.prefix_sums(data)
    in_word = ~X.WHITE[data]
    # A line counts if it holds a word; equal lines of one text hash alike.
    word_bytes = np.concatenate([[0], np.cumsum(in_word)])
    full = word_bytes[lines.ends] > word_bytes[lines.starts]
    line_keys = X.sure_hashes(data, sums, lines.starts[full], lines.ends[full])
    again = _repeats(line_keys, lines.text[full])[1]
    h = X.sure_hashes(data, sums, words.starts, words.ends)
    covered = np.zeros(len(h), bool)
    if len(h) >= 3:
        triple = X.mix(h[:-2] + h[1:-1] * _U(3) + h[2:] * _U(7))
        whole = words.text[:-2] == words.text[2:]
        twice = np.zeros(len(triple), bool)
        twice[whole] = _repeats(triple[whole], words.text[:-2][whole])[0]
        for k in range(3):
            covered[k : len(h) - 2 + k] |= twice
    return {
        "n_words": words.per_text(n),
        "word_chars": X.per_text_sums(in_word & ((data & 0xC0) != 0x80), block),
        "n_symbols": X.per_text_sums(_SYMBOL[data], block),
        "n_dup_lines": np.bincount(lines.text[full][again], minlength=n),
        "n_repeat_words": np.bincount(words.text[covered], minlength=n),
    }


def _repeats(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the keys found twice or more in their text, and of those found
    earlier in it."""
    keys = keys ^ X.mix(text.astype(_U) + _U(1))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    twice, again = np.empty(len(keys), bool), np.empty(len(keys), bool)
    twice[order] = same[:-1] | same[1:]
    again[order] = same[:-1]
    return twice, again


def features(block: X.Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bucket, text, value of one occurrence per text) of each kind of n-gram:
    words, word beginnings, word pairs and byte windows, all with A-Z folded."""
    n, shift = len(block), _U(64 - FEATURE_BITS)
    sums = X.prefix_sums(block.data, fold_case=True)
    words = X.letter_runs(block)
    h = X.hash_ranges(sums, words.starts, words.ends)
    per_word = WORD_SCALE / np.maximum(words.per_text(n), 1)
    yield (h >> shift).astype(np.int32), words.text, per_word
    for size in STEM_BYTES:
        longer = words.ends - words.starts >= size
        at = words.starts[longer]
        stems = X.hash_ranges(sums, at, at + size) ^ _U(0x3333333333333333)
        yield (stems >> shift).astype(np.int32), words.text[longer], per_word
    pair = words.text[:-1] == words.text[1:]
    yield (X.mix(h[:-1] + h[1:] * _U(5))[pair] >> shift).astype(np.int32), words.text[:-1][pair], per_word
    at = np.arange(max(len(block.data) - GRAM_BYTES + 1, 0))
    text = np.repeat(np.arange(n), block.ends - block.starts)
    whole = text[: len(at)] == text[GRAM_BYTES - 1 :]
    at = at[whole]
    grams = X.hash_ranges(sums, at, at + GRAM_BYTES) ^ _U(0x5555555555555555)
    yield (grams >> shift).astype(np.int32), text[at], GRAM_SCALE / np.maximum(block.ends - block.starts, 1)


def _sparse(block: X.Block) -> linear.Sparse:
    """All features of a block's texts, added up by text and bucket."""
    keys, vals = [], []
    for bucket, text, value in features(block):
        keys.append((text.astype(np.int64) << FEATURE_BITS) | bucket)
        vals.append(value[text])
    found, where = np.unique(np.concatenate(keys), return_inverse=True)
    offsets = np.searchsorted(found, np.arange(len(block) + 1, dtype=np.int64) << FEATURE_BITS)
    return offsets, found & ((1 << FEATURE_BITS) - 1), np.bincount(where, weights=np.concatenate(vals), minlength=len(found))


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> linear.LinearModel:
    """Fit the classifier on at most about ``max_labelled`` labelled documents,
    picked by the hash of their id.  Good means quality 1 and not toxic."""
    known = labels.where("doc_id is not null and quality is not null").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) != 1)).cast("int").alias("label")
    )
    n = known.count()
    order = F.xxhash64("doc_id")
    share = F.pmod(order, F.lit(1 << 20)) < int((1 << 20) * min(1.0, max_labelled / max(n, 1)))
    rows = (
        documents.where("text is not null").select("doc_id", "text")
        .join(known.where(share), "doc_id")
        .select("text", "label", F.pmod(F.shiftright(order, 20), F.lit(5)).cast("int").alias("fold"))
    )
    return linear.fit(rows, _sparse, 1 << FEATURE_BITS, REG, min_rows=5, min_score=3.0)


def judge(documents: DataFrame, model: linear.LinearModel, min_chance: float = MIN_CHANCE, keep_columns: bool = False) -> DataFrame:
    """One row per document with its counts and verdict; with ``keep_columns``
    the documents' own columns follow in place of the counts."""
    columns = documents.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in X.blocks(batch["text"], X.BLOCK_BYTES // 2):
                n = len(block)
                stats = statistics(block)
                sums = np.zeros(n)
                for bucket, text, value in features(block):
                    sums += np.bincount(text, weights=model.weights[bucket], minlength=n) * value
                chance = model.chance(sums)
                failed = (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])
                kept = ~failed & (chance >= min_chance)
                part = batch.slice(block.first_row, n)
                if keep_columns:
                    yield part.filter(pa.array(kept))
                else:
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], *(pa.array(v.astype(np.int64)) for v in stats.values()), pa.array(failed), pa.array(kept), pa.array(chance)],
                        names=[c.split()[0] for c in RESULT.split(", ")],
                    )

    if keep_columns:
        return documents.mapInArrow(scored, documents.schema).select(columns)
    return documents.select("doc_id", "text").mapInArrow(scored, RESULT)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document, with the classifier trained on ``labels``."""
    documents = read_table(spark, tables_dir, "documents")
    return judge(documents, train(documents, read_table(spark, tables_dir, "labels")))
