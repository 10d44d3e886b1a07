"""Language identification for texts that may mix languages.

Byte trigram models are learned from documents with a known language.  A text
is a mixture: each of its words comes from one language, and
expectation-maximisation estimates the languages' proportions.  Sets of one, two and
more languages are compared by their likelihood less a penalty for each further
language, and the largest language of the best set is the answer.

Defined cases: NULL texts and texts without a letter are ``und`` with score 0, and
so is every text if no language was learned; a NULL id is never held out and never
learned from; equal shares go to the language that sorts first; rows are judged one
by one, so ids may repeat; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.llm import texts as X
from moraflow.sources.tables import read_table

BUCKET_BITS = 15
GRAM = 3
#: At most about so many documents teach the trigram models.
MAX_LEARNED = 20_000
STEPS = 6
#: Log likelihood that a further language must add, for each doubling of words.
PENALTY = 3.0
UNKNOWN = "und"
_U = np.uint64
_N = 1 << BUCKET_BITS
RESULT = "doc_id long, held_out boolean, lang_pred string, score double, langs array<string>, shares array<double>"


@dataclass(frozen=True)
class Models:
    """Log chances of trigram buckets, one row per language."""

    langs: list[str]
    logs: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram around each byte, A-Z folded and all that is no
    letter taken as a space."""
    folded = np.where(X.LETTER[data] & ~((data >= 48) & (data < 58)), data, 32)
    folded = np.where((folded >= 65) & (folded < 91), folded + 32, folded).astype(_U)
    padded = np.concatenate([[_U(32)], folded, [_U(32)]])
    code = padded[:-2] | (padded[1:-1] << _U(8)) | (padded[2:] << _U(16))
    return ((code * _U(0x9E3779B97F4A7C15)) >> _U(64 - BUCKET_BITS)).astype(np.int32)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from learning: every fifth by hash."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(documents: DataFrame, max_learned: int = MAX_LEARNED) -> Models:
    """Count trigrams by language in documents with a text and a language.  If there
    are more than ``max_learned``, a sample by id hash is taken of each language;
    rare languages keep all their documents."""
    known = documents.where("text is not null and lang is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    # At least the share of all documents, and at least an equal part for each language.
    least = max_learned / max(sum(sizes.values()), 1)
    below = [(lang, int((1 << 40) * min(1.0, max(least, max_learned / len(sizes) / n)))) for lang, n in sizes.items()]
    shares = documents.sparkSession.createDataFrame(below, "lang string, below long")
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(shares), "lang")
    sample = sample.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.col("below")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for block in X.blocks(batch["text"]):
                grams = _grams(block.data)
                for k in range(len(block)):
                    total = totals.setdefault(langs[block.first_row + k], np.zeros(_N, np.int64))
                    total += np.bincount(grams[block.starts[k] : block.ends[k]], minlength=_N)
        for lang, total in totals.items():
            bucket = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(bucket)), pa.array(bucket.astype(np.int32)), pa.array(total[bucket])], names=["lang", "bucket", "n"]
            )

    found = sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(found["lang"].to_pylist()))
    counts = np.full((len(langs), _N), 0.5)
    row = np.searchsorted(np.array(langs, object), np.array(found["lang"].to_pylist(), object)) if langs else []
    if len(langs):
        counts[row, found["bucket"].to_numpy()] += found["n"].to_numpy()
    return Models(langs, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _mixture(chances: np.ndarray, text: np.ndarray, shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Languages' proportions in each text, and the texts' log likelihoods."""
    n = len(shares)
    for step in range(steps + 1):
        joint = chances * shares[text]
        total = joint.sum(axis=1)
        if step == steps:
            return shares, np.bincount(text, weights=np.log(total + 1e-300), minlength=n)
        joint /= total[:, None] + 1e-300
        shares = np.stack([np.bincount(text, weights=joint[:, k], minlength=n) for k in range(joint.shape[1])], axis=1)
        shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-9)
    return shares, np.zeros(n)


def proportions(block: X.Block, models: Models) -> np.ndarray:
    """Texts x languages: the proportions under the best set of languages, 0 for
    languages outside it; all 0 for texts without words."""
    n, n_langs = len(block), len(models.langs)
    words = X.letter_runs(block)
    if not len(words.starts) or not n_langs:
        return np.zeros((n, n_langs))
    grams = _grams(block.data)
    logs = np.empty((len(words.starts), n_langs))
    for k in range(n_langs):
        sums = np.concatenate([[0], np.cumsum(models.logs[k][grams], dtype=np.float64)])
        logs[:, k] = sums[words.ends] - sums[words.starts]
    chances = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -30))
    count = words.per_text(n)
    shares, likely = _mixture(chances, words.text, np.full((n, n_langs), 1 / n_langs), STEPS)
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    price = PENALTY * np.log2(count + 1)
    best, best_value = shares, likely - price * (n_langs - 1)
    for size in range(1, n_langs):
        start = np.where(rank < size, np.maximum(shares, 1e-6), 0)
        start /= start.sum(axis=1, keepdims=True)
        tried, likely = _mixture(chances, words.text, start, STEPS // 2 if size > 1 else 0)
        value = likely - price * (size - 1)
        better = value >= best_value
        best, best_value = np.where(better[:, None], tried, best), np.maximum(value, best_value)
    return np.where(count[:, None] > 0, best, 0)


def identify(documents: DataFrame, models: Models) -> DataFrame:
    """One row per document: its main language, that language's proportion, and
    the whole set with proportions, largest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.zeros(256, bool)
        letters[65:91] = letters[97:123] = True
        for batch in batches:
            for block in X.blocks(batch["text"]):
                n = len(block)
                shares = proportions(block, models)
                plain = X.per_text_sums(letters[block.data], block)
                for k in np.flatnonzero(plain == 0):
                    if not any(map(str.isalpha, block.text(k).decode())):
                        shares[k] = 0
                order = np.argsort(-shares, axis=1, kind="stable")
                sets = [[(models.langs[j], float(s[j])) for j in o if s[j] >= 0.005] for o, s in zip(order, shares)]
                rows = slice(block.first_row, block.first_row + n)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][rows],
                        batch["held_out"][rows],
                        pa.array([s[0][0] if s else UNKNOWN for s in sets], pa.string()),
                        pa.array([min(s[0][1], 1.0) if s else 0.0 for s in sets], pa.float64()),
                        pa.array([[lang for lang, _ in s] for s in sets], pa.list_(pa.string())),
                        pa.array([[share for _, share in s] for s in sets], pa.list_(pa.float64())),
                    ],
                    names=["doc_id", "held_out", "lang_pred", "score", "langs", "shares"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(run, RESULT)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language from four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    return identify(documents, learn(documents))
