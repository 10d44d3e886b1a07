"""Importance resampling towards a target corpus.

Two generative models, bags of hashed words and word pairs, are counted: one over
trusted target texts and one over all raw texts.  A text's importance is the mean log
ratio of the two over its n-grams, so that length does not decide.  Gumbel noise is
added, and the texts with the largest sums are kept: a sample without replacement
in which better texts are likelier.

The cut-off is found by counting sums in ever narrower ranges, so no task ever
sorts or holds all of them.  Noise follows from id and text alone; a rerun of a lost
task draws the same sample.

Defined cases: NULL and blank texts have importance 0; repeated rows draw the same
noise, and ties at the cut-off are all kept; without target texts all importances
are 0 and the sample is uniform; an empty table gives an empty result; extra columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.config import materialize
from moraflow.llm import texts as X
from moraflow.sources.tables import read_table

BUCKET_BITS = 16
#: Share of the raw texts that the sample keeps.
SHARE = 0.75
#: Labelled documents that the model of the target learns from.
MAX_TARGET = 20_000
#: How strongly importance outweighs chance.
SHARPNESS = 300.0
_U = np.uint64
_N = 1 << BUCKET_BITS


def _ngrams(block: X.Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and their texts."""
    words = X.letter_runs(block)
    h = X.hash_ranges(X.prefix_sums(block.data, fold_case=True), words.starts, words.ends)
    pair = words.text[:-1] == words.text[1:]
    both = np.concatenate([h, X.mix(h[:-1] + h[1:] * _U(5))[pair]])
    return (both >> _U(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([words.text, words.text[:-1][pair]])


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of each n-gram bucket over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_N, np.int64)
        for batch in batches:
            for block in X.blocks(batch["text"]):
                total += np.bincount(_ngrams(block)[0], minlength=_N)
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), pa.array(total[bucket])], names=["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_N)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of how much likelier each bucket is under the target.  The raw shares,
    as heavy as 5 occurrences a bucket, smooth the target's."""
    if not target.sum() or not raw.sum():
        return np.zeros(_N)
    base = (raw + 1) / (raw + 1).sum()
    prior = 5.0 * _N
    return np.log((target + prior * base) / (target.sum() + prior) / base)


def score(documents: DataFrame, ratios: np.ndarray, seed: int = 0) -> DataFrame:
    """doc_id, importance and ``draw``, importance with Gumbel noise."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in X.blocks(batch["text"]):
                n = len(block)
                bucket, text = _ngrams(block)
                mean = np.bincount(text, weights=ratios[bucket], minlength=n) / np.maximum(np.bincount(text, minlength=n), 1)
                rows = slice(block.first_row, block.first_row + n)
                chance = (batch["noise"][rows].to_numpy().view(_U) >> _U(11)).astype(float) / 2**53
                draw = SHARPNESS * mean - np.log(-np.log(np.clip(chance, 1e-16, 1 - 1e-16)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][rows], pa.array(mean), pa.array(draw)], names=["doc_id", "importance", "draw"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64(F.lit(seed), "doc_id", "text").alias("noise"))
    return rows.mapInArrow(run, "doc_id long, importance double, draw double")


def cut_off(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, by counting in ranges that narrow 4096-fold."""
    low, high, n = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if not n or k >= n:
        return float("-inf")
    if k <= 0:
        return float("inf")
    above = 0
    while low < high:
        width = (high - low) / 4096
        inside = values.where(F.col(column).between(low, high))
        slot = F.least(F.floor((F.col(column) - low) / width), F.lit(4095))
        slots = inside.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(slots.collect(), key=lambda r: -r["slot"]):
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return low


def resample(documents: DataFrame, target: DataFrame, share: float = SHARE, seed: int = 0) -> DataFrame:
    """Every document with its importance, its draw and whether it is kept."""
    ratios = log_ratios(ngram_counts(target), ngram_counts(documents))
    drawn = materialize(score(documents, ratios, seed), "importance-draws")
    least = cut_off(drawn, "draw", round(share * drawn.count()))
    return drawn.withColumn("kept", F.col("draw") >= F.lit(least))


def good_documents(documents: DataFrame, labels: DataFrame, most: int = MAX_TARGET) -> DataFrame:
    """About ``most`` documents labelled good and not toxic, picked by the hash of their
    id.  Their ids are few enough to be sent to every task, so no text is shuffled."""
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").distinct()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, most / max(good.count(), 1)))
    return documents.join(F.broadcast(good.where(share)), "doc_id", "left_semi")


def document_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample all documents towards those labelled good and not toxic."""
    documents = read_table(spark, tables_dir, "documents")
    return resample(documents, good_documents(documents, read_table(spark, tables_dir, "labels")))
