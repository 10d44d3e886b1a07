"""URL filters: host and path rules first, a classifier for the rest.

A rule names a host and the start of a path, and fits its host and all of that
host's subdomains.  The longest fitting rule decides.  URLs that no rule fits are
judged by a logistic regression over hashed character n-grams of host and path,
trained from a small table of labelled URLs.

Defined cases: a NULL URL, or one without ``://``, has an empty host and path,
which no rule fits and the classifier allows; of rules of equal length the one
that sorts last wins; rows are judged one by one, so repeated rows get equal
verdicts; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.llm import linear, texts as X
from moraflow.sources.tables import read_table

#: (host and path, verdict)
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: One labelled URL a line: ``block`` or ``allow``, then host and path.
LABELLED_URLS = Path(__file__).with_name("labelled_urls.txt")
BUCKET_BITS = 16
GRAMS = (3, 4, 5)
#: A URL is blocked from this chance upwards.
MIN_CHANCE = 0.65
_U = np.uint64


def host_and_path(urls: DataFrame, column: str = "url") -> DataFrame:
    """Add ``host``, with A-Z lower-cased, and ``path``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(column, parts, 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(column, parts, 2), F.lit(""))
    return urls.withColumns({"host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase), "path": path})


def match_rules(urls: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add ``rule``, the longest that fits host and path, and its verdict."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0]), reverse=True)[::-1]:
        host, slash, rest = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return urls.withColumns({"rule": rule, "rule_verdict": verdict})


def features(block: X.Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket, text) of all character n-grams."""
    sums = X.prefix_sums(block.data, fold_case=True)
    text = np.repeat(np.arange(len(block)), block.ends - block.starts)
    for size in GRAMS:
        at = np.arange(max(len(text) - size + 1, 0))
        at = at[text[: len(at)] == text[size - 1 :][: len(at)]]
        yield (X.hash_ranges(sums, at, at + size) >> _U(64 - BUCKET_BITS)).astype(np.int32), text[at]


def _sparse(block: X.Block) -> linear.Sparse:
    """The different n-grams of each text, of equal value and unit length."""
    keys = np.unique(np.concatenate([(text.astype(np.int64) << BUCKET_BITS) | bucket for bucket, text in features(block)]))
    offsets = np.searchsorted(keys, np.arange(len(block) + 1, dtype=np.int64) << BUCKET_BITS)
    counts = np.diff(offsets)
    return offsets, keys & ((1 << BUCKET_BITS) - 1), np.repeat(np.maximum(counts, 1) ** -0.5, counts)


def labelled_urls(path: Path = LABELLED_URLS) -> list[tuple[str, int]]:
    """Hosts with paths, and 1 for those to block."""
    rows = [line.split(" ", 1) for line in path.read_text(encoding="utf-8").splitlines() if line]
    return [(url, int(verdict == "block")) for verdict, url in rows]


def train(spark: SparkSession, urls: Sequence[tuple[str, int]] | None = None) -> linear.LinearModel:
    """Fit the classifier on labelled hosts with paths; 1 stands for blocked.  A fifth of
    them, picked by a hash of the URL, is kept apart to calibrate the chances."""
    rows = [(url, label, zlib.crc32(url.encode()) % 5) for url, label in (labelled_urls() if urls is None else urls)]
    return linear.fit(spark.createDataFrame(rows, "text string, label int, fold int"), _sparse, 1 << BUCKET_BITS, reg=1e-3)


def judge(pages: DataFrame, model: linear.LinearModel, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, the rule that decided (or NULL), the verdict and the
    classifier's chance that the URL ought to be blocked."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in X.blocks(batch["site"]):
                n = len(block)
                offsets, buckets, values = _sparse(block)
                text = np.repeat(np.arange(n), np.diff(offsets))
                sums = np.bincount(text, weights=model.weights[buckets] * values, minlength=n)
                chance = np.where(block.ends > block.starts, model.chance(sums), 0.0)
                part = batch.slice(block.first_row, n)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(chance)], names=[*part.schema.names[:-1], "block_chance"])

    rows = match_rules(host_and_path(pages.select(F.col("page_id").cast("long").alias("page_id"), "url")), rules)
    rows = rows.select("page_id", "host", "path", "rule", "rule_verdict", F.concat("host", "path").alias("site"))
    learned = F.when(F.col("block_chance") >= MIN_CHANCE, "block").otherwise("allow")
    return rows.mapInArrow(scored, "page_id long, host string, path string, rule string, rule_verdict string, block_chance double").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", learned).alias("verdict"), "block_chance"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge(read_table(spark, tables_dir, "pages"), train(spark))
