"""Prepare a text corpus for training: filter, deduplicate, clean and encode.

Each stage works on the whole output of the one before, which is written as
Parquet in between.  A stage takes (spark, docs, tables_dir) and returns a
DataFrame; all but the last return the columns of ``documents``.

Every stage works on rows, not ids: rows without an id, and rows that share one, are
documents of their own.  NULL and empty texts count as texts without words.  An empty
table stays empty.  Further columns are carried along, whatever they are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.config import materialize
from moraflow.llm import benchmark_leaks, byte_pairs, near_copies, quality_rules, repeats
from moraflow.llm.texts import unused_name
from moraflow.sources.tables import read_table

#: Texts cross between Spark and Python in batches of about so many bytes.  Spark's own
#: default, 64 MB, is held several times over by each running task.
BATCH_BYTES, BATCH_SETTING = 4 << 20, "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Set the session's batch size, unless it has one already."""
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    bound_batches(spark)
    model = quality_rules.train(docs, read_table(spark, tables_dir, "labels"))
    return quality_rules.judge(docs, model, keep_columns=True)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, or
    any of those without one if no document of the group has an id."""
    bound_batches(spark)
    row = unused_name("_row", docs.columns)
    # Written with the rows' numbers, which another reading could deal out differently.
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_copies.near_copy_groups(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.isnull("doc_id"), "doc_id", row)
    kept = groups.join(rows.select("doc_id", row), row).groupBy("component_id").agg(F.min_by(row, order).alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages that stand in earlier text already."""
    bound_batches(spark)
    cut = repeats.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that give benchmark passages away."""
    bound_batches(spark)
    return benchmark_leaks.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's token ids and the text that they decode to."""
    bound_batches(spark)
    return byte_pairs.encode_documents(docs, byte_pairs.read_vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("byte-pair tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
