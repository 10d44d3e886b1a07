"""Readers for the warehouse tables kept as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow import schemas as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def staged_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed staging history: one row per delivered report line."""
    return _conform(read_table(spark, tables_dir, "staged_reports"), S.STAGING_SCHEMA)


def feed_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lender feed: inbox folder, glob, delimiter, encoding and
    position in the load order."""
    return _conform(read_table(spark, tables_dir, "feed_settings"), S.FEED_SCHEMA)


def loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed-file ledger."""
    return _conform(read_table(spark, tables_dir, "loaded_files"), S.LEDGER_SCHEMA)


def job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log: one row per load attempt."""
    return _conform(read_table(spark, tables_dir, "job_runs"), S.RUN_SCHEMA)


def inbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inbox as delivered, one row per file with its raw bytes."""
    return _conform(read_table(spark, tables_dir, "inbox_files"), S.INBOX_SCHEMA)


def archived_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past deliveries of lenders being taken over, one row per file."""
    return _conform(read_table(spark, tables_dir, "archived_files"), S.INBOX_SCHEMA)


def archived_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the lenders being taken over name and encode their files."""
    return _conform(read_table(spark, tables_dir, "archived_feeds"), S.FEED_SCHEMA)


def run_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of a shared loader's runs, in order of arrival."""
    return read_table(spark, tables_dir, "run_events").withColumn("event_time", F.col("event_time").cast("timestamp"))
