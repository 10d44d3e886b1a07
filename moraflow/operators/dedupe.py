"""Picking one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moraflow import schemas as S


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order``.

    ``row_number() == 1`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so each map task sends at most one row per key and a hot
    key cannot flood a single reducer."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def contract_then_columns_order(columns: Sequence[str]) -> list[Column]:
    """Lowest contract number as binary text, NULL last; ties by the other
    staging columns in table order, NULL last."""
    rest = [c for c in columns if c != "numero_contrato"]
    return [F.col("numero_contrato").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


def first_row_per_key(staging: DataFrame, key: str) -> DataFrame:
    """One whole staged row per (slice, key value) with a non-NULL key: the
    one with the lowest contract number.  '' counts as a key value."""
    rows = staging.where(F.col(key).isNotNull())
    return first_by(rows, ["fecha_carga", "empresa", key], contract_then_columns_order(S.STAGING_COLUMNS))
