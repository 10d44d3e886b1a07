"""Slices: all staged rows of one (lender, snapshot date).

A slice is the unit of replacement and of loading.  Slices load in a fixed
order (snapshot date, then feed position; lenders without a feed last, by
code), and a slice that would break the star is unusable as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moraflow.functions.dates import sale_date_is_valid

SLICE = ["fecha_carga", "empresa"]
# A delivery names one file's rows within a slice ('' for rows taken from
# staging, where a slice holds one delivery).  Files of one slice load in
# name order.
DELIVERY = "_delivery"
UNIT = SLICE + [DELIVERY]
_LAST_FEED = 2**31 - 1
LOAD_ORDER = ["fecha_carga", "_feed_order", "empresa", DELIVERY]


def with_delivery(df: DataFrame) -> DataFrame:
    """Rows without a delivery column form one delivery per slice."""
    return df if DELIVERY in df.columns else df.withColumn(DELIVERY, F.lit(""))


def with_feed_order(df: DataFrame, feeds: DataFrame) -> DataFrame:
    """Attach each row's feed position (``_feed_order``) for load ordering.

    ``feeds`` has one row per lender and does not grow with volume, so it is
    broadcast."""
    order = F.broadcast(feeds.select("empresa", F.col("orden").alias("_feed_order")))
    return with_delivery(df).join(order, "empresa", "left").withColumn(
        "_feed_order", F.coalesce("_feed_order", F.lit(_LAST_FEED))
    )


def load_order_key() -> Column:
    """A struct that sorts slices in load order."""
    return F.struct(*[F.col(c) for c in LOAD_ORDER])


def slice_filter(staging: DataFrame, empresa: str, fecha_carga) -> DataFrame:
    """All rows of one slice; the predicates reach the Parquet scan and
    prune partitions of a partitioned staging table."""
    return staging.where((F.col("empresa") == F.lit(empresa)) & (F.col("fecha_carga") == F.lit(fecha_carga).cast("date")))


def repeated_contracts(staging: DataFrame, unit: list[str] = SLICE) -> DataFrame:
    """(unit..., numero_contrato, filas) for contract numbers that occur
    more than once in a slice (or delivery).  Partial aggregation runs
    before the shuffle, so a hot contract costs one row per map task."""
    return (
        staging.where(F.col("numero_contrato").isNotNull())
        .groupBy(*unit, "numero_contrato")
        .agg(F.count(F.lit(1)).alias("filas"))
        .where(F.col("filas") > 1)
    )


def unusable_slices(staging: DataFrame, unit: list[str] = SLICE) -> DataFrame:
    """Slices (or deliveries) that cannot load into the star, with the
    reasons: a repeated non-NULL contract number, or a sale date in no
    accepted format."""
    repeated = repeated_contracts(staging, unit).select(*unit).distinct().withColumn(
        "motivo", F.lit("contrato repetido")
    )
    bad_dates = (
        staging.where(~sale_date_is_valid(F.col("fecha_venta")))
        .select(*unit)
        .distinct()
        .withColumn("motivo", F.lit("fecha de venta invalida"))
    )
    return repeated.unionByName(bad_dates).groupBy(*unit).agg(
        F.array_sort(F.collect_set("motivo")).alias("motivos")
    )


def usable_rows(staging: DataFrame, unusable: DataFrame | None = None, unit: list[str] = SLICE) -> DataFrame:
    """Staged rows of usable slices.  The unusable list has one row per bad
    slice; AQE broadcasts it when its measured size allows."""
    bad = unusable_slices(staging, unit) if unusable is None else unusable
    return staging.join(bad.select(*unit), unit, "left_anti")
