"""Calendar dimension and expected deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _date_range(df: DataFrame, column: str, desde=None, hasta=None) -> tuple[dt.date | None, dt.date | None]:
    """Bounds of a date column (one aggregate row reaches the driver)."""
    if desde is not None and hasta is not None:
        return _as_date(desde), _as_date(hasta)
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect()[0]
    return (_as_date(desde) if desde is not None else row["lo"], _as_date(hasta) if hasta is not None else row["hi"])


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _days(spark, lo: dt.date, hi: dt.date) -> DataFrame:
    """One row per day from ``lo`` to ``hi``, generated by Spark's range."""
    n = (hi - lo).days + 1
    return spark.range(max(n, 0)).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("fecha"))


def dim_date(staging: DataFrame) -> DataFrame:
    """Every calendar day of the staged snapshot range with its parts."""
    lo, hi = _date_range(staging, "fecha_carga")
    spark = staging.sparkSession
    if lo is None:
        days = spark.range(0).select(F.lit(None).cast("date").alias("fecha"))
    else:
        days = _days(spark, lo, hi)
    d = F.col("fecha")
    return days.select(
        d,
        F.year(d).alias("anio"),
        F.month(d).alias("mes"),
        F.dayofmonth(d).alias("dia"),
        (F.pmod(F.dayofweek(d) + 5, F.lit(7)) + 1).alias("dia_semana"),
        F.date_format(d, "yyyyMM").alias("anio_mes"),
        F.trunc(d, "month").alias("inicio_mes"),
    )


def missing_deliveries(feeds: DataFrame, ledger: DataFrame, desde=None, hasta=None) -> DataFrame:
    """Expected (lender, day) deliveries with no ledger entry.  Each feed
    row expands to its own run of days with a generator, so no cross join
    is planned; the ledger is anti-joined on (lender, day)."""
    lo, hi = _date_range(ledger.where(F.col("fecha_carga").isNotNull()), "fecha_carga", desde, hasta)
    if lo is None or hi is None or lo > hi:
        return feeds.select("empresa", F.lit(None).cast("date").alias("fecha_carga")).limit(0)
    expected = feeds.select(
        "empresa", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("fecha_carga")
    )
    return expected.join(ledger.select("empresa", "fecha_carga"), ["empresa", "fecha_carga"], "left_anti")
