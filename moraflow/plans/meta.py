"""Reports over the run log and the processed-file ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_duration(runs: DataFrame) -> DataFrame:
    return runs.select(
        "run_id",
        "empresa",
        "status",
        "rows_loaded",
        (F.col("finished_at") - F.col("started_at")).alias("duracion"),
        "error_msg",
    )


def run_history(runs: DataFrame) -> DataFrame:
    """Every load attempt by id with its duration (NULL while unfinished)."""
    return _with_duration(runs).orderBy("run_id")


def recent_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest attempts, newest first (a top-n, the feature)."""
    return _with_duration(runs).orderBy(F.col("run_id").desc()).limit(n)


def processed_files(ledger: DataFrame) -> DataFrame:
    """The ledger in processing order."""
    return ledger.orderBy("procesado_at", "id").select(
        "empresa", "nombre_archivo", "filas", "fecha_carga", "procesado_at"
    )


def ledger_staging_consistency(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """Slices staged without a ledger entry, ledger entries without a
    staged slice, and row-count mismatches.  The latest ledger entry per
    slice is picked with a window over the ledger (one row per delivery),
    staging is reduced to per-slice counts first."""
    staged = staging.groupBy("empresa", "fecha_carga").agg(F.count(F.lit(1)).alias("filas_staging"))
    w = Window.partitionBy("empresa", "fecha_carga").orderBy(F.col("procesado_at").desc(), F.col("id").desc())
    latest = (
        ledger.where(F.col("fecha_carga").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("empresa", "fecha_carga", F.col("filas").alias("filas_ledger"), F.lit(True).alias("_in_ledger"))
    )
    both = staged.withColumn("_in_staging", F.lit(True)).join(latest, ["empresa", "fecha_carga"], "full_outer")
    problema = (
        F.when(F.col("_in_ledger").isNull(), F.lit("sin_ledger"))
        .when(F.col("_in_staging").isNull(), F.lit("sin_staging"))
        .when(F.col("filas_ledger").isNotNull() & (F.col("filas_ledger") != F.col("filas_staging")), F.lit("filas_distintas"))
    )
    return (
        both.withColumn("problema", problema)
        .where(F.col("problema").isNotNull())
        .select("empresa", "fecha_carga", "problema", "filas_ledger", "filas_staging")
    )


def run_monitor(runs: DataFrame) -> DataFrame:
    """Latest attempt status per lender and snapshot date (batch form of
    the streaming monitor)."""
    last = F.max_by(F.struct("run_id", "status"), F.col("run_id"))
    return (
        runs.groupBy("empresa", "fecha_carga")
        .agg(
            F.count(F.lit(1)).alias("intentos"),
            F.count_if(F.col("status") == "failed").alias("fallidos"),
            last.alias("_last"),
        )
        .select(
            "empresa",
            "fecha_carga",
            "intentos",
            "fallidos",
            F.col("_last.status").alias("ultimo_estado"),
            F.col("_last.run_id").alias("ultimo_run"),
            (F.col("_last.status") != "success").alias("alerta"),
        )
    )
