"""Reports over the snapshot fact and the detail view.

Every report is a DataFrame -> DataFrame function.  Aggregations use
built-in aggregates, so Spark combines partial results map-side before the
shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moraflow import schemas as S


def _sum_amount(c: str) -> F.Column:
    return F.sum(F.col(c)).cast(S.AMOUNT_SUM)


def classification_summary(fact: DataFrame) -> DataFrame:
    """Contracts and receivable and overdue money per snapshot date, lender
    and arrears class.  Sums ignore NULL and are NULL for an all-NULL group."""
    return fact.groupBy("fecha_carga", "empresa", "clasificacion").agg(
        F.count(F.lit(1)).alias("contratos"),
        _sum_amount("monto_por_cobrar").alias("total_por_cobrar"),
        _sum_amount("valor_en_mora").alias("total_mora"),
    )


def class_distribution(summary: DataFrame, fecha=None) -> DataFrame:
    """The summary for one date (or all), ordered by lender, class, date."""
    rows = summary if fecha is None else summary.where(F.col("fecha_carga") == F.lit(fecha).cast("date"))
    return rows.orderBy("empresa", "clasificacion", "fecha_carga").select(
        "fecha_carga", "empresa", "clasificacion", "contratos", "total_por_cobrar", "total_mora"
    )


def days_status_counts(fact: DataFrame) -> DataFrame:
    """Fact rows (contract-days) per lender and days status, all dates."""
    return (
        fact.groupBy("empresa", "estado_dias")
        .agg(F.count(F.lit(1)).alias("filas"))
        .orderBy("empresa", "estado_dias")
    )


def contracts_by_distributor(fact: DataFrame) -> DataFrame:
    """Contract snapshots per point of sale, largest first."""
    return (
        fact.where(F.col("distribuidor").isNotNull())
        .groupBy("distribuidor")
        .agg(F.count(F.lit(1)).alias("contratos"))
        .orderBy(F.col("contratos").desc(), F.col("distribuidor").asc())
    )


def contracts_by_officer(fact: DataFrame, officers: DataFrame) -> DataFrame:
    """Contract snapshots per salesperson, request officer and contract
    officer; NULL is its own group.  Rows are counted by officer set before the
    sets' names are looked up."""
    keys = ["vendedor", "oficial_credito_solicitud", "oficial_credito_contrato"]
    return (
        fact.groupBy("oficial_credito_hash")
        .agg(F.count(F.lit(1)).alias("contratos"))
        .join(officers, "oficial_credito_hash", "left")
        .groupBy(*keys)
        .agg(F.sum("contratos").alias("contratos"))
        .orderBy(F.col("contratos").desc(), *[F.col(k).asc_nulls_first() for k in keys])
    )


def ordered_detail(rows: DataFrame) -> DataFrame:
    return rows.orderBy("fecha_carga", "empresa", "numero_contrato")


def first_rows(fact: DataFrame, n: int = 100) -> DataFrame:
    """A repeatable sample: the first ``n`` rows by date, lender, contract.
    The limit is the feature; Spark runs it as a per-partition top-n."""
    return ordered_detail(fact).limit(n)


def dimension_sizes(members: dict[str, DataFrame]) -> DataFrame:
    """Member counts of the six dimensions."""
    parts = [
        m.agg(F.count(F.lit(1)).alias("miembros")).select(F.lit(name).alias("dimension"), "miembros")
        for name, m in members.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_collectors(rows: DataFrame, k: int = 10, por: str = "distribuidor") -> DataFrame:
    """Top ``k`` distributors or salespeople per snapshot and lender by
    overdue money, ties by name.  The ranking window is partitioned by slice
    and runs after the aggregation, so it sees one row per (slice, name)."""
    if por not in ("distribuidor", "vendedor"):
        raise ValueError("por must be 'distribuidor' or 'vendedor'")
    grouped = (
        rows.where(F.col(por).isNotNull())
        .groupBy("fecha_carga", "empresa", F.col(por).alias("nombre"))
        .agg(
            F.coalesce(_sum_amount("valor_en_mora"), F.lit(0).cast(S.AMOUNT_SUM)).alias("total_mora"),
            F.count(F.lit(1)).alias("contratos"),
        )
    )
    w = Window.partitionBy("fecha_carga", "empresa").orderBy(F.col("total_mora").desc(), F.col("nombre").asc())
    return (
        grouped.withColumn("puesto", F.row_number().over(w))
        .where(F.col("puesto") <= k)
        .select("fecha_carga", "empresa", "puesto", "nombre", "total_mora", "contratos")
    )


def customers_ahead(fact: DataFrame) -> DataFrame:
    """Customers with contracts paid ahead, per snapshot and lender."""
    return (
        fact.where((F.col("estado_dias") == S.AHEAD) & F.col("cedula").isNotNull())
        .groupBy("fecha_carga", "empresa", "cedula")
        .agg(
            F.count(F.lit(1)).alias("contratos"),
            _sum_amount("monto_por_cobrar").alias("saldo"),
            F.min("dias_impago").alias("dias_max"),
        )
    )


def arrears_rate(fact: DataFrame) -> DataFrame:
    """Share of non-excluded contracts in arrears, and overdue money over
    receivable money, per snapshot and lender."""
    agg = fact.groupBy("fecha_carga", "empresa").agg(
        F.count_if(F.col("clasificacion") == S.OVERDUE).alias("_mora"),
        F.count_if(F.col("clasificacion") != S.EXCLUDED).alias("_activos"),
        F.sum("valor_en_mora").alias("_vm"),
        F.sum("monto_por_cobrar").alias("_pc"),
    )
    return agg.select(
        "fecha_carga",
        "empresa",
        F.when(F.col("_activos") > 0, F.col("_mora").cast("double") / F.col("_activos")).alias("tasa_mora"),
        F.when((F.col("_pc").isNotNull()) & (F.col("_pc") != 0), F.col("_vm").cast("double") / F.col("_pc").cast("double")).alias(
            "ratio_mora"
        ),
    )


def arrears_aging(fact: DataFrame) -> DataFrame:
    """Overdue portfolio by days-unpaid bucket."""
    d = F.col("dias_impago")
    tramo = F.when(d <= 30, "1-30").when(d <= 60, "31-60").when(d <= 90, "61-90").otherwise(">90")
    return (
        fact.where(d > 0)
        .withColumn("tramo", tramo)
        .groupBy("fecha_carga", "empresa", "tramo")
        .agg(
            F.count(F.lit(1)).alias("contratos"),
            _sum_amount("monto_por_cobrar").alias("total_por_cobrar"),
            _sum_amount("valor_en_mora").alias("total_mora"),
        )
    )


def daily_arrears_trend(fact: DataFrame) -> DataFrame:
    """MORA totals per lender and snapshot with the change since the
    lender's previous snapshot.  The lag window runs over the per-slice
    aggregate (one row per lender and day), never over fact rows."""
    is_mora = F.col("clasificacion") == S.OVERDUE
    daily = fact.groupBy("empresa", "fecha_carga").agg(
        F.count_if(is_mora).alias("contratos_mora"),
        F.coalesce(F.sum(F.when(is_mora, F.col("valor_en_mora"))), F.lit(0)).cast(S.AMOUNT_SUM).alias("total_mora"),
    )
    w = Window.partitionBy("empresa").orderBy("fecha_carga")
    return daily.select(
        "empresa",
        "fecha_carga",
        "contratos_mora",
        "total_mora",
        (F.col("contratos_mora") - F.lag("contratos_mora").over(w)).alias("cambio_contratos"),
        (F.col("total_mora") - F.lag("total_mora").over(w)).cast("decimal(35,6)").alias("cambio_mora"),
    )


def contract_history(fact: DataFrame) -> DataFrame:
    """Each contract snapshot beside the same contract's previous snapshot
    at the same lender.  Partitioned by (lender, contract), so one window
    partition is one contract's history."""
    w = Window.partitionBy("empresa", "numero_contrato").orderBy("fecha_carga")
    return fact.select(
        "fecha_carga",
        "empresa",
        "numero_contrato",
        "clasificacion",
        "monto_por_cobrar",
        F.lag("fecha_carga").over(w).alias("fecha_anterior"),
        F.lag("clasificacion").over(w).alias("clasificacion_anterior"),
        F.lag("monto_por_cobrar").over(w).alias("por_cobrar_anterior"),
    )


def class_transitions(history: DataFrame) -> DataFrame:
    """Contracts moving between classes from the previous snapshot."""
    return (
        history.withColumn("clase_anterior", F.coalesce("clasificacion_anterior", F.lit("NUEVO")))
        .groupBy("fecha_carga", "empresa", "clase_anterior", "clasificacion")
        .agg(F.count(F.lit(1)).alias("contratos"))
    )


def arrears_streaks(fact: DataFrame) -> DataFrame:
    """Maximal runs of consecutive lender snapshots on which a contract is
    MORA.

    Each lender's snapshot dates are numbered once (a small per-lender
    aggregate); a run is then a constant ``seq - row_number`` within the
    contract's MORA rows (gaps-and-islands), so no row is compared with
    all others."""
    dates = fact.select("empresa", "fecha_carga").distinct()
    seq = dates.withColumn("_seq", F.row_number().over(Window.partitionBy("empresa").orderBy("fecha_carga")))
    mora = fact.where(F.col("clasificacion") == S.OVERDUE).join(seq, ["empresa", "fecha_carga"])
    w = Window.partitionBy("empresa", "numero_contrato").orderBy("_seq")
    islands = mora.withColumn("_island", F.col("_seq") - F.row_number().over(w))
    return islands.groupBy("empresa", "numero_contrato", "_island").agg(
        F.min("fecha_carga").alias("inicio"),
        F.max("fecha_carga").alias("fin"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("valor_en_mora").alias("mora_max"),
    ).drop("_island")


def _severity(c: F.Column) -> F.Column:
    """Rank of a class from worst (3, MORA) to best (1, EXCLUIDO)."""
    return F.when(c == S.OVERDUE, 3).when(c == S.PREVENTIVE, 2).when(c == S.EXCLUDED, 1).otherwise(0)


def customer_exposure(fact: DataFrame) -> DataFrame:
    """Each customer's exposure across lenders at each lender's latest
    snapshot, with the worst class."""
    latest = fact.groupBy("empresa").agg(F.max("fecha_carga").alias("fecha_carga"))
    current = fact.join(latest, ["empresa", "fecha_carga"], "left_semi")
    worst = F.max(F.struct(_severity(F.col("clasificacion")).alias("r"), F.col("clasificacion").alias("c")))
    return (
        current.where(F.col("cedula").isNotNull())
        .groupBy("cedula")
        .agg(
            F.count(F.lit(1)).alias("contratos"),
            F.count_distinct("empresa").alias("empresas"),
            _sum_amount("monto_por_cobrar").alias("total_por_cobrar"),
            _sum_amount("valor_en_mora").alias("total_mora"),
            worst.alias("_w"),
        )
        .select("cedula", "contratos", "empresas", "total_por_cobrar", "total_mora", F.col("_w.c").alias("peor_clase"))
    )
