"""What changed between loads: attributes, balances, cohorts and staging slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moraflow import schemas as S
from moraflow.operators.dedupe import contract_then_columns_order, first_by
from moraflow.operators.slices import LOAD_ORDER, SLICE

MONEY = "decimal(38,6)"


def _attribute_changes(loaded: DataFrame, dimension: str, key: str, attributes: Sequence[str]) -> DataFrame:
    """``loaded`` holds one row per slice and member."""
    before = F.lag(F.struct(*attributes)).over(Window.partitionBy(key).orderBy(*LOAD_ORDER))
    pairs = F.array(*(F.struct(F.lit(a).alias("atributo"), F.col(f"_before.{a}").alias("valor_anterior"), F.col(a).alias("valor_nuevo")) for a in attributes))
    changed = F.filter(pairs, lambda p: ~p["valor_anterior"].eqNullSafe(p["valor_nuevo"]))
    rows = loaded.withColumn("_before", before).where(F.col("_before").isNotNull())
    return rows.select(*SLICE, F.lit(dimension).alias("dimension"), F.col(key).alias("clave"), F.inline(changed))


def dimension_changes(ordered: DataFrame) -> DataFrame:
    """Every value that a load changed in the customer and contract dimensions.

    ``ordered`` holds the usable staged rows with their load-order columns.  The row that
    a slice gives to a member is the one that the dimension itself would take, so the
    values are those that it held at that moment.  All slices are compared at once: a
    member has one row per slice, and each is set beside the one loaded before it."""
    customers = first_by(ordered.where(F.col("cedula").isNotNull()), [*SLICE, "cedula"], contract_then_columns_order(S.STAGING_COLUMNS))
    contracts = ordered.where(F.col("numero_contrato").isNotNull())
    return _attribute_changes(customers, "cliente", "cedula", S.CUSTOMER_ATTRIBUTES).unionByName(
        _attribute_changes(contracts, "contrato", "numero_contrato", S.CONTRACT_UPDATABLE)
    )


def _overdue() -> Column:
    return F.when(F.col("clasificacion") == "MORA", F.coalesce("valor_en_mora", F.lit(0))).otherwise(F.lit(0)).cast(S.AMOUNT)


def overdue_roll_forward(fact: DataFrame) -> DataFrame:
    """How each lender's overdue money moved from one snapshot to the next.

    Every contract row is counted twice: as the balance now, and as the earlier balance of
    the lender's next snapshot.  Both meet under the contract's number, so contracts that
    came and contracts that left need no join."""
    rows = fact.select("empresa", "fecha_carga", "numero_contrato", _overdue().alias("mora"))
    lender = Window.partitionBy("empresa").orderBy("fecha_carga")
    days = rows.select("empresa", "fecha_carga").distinct()
    days = days.select("empresa", "fecha_carga", F.lag("fecha_carga").over(lender).alias("fecha_anterior"), F.lead("fecha_carga").over(lender).alias("siguiente"))
    dated = rows.join(days, ["empresa", "fecha_carga"])
    none = F.lit(None).cast(S.AMOUNT)
    now = dated.where("fecha_anterior is not null").select("empresa", "fecha_carga", "fecha_anterior", "numero_contrato", F.col("mora").alias("ahora"), none.alias("antes"))
    later = dated.where("siguiente is not null").select(
        "empresa", F.col("siguiente").alias("fecha_carga"), F.col("fecha_carga").alias("fecha_anterior"), "numero_contrato", none.alias("ahora"), F.col("mora").alias("antes")
    )
    day = ["empresa", "fecha_carga", "fecha_anterior"]
    contracts = now.unionByName(later).groupBy(*day, "numero_contrato").agg(F.max("ahora").alias("ahora"), F.max("antes").alias("antes"))
    rise = F.col("ahora") - F.col("antes")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)

    return contracts.groupBy(*day).agg(
        total(F.col("antes")).alias("saldo_inicial"),
        total(F.when(F.col("antes").isNull(), F.col("ahora"))).alias("entradas"),
        total(F.when(rise > 0, rise)).alias("aumentos"),
        total(F.when(rise < 0, -rise)).alias("reducciones"),
        total(F.when(F.col("ahora").isNull(), F.col("antes"))).alias("salidas"),
        total(F.col("ahora")).alias("saldo_final"),
    )


def vintage_arrears(fact: DataFrame, contracts: DataFrame) -> DataFrame:
    """Arrears by month of sale at each lender's last snapshot of every month.
    ``contracts`` gives each contract's sale date as first loaded."""
    month = F.trunc("fecha_carga", "MM")
    last = fact.groupBy("empresa", month.alias("_month")).agg(F.max("fecha_carga").alias("fecha_carga")).drop("_month")
    rows = fact.join(last, ["empresa", "fecha_carga"]).join(contracts.select("numero_contrato", "fecha_venta"), "numero_contrato", "left")
    late = F.col("clasificacion") == "MORA"
    sold = F.trunc("fecha_venta", "MM")
    return (
        rows.groupBy("empresa", "fecha_carga", sold.alias("mes_venta"))
        .agg(
            F.count("*").alias("contratos"),
            F.count_if(late).alias("contratos_mora"),
            F.count_if(F.col("clasificacion") != "EXCLUIDO").alias("_active"),
            F.coalesce(F.sum(F.when(late, F.col("valor_en_mora"))), F.lit(0)).cast("decimal(34,6)").alias("total_mora"),
        )
        .select(
            "empresa",
            "fecha_carga",
            "mes_venta",
            ((F.year("fecha_carga") - F.year("mes_venta")) * 12 + F.month("fecha_carga") - F.month("mes_venta")).alias("meses"),
            "contratos",
            "contratos_mora",
            F.try_divide(F.col("contratos_mora").cast("double"), F.col("_active")).alias("tasa_mora"),
            "total_mora",
        )
    )


def slice_revisions(events: DataFrame) -> DataFrame:
    """Every replacement of a staging slice, from run events in any order.

    A run's events are brought together first; of events sent twice, the one that arrived
    first counts.  Then each slice's runs stand in the order in which they staged it."""

    def told(event: str, *columns: str) -> Column:
        return F.min(F.when(F.col("event") == event, F.struct("event_id", *columns))).alias(event)

    runs = events.groupBy("run_id").agg(
        told("started", "empresa", "fecha_carga", "nombre_archivo"), told("staged", "event_time", "filas"), told("registered", "filas")
    )
    runs = runs.where("staged is not null and started.empresa is not null and started.fecha_carga is not null").select(
        "run_id", "started.empresa", "started.fecha_carga", "started.nombre_archivo", F.col("staged.event_time").alias("reemplazado_at"), "staged.filas", F.col("registered").isNotNull().alias("en_ledger")
    )
    order = Window.partitionBy("empresa", "fecha_carga").orderBy("reemplazado_at", "run_id")
    return (
        runs.withColumns({"revision": F.row_number().over(order).cast("long") - 1, "filas_antes": F.lag("filas").over(order)})
        .where("revision > 0")
        .select("run_id", "empresa", "fecha_carga", "nombre_archivo", "revision", "reemplazado_at", "filas_antes", F.col("filas").alias("filas_despues"), "en_ledger")
    )


def contract_profile(files: DataFrame) -> DataFrame:
    """How each delivery's columns differ from the staging layout, and from those of its
    lender's delivery before.  ``files``: origen, and the parsed files' own columns, with
    ``fecha_carga`` from the name only."""
    known = F.array(*map(F.lit, S.REPORT_COLUMNS))
    names = F.array_sort(F.array_distinct("columnas"))
    in_order = F.col("ok") & F.col("fecha_carga").isNotNull()
    # Files that take no part stand apart, so that no other file sees them.
    before = F.lag(names).over(Window.partitionBy("origen", "empresa", in_order).orderBy("fecha_carga", "nombre_archivo"))
    return files.withColumn("_before", F.when(in_order, before)).select(
        "origen",
        "path",
        "empresa",
        "nombre_archivo",
        "fecha_carga",
        F.array_except(known, F.col("columnas")).alias("columnas_ausentes"),
        F.filter("columnas", lambda c: ~F.array_contains(known, c)).alias("columnas_desconocidas"),
        "colision",
        (names != F.col("_before")).alias("cambio"),
    )
