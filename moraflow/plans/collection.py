"""Whom to call, what to expect, and how customers pay."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moraflow import schemas as S
from moraflow.config import materialize
from moraflow.plans.links import MIN_DIGITS, PHONES, present

MONEY = "decimal(38,6)"
FEATURES = ["tasa_mora", "tasa_adelanto", "dias_atraso", "saldo_medio"]
#: Segments are sought from so many starting points; the tightest ones stay.
STARTS = 4


def latest_snapshots(fact: DataFrame) -> DataFrame:
    """The fact rows of each lender's latest snapshot."""
    return fact.join(fact.groupBy("empresa").agg(F.max("fecha_carga").alias("fecha_carga")), ["empresa", "fecha_carga"], "left_semi")


def collection_call_list(fact: DataFrame, customers: DataFrame, staging: DataFrame) -> DataFrame:
    """Every customer in arrears, with what they owe and all their phone numbers.

    A contract whose latest row lacks the national ID belongs to the last one that it was
    reported with.  ``customers`` gives the current names.  Phone numbers come from
    all of staging, as the customer dimension only holds the last ones."""
    known = fact.select("empresa", "numero_contrato", "fecha_carga", present("cedula").alias("cedula")).where("cedula is not null")
    owners = known.groupBy("empresa", "numero_contrato").agg(F.max_by("cedula", "fecha_carga").alias("cedula"))
    overdue = latest_snapshots(fact).where(F.col("clasificacion") == S.OVERDUE).drop("cedula").join(owners, ["empresa", "numero_contrato"], "left")
    debts = overdue.groupBy("cedula").agg(
        F.count("*").alias("contratos"), F.sum("valor_en_mora").cast(S.AMOUNT_SUM).alias("total_mora"), F.max("dias_impago").alias("dias_max")
    )
    debts = materialize(debts, "customers-in-arrears")
    numbers = staging.join(debts.select("cedula"), "cedula", "left_semi").select(
        "cedula", "fecha_carga", F.explode(F.array(*(F.regexp_replace(p, "[^0-9]", "") for p in PHONES))).alias("telefono")
    )
    # Numbers are counted once each before a customer's are put together.
    numbers = numbers.where(F.length("telefono") >= MIN_DIGITS).groupBy("cedula", "telefono").agg(F.max("fecha_carga").alias("visto"))
    newest_first = F.sort_array(F.collect_list(F.struct((-F.unix_date("visto")).alias("antes"), "telefono")))
    phones = numbers.groupBy("cedula").agg(newest_first["telefono"].alias("telefonos"))
    names = customers.select("cedula", "nombre_cliente", "apellido_cliente")
    return (
        debts.join(names, "cedula", "left")
        .join(phones, "cedula", "left")
        .select(
            "cedula", "nombre_cliente", "apellido_cliente", "contratos", "total_mora", "dias_max",
            F.coalesce("telefonos", F.array().cast("array<string>")).alias("telefonos"),
        )
    )


def _payments_until(month: Column) -> Column:
    """Payments due by the end of the ``month``-th calendar month after the snapshot's."""
    days = F.datediff(F.last_day(F.add_months(F.trunc("fecha_carga", "month"), month)), "fecha_carga")
    unit = F.col("unidad")
    return (
        F.when(unit.isin("SEMANA", "SEMANAS"), F.floor(days / 7))
        .when(unit.isin("QUINCENA", "QUINCENAS"), F.floor(days / 15))
        .when(unit.isin("MES", "MESES"), month)
        .cast("int")
    )


def instalment_forecast(fact: DataFrame, months: int = 6) -> DataFrame:
    """Instalment income by lender and month if all contracts pay on schedule.

    What a contract has paid by the end of a month follows from the number of payments due
    by then, so each contract makes one row per month and not one per payment, however
    small its instalments are.  Money due after ``months`` months is in group
    ``despues``; that of contracts without a usable schedule in ``sin_plan``."""
    unit = F.regexp_extract(F.upper("plazo"), r"(\S+)\s*$", 1)
    owed = latest_snapshots(fact).where("monto_por_cobrar > 0").withColumn("unidad", unit)
    planned = F.coalesce(_payments_until(F.lit(0)).isNotNull() & (F.col("valor_cuota") > 0), F.lit(False))
    balance = F.col("monto_por_cobrar")

    def paid(month: Column) -> Column:
        # Before the snapshot's own month nothing is paid.
        due = F.when(month < 0, F.lit(0)).otherwise(_payments_until(month))
        return F.least((F.col("valor_cuota") * due).cast(MONEY), balance.cast(MONEY))

    month = F.col("n")
    by_month = owed.where(planned).withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(months))))
    later = month == months
    parts = by_month.select(
        "empresa",
        F.when(later, "despues").otherwise("mes").alias("grupo"),
        F.when(~later, F.add_months(F.trunc("fecha_carga", "month"), month)).alias("mes"),
        (F.when(later, balance.cast(MONEY)).otherwise(paid(month)) - paid(month - 1)).alias("pago"),
    ).where("pago > 0")
    unplanned = owed.where(~planned).select("empresa", F.lit("sin_plan").alias("grupo"), F.lit(None).cast("date").alias("mes"), balance.cast(MONEY).alias("pago"))
    return parts.unionByName(unplanned).groupBy("empresa", "grupo", "mes").agg(F.count("*").alias("contratos"), F.sum("pago").cast(MONEY).alias("esperado"))


def payment_behaviour(fact: DataFrame) -> DataFrame:
    """Four figures on how each customer pays, over all lenders and dates."""

    def mean(column: str) -> Column:
        # Whole-number sums make equal histories give equal figures.
        return F.sum(F.when(F.col(column) > 0, F.col(column)).otherwise(F.lit(0))).cast("double") / F.count("*")

    return fact.where("cedula is not null").groupBy("cedula").agg(
        (F.count_if(F.col("clasificacion") == S.OVERDUE) / F.count("*")).alias("tasa_mora"),
        (F.count_if(F.col("estado_dias") == S.AHEAD) / F.count("*")).alias("tasa_adelanto"),
        mean("dias_impago").alias("dias_atraso"),
        mean("monto_por_cobrar").alias("saldo_medio"),
    )


def _tightest(points: DataFrame, k: int) -> KMeansModel:
    """The best of several k-means fits: all segments in use, then least spread."""
    fits = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, weightCol="clientes").fit(points) for seed in range(1, STARTS + 1)]
    return min(fits, key=lambda m: (-sum(size > 0 for size in m.summary.clusterSizes), m.summary.trainingCost))


def payer_segments(fact: DataFrame, k: int = 5) -> DataFrame:
    """Divide customers into ``k`` segments of similar payment behaviour, numbered from the
    least to the most in arrears.

    Customers with equal figures are one weighted point, so they share a segment.  With
    no more than ``k`` different points, each is a segment of its own."""
    customers = materialize(payment_behaviour(fact), "payment-behaviour")
    spread = customers.agg(*(F.stddev_pop(f).alias(f) for f in FEATURES)).first()
    used = [f for f in FEATURES if spread[f]]
    points = materialize(customers.groupBy(*FEATURES).agg(F.count("*").alias("clientes")), "payment-points")
    if points.count() <= k or not used:
        placed = points.withColumn("grupo", F.dense_rank().over(Window.orderBy(*FEATURES)))
    else:
        scaled = points.select("*", *((F.col(f) / spread[f]).alias(f"_{f}") for f in used))
        vectors = VectorAssembler(inputCols=[f"_{f}" for f in used], outputCol="features").transform(scaled)
        placed = _tightest(vectors, k).transform(vectors).withColumnRenamed("prediction", "grupo")
    placed = placed.select(*FEATURES, "clientes", "grupo")
    # One row per segment, so ranking them in one task is bounded by k.
    means = placed.groupBy("grupo").agg((F.sum(F.col("tasa_mora") * F.col("clientes")) / F.sum("clientes")).alias("media"))
    ranks = means.select("grupo", F.row_number().over(Window.orderBy("media", "grupo")).alias("segmento"))
    return customers.join(placed.join(F.broadcast(ranks), "grupo"), FEATURES).select("cedula", *FEATURES, "segmento")
