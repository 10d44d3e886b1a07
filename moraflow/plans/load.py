"""Loading staged slices into the star, and rebuilding the star.

One load handles any number of slices in one set-based pass: unusable
slices are set aside, dimensions are merged as if the usable slices had
been loaded one at a time in load order, and the fact slices are replaced.
Checks run before anything is published.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow import schemas as S
from moraflow.config import materialize
from moraflow.operators import dimensions as D
from moraflow.operators.slices import (
    DELIVERY,
    SLICE,
    UNIT,
    unusable_slices,
    usable_rows,
    with_delivery,
    with_feed_order,
)
from moraflow.operators.star import ORPHAN, fact_rows, fact_with_keys
from moraflow.plans.warehouse import Warehouse


class StarCheckError(RuntimeError):
    """The star would break an integrity rule; nothing was published."""


def merged_dimensions(
    ordered: DataFrame, existing: dict[str, DataFrame] | None, lenders: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Merge the members picked from ``ordered`` (usable staged rows with
    the load-order columns) into the existing dimensions (lazy plans).
    ``lenders`` adds companies whose deliveries may have no rows.

    Merging reads the incoming members several times, so they are picked once and written."""
    starts = {spec.name: 0 for spec in D.ALL}
    if existing is not None:
        # The six current maxima in one small job.
        parts = [
            existing[s.name].agg(F.max(s.key_col).alias("m")).select(F.lit(s.name).alias("d"), "m") for s in D.ALL
        ]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        starts.update({r["d"]: int(r["m"] or 0) for r in union.collect()})

    def incoming(spec: D.DimensionSpec) -> DataFrame:
        members = D.members(spec, ordered)
        if spec is D.COMPANY and lenders is not None:
            members = members.unionByName(lenders.select("empresa")).distinct()
        return materialize(members, f"members-{spec.name}")

    with ThreadPoolExecutor(max_workers=len(D.ALL)) as pool:
        picked = list(pool.map(incoming, D.ALL))
    return {
        spec.name: D.merge(spec, None if existing is None else existing[spec.name], members, start=starts[spec.name])
        for spec, members in zip(D.ALL, picked)
    }


def verify_star(dims: dict[str, DataFrame], fact: DataFrame) -> None:
    """Unique natural and surrogate keys in every dimension, a unique fact
    grain, no orphan keys and no NULL labels.  Raises StarCheckError.

    The three checks are independent jobs and are submitted together."""

    def dimension_keys() -> list[str]:
        keys = None
        for spec in D.ALL:
            part = dims[spec.name].select(
                F.lit(spec.name).alias("d"),
                F.col(spec.natural_key).cast("string").alias("nk"),
                F.col(spec.key_col).alias("k"),
            )
            keys = part if keys is None else keys.unionByName(part)
        rows = keys.groupBy("d").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("nk").alias("nk"), F.count_distinct("k").alias("k")
        ).collect()
        return [f"dim_{r['d']}: repeated natural or surrogate key" for r in rows if not r["n"] == r["nk"] == r["k"]]

    def fact_grain_and_nulls() -> list[str]:
        # Per-grain counts (combined map-side) rolled up to one row.
        required = ["fecha_carga", "empresa_key", "contrato_key", "numero_contrato", "clasificacion", "estado_dias"]
        grain = ["fecha_carga", "empresa_key", "numero_contrato"]
        per_grain = fact.groupBy(*grain).agg(
            F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required]
        )
        totals = per_grain.agg(
            F.max("_n").alias("_n"), *[F.sum(f"_null_{c}").alias(f"_null_{c}") for c in required]
        ).collect()[0]
        out = []
        if (totals["_n"] or 0) > 1:
            out.append("fact: repeated (fecha_carga, empresa_key, numero_contrato)")
        return out + [f"fact: {c} is NULL in {totals[f'_null_{c}']} rows" for c in required if totals[f"_null_{c}"]]

    def foreign_keys() -> list[str]:
        return ["fact: key without dimension member"] if fact.where(ORPHAN).limit(1).count() else []

    with ThreadPoolExecutor(max_workers=3) as pool:
        results = [pool.submit(f) for f in (dimension_keys, fact_grain_and_nulls, foreign_keys)]
        problems = [p for r in results for p in r.result()]
    if problems:
        raise StarCheckError("; ".join(problems))


@dataclass
class LoadOutcome:
    """Per-delivery result of a star load: (empresa, fecha_carga,
    _delivery, status, filas, motivo).  ``status`` is 'success' or
    'failed'; ``filas`` counts the delivery's fact rows."""

    deliveries: DataFrame
    version: int


def load_slices(
    wh: Warehouse, staged: DataFrame, feeds: DataFrame, deliveries: DataFrame | None = None
) -> LoadOutcome:
    """Load deliveries into the warehouse's star after everything loaded
    before, with the same result as loading them one at a time in load order
    (snapshot date, feed position, lender, delivery name).

    ``staged`` holds typed staging rows, optionally with a ``_delivery``
    column naming the file they came from (rows taken from staging form one
    delivery per slice).  ``deliveries`` (empresa, fecha_carga[, _delivery])
    lists every delivery to load, including ones without rows, such as a
    header-only file that empties its slice; by default they are the ones
    present in ``staged``.

    An unusable delivery (repeated contract number, unreadable sale date)
    changes nothing.  Every usable delivery feeds the dimensions; each
    slice's fact rows come from its last usable delivery.  The new
    dimension version is written, checked with the new fact rows and
    published before any fact slice is replaced: members and keys never
    change, so the old fact is right against it too, and readers never see new
    facts with old dimensions.  A rerun of the same load repairs a crash at any
    point, with the same keys."""
    spark = wh.spark
    staged = with_delivery(staged.select(*S.STAGING_COLUMNS, *([DELIVERY] if DELIVERY in staged.columns else [])))
    targets = (staged.select(*UNIT) if deliveries is None else with_delivery(deliveries).select(*UNIT)).distinct()
    bad = wh.materialize(unusable_slices(staged, UNIT), "unusable")
    good = targets.join(bad.select(*UNIT), UNIT, "left_anti")
    # The usable rows feed six dimensions, the fact and the counts.  Each of
    # those plans re-scans staging pruned to its own columns and filters it
    # with the small written list of unusable deliveries (a broadcast
    # anti-join); rewriting all usable rows once would cost a full copy of
    # staging on every rebuild.
    usable = usable_rows(staged, bad, UNIT)
    ordered = with_feed_order(usable, feeds)

    existing = wh.read_dims()
    version = wh.next_version()
    folder, dims = wh.write_dims(version, merged_dimensions(ordered, existing, good))

    # Each slice keeps the rows of its last usable delivery.  The winners
    # list has one row per slice of the batch.
    winners = good.groupBy(*SLICE).agg(F.max(DELIVERY).alias(DELIVERY))
    rows = fact_rows(usable.join(winners, UNIT, "left_semi"))
    # The new fact rows are written once as a work table; the checks and the
    # slice writes then read that copy.
    fact = wh.materialize(fact_with_keys(rows, dims), "fact")

    # Fact rows per delivery (one row per delivery of the batch), written
    # while the checks run: both only read.
    per_delivery = targets.join(
        usable.where(F.col("numero_contrato").isNotNull()).groupBy(*UNIT).agg(F.count(F.lit(1)).alias("filas")),
        UNIT,
        "left",
    ).fillna(0, ["filas"])
    with ThreadPoolExecutor(max_workers=2) as pool:
        counted = pool.submit(wh.materialize, per_delivery, "filas")
        checked = pool.submit(verify_star, dims, fact)
        filas = counted.result()
        checked.result()
    empty = (
        winners.join(filas, UNIT).where(F.col("filas") == 0).join(dims["empresa"], "empresa")
        .select("empresa_key", "fecha_carga").collect()
    )
    wh.publish(version, folder)
    wh.replace_fact_slices(fact, [(r["empresa_key"], r["fecha_carga"]) for r in empty])

    status = (
        targets.join(bad, UNIT, "left")
        .join(filas, UNIT, "left")
        .select(
            *UNIT,
            F.when(F.col("motivos").isNull(), F.lit(S.SUCCESS)).otherwise(F.lit(S.FAILED)).alias("status"),
            F.when(F.col("motivos").isNull(), F.coalesce("filas", F.lit(0).cast("long"))).alias("filas"),
            F.array_join("motivos", ", ").alias("motivo"),
        )
    )
    return LoadOutcome(status, version)


def rebuild_star(spark: SparkSession, staging: DataFrame, feeds: DataFrame, root: str) -> tuple[Warehouse, LoadOutcome]:
    """Rebuild every dimension and the whole fact from staging alone into a
    fresh warehouse root, never over the star being read."""
    wh = Warehouse(spark, root)
    outcome = load_slices(wh, staging, feeds)
    return wh, outcome


def natural_fact(wh: Warehouse) -> DataFrame:
    """The published fact with its natural keys, as the reports use it."""
    dims = wh.read_dims()
    fact = wh.read_fact()
    return (
        fact.join(dims["empresa"].select("empresa_key", "empresa"), "empresa_key")
        .join(dims["cliente"].select("cliente_key", "cedula"), "cliente_key", "left")
        .join(dims["distribuidor"].select("distribuidor_key", "distribuidor"), "distribuidor_key", "left")
        .join(dims["oficial_credito"].select("oficial_credito_key", "oficial_credito_hash"), "oficial_credito_key", "left")
        .select(*S.FACT_ROW_COLUMNS)
    )
