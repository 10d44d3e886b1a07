"""The six dimensions: members picked from staged rows in load order, then
merged into the current dimension with stable keys.

Picking works for one slice or for many slices at once: loading several
slices in one pass equals loading them one at a time because updatable
attributes come from the last slice holding the key and frozen ones from the
first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow import schemas as S
from moraflow.functions.dates import parse_sale_date
from moraflow.functions.keys import officer_hash
from moraflow.operators.dedupe import first_by
from moraflow.operators.slices import LOAD_ORDER, load_order_key
from moraflow.operators.surrogate import assign_keys, max_key


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    natural_key: str
    key_col: str
    updatable: tuple[str, ...]
    frozen: tuple[str, ...]


COMPANY = DimensionSpec("empresa", "empresa", "empresa_key", (), ())
CUSTOMER = DimensionSpec("cliente", "cedula", "cliente_key", tuple(S.CUSTOMER_ATTRIBUTES), ())
DEVICE = DimensionSpec("dispositivo", "imei", "dispositivo_key", tuple(S.DEVICE_ATTRIBUTES), ())
CONTRACT = DimensionSpec(
    "contrato", "numero_contrato", "contrato_key", tuple(S.CONTRACT_UPDATABLE), tuple(S.CONTRACT_FROZEN)
)
DISTRIBUTOR = DimensionSpec("distribuidor", "distribuidor", "distribuidor_key", (), ())
OFFICERS = DimensionSpec(
    "oficial_credito", "oficial_credito_hash", "oficial_credito_key", (), tuple(S.OFFICER_COLUMNS)
)
ALL = (COMPANY, CUSTOMER, DEVICE, CONTRACT, DISTRIBUTOR, OFFICERS)


def _latest_first_row(rows: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Per key: the attributes in the last slice in load order holding it, and
    within that slice in the row with the lowest contract number (NULL last), ties by the
    remaining staging columns.

    A usable slice repeats no contract number, so only rows without one can tie.
    The others leave the remaining columns behind, which keeps the shuffle small."""
    rest = [c for c in S.STAGING_COLUMNS if c != "numero_contrato"]
    # A struct sorts NULL first; the flag before each value puts it last.
    tie = F.when(F.col("numero_contrato").isNull(), F.struct(*[x for c in rest for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]))
    narrow = rows.where(F.col(key).isNotNull()).select(key, *attributes, *LOAD_ORDER, "numero_contrato", tie.alias("_tie"))
    order = [F.col(c).desc() for c in LOAD_ORDER] + [F.col("numero_contrato").asc_nulls_last(), F.col("_tie").asc()]
    return first_by(narrow, [key], order).select(key, *attributes)


def company_members(rows: DataFrame) -> DataFrame:
    return rows.select("empresa").distinct()


def customer_members(rows: DataFrame) -> DataFrame:
    """Type-1 customers: every attribute from the latest slice, NULL included."""
    return _latest_first_row(rows, "cedula", S.CUSTOMER_ATTRIBUTES)


def device_members(rows: DataFrame) -> DataFrame:
    return _latest_first_row(rows, "imei", S.DEVICE_ATTRIBUTES)


def contract_members(rows: DataFrame) -> DataFrame:
    """Group and device status from the latest slice; sale date and
    refinanced flag from the first slice, even when NULL.  A usable slice
    holds a contract number at most once, so one aggregation suffices."""
    order = load_order_key()
    return (
        rows.where(F.col("numero_contrato").isNotNull())
        .groupBy("numero_contrato")
        .agg(
            F.max_by(F.struct(*S.CONTRACT_UPDATABLE), order).alias("_last"),
            F.min_by(F.struct(*S.CONTRACT_FROZEN), order).alias("_first"),
        )
        .select(
            "numero_contrato",
            parse_sale_date(F.col("_first.fecha_venta")).alias("fecha_venta"),
            F.col("_last.grupo").alias("grupo"),
            F.col("_last.estado_dispositivo").alias("estado_dispositivo"),
            F.col("_first.contrato_refinanciado").alias("contrato_refinanciado"),
        )
    )


def distributor_members(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("distribuidor").isNotNull()).select("distribuidor").distinct()


def officer_members(rows: DataFrame) -> DataFrame:
    """One member per officer-set hash.  Its five values come from the first
    slice holding the hash; within it the smallest tuple, NULL first (the
    natural ascending order of a struct)."""
    first = F.min(F.struct(*[F.col(c) for c in LOAD_ORDER + S.OFFICER_COLUMNS])).alias("_first")
    return (
        rows.withColumn("oficial_credito_hash", officer_hash())
        .groupBy("oficial_credito_hash")
        .agg(first)
        .select("oficial_credito_hash", *[F.col(f"_first.{c}").alias(c) for c in S.OFFICER_COLUMNS])
    )


MEMBER_BUILDERS = {
    "empresa": company_members,
    "cliente": customer_members,
    "dispositivo": device_members,
    "contrato": contract_members,
    "distribuidor": distributor_members,
    "oficial_credito": officer_members,
}


def members(spec: DimensionSpec, rows: DataFrame) -> DataFrame:
    """Incoming members of one dimension from staged rows that carry the
    load-order columns (see ``slices.with_feed_order``)."""
    return MEMBER_BUILDERS[spec.name](rows)


# Stored column order of the contract dimension (key, natural key, then the
# attributes in table order, which interleaves frozen and updatable ones).
_CONTRACT_COLUMNS = ["contrato_key", "numero_contrato", "fecha_venta", "grupo", "estado_dispositivo", "contrato_refinanciado"]


def dimension_columns(spec: DimensionSpec) -> list[str]:
    """The stored columns of a dimension, key first."""
    if spec.name == "contrato":
        return list(_CONTRACT_COLUMNS)
    return [spec.key_col, spec.natural_key, *spec.updatable, *spec.frozen]


def merge(spec: DimensionSpec, existing: DataFrame | None, incoming: DataFrame, start: int | None = None) -> DataFrame:
    """Merge incoming members (one row per natural key, already
    materialised) into the current dimension.

    Existing members keep their key and frozen attributes; updatable
    attributes take the incoming value, NULL included.  New members are
    inserted with keys above the current maximum (``start``, looked up
    when not given).  Members are never removed."""
    nk = spec.natural_key
    if existing is None:
        new = incoming
        kept = None
    else:
        new = incoming.join(existing.select(nk), nk, "left_anti")
        if spec.updatable:
            inc = incoming.select(nk, *[F.col(c).alias(f"_new_{c}") for c in spec.updatable]).withColumn(
                "_present", F.lit(True)
            )
            kept = existing.join(inc, nk, "left").select(
                spec.key_col,
                nk,
                *[
                    F.when(F.col("_present"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                    for c in spec.updatable
                ],
                *spec.frozen,
            )
        else:
            kept = existing
    first = max_key(existing, spec.key_col) if start is None else start
    keyed = assign_keys(new, nk, spec.key_col, start=first)
    cols = dimension_columns(spec)
    result = keyed.select(*cols)
    return result if kept is None else kept.select(*cols).unionByName(result)
