"""The snapshot fact and the flattened detail view."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow import schemas as S
from moraflow.functions.keys import officer_hash
from moraflow.functions.rules import classify_arrears, days_status


def labelled(rows: DataFrame) -> DataFrame:
    """Add ``clasificacion`` and ``estado_dias`` to staged rows."""
    return rows.withColumns(
        {
            "clasificacion": classify_arrears(F.col("monto_por_cobrar"), F.col("valor_en_mora")),
            "estado_dias": days_status(F.col("dias_impago")),
        }
    )


def fact_rows(usable: DataFrame) -> DataFrame:
    """The snapshot fact in natural-key form: one row per usable staged row
    with a contract number, with its officer hash and both labels."""
    rows = usable.where(F.col("numero_contrato").isNotNull()).withColumn(
        "oficial_credito_hash", officer_hash()
    )
    return labelled(rows).select(*S.FACT_ROW_COLUMNS)


#: Flags fact rows whose natural key has no member in its dimension.
ORPHAN = "_orphan"


def fact_with_keys(rows: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Swap natural keys for surrogate keys.  A row with a natural key that
    its dimension lacks stays, with a NULL key and ``_orphan`` set.

    No side is forced to broadcast: the customer, device and contract
    dimensions grow with the portfolio, and AQE converts a join to a
    broadcast only after measuring the side, with skew splitting for hot
    keys (NULL customers, one dominant distributor) otherwise."""
    f = rows
    f = f.join(dims["empresa"].select("empresa", "empresa_key"), "empresa", "left")
    f = f.join(dims["contrato"].select("numero_contrato", "contrato_key"), "numero_contrato", "left")
    f = f.join(dims["cliente"].select("cedula", "cliente_key"), "cedula", "left")
    f = f.join(dims["dispositivo"].select("imei", "dispositivo_key"), "imei", "left")
    f = f.join(
        dims["oficial_credito"].select("oficial_credito_hash", "oficial_credito_key"),
        "oficial_credito_hash",
        "left",
    )
    f = f.join(dims["distribuidor"].select("distribuidor", "distribuidor_key"), "distribuidor", "left")
    pairs = {
        "empresa": "empresa_key",
        "numero_contrato": "contrato_key",
        "cedula": "cliente_key",
        "imei": "dispositivo_key",
        "oficial_credito_hash": "oficial_credito_key",
        "distribuidor": "distribuidor_key",
    }
    orphan = reduce(or_, [F.col(natural).isNotNull() & F.col(key).isNull() for natural, key in pairs.items()])
    return f.select(*S.FACT_COLUMNS, orphan.alias(ORPHAN))


def detail_view(rows: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """The 28-column detail view: each fact row with the current attributes
    of its customer, device, contract and officer set.

    Joins go straight from the natural-key fact to the member tables, so the
    view needs no surrogate-key round trip; distributor and company need no
    join at all because their only attribute is the natural key itself."""
    customers = dims["cliente"].select("cedula", "nombre_cliente", "apellido_cliente")
    devices = dims["dispositivo"].select("imei", "marca", "modelo")
    contracts = dims["contrato"].select(
        "numero_contrato", "fecha_venta", "grupo", "estado_dispositivo", "contrato_refinanciado"
    )
    officers = dims["oficial_credito"].select("oficial_credito_hash", *S.OFFICER_COLUMNS)
    v = (
        rows.join(contracts, "numero_contrato", "left")
        .join(customers, "cedula", "left")
        .join(devices, "imei", "left")
        .join(officers, "oficial_credito_hash", "left")
    )
    return v.select(*S.DETAIL_COLUMNS)
