"""How dimension members are picked from staged rows.  All rows are made up."""

import datetime as dt

from moraflow import schemas as S
from moraflow.operators import dimensions as D
from moraflow.operators.slices import with_feed_order
from moraflow.plans.load import merged_dimensions


def ordered_rows(spark, rows):
    day = {"fecha_carga": dt.date(2026, 1, 5), "empresa": "A"}
    names = S.STAGING_SCHEMA.fieldNames()
    staged = spark.createDataFrame([tuple((day | r).get(c) for c in names) for r in rows], S.STAGING_SCHEMA)
    return with_feed_order(staged, spark.createDataFrame([("A", 1)], "empresa string, orden int"))


def test_ties_between_rows_without_contract_number(spark):
    rows = [
        {"cedula": "1", "nombre_cliente": "no distributor"},
        {"cedula": "1", "nombre_cliente": "second", "distribuidor": "b"},
        {"cedula": "1", "nombre_cliente": "first", "distribuidor": "a"},
        {"cedula": "2", "nombre_cliente": "no number", "distribuidor": "a"},
        {"cedula": "2", "nombre_cliente": "numbered", "numero_contrato": "C-2", "distribuidor": "z"},
    ]
    members = D.customer_members(ordered_rows(spark, rows))
    assert {r["cedula"]: r["nombre_cliente"] for r in members.collect()} == {"1": "first", "2": "numbered"}
    # Columns that only break ties do not travel with every row.
    windows = [x for x in members._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in x]
    assert windows and not any("distribuidor" in x for x in windows)


def test_members_are_picked_once(spark):
    dims = merged_dimensions(ordered_rows(spark, [{"cedula": "1", "imei": "2", "distribuidor": "b", "numero_contrato": "C-1"}]), None)
    for name, members in dims.items():
        files = members.inputFiles()
        assert files and all(f"members-{name}" in f for f in files)
        assert members.count() == 1
