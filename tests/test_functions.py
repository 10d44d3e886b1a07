"""Column functions on small rows built here, including odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from moraflow.functions.dates import parse_sale_date, sale_date_is_valid, snapshot_date_from_name, snapshot_date_is_valid
from moraflow.functions.globs import glob_matches
from moraflow.functions.headers import canonical_names, header_collides, with_occurrence_suffix
from moraflow.functions.keys import officer_hash
from moraflow.functions.masking import mask_all_but_last, mask_name
from moraflow.functions.rules import classify_arrears, classify_arrears_lenient, days_status, days_status_lenient


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_classes_and_days(spark):
    # (receivable, overdue, days unpaid) and the labels that follow.
    cases = [
        ("12.5", "7", "31", "MORA", "EN_MORA"),
        ("12.5", None, "-1", "PREVENTIVA", "ADELANTADO"),
        (None, "7", None, "EXCLUIDO", "SIN_DATO"),
        ("0", None, "0", "EXCLUIDO", "AL_DIA"),
        ("-3", "-7", "0.25", "MORA", "EN_MORA"),
        ("0.000001", "0", "-0.5", "PREVENTIVA", "ADELANTADO"),
    ]
    df = spark.createDataFrame(cases, "r string, o string, d string, clase string, dias string")
    r, o, d = (F.col(c).cast("decimal(24,6)") for c in "rod")
    assert df.where((classify_arrears(r, o) != F.col("clase")) | (days_status(d) != F.col("dias"))).count() == 0


def test_text_that_is_no_number_has_no_value(spark):
    df = spark.createDataFrame([("9d",), ("9f",), ("0x1p3",), ("1e1",)], "v string")
    assert [r[0] for r in df.select(days_status_lenient(F.col("v"))).collect()] == ["SIN_DATO"] * 3 + ["EN_MORA"]


def test_lenient_rules(spark):
    df = spark.createDataFrame([("abc", "9", "NaN"), (None, "1", "x"), ("1.000", "0", "-3"), ("5", "nan", "0")], "r string, o string, d string")
    got = df.select(
        classify_arrears_lenient(F.col("r"), F.col("o")), days_status_lenient(F.col("d"))
    ).collect()
    assert [tuple(r) for r in got] == [
        ("EXCLUIDO", "SIN_DATO"),
        ("EXCLUIDO", "SIN_DATO"),
        ("PREVENTIVA", "ADELANTADO"),
        ("PREVENTIVA", "AL_DIA"),
    ]


def test_sale_dates(spark):
    cases = {
        None: (None, True),
        "  ": (None, True),
        "2026-06-22": (dt.date(2026, 6, 22), True),
        "2026-06-22 00:00:00": (dt.date(2026, 6, 22), True),
        "22/06/2026": (dt.date(2026, 6, 22), True),
        "2/6/2026": (dt.date(2026, 6, 2), True),
        "null": (None, False),
        "31/02/2026": (None, False),
        "2026-13-01": (None, False),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: (r.d, r.ok) for r in df.select("v", parse_sale_date(F.col("v")).alias("d"), sale_date_is_valid(F.col("v")).alias("ok")).collect()}
    assert got == cases


def test_name_dates_and_globs(spark):
    today = F.lit(dt.date(2026, 7, 4))
    names = ["RV_SAS 22-06-2026.csv", "RV_SAS cartera.csv", "RV_SAS 31-06-2026.csv", "x 01-07-2026 y 02-07-2026"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [tuple(r) for r in df.select(snapshot_date_from_name(F.col("n"), today), snapshot_date_is_valid(F.col("n"))).collect()]
    assert got == [(dt.date(2026, 6, 22), True), (dt.date(2026, 7, 4), True), (None, False), (dt.date(2026, 7, 1), True)]
    g = spark.createDataFrame(
        [("RV_SAS 22-06-2026.csv", "RV_SAS *.csv"), ("otro.txt", "RV_SAS *.csv"), ("rv_sas 1.csv", "RV_SAS *.csv"), ("a.b", "a?b"), ("a(1).csv", "a(?).csv")],
        "n string, p string",
    )
    assert [r[0] for r in g.select(glob_matches(F.col("n"), F.col("p"))).collect()] == [True, False, False, True, True]


def test_officer_hash_and_masks(spark):
    assert _one(spark, lambda c: officer_hash(c, c, c, c, c), None) == "59d7d64dbcc254544f04cdb81ccff699"
    assert _one(spark, lambda c: officer_hash(c, c, c, c, c), "") == "59d7d64dbcc254544f04cdb81ccff699"
    assert _one(spark, lambda c: mask_all_but_last(c, 3, "X"), "0102030405") == "XXXXXXX405"
    assert _one(spark, lambda c: mask_all_but_last(c, 3, "X"), "12") == "12"
    assert _one(spark, lambda c: mask_all_but_last(c, 4, "*"), None) is None
    assert _one(spark, mask_name, "Ana María") == "A** *****"
    assert _one(spark, mask_name, "Éva") == "E***"


def test_header_names(spark):
    # Raw header spellings as lenders write them.
    raw = ["Nº CONTRATO", "N° CONTRATO", "CÉDULA", " Teléfono 1 ", "FECHA DE VENTA", "no contrato", "Teléfono", "TELEFONO", "TELEFONO 2"]
    df = spark.createDataFrame([(raw,)], "h array<string>")
    names = df.select(canonical_names(F.col("h")).alias("c")).first()["c"]
    assert names == ["numero_contrato", "numero_contrato", "cedula", "telefono_1", "fecha_venta", "numero_contrato", "telefono", "telefono", "telefono_2"]
    canon = df.select(canonical_names(F.col("h")).alias("n"))
    out = canon.select(with_occurrence_suffix(F.col("n")).alias("c")).select("c", header_collides(F.col("c")).alias("x")).first()
    assert out["c"][-3:] == ["telefono", "telefono_2", "telefono_2"]
    assert out["x"] is True
