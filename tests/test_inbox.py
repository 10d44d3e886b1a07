"""Inbox queries against a brute-force Python reading of the same files,
plus small made-up files with odd cases."""

import csv
import datetime as dt
import io
import re
from decimal import Decimal, InvalidOperation

import duckdb
import pytest

from moraflow import schemas as S
from moraflow.plans import ingest, jobs
from tests.conftest import data_dir


def _files(tables: str):
    con = duckdb.connect()
    feeds = con.sql(f"SELECT * FROM '{tables}/feed_settings.parquet'").fetchall()
    files = con.sql(f"SELECT path, content, modification_time FROM '{tables}/inbox_files.parquet'").fetchall()
    return feeds, files


def _glob(pattern: str) -> re.Pattern:
    out = "".join(".*" if ch == "*" else "." if ch == "?" else re.escape(ch) for ch in pattern)
    return re.compile(out + r"\Z", re.S)


def manifest(tables: str):
    feeds, files = _files(tables)
    out = []
    for empresa, inbox, patron, delim, enc, orden in feeds:
        for path, content, mtime in files:
            folder, _, name = path.rpartition("/")
            if folder == inbox and _glob(patron).match(name):
                out.append((empresa, orden, path, name, bytes(content), delim or ",", enc or "utf-8"))
    return out


def parse(content: bytes, delim: str, enc: str):
    try:
        text = content.decode(enc)
    except UnicodeDecodeError:
        return None
    text = text.removeprefix("﻿")
    rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delim, quoting=csv.QUOTE_NOTNULL) if r]
    if not rows or any(len(r) != len(rows[0]) for r in rows):
        return None
    return rows


#: The staging column that each header of the tables' reports stands for.
NAMES = {
    "Nº CONTRATO": "numero_contrato",
    "N° CONTRATO": "numero_contrato",
    "CÉDULA": "cedula",
    "NOMBRE CLIENTE": "nombre_cliente",
    "APELLIDO CLIENTE": "apellido_cliente",
    "CORREO CLIENTE": "correo_cliente",
    "DIRECCION CLIENTE": "direccion_cliente",
    "TELEFONO 1": "telefono_1",
    "TELEFONO 2": "telefono_2",
    "TELEFONO FINAL": "telefono_final",
    "TELEFONO REF": "telefono_ref",
    "MARCA": "marca",
    "MODELO": "modelo",
    "IMEI": "imei",
    "ESTADO DISPOSITIVO": "estado_dispositivo",
    "GRUPO": "grupo",
    "FECHA DE VENTA": "fecha_venta",
    "CONTRATO REFINANCIADO": "contrato_refinanciado",
    "PLAZO": "plazo",
    "COSTO": "costo",
    "ENTRADA": "entrada",
    "MONTO TOTAL": "monto_total",
    "MONTO POR COBRAR": "monto_por_cobrar",
    "VALOR EN MORA": "valor_en_mora",
    "VALOR CUOTA": "valor_cuota",
    "NUMERO CUOTA": "numero_cuota",
    "DIAS IMPAGO": "dias_impago",
    "DISTRIBUIDOR": "distribuidor",
    "VENDEDOR": "vendedor",
    "OFICIAL CRÉDITO SOLICITUD": "oficial_credito_solicitud",
    "OFICIAL CRÉDITO ARCHIVOS": "oficial_credito_archivos",
    "OFICIAL CRÉDITO CONTRATO": "oficial_credito_contrato",
    "OFICIAL CRÉDITO LLAMADA": "oficial_credito_llamada",
    "OBSERVACIONES": "observaciones",
}


def amount(text):
    if text is None or text.strip(" ") == "" or text.strip(" ").lower() == "null":
        return None, True
    t = text.strip(" ").replace(".", "").replace(",", ".")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", t):
        return None, False
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None, False
    q = d.quantize(Decimal("0.000001"))
    if q != d or abs(q) >= Decimal(10) ** 18:
        return None, False
    return q, True


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def test_manifest_and_fingerprint(spark, tables):
    expected = sorted((e, o, p, n) for e, o, p, n, *_ in manifest(tables))
    got = [tuple(r) for r in jobs.file_manifest(spark, tables).select("empresa", "orden", "path", "nombre_archivo").collect()]
    assert got == sorted(expected, key=lambda r: (r[1], r[2].encode()))


def test_csv_scan(spark, tables):
    expected = set()
    for _, _, path, _, content, delim, enc in manifest(tables):
        if not path.endswith(".csv"):
            continue
        rows = parse(content, delim, enc)
        for i, r in enumerate(rows or []):
            expected.add((path, i, tuple(r)))
    got = {(r.path, r.record_no, tuple(r.fields)) for r in jobs.csv_scan(spark, tables).collect()}
    assert got == expected


def test_source_counts_and_headers(spark, tables):
    counts, names = {}, {}
    for _, _, path, _, content, delim, enc in manifest(tables):
        rows = parse(content, delim, enc) if path.endswith(".csv") else None
        if rows is not None:
            counts[path] = len(rows) - 1
            for h in rows[0]:
                names[h] = NAMES[h.upper()]
    got = {r.path: r.filas for r in jobs.source_row_counts(spark, tables).collect()}
    assert got == counts
    got_names = {r.raw_header: r.columna for r in jobs.normalize_columns(spark, tables).collect()}
    assert got_names == names


def test_conform_and_types(spark, tables):
    expected_text, expected_typed = {}, {}
    for _, _, path, _, content, delim, enc in manifest(tables):
        rows = parse(content, delim, enc) if path.endswith(".csv") else None
        if rows is None:
            continue
        header = [NAMES[h.upper()] for h in rows[0]]
        seen, final = {}, []
        for h in header:
            seen[h] = seen.get(h, 0) + 1
            final.append(h if seen[h] == 1 else f"{h}_{seen[h]}")
        if len(set(final)) != len(final) or any(not h or h[0].isdigit() for h in final):
            continue
        for i, r in enumerate(rows[1:], start=1):
            rec = {c: (r[final.index(c)] if c in final else None) for c in S.REPORT_COLUMNS}
            expected_text[(path, i)] = tuple(rec[c] for c in S.REPORT_COLUMNS)
            parsed = [amount(rec[c]) for c in S.AMOUNT_COLUMNS]
            ok = all(v for _, v in parsed)
            expected_typed[(path, i)] = tuple(v if ok else None for v, _ in parsed) + (ok,)
    got_text = {(r[0], r[1]): tuple(r[2:]) for r in jobs.conform_feeds(spark, tables).collect()}
    assert got_text == expected_text
    got_typed = {(r[0], r[1]): tuple(r[2:]) for r in jobs.type_locale_measures(spark, tables).collect()}
    assert got_typed == expected_typed


def test_snapshot_dates(spark, tables):
    today = dt.date(2026, 7, 4)
    got = {r.path: (r.fecha_carga, r.fecha_valida) for r in jobs.snapshot_date_from_name(spark, tables, today).collect()}
    for _, _, path, name, *_ in manifest(tables):
        m = re.search(r"(\d{2})-(\d{2})-(\d{4})", name)
        if not m:
            exp = (today, True)
        else:
            try:
                exp = (dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1))), True)
            except ValueError:
                exp = (None, False)
        assert got[path] == exp


def test_records_do_not_carry_header_lists(spark):
    """Made-up report.  What is known of a file's header must not be copied with each record."""
    content = bytearray("Nº CONTRATO;COSTO;OTRA\nC-1;1.234,56;x\nC-2;null;y\n".encode())
    row = ("/in/A 01-07-2026.csv", dt.datetime(2026, 7, 1), len(content), content)
    inbox = spark.createDataFrame([row], "path string, modification_time timestamp, length long, content binary")
    feeds = spark.createDataFrame([("A", "/in", "A *.csv", ";", "utf-8", 1)], "empresa string, inbox string, patron string, delimitador string, encoding string, orden int")
    typed = ingest.typed(ingest.deliveries(inbox, feeds, dt.date(2026, 7, 4)))
    assert not [name for name, kind in typed.dtypes if kind.startswith("array")]
    found = typed.select("numero_contrato", "costo", "entrada", "valido", "empresa", "fecha_carga").orderBy("record_no").collect()
    day = dt.date(2026, 7, 1)
    assert [tuple(r) for r in found] == [("C-1", Decimal("1234.56"), None, True, "A", day), ("C-2", None, None, True, "A", day)]
