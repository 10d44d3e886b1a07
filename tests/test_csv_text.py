"""Records cut from files in blocks.  All file contents are made up."""

import csv
import io
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moraflow.sources import csv_text
from moraflow.sources.csv_text import content_lines, folder_lines, parse_lines

ODD_FILES = {
    "closed late": b'a;b\n1;"x\n;y"\n\n2;z\r\n',
    "no last feed": b'a;b\r\n"1""";"\r\n"\r\n\r\n3;',
    "open quote": b'a;b\n1;"x\n2;y\n',
    "text after quote": b'a;b\n"1"x;2\n',
    "short record": b"a;b\n1\n",
    "bad bytes": b"a;b\n1;\xff\n",
    "bad bytes in quotes": b'a;b\n1;"\n\xff\n"\n',
    "mark": b'\xef\xbb\xbf"a";b\n1;2\n',
    "blank": b"\n\r\n\n",
    "empty": b"",
    "name + 100%.csv": b"a;b\n1;2\n",
}


def made_up_file(rng, n):
    def field():
        return rng.choice(["", "x", "é;", 'say "hi"', "one\ntwo", "\n\n", "a\r\nb", "\r", '"\n"'])

    out = io.StringIO()
    csv.writer(out, delimiter=";", lineterminator=rng.choice(["\n", "\r\n"]), quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerows([["a", "b", "c"]] + [[field() for _ in "abc"] for _ in range(n)])
    return out.getvalue().encode()


def expected_records(name, data):
    if name in ("open quote", "text after quote", "short record", "blank", "empty") or name.startswith("bad bytes"):
        return []
    text = data.decode().removeprefix("﻿")
    rows = csv.reader(io.StringIO(text, newline=""), delimiter=";", quoting=csv.QUOTE_NOTNULL)
    return [(name, k, tuple(row)) for k, row in enumerate(r for r in rows if r)]


@pytest.fixture(scope="module")
def files():
    rng = random.Random(6)
    return {**ODD_FILES, **{f"long {k}": made_up_file(rng, 60) for k in range(6)}}


@pytest.mark.parametrize("block_lines", [1, 7, 1 << 14])
def test_delivered_bytes(spark, files, block_lines):
    table = spark.createDataFrame([(n, bytearray(d), ";", None) for n, d in files.items()], "path string, content binary, delimitador string, encoding string")
    found = parse_lines(content_lines(table, block_lines))
    expected = sorted(r for n, d in files.items() for r in expected_records(n, d))
    assert sorted((r["path"], r["record_no"], tuple(r["fields"])) for r in found.readable().collect()) == sorted(expected, key=lambda r: r[:2])
    counts = {r["path"]: r["filas"] for r in found.files.where("ok").collect()}
    assert counts == {n: sum(r[0] == n for r in expected) - 1 for n in {r[0] for r in expected}}


def test_parts_of_files_in_a_folder(spark, files, tmp_path):
    """Files cut into parts of 50 bytes, each read by a task of its own."""
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    (tmp_path / "latin").write_bytes("a;b\n1;é\n".encode("latin-1"))
    (tmp_path / "other").write_bytes(b"not;asked for\n")
    rows = [(f"{tmp_path}/{n}", ";", None) for n in files] + [(f"{tmp_path}/latin", ";", "latin-1")]
    settings = spark.createDataFrame(rows, "path string, delimitador string, encoding string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50")
    try:
        lines = folder_lines(spark, str(tmp_path), settings)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert lines.where(F.col("path").endswith("long 1")).select("block").distinct().count() > 5
    found = {(r["path"].rpartition("/")[2], r["record_no"], tuple(r["fields"])) for r in parse_lines(lines).readable().collect()}
    assert found == {r for n, d in files.items() for r in expected_records(n, d)} | {("latin", 0, ("a", "b")), ("latin", 1, ("1", "é"))}


def test_one_file_keeps_many_tasks_busy(spark):
    data = "".join(f"{k};x\n" for k in range(500)).encode()
    table = spark.createDataFrame([("a", bytearray(data), ";", None)], "path string, content binary, delimitador string, encoding string")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        lines = content_lines(table, 100).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(key, before)
    assert len({r["task"] for r in lines}) > 1
    assert [r["line"] for r in sorted(lines, key=lambda r: (r["block"], r["nth"])) if r["line"]] == data.decode().split()


def test_blocks_of_any_encoding(spark):
    """Text whose bytes look like line feeds in the wrong place: U+0A0A and U+0D0A."""
    text = "a;b\n" + "".join(f"{k};\u0a0a\u0d0a\u010a\n" for k in range(40)) + "z;" + "y" * 20_000 + "\nlast;1"
    plain = "a;b\n" + "".join(f"{k};é\n" for k in range(40)) + "last;1"
    files = {
        "utf-16": text.encode("utf-16"),
        "UTF-16 ": b"\xfe\xff" + text.encode("utf-16-be"),
        "utf16": text.encode("utf-16-le"),
        "utf-16-be": text.encode("utf-16-be"),
        "utf-8": text.encode(),
        "utf-8-sig": text.encode("utf-8-sig"),
        "utf-32": text.encode("utf-32"),
        "windows-1252": plain.encode("cp1252"),
        "cp037": plain.encode("cp037"),
    }
    table = spark.createDataFrame([(n, bytearray(d), ";", n) for n, d in files.items()], "path string, content binary, delimitador string, encoding string")
    lines = {}
    for r in sorted(content_lines(table, 64).collect(), key=lambda r: (r["block"], r["nth"])):
        lines.setdefault(r["path"], []).append((r["block"], r["line"]))
    for name in files:
        assert [x for _, x in lines[name]] == (plain if name in ("windows-1252", "cp037") else text).split("\n"), name
    cut = {n for n, found in lines.items() if len({b for b, _ in found}) > 1}
    assert cut == set(files) - {"utf-8-sig", "utf-32", "cp037"}


@pytest.mark.parametrize("encoding", ["windows-1252", "utf-16", "utf-16-be"])
def test_python_decodes_single_lines(spark, monkeypatch, encoding):
    """Workers get many rows at a time, so what they hold must not grow with the file."""
    text = "".join(f"{k};\u0a05\u0100\n\n" if "16" in encoding else f"{k};’\n\n" for k in range(2000))
    table = spark.createDataFrame([("f", bytearray(text.encode(encoding)), ";", encoding)], "path string, content binary, delimitador string, encoding string")
    lines = [r["line"] for r in content_lines(table).orderBy("block", "nth").collect()]
    assert lines == text.removesuffix("\n").split("\n")

    @F.pandas_udf("string")
    def size(content: pd.Series, encoding: pd.Series) -> pd.Series:
        return content.map(len).astype(str)

    monkeypatch.setattr(csv_text, "_decoded_elsewhere", size)
    assert content_lines(table).agg(F.max(F.col("line").cast("int"))).first()[0] < 20
