"""From inbox files to typed staging rows.

A delivery flows: manifest (feed, glob) -> fingerprint and snapshot date -> records ->
header names -> conformed records -> typed amounts.  One file's records are spread over
many tasks; what is known of a file as a whole is a row of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow import schemas as S
from moraflow.operators.conform import column_positions, conformed_records, typed_measures, with_header_names
from moraflow.sources.csv_text import Records, content_lines, parse_lines
from moraflow.sources.inbox import manifest, with_snapshot_date


@dataclass
class Deliveries:
    """``files``: one row per manifest file with its identity, snapshot date, whether it
    is readable (``ok``), data records and header names.  ``records``: what they hold."""

    files: DataFrame
    records: Records


def deliveries(inbox: DataFrame, feeds: DataFrame, today, csv_only: bool = True, ledger: DataFrame | None = None) -> Deliveries:
    """Parse the manifest's files.  With ``csv_only`` False, files not named .csv stay in
    the result with ``ok`` false.  Files that ``ledger`` holds are flagged in ``_seen`` and
    not parsed."""
    files = with_snapshot_date(manifest(inbox, feeds), today).withColumns(
        {"hash_archivo": F.sha2(F.col("content"), 256), "es_csv": F.col("nombre_archivo").endswith(".csv")}
    )
    if csv_only:
        files = files.where(F.col("es_csv"))
    if ledger is not None:
        key = ["empresa", "nombre_archivo", "hash_archivo"]
        files = files.join(ledger.select(*key).distinct().withColumn("_seen", F.lit(True)), key, "left")
    pending = files.where("es_csv" if ledger is None else "es_csv and _seen is null")
    records = parse_lines(content_lines(pending))
    named = files.drop("content").join(records.files, "path", "left").withColumn("ok", F.coalesce("ok", F.lit(False)))
    return Deliveries(with_header_names(named), records)


def conformed(parsed: Deliveries) -> DataFrame:
    """Data records of readable files whose header names do not collide, in the
    32-column text layout, with their file's lender, name and date."""
    # Lists of header names would be copied, and later written, with every record.
    files = parsed.files.where("ok and not colision").select("path", "empresa", "nombre_archivo", "fecha_carga", "fecha_valida", column_positions().alias("_pos"))
    return conformed_records(parsed.records.rows.select("path", "record_no", "fields").join(files, "path"))


def typed(parsed: Deliveries) -> DataFrame:
    """Conformed records with typed amounts and ``valido``."""
    return typed_measures(conformed(parsed))


def file_checks(typed_records: DataFrame) -> DataFrame:
    """Per file: whether every amount types.  Counted per file with partial
    aggregation; the result has one row per file."""
    return typed_records.groupBy("path").agg(F.bool_and("valido").alias("montos_ok"))


def staging_rows(typed_records: DataFrame) -> DataFrame:
    """Typed records in the staging layout."""
    return typed_records.select(*S.STAGING_COLUMNS)
