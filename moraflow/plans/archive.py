"""Moving old months of staging and fact out of the live tables.

Months are copied to a new folder of the archive, the copy is compared with the live
rows, and then one appended list entry hands the months over: from there on, readers of
the live tables pass over them and readers of the archive find them.  A crash before that
entry leaves the live tables as they were, and the next run copies again; a crash after
it leaves nothing to do.  So every row is in exactly one place at any time.

The live folders of archived months hold no live rows any more.  The library deletes no
folder that it did not make in the same run, so removing them (:func:`spent_folders`) is left
to the storage's own rules.  Deliveries for an archived month are refused.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow.plans.warehouse import MONTH, Warehouse, with_month

TABLES = ("staging", "fact")


class ArchiveCheckError(RuntimeError):
    """A copy differs from its original; nothing was archived."""


def _live(wh: Warehouse, table: str) -> DataFrame | None:
    rows = wh.read_staging() if table == "staging" else wh.read_fact()
    return None if rows is None else with_month(rows)


def _fingerprints(rows: DataFrame) -> dict[str, tuple]:
    """Per month the number of rows and the sum of their hashes."""
    mark = F.sum(F.xxhash64(*sorted(c for c in rows.columns if c != MONTH)).cast("decimal(38,0)"))
    return {r[MONTH]: (r["n"], r["mark"]) for r in rows.groupBy(MONTH).agg(F.count("*").alias("n"), mark.alias("mark")).collect()}


def archive_months(wh: Warehouse, since: dt.date) -> list[str]:
    """Archive the months before that of ``since``; returns those that moved."""
    moved: list[tuple[str, str, str]] = []
    for table in TABLES:
        live = _live(wh, table)
        if live is None:
            continue
        old = live.where(F.col(MONTH) < F.lit(f"{since:%Y%m}"))
        before = _fingerprints(old)
        if not before:
            continue
        folder = f"{table}-{uuid.uuid4().hex}"
        # Each file of a live table lies within one month, so the copy needs no shuffle to
        # have no more files than the original.
        old.write.mode("errorifexists").partitionBy(MONTH).parquet(f"{wh.archive_path}/{folder}")
        if _fingerprints(_read(wh, folder, old)) != before:
            raise ArchiveCheckError(f"{table}: the archived copy differs from the live rows")
        moved += [(table, month, folder) for month in before]
    if moved:
        wh.publish_archive(wh.spark.createDataFrame(moved, "tabla string, mes string, carpeta string"))
    return sorted({month for _, month, _ in moved})


def _read(wh: Warehouse, folder: str, like: DataFrame) -> DataFrame:
    return wh.spark.read.schema(like.schema).parquet(f"{wh.archive_path}/{folder}")


def archived_rows(wh: Warehouse, table: str) -> DataFrame | None:
    """The archived rows of a table with their month; None if there are none."""
    live, rows = _live(wh, table), None
    for r in wh.archive_list().where(F.col("tabla") == table).groupBy("carpeta").agg(F.collect_set("mes").alias("meses")).collect():
        part = _read(wh, r["carpeta"], live).where(F.col(MONTH).isin(r["meses"]))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def spent_folders(wh: Warehouse) -> list[str]:
    """Live folders of archived months, which no reader needs any more."""
    return [f"{path}/{MONTH}={month}" for table, path in (("staging", wh.staging_path), ("fact", wh.fact_path)) for month in sorted(wh.archived_months(table))]


def whereabouts(wh: Warehouse) -> DataFrame:
    """Rows and money per table, month, lender and place."""
    lenders = wh.read_dims()["empresa"].select("empresa_key", "empresa")
    result = None
    for table in TABLES:
        for place, rows in (("activo", _live(wh, table)), ("archivo", archived_rows(wh, table))):
            if rows is None:
                continue
            named = rows if table == "staging" else rows.join(lenders, "empresa_key")
            part = named.groupBy(F.lit(table).alias("tabla"), MONTH, "empresa", F.lit(place).alias("destino")).agg(
                F.count("*").alias("filas"), F.sum("monto_por_cobrar").cast("decimal(34,6)").alias("total_por_cobrar")
            )
            result = part if result is None else result.unionByName(part)
    return result
