"""Warehouse layout on shared storage.

::

    <root>/staging/mes=YYYYMM/fecha_carga=YYYY-MM-DD/empresa=XXX/   typed staging
    <root>/core/v=<n>-<attempt>/dim_<name>/                        one version of each dimension
    <root>/core/fact/mes=.../fecha_carga=.../empresa_key=.../       snapshot fact
    <root>/archive/<table>-<attempt>/mes=.../ , <root>/archive/published/   archived months and their list
    <root>/core/published/                                         append-only list of published versions
    <root>/meta/job_runs/ , <root>/meta/archivo_procesado/          run log and ledger (append-only)

Staging and fact are partitioned by month, then date and lender, so a slice
is one leaf folder: partition pruning reads only the slices a query names,
and replacing a slice rewrites only that folder.  Dimensions are written as
a new version beside the one being read and published last.  Members are
never removed and keys never move, so fact slices written against a new
version stay valid for every later one, and a rerun after a crash assigns
the same keys again.  Each attempt at a version has a folder of its own, named
when the version is published, so what a failed attempt left is never in the way.  Partitioned tables are always read with an explicit
schema: partition inference would turn a lender code such as ``001`` into
an integer.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moraflow import schemas as S
from moraflow.config import parquet_or_empty
from moraflow.operators import dimensions as D

MONTH = "mes"


def with_month(df: DataFrame) -> DataFrame:
    """Add the ``mes`` partition column: yyyyMM of the snapshot date, so
    months are half-open from the 1st."""
    return df.withColumn(MONTH, F.date_format("fecha_carga", "yyyyMM"))


def _staging_read_schema() -> T.StructType:
    fields = [f for f in S.STAGING_SCHEMA.fields if f.name not in ("fecha_carga", "empresa")]
    return T.StructType(
        fields
        + [
            T.StructField(MONTH, T.StringType()),
            T.StructField("fecha_carga", T.DateType()),
            T.StructField("empresa", T.StringType()),
        ]
    )


def _fact_read_schema() -> T.StructType:
    types = {
        **{c: S.AMOUNT for c in S.AMOUNT_COLUMNS},
        **{c: T.LongType() for c in S.FACT_COLUMNS if c.endswith("_key")},
        "fecha_carga": T.DateType(),
    }
    body = [c for c in S.FACT_COLUMNS if c not in ("fecha_carga", "empresa_key")]
    return T.StructType(
        [T.StructField(c, types.get(c, T.StringType())) for c in body]
        + [
            T.StructField(MONTH, T.StringType()),
            T.StructField("fecha_carga", T.DateType()),
            T.StructField("empresa_key", T.LongType()),
        ]
    )


def _spread(df: DataFrame, lender: str) -> DataFrame:
    """Cluster rows by slice for a partitioned write with Spark's rebalance
    hint: AQE splits a slice that is too large for one task (a lender with a
    third of all rows) and coalesces small ones, so files stay sized."""
    return df.hint("rebalance", MONTH, "fecha_carga", lender)


# Characters that Spark writes as %XX in partition folders.
_ESCAPED = set("\"#%'*/:=?\\\x7f{[]^") | {chr(c) for c in range(1, 32)}


def partition_value(value) -> str:
    """A partition value as Spark spells it in folder names."""
    if value is None or value == "":
        return "__HIVE_DEFAULT_PARTITION__"
    return "".join(f"%{ord(c):02X}" if c in _ESCAPED else c for c in str(value))


def _slice_path(root: str, fecha: dt.date, part_name: str, part_value) -> str:
    return f"{root}/{MONTH}={fecha:%Y%m}/fecha_carga={fecha.isoformat()}/{part_name}={partition_value(part_value)}"


class Warehouse:
    """Paths and typed readers/writers of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Published version as last seen or written by this process (the
        # warehouse assumes one writer).
        self._version: int | None = None
        self._folder: str | None = None
        self._version_read = False
        self._archived: dict[str, list[str]] | None = None

    # -- paths -----------------------------------------------------------
    @property
    def staging_path(self) -> str:
        return f"{self.root}/staging"

    @property
    def published_path(self) -> str:
        return f"{self.root}/core/published"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/meta/job_runs"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/meta/archivo_procesado"

    # -- staging ---------------------------------------------------------
    def read_staging(self) -> DataFrame:
        df = (
            self.spark.read.schema(_staging_read_schema())
            .option("basePath", self.staging_path)
            .parquet(self.staging_path)
        )
        return df.where(~F.col(MONTH).isin(self.archived_months("staging"))).select(*S.STAGING_COLUMNS)

    def write_staging(self, rows: DataFrame, mode: str = "overwrite") -> None:
        """Write staged rows, replacing exactly the slices present in
        ``rows`` (dynamic partition overwrite); other slices stay."""
        (
            _spread(with_month(rows.select(*S.STAGING_COLUMNS)), "empresa")
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH, "fecha_carga", "empresa")
            .parquet(self.staging_path)
        )

    def replace_staging_slices(self, rows: DataFrame, empty: Iterable[tuple[str, dt.date]] = ()) -> None:
        """Replace the slices present in ``rows`` and empty the named
        (empresa, fecha_carga) slices.  The caller takes the slices from the
        deliveries, never from the rows, so a header-only delivery empties
        its slice with an empty static overwrite of its leaf folder."""
        self.write_staging(rows)
        no_rows = self.spark.createDataFrame([], T.StructType([f for f in S.STAGING_SCHEMA.fields[2:]]))
        for empresa, fecha in empty:
            no_rows.write.mode("overwrite").parquet(_slice_path(self.staging_path, fecha, "empresa", empresa))

    # -- archive -----------------------------------------------------------
    @property
    def archive_path(self) -> str:
        return f"{self.root}/archive"

    def archive_list(self) -> DataFrame:
        """Which months of which table are archived, and in which folder."""
        return parquet_or_empty(self.spark, "tabla string, mes string, carpeta string", f"{self.archive_path}/published")

    def archived_months(self, table: str = "staging") -> list[str]:
        """Months that are in the archive and no longer in the live table."""
        if self._archived is None:
            self._archived = {"staging": [], "fact": []}
            for r in self.archive_list().select("tabla", "mes").distinct().collect():
                self._archived[r["tabla"]].append(r["mes"])
        return self._archived[table]

    def publish_archive(self, months: DataFrame) -> None:
        """Move months (tabla, mes, carpeta) from the live tables to the archive, all at
        once: readers follow this list, which grows by one file."""
        months.coalesce(1).write.mode("append").parquet(f"{self.archive_path}/published")
        self._archived = None

    # -- star ------------------------------------------------------------
    def published_version(self) -> int | None:
        if not self._version_read:
            df = parquet_or_empty(self.spark, "version long, folder string, published_at timestamp", self.published_path)
            last = df.agg(F.max_by(F.struct("version", "folder"), F.struct("version", "published_at")).alias("v")).first()["v"]
            self._version, self._folder = last or (None, None)
            self._version_read = True
        return self._version

    def next_version(self) -> int:
        v = self.published_version()
        return 1 if v is None else v + 1

    def dim_path(self, folder: str, name: str) -> str:
        return f"{self.root}/core/{folder}/dim_{name}"

    @property
    def fact_path(self) -> str:
        return f"{self.root}/core/fact"

    def read_dims(self) -> dict[str, DataFrame] | None:
        """The published dimensions, or None before the first load."""
        if self.published_version() is None:
            return None
        return {s.name: self.spark.read.parquet(self.dim_path(self._folder, s.name)) for s in D.ALL}

    def read_fact(self) -> DataFrame | None:
        if self.published_version() is None:
            return None
        fact = parquet_or_empty(self.spark, _fact_read_schema(), self.fact_path)
        return fact.where(~F.col(MONTH).isin(self.archived_months("fact"))).select(*S.FACT_COLUMNS)

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once as a work table below the warehouse root and
        return the written copy.  This cuts the lineage (a lost executor
        re-reads the table instead of recomputing it) and computes the rows
        once, unlike an RDD checkpoint of an uncached plan."""
        path = f"{self.root}/_work/{name}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def write_dims(self, version: int, dims: Mapping[str, DataFrame]) -> tuple[str, dict[str, DataFrame]]:
        """Write each dimension as a new version, in a folder of this attempt's
        own.  Returns the folder and the written tables, which cut the lineage
        for everything downstream.

        The six writes are independent jobs, submitted together so the
        scheduler overlaps them instead of running six small jobs in turn."""

        folder = f"v={version}-{uuid.uuid4().hex[:12]}"

        def write(name: str) -> None:
            dims[name].write.mode("errorifexists").parquet(self.dim_path(folder, name))

        with ThreadPoolExecutor(max_workers=len(D.ALL)) as pool:
            list(pool.map(write, [s.name for s in D.ALL]))
        return folder, {s.name: self.spark.read.parquet(self.dim_path(folder, s.name)) for s in D.ALL}

    def replace_fact_slices(self, fact: DataFrame, empty: Iterable[tuple[int, dt.date]] = ()) -> None:
        """Replace the fact slices present in ``fact`` with its rows, and
        empty the named (empresa_key, fecha_carga) slices that have none."""
        (
            _spread(with_month(fact.select(*S.FACT_COLUMNS)), "empresa_key")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH, "fecha_carga", "empresa_key")
            .parquet(self.fact_path)
        )
        body = [f for f in _fact_read_schema().fields if f.name not in (MONTH, "fecha_carga", "empresa_key")]
        no_rows = self.spark.createDataFrame([], T.StructType(body))
        for key, fecha in empty:
            no_rows.write.mode("overwrite").parquet(_slice_path(self.fact_path, fecha, "empresa_key", key))

    def publish(self, version: int, folder: str) -> None:
        """Make ``version`` the star readers see: one appended row."""
        self.spark.createDataFrame(
            [(version, folder)], "version long, folder string"
        ).withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(self.published_path)
        self._version, self._folder, self._version_read = version, folder, True
