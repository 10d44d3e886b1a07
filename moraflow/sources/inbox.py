"""The lenders' inbox: discovery, fingerprints and snapshot dates.

Production reads the inbox folders with Spark's ``binaryFile`` source; the
warehouse keeps the same rows (path, modification_time, length, content)
as a table, and every operator here takes that DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.functions.dates import snapshot_date_from_name, snapshot_date_is_valid
from moraflow.functions.globs import glob_matches


def read_inbox(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Read an inbox tree as one row per file with its raw bytes."""
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return df.select(
        plain_path(F.col("path")).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )


def plain_path(path: Column) -> Column:
    """A path without its scheme and store, as in ``hdfs://store/data``: feeds
    may name folders either way."""
    return F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)", "")


def folder_of(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def name_of(path: Column) -> Column:
    return F.regexp_extract(path, r"[^/]*$", 0)


def manifest(inbox: DataFrame, feeds: DataFrame) -> DataFrame:
    """Report files lying directly in a feed's inbox folder whose name
    matches the feed's glob, with the feed's settings.

    The folder is an equi-join key, so only the glob is a per-row regex;
    ``feeds`` is one row per lender and is broadcast."""
    files = inbox.withColumns({"_folder": plain_path(folder_of(F.col("path"))), "nombre_archivo": name_of(F.col("path"))})
    folder = F.regexp_replace(plain_path(F.col("inbox")), "(?<=.)/+$", "")
    f = F.broadcast(feeds.withColumn("_folder", folder).drop("inbox"))
    return files.join(f, "_folder").where(glob_matches(F.col("nombre_archivo"), F.col("patron"))).drop("_folder")


def file_manifest(inbox: DataFrame, feeds: DataFrame) -> DataFrame:
    """The manifest listing, in feed order then path."""
    return (
        manifest(inbox, feeds)
        .select("empresa", "orden", "path", "nombre_archivo", "length", "modification_time")
        .orderBy("orden", "path")
    )


def fingerprint(inbox: DataFrame) -> DataFrame:
    """SHA-256 of each file's bytes and its size: the delivery identity."""
    return inbox.select(
        "path",
        F.sha2(F.col("content"), 256).alias("hash_archivo"),
        F.octet_length(F.col("content")).cast("long").alias("bytes"),
    )


def with_snapshot_date(files: DataFrame, today) -> DataFrame:
    """Add ``fecha_carga`` (first DD-MM-YYYY in the name, else ``today``;
    NULL when impossible) and ``fecha_valida``."""
    t = F.lit(today).cast("date")
    name = F.col("nombre_archivo")
    return files.withColumns(
        {"fecha_carga": snapshot_date_from_name(name, t), "fecha_valida": snapshot_date_is_valid(name)}
    )


def unprocessed(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose delivery identity (lender, name, hash) is not in the
    ledger.  The ledger has one row per delivery; AQE broadcasts it when
    measured small and shuffles otherwise."""
    keys = ["empresa", "nombre_archivo", "hash_archivo"]
    return files.join(ledger.select(*keys), keys, "left_anti")


def already_loaded(files: DataFrame, ledger: DataFrame) -> DataFrame:
    keys = ["empresa", "nombre_archivo", "hash_archivo"]
    return files.join(ledger.select(*keys), keys, "left_semi")


def duplicate_deliveries(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per lender: hashes delivered under two or more names, and names
    delivered with two or more hashes, over the manifest and the ledger."""
    deliveries = files.select("empresa", "nombre_archivo", "hash_archivo").unionByName(
        ledger.select("empresa", "nombre_archivo", "hash_archivo")
    ).distinct()
    same_hash = (
        deliveries.groupBy("empresa", "hash_archivo")
        .agg(F.array_sort(F.collect_set("nombre_archivo")).alias("nombres"))
        .where(F.size("nombres") >= 2)
        .select("empresa", F.lit("misma_huella").alias("tipo"), F.col("hash_archivo").alias("valor"), "nombres",
                F.array(F.col("hash_archivo")).alias("huellas"))
    )
    same_name = (
        deliveries.groupBy("empresa", "nombre_archivo")
        .agg(F.array_sort(F.collect_set("hash_archivo")).alias("huellas"))
        .where(F.size("huellas") >= 2)
        .select("empresa", F.lit("mismo_nombre").alias("tipo"), F.col("nombre_archivo").alias("valor"),
                F.array(F.col("nombre_archivo")).alias("nombres"), "huellas")
    )
    return same_hash.unionByName(same_name)


def late_deliveries(files: DataFrame, horas: float = 36) -> DataFrame:
    """Files whose modification time is more than ``horas`` hours after
    midnight UTC of the date in their name."""
    stamp = F.regexp_extract(F.col("nombre_archivo"), r"([0-9]{2}-[0-9]{2}-[0-9]{4})", 1)
    d = F.try_to_date(stamp, "dd-MM-yyyy")
    midnight_utc = F.unix_date(d).cast("long") * F.lit(86_400_000_000)
    delay = (F.unix_micros(F.col("modification_time")) - midnight_utc) / F.lit(3_600_000_000.0)
    return (
        files.withColumns({"fecha_carga": d, "horas_retraso": delay})
        .where(F.col("fecha_carga").isNotNull() & (F.col("horas_retraso") > F.lit(float(horas))))
        .select("empresa", "nombre_archivo", "fecha_carga", "modification_time", "horas_retraso")
    )
