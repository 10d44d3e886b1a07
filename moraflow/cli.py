"""Command line for the daily load, for any scheduler:

    python -m moraflow.cli daily-load --warehouse ROOT --feeds FEEDS --inbox DIR [--today YYYY-MM-DD]

FEEDS is a Parquet table of feed settings (empresa, inbox, patron,
delimitador, encoding, orden); DIR is read recursively with Spark's
binaryFile source and each feed keeps only the files lying directly in its
folder.  Prints one line per file and exits with 1 when any file failed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from moraflow import schemas as S
from moraflow.plans.pipeline import exit_code, load_deliveries
from moraflow.plans.warehouse import Warehouse
from moraflow.sources.inbox import read_inbox


def daily_load(spark: SparkSession, warehouse: str, feeds_path: str, inbox: str, today: dt.date) -> int:
    feeds = spark.read.schema(S.FEED_SCHEMA).parquet(feeds_path)
    batch = load_deliveries(Warehouse(spark, warehouse), read_inbox(spark, inbox), feeds, today)
    for r in batch.outcome.orderBy("fecha_carga", "empresa", "nombre_archivo").collect():
        print(f"[{r.empresa}] {r.nombre_archivo} -> {r.status} ({r.rows_read}, {r.rows_loaded})")
    return exit_code(batch)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="moraflow")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("daily-load", help="load every pending inbox report")
    load.add_argument("--warehouse", required=True)
    load.add_argument("--feeds", required=True)
    load.add_argument("--inbox", required=True)
    load.add_argument("--today", type=dt.date.fromisoformat, default=dt.datetime.now(dt.timezone.utc).date())
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("moraflow-daily-load").getOrCreate()
    return daily_load(spark, args.warehouse, args.feeds, args.inbox, args.today)


if __name__ == "__main__":
    sys.exit(main())
