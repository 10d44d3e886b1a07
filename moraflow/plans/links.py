"""Customers who are connected through shared devices or phone numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moraflow.operators.components import connected_components

PHONES = ["telefono_1", "telefono_2", "telefono_final", "telefono_ref"]
MIN_DIGITS = 7


def present(name: str) -> Column:
    """The exact text, or NULL if it says nothing."""
    return F.when(~F.lower(F.trim(F.col(name))).isin("", "null"), F.col(name))


def linked_customers(staging: DataFrame) -> DataFrame:
    """Each customer with the smallest national ID of their group, and its size.

    A device or number shared by n customers links each of them to the smallest one, so
    it makes n - 1 links however common it is, and never all pairs."""
    digits = [F.regexp_replace(p, "[^0-9]", "") for p in PHONES]
    shared = [F.concat(F.lit("imei "), present("imei")), *(F.when(F.length(d) >= MIN_DIGITS, F.concat(F.lit("tel "), d)) for d in digits)]
    rows = staging.select(present("cedula").alias("cedula"), F.array_distinct(F.array_compact(F.array(*shared))).alias("shared")).where("cedula is not null")
    held = rows.select("cedula", F.explode("shared").alias("shared")).distinct()
    first = held.groupBy("shared").agg(F.min("cedula").alias("first"))
    links = held.join(first, "shared").where("cedula <> first").select(F.col("cedula").alias("src"), F.col("first").alias("dst"))
    groups = connected_components(links)
    customers = rows.select("cedula").distinct().join(groups.withColumnRenamed("node", "cedula"), "cedula", "left")
    customers = customers.select("cedula", F.coalesce("component", "cedula").alias("grupo"))
    return customers.join(customers.groupBy("grupo").agg(F.count("*").alias("clientes")), "grupo").select("cedula", "grupo", "clientes")
