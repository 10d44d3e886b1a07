"""Stable integer surrogate keys without a single-task global numbering.

New members are hashed into a fixed number of buckets and numbered within
their bucket; each bucket's offset is the running total of the bucket sizes
before it.  That running total is a window over at most ``KEY_BUCKETS``
per-bucket counts, broadcast back to the members, so no member row ever
goes through a single task.  Existing members keep their keys and new keys
start above the current maximum, so later loads never move a key, and the
numbering is a pure function of the members, so a rerun assigns the same
keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY_BUCKETS = 512


def _bucket(natural_key: str):
    return F.pmod(F.xxhash64(F.col(natural_key)), F.lit(KEY_BUCKETS)).cast("int")


def assign_keys(new_members: DataFrame, natural_key: str, key_col: str, start: int = 0) -> DataFrame:
    """Give each row of ``new_members`` (distinct, non-NULL ``natural_key``)
    a key in ``start + 1 .. start + n``."""
    bucketed = new_members.withColumn("_bucket", _bucket(natural_key))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most KEY_BUCKETS rows: a single-partition running sum is cheap and
    # the result is small enough to broadcast by construction.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(F.col(natural_key)))
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(key_col, (F.lit(int(start)) + F.col("_offset") + within).cast("long"))
        .drop("_bucket", "_offset")
    )


def max_key(existing: DataFrame | None, key_col: str) -> int:
    """The largest key in use (one aggregate row reaches the driver)."""
    if existing is None:
        return 0
    row = existing.agg(F.max(key_col).alias("m")).collect()[0]
    return int(row["m"] or 0)
