"""Session-level settings the library reads: where shared work goes."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables that cut lineage, new warehouse versions and streaming
    checkpoints all live below it, so every executor can reach them.  The
    library never invents a machine-local folder."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for the warehouse")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared work folder."""
    return f"{shared_work_dir(spark)}/moraflow/{label}-{uuid.uuid4().hex}"


def materialize(df, label: str):
    """Write ``df`` once below the shared work folder and return the
    written copy: later plans read it instead of recomputing it, and a lost
    executor re-reads it instead of replaying the lineage."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def parquet_or_empty(spark: SparkSession, schema, path: str) -> DataFrame:
    """The table at ``path``, or no rows if nothing was written there yet.  Any
    other error is raised: a table that cannot be read is not an empty one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
