"""Running aggregates over append-only tables read as streams.

Both keep their state in Spark's checkpointed state store, so a restart
continues without double counting.  Each micro-batch rewrites the (small)
result table from the complete state, which makes a replayed batch
harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moraflow import schemas as S
from moraflow.functions.rules import classify_arrears


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def staging_summary(stream: DataFrame) -> DataFrame:
    """Classification totals per snapshot date, lender and class over staged
    rows with a contract number; late rows update their date's group."""
    return (
        stream.where(F.col("numero_contrato").isNotNull())
        .withColumn("clasificacion", classify_arrears(F.col("monto_por_cobrar"), F.col("valor_en_mora")))
        .groupBy("fecha_carga", "empresa", "clasificacion")
        .agg(
            F.count(F.lit(1)).alias("contratos"),
            F.sum("monto_por_cobrar").cast(S.AMOUNT_SUM).alias("total_por_cobrar"),
            F.sum("valor_en_mora").cast(S.AMOUNT_SUM).alias("total_mora"),
        )
    )


def run_monitor(stream: DataFrame) -> DataFrame:
    """Attempts, failures and the latest attempt's status per lender and
    snapshot date (NULL date is its own group)."""
    last = F.max(F.struct(F.col("run_id"), F.col("status"))).alias("_last")
    return (
        stream.groupBy("empresa", "fecha_carga")
        .agg(F.count(F.lit(1)).alias("intentos"), F.count_if(F.col("status") == S.FAILED).alias("fallidos"), last)
        .select(
            "empresa",
            "fecha_carga",
            "intentos",
            "fallidos",
            F.col("_last.status").alias("ultimo_estado"),
            F.col("_last.run_id").alias("ultimo_run"),
            (F.col("_last.status") != S.SUCCESS).alias("alerta"),
        )
    )


def run_to_table(
    spark: SparkSession,
    aggregate: DataFrame,
    result_path: str,
    checkpoint: str,
    timeout_s: float | None = None,
) -> StreamingQuery:
    """Run ``aggregate`` (a streaming aggregation) until its source is
    drained, keeping the complete result at ``result_path``."""
    q = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(_overwrite(result_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination(timeout_s)
    return q


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """An append-only Parquet table (a folder, or a glob of files) as a
    stream of new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
