"""Streaming aggregates: a restart from the checkpoint continues the state
without double counting, and the final state equals the batch result."""

from pyspark.sql import functions as F

from moraflow import schemas as S
from moraflow.sources import tables as T
from moraflow.streaming import aggregates as SA
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_staging_summary_restarts_without_double_counting(spark, tmp_path):
    staging = T.staged_reports(spark, data_dir("sf0.01"))
    src, result, checkpoint = str(tmp_path / "src"), str(tmp_path / "result"), str(tmp_path / "checkpoint")
    dates = sorted(r[0] for r in staging.select("fecha_carga").distinct().collect())
    cut = dates[len(dates) // 2]
    staging.where(F.col("fecha_carga") <= cut).write.parquet(src + "/part=1")
    SA.run_to_table(spark, SA.staging_summary(SA.read_stream(spark, src + "/*", S.STAGING_SCHEMA)), result, checkpoint)
    # Later rows arrive, some of them for dates already summarised.
    staging.where(F.col("fecha_carga") > cut).write.parquet(src + "/part=2")
    staging.where(F.col("fecha_carga") == cut).write.parquet(src + "/part=3")
    SA.run_to_table(spark, SA.staging_summary(SA.read_stream(spark, src + "/*", S.STAGING_SCHEMA)), result, checkpoint)
    expected = SA.staging_summary(spark.read.schema(S.STAGING_SCHEMA).parquet(src + "/*"))
    assert _rows(spark.read.parquet(result)) == _rows(expected)


def test_run_monitor_matches_batch_form(spark, tmp_path):
    runs = T.job_runs(spark, data_dir("sf0.01"))
    src, result, checkpoint = str(tmp_path / "src"), str(tmp_path / "result"), str(tmp_path / "checkpoint")
    runs.where("run_id % 2 = 0").write.parquet(src + "/a")
    SA.run_to_table(spark, SA.run_monitor(SA.read_stream(spark, src + "/*", S.RUN_SCHEMA)), result, checkpoint)
    runs.where("run_id % 2 = 1").write.parquet(src + "/b")
    SA.run_to_table(spark, SA.run_monitor(SA.read_stream(spark, src + "/*", S.RUN_SCHEMA)), result, checkpoint)
    assert _rows(spark.read.parquet(result)) == _rows(SA.run_monitor(runs))
