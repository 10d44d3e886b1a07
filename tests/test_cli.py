"""The daily-load command over real files in a temporary inbox.  The
report rows are made up for the test."""

import datetime as dt

from moraflow import schemas as S
from moraflow.cli import daily_load
from moraflow.config import fresh_dir


def test_daily_load_command_reads_folders_and_sets_exit_code(spark, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "SAS" / "procesados").mkdir(parents=True)
    header = "N° CONTRATO;CÉDULA;MONTO POR COBRAR;VALOR EN MORA;DIAS IMPAGO\n"
    (inbox / "SAS" / "RV_SAS 22-06-2026.csv").write_text(header + "C-1;0102030405;100;0;5\nC-2;0607080910;0;0;\n", encoding="utf-8")
    (inbox / "SAS" / "RV_SAS 23-06-2026.csv").write_text(header + "C-1;0102030405;100;0\n", encoding="utf-8")
    (inbox / "SAS" / "procesados" / "RV_SAS 21-06-2026.csv").write_text(header, encoding="utf-8")
    (inbox / "SAS" / "otro.txt").write_text("pendiente\n", encoding="utf-8")
    feeds = str(tmp_path / "feeds")
    spark.createDataFrame([("SAS", str(inbox / "SAS"), "RV_SAS *.csv", ";", "utf-8", 1)], S.FEED_SCHEMA).write.parquet(feeds)
    code = daily_load(spark, fresh_dir(spark, "cli-test"), feeds, str(inbox), dt.date(2026, 7, 4))
    assert code == 1
