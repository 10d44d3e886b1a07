"""Old months move to the archive whole, whatever step a crash hits."""

import datetime as dt

import pytest

from moraflow import schemas as S
from moraflow.config import fresh_dir
from moraflow.plans import archive as A
from moraflow.plans.load import load_slices
from moraflow.plans.warehouse import Warehouse
from moraflow.sources import tables as T
from tests.conftest import data_dir

JUNE = dt.date(2026, 6, 15)


@pytest.fixture(scope="module")
def tables(spark):
    return T.staged_reports(spark, data_dir("sf0.001")), T.feed_settings(spark, data_dir("sf0.001"))


def warehouse(spark, tables):
    wh = Warehouse(spark, fresh_dir(spark, "test-archive"))
    wh.write_staging(tables[0])
    load_slices(wh, wh.read_staging(), tables[1])
    return wh


def rows(wh, live=True, archived=True):
    found = {}
    for table in A.TABLES:
        parts = [A._live(wh, table)] * live + [df for df in [A.archived_rows(wh, table)] if archived and df is not None]
        found[table] = sorted((str(r) for df in parts for r in df.select(*sorted(df.columns)).collect()))
    return found


@pytest.mark.parametrize("step", [None, "_fingerprints", "_read", "publish_archive"])
def test_every_row_is_in_one_place(spark, tables, monkeypatch, step):
    wh = warehouse(spark, tables)
    before = rows(wh)
    if step:

        def crash(*args, **kwargs):
            raise OSError("made up for the test")

        with monkeypatch.context() as m:
            m.setattr(Warehouse if hasattr(Warehouse, step) else A, step, crash)
            with pytest.raises(OSError):
                A.archive_months(wh, JUNE)
        assert rows(Warehouse(spark, wh.root), archived=False) == before
    assert A.archive_months(wh, JUNE) == ["202605"]
    again = Warehouse(spark, wh.root)
    assert rows(again) == before
    assert all("202605" not in {r["mes"] for r in A._live(again, t).select("mes").distinct().collect()} for t in A.TABLES)
    assert A.archive_months(again, JUNE) == [] and rows(again) == before
    assert len(A.spent_folders(again)) == 2


def test_a_differing_copy_is_not_published(spark, tables, monkeypatch):
    wh = warehouse(spark, tables)
    before = rows(wh)
    read = A._read
    monkeypatch.setattr(A, "_read", lambda *a: read(*a).where("numero_contrato <> ''").limit(5))
    with pytest.raises(A.ArchiveCheckError):
        A.archive_months(wh, JUNE)
    assert rows(wh, archived=False) == before
