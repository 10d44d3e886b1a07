"""Inbox queries against independent DuckDB SQL."""

import pytest

from moraflow.plans import jobs
from moraflow.sources import inbox_sql as Q
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (jobs.file_manifest, Q.FILE_MANIFEST_SQL, True),
    (jobs.file_fingerprint, Q.FILE_FINGERPRINT_SQL, False),
    (jobs.snapshot_date_from_name, Q.SNAPSHOT_DATE_FROM_NAME_SQL, False),
    (jobs.unprocessed_files, Q.UNPROCESSED_FILES_SQL, False),
    (jobs.duplicate_deliveries, Q.DUPLICATE_DELIVERIES_SQL, False),
    (jobs.late_deliveries, Q.LATE_DELIVERIES_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql, ordered):
    tables = data_dir(scale)
    assert_same(job(spark, tables), tables, sql, ordered=ordered)
