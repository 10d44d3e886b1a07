"""Staging, calendar and run-log queries against independent DuckDB SQL."""

import pytest

from moraflow.plans import jobs
from moraflow.plans import staging_sql as Q
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (jobs.classify_arrears_job, Q.CLASSIFY_ARREARS_SQL, False),
    (jobs.days_status_job, Q.DAYS_STATUS_SQL, False),
    (jobs.composite_key_hash, Q.COMPOSITE_KEY_HASH_SQL, False),
    (jobs.first_row_per_key, Q.FIRST_ROW_PER_CUSTOMER_SQL, False),
    (jobs.non_null_key_filter, Q.NON_NULL_CUSTOMER_SQL, False),
    (jobs.staged_slices, Q.STAGED_SLICES_SQL, False),
    (jobs.slice_filter, Q.SLICE_FILTER_SQL, False),
    (jobs.type_sale_date, Q.TYPE_SALE_DATE_SQL, False),
    (jobs.feed_profile, Q.FEED_PROFILE_SQL, False),
    (jobs.check_unique_keys, Q.CHECK_UNIQUE_KEYS_SQL, False),
    (jobs.dim_date, Q.DIM_DATE_SQL, False),
    (jobs.monthly_partition_layout, Q.MONTHLY_PARTITION_LAYOUT_SQL, False),
    (jobs.run_history, Q.RUN_HISTORY_SQL, True),
    (jobs.recent_runs, Q.RECENT_RUNS_SQL, True),
    (jobs.processed_files, Q.PROCESSED_FILES_SQL, True),
    (jobs.missing_deliveries, Q.MISSING_DELIVERIES_SQL, False),
    (jobs.ledger_staging_consistency, Q.LEDGER_STAGING_CONSISTENCY_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql, ordered):
    tables = data_dir(scale)
    assert_same(job(spark, tables), tables, sql, ordered=ordered)
