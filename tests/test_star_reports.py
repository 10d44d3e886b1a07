"""Star-derived reports against independent DuckDB SQL, on the regular
tables and on the odd copy (nulls, repeated rows, repeated keys)."""

import pytest

from moraflow.plans import jobs
from moraflow.plans import reports_sql as Q
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (jobs.rebuild_star_rows, Q.REBUILT_FACT_SQL, False),
    (jobs.classification_summary, Q.CLASSIFICATION_SUMMARY_SQL, False),
    (jobs.days_status_counts, Q.DAYS_STATUS_COUNTS_SQL, True),
    (jobs.customers_ahead, Q.CUSTOMERS_AHEAD_SQL, False),
    (jobs.arrears_rate, Q.ARREARS_RATE_SQL, False),
    (jobs.arrears_aging, Q.ARREARS_AGING_SQL, False),
    (jobs.daily_arrears_trend, Q.DAILY_ARREARS_TREND_SQL, False),
    (jobs.contract_history, Q.CONTRACT_HISTORY_SQL, False),
    (jobs.class_transitions, Q.CLASS_TRANSITIONS_SQL, False),
    (jobs.customer_exposure, Q.CUSTOMER_EXPOSURE_SQL, False),
    (jobs.arrears_streaks, Q.ARREARS_STREAKS_SQL, False),
    (jobs.contract_detail_view, Q.CONTRACT_DETAIL_VIEW_SQL, False),
    (jobs.contracts_by_distributor, Q.CONTRACTS_BY_DISTRIBUTOR_SQL, True),
    (jobs.contracts_by_officer, Q.CONTRACTS_BY_OFFICER_SQL, True),
    (jobs.top_collectors, Q.TOP_COLLECTORS_SQL, False),
    (jobs.detail_sample, Q.DETAIL_SAMPLE_SQL, True),
    (jobs.masked_detail, Q.MASKED_DETAIL_SQL, False),
    (jobs.dimension_sizes, Q.DIMENSION_SIZES_SQL, False),
    (jobs.officer_lookup, Q.OFFICER_LOOKUP_SQL, False),
    (jobs.check_required_columns, Q.CHECK_REQUIRED_COLUMNS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql, ordered):
    tables = data_dir(scale)
    assert_same(job(spark, tables), tables, sql, ordered=ordered)
