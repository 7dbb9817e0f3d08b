"""Each job with a reference SQL text gives the same rows as that SQL run by DuckDB."""

import os

import duckdb
import pytest

from compare import rows_equal
from ledgerline.operators import activity, credit, privacy, quality, runlog
from ledgerline.plans import card_jobs, credit_jobs, runlog_jobs

TABLES = ["card_raw", "card_txn", "credit_transit", "task_runs", "statement_log"]

# name -> (job, reference SQL, whether the output order is part of the result)
CASES = {
    "approval_summary": (card_jobs.approval_summary, activity.APPROVAL_SUMMARY_SQL, False),
    "row_count": (card_jobs.row_count, activity.ROW_COUNT_SQL, False),
    "latest_txn_ts": (card_jobs.latest_txn_ts, activity.LATEST_TXN_TS_SQL, False),
    "layer_counts": (card_jobs.layer_counts, activity.LAYER_COUNTS_SQL, False),
    "card_daily_activity": (card_jobs.card_daily_activity, activity.DAILY_ACTIVITY_SQL, False),
    "merchant_activity": (card_jobs.merchant_activity, activity.MERCHANT_ACTIVITY_SQL, False),
    "card_activity": (card_jobs.card_activity, activity.CARD_ACTIVITY_SQL, False),
    "card_merchant_daily_rollup": (card_jobs.card_merchant_daily_rollup, activity.MERCHANT_DAILY_ACTIVITY_SQL, False),
    "card_refund_ratio": (card_jobs.card_refund_ratio, activity.REFUND_RATIO_SQL, False),
    "dq_duplicate_ids": (card_jobs.dq_duplicate_ids, quality.DUPLICATE_IDS_SQL, True),
    "dq_invalid_amounts": (card_jobs.dq_invalid_amounts, quality.INVALID_AMOUNTS_SQL, False),
    "dq_missing_fields": (card_jobs.dq_missing_fields, quality.MISSING_FIELDS_SQL, False),
    "dq_bad_card_format": (card_jobs.dq_bad_card_format, quality.BAD_CARD_FORMAT_SQL, True),
    "dq_large_amounts": (card_jobs.dq_large_amounts, quality.LARGE_AMOUNTS_SQL, False),
    "dq_metric_completeness": (card_jobs.dq_metric_completeness, quality.METRIC_COMPLETENESS_SQL, False),
    "dq_metric_valid_amounts": (card_jobs.dq_metric_valid_amounts, quality.METRIC_VALID_AMOUNTS_SQL, False),
    "dq_metric_valid_currency": (card_jobs.dq_metric_valid_currency, quality.METRIC_VALID_CURRENCY_SQL, False),
    "dq_snapshot": (card_jobs.dq_snapshot, quality.SNAPSHOT_SQL, False),
    "mask_analyst_view": (card_jobs.mask_analyst_view, privacy.MASK_ANALYST_SQL, False),
    "mask_auditor_view": (card_jobs.mask_auditor_view, privacy.MASK_AUDITOR_SQL, False),
    "mask_column_policy": (card_jobs.mask_column_policy, privacy.MASK_COLUMN_POLICY_SQL, False),
    "pii_classification": (card_jobs.pii_classification, privacy.PII_CLASSIFICATION_SQL, False),
    "card_retention_daily": (card_jobs.card_retention_daily, privacy.RETENTION_SQL, False),
    "card_pseudonymize": (card_jobs.card_pseudonymize, privacy.PSEUDONYMIZE_SQL, False),
    "runs_recent": (runlog_jobs.runs_recent, runlog.RUNS_RECENT_SQL, True),
    "runs_for_steps": (runlog_jobs.runs_for_steps, runlog.RUNS_FOR_STEPS_SQL, True),
    "run_time_totals": (runlog_jobs.run_time_totals, runlog.RUN_TIME_TOTALS_SQL, False),
    "statement_search": (runlog_jobs.statement_search, runlog.STATEMENT_SEARCH_SQL, True),
    "task_failure_summary": (runlog_jobs.task_failure_summary, runlog.TASK_FAILURE_SUMMARY_SQL, False),
    "statement_kind_totals": (runlog_jobs.statement_kind_totals, runlog.STATEMENT_KIND_TOTALS_SQL, False),
    "credit_delinquency": (credit_jobs.credit_delinquency, credit.CREDIT_DELINQUENCY_SQL, False),
    "credit_portfolio": (credit_jobs.credit_portfolio, credit.CREDIT_PORTFOLIO_SQL, False),
    "spending_behavior": (credit_jobs.spending_behavior, credit.SPENDING_BEHAVIOR_SQL, False),
    "customer_segments": (credit_jobs.customer_segments, credit.CUSTOMER_SEGMENTS_SQL, False),
    "customer_repayment_kpis": (credit_jobs.customer_repayment_kpis, credit.CUSTOMER_REPAYMENT_KPIS_SQL, True),
}


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql, ordered = CASES[name]
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    want = duck(data_dir).execute(sql).fetchall()
    ok, why = rows_equal(got, want, ordered=ordered)
    assert ok, f"{name} on {folder}: {why}"
