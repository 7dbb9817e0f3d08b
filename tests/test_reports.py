"""Streams against their batch answers, and edge cases of the quality, privacy and credit reports."""

import json
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from test_merge import split_by_load
from ledgerline.operators import activity, credit, privacy, quality, risk
from ledgerline.plans import card_jobs, credit_jobs, runlog_jobs
from ledgerline.schemas import CARD_TXN
from ledgerline.streaming import jobs as streams


def test_stream_aggregates_equal_batch(spark, odd, scratch):
    raw_dir = f"{scratch}/raw"
    paths = split_by_load(spark, "odd", raw_dir)
    ck1, ck2 = f"{scratch}/ck1", f"{scratch}/ck2"
    streams.approval_summary_stream(spark, raw_dir, f"{scratch}/summary", ck1, max_files_per_trigger=4)
    streams.dq_counters_stream(spark, raw_dir, f"{scratch}/counters", ck2, max_files_per_trigger=7)
    # Restart: nothing new, state is read back from the checkpoint.
    streams.approval_summary_stream(spark, raw_dir, f"{scratch}/summary", ck1, max_files_per_trigger=4)
    flat = card_jobs.card_flatten(spark, odd)
    got = sorted((tuple(r) for r in spark.read.parquet(f"{scratch}/summary").collect()), key=repr)
    want = sorted((tuple(r) for r in activity.approval_summary(flat).collect()), key=repr)
    assert got == want
    counters = spark.read.parquet(f"{scratch}/counters").collect()[0]
    rows = flat.collect()
    assert counters.total == len(rows)
    assert counters.missing_tx_id == sum(r.transaction_id is None for r in rows)
    assert counters.invalid_amounts == sum(r.amount is None or r.amount <= 0 for r in rows)
    assert counters.invalid_currency == sum(r.currency != "USD" for r in rows)
    assert counters.bad_cards == sum(r.card_number is not None and not (r.card_number.isascii() and r.card_number.isdigit()) for r in rows)


def test_pending_rows(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/card_raw.parquet")
    consumer = streams.ChangeConsumer(spark, f"{scratch}/consumed")
    cut = datetime(2026, 1, 1)
    consumer.mark_read(raw.filter(raw.ingested_at < cut))
    first = consumer.pending_summary(raw).collect()[0]
    assert consumer.pending_summary(raw).collect()[0] == first
    valid_after = card_jobs.card_flatten(spark, odd).filter(f"ingested_at >= '{cut}'").count()
    assert first.pending_rows == valid_after and first.has_data == (valid_after > 0)
    taken = consumer.consume(raw)
    assert taken.count() == valid_after
    after = consumer.pending_summary(raw).collect()[0]
    assert after.pending_rows == 0 and after.has_data is False


def test_metrics_on_empty_table(spark):
    empty = spark.createDataFrame([], CARD_TXN)
    rows = {r.metric_name: r for r in quality.metrics(empty, datetime(2027, 1, 16)).collect()}
    assert rows["completeness_transaction_id"].metric_value is None
    assert rows["completeness_transaction_id"].details == '{"total":0}'
    assert rows["dq_snapshot_total"].metric_value == 0 and rows["dq_snapshot_total"].details == '{"note":"snapshot"}'
    missing = quality.missing_fields(empty).collect()[0]
    assert missing.missing_tx_id is None and missing.missing_card is None


def test_hourly_run_equals_single_metrics(spark, sf01):
    rows = card_jobs.dq_hourly_snapshot(spark, sf01).collect()
    assert len(rows) == 4 and len({r.recorded_at for r in rows}) == 1
    run = {r.metric_name: (r.metric_date, r.metric_value, r.details) for r in rows}
    singles = {}
    for job in (card_jobs.dq_metric_completeness, card_jobs.dq_metric_valid_amounts, card_jobs.dq_metric_valid_currency, card_jobs.dq_snapshot):
        r = job(spark, sf01).collect()[0]
        singles[r.metric_name] = (r.metric_date, r.metric_value, r.details)
    assert run == singles


def test_bad_card_pattern(spark):
    # Made-up card numbers for the test.
    df = spark.createDataFrame([("12",), ("1a",), ("12\n",), (None,), ("",)], "card_number string")
    bad = sorted(r.card_number for r in df.filter(quality.bad_card(df.card_number)).collect())
    assert bad == ["", "12\n", "1a"]


def test_invalid_amounts_rounded(spark):
    # Raw amounts 0.49, -1, NULL and 0.50 round to 0, -1, NULL and 1.
    df = spark.createDataFrame([(Decimal(0),), (Decimal(-1),), (None,), (Decimal(1),)], "amount decimal(38,0)")
    assert quality.invalid_amounts(df).collect()[0].negative_amounts == 3


def test_masks(spark):
    # Made-up card numbers for the test.
    df = spark.createDataFrame([("4000123412345678",), (None,), ("12",), ("ÄÖÜ1234567",)], "card_number string")
    analyst = [r.m for r in df.select(privacy.card_mask(df.card_number, "ANALYST_ROLE").alias("m")).collect()]
    assert analyst == ["400012******5678", None, "12******12", "ÄÖÜ123******4567"]
    other = [r.m for r in df.select(privacy.card_mask(df.card_number, "analyst_role").alias("m")).collect()]
    assert other == ["****MASKED****"] * 4
    policy = privacy.apply_column_policy(df, "DATA_ENG")
    assert policy.schema == df.schema


def test_retention_cutoff(spark):
    cut = spark.range(1).select(privacy.retention_cutoff(datetime(2024, 2, 29, 10)).alias("c")).collect()[0].c
    assert cut == datetime(2021, 2, 28, 10)
    times = [(datetime(2024, 1, 16),), (datetime(2024, 1, 15, 23, 59, 59, 999999),), (None,)]
    df = spark.createDataFrame(times, "transaction_ts timestamp")
    kept = privacy.retain_transactions(df, datetime(2027, 1, 16)).collect()
    assert sorted(kept, key=repr) == sorted([(datetime(2024, 1, 16),), (None,)], key=repr)


def test_raw_retention_keeps_unreadable(spark):
    docs = [
        ('{"transaction":{"timestamp":"2020-01-01T00:00:00Z"}}',),
        ('{"transaction":{"timestamp":"NULL"}}',),
        ('{"transaction":',),
        ('{"transaction":{"timestamp":"2026-01-01T00:00:00Z"}}',),
    ]
    df = spark.createDataFrame(docs, "raw string")
    assert privacy.retain_documents(df, datetime(2027, 1, 16)).count() == 3


def test_pseudonymize_keeps_null(spark):
    import hashlib

    # A made-up card number for the test.
    df = spark.createDataFrame([("4000 1234",), (None,)], "card_number string")
    got = [r.card_number for r in privacy.pseudonymize(df).collect()]
    assert got == [hashlib.sha256(b"4000 1234").hexdigest(), None]


def test_pii_classification_uses_present_columns(spark):
    got = {r.field_name for r in privacy.pii_classification(spark, ["card_number", "merchant_id", "x"]).collect()}
    assert got == {"card_number", "merchant_id"}


def _ranks_ok(values, q, returned, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == returned]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1, tol * n)


def test_approximations(spark, sf01):
    txn = pq.read_table(os.path.join(sf01, "card_txn.parquet")).to_pylist()
    for r in card_jobs.amount_quantiles_approx(spark, sf01).collect():
        vals = [t["amount"] for t in txn if t["approved"] == r.approved and t["amount"] is not None]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _ranks_ok(vals, q, v)
    exact = {}
    for t in txn:
        if t["merchant_id"] is not None:
            exact.setdefault(t["merchant_id"], set())
            if t["card_number"] is not None:
                exact[t["merchant_id"]].add(t["card_number"])
    for r in card_jobs.merchant_distinct_cards_approx(spark, sf01).collect():
        n = len(exact[r.merchant_id])
        assert abs(r.distinct_cards - n) <= max(0.05 * n, 0.5)
    runs = pq.read_table(os.path.join(sf01, "task_runs.parquet")).to_pylist()
    for r in runlog_jobs.run_time_quantiles_approx(spark, sf01).collect():
        vals = [t["execution_time_ms"] for t in runs if t["task_name"] == r.task_name and t["execution_time_ms"] is not None]
        assert _ranks_ok(vals, 0.5, r.p50_ms) and _ranks_ok(vals, 0.95, r.p95_ms)


def test_customer_reports(spark, odd):
    transit = pq.read_table(os.path.join(odd, "credit_transit.parquet")).to_pylist()

    def cust(t):
        try:
            v = json.loads(t["CUSTOMER"]) if t["CUSTOMER"] else None
        except ValueError:
            return None
        return v if isinstance(v, dict) else None

    per = {}
    for t in transit:
        c = cust(t) or {}
        email = c.get("email")
        if not isinstance(email, str) or not email.strip():
            continue
        k = email.strip().lower()
        e = per.setdefault(k, [0, 0, None, 0.0])
        e[0] += 1
        e[1] += t["PAYMENT_STATUS"] == "Default"
        if t["DAYS_PAST_DUE"] is not None:
            e[2] = t["DAYS_PAST_DUE"] if e[2] is None else max(e[2], t["DAYS_PAST_DUE"])
            if t["DAYS_PAST_DUE"] > 0 and t["LOAN_AMOUNT"] is not None:
                e[3] += t["LOAN_AMOUNT"]
    top = sorted(per.items(), key=lambda kv: (-kv[1][3], kv[0]))[:100]
    got = credit_jobs.customer_repayment_kpis(spark, odd).collect()
    assert [r.email for r in got] == [k for k, _ in top]
    assert [r.rank for r in got] == list(range(1, len(top) + 1))
    for r, (k, v) in zip(got, top):
        assert (r.loans, r.defaults, r.worst_dpd) == tuple(v[:3]) and abs(r.overdue_exposure - v[3]) < 1e-6 * max(1, v[3])
    segs = {(r.employment_status, r.income_band, r.age_band): r.loans for r in credit_jobs.customer_segments(spark, odd).collect()}
    assert sum(segs.values()) == len(transit)


def test_risk_model_learns_a_planted_signal(spark):
    # Made-up records whose default depends on the rate, so a held-out AUC well above 0.5 is expected.
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        rate = rnd.uniform(1, 18)
        status = "Default" if rnd.random() < (0.7 if rate > 10 else 0.1) else "On Time"
        cust = json.dumps({"email": f"c{i % 500}@example.com", "annual_income": rnd.uniform(15000, 200000), "employment_status": "Employed"})
        rows.append((f"tx-{i}", "Auto Loan", rnd.uniform(500, 5e5), rate, rnd.randint(6, 360), status, rnd.randint(5, 100), rnd.uniform(10, 500), "Other", cust))
    df = spark.createDataFrame(rows, "TXID string, CREDIT_PRODUCT string, LOAN_AMOUNT double, INTEREST_RATE double, TENOR_MONTHS bigint, PAYMENT_STATUS string, MONTHLY_TRANSACTIONS bigint, AVG_TRANSACTION_AMOUNT double, COMMON_CATEGORY string, CUSTOMER string")
    features = risk.risk_features(df)
    model = risk.fit_risk_model(features)
    scored = risk.score(model, features)
    assert scored.count() == 3000
    assert risk.holdout_auc(scored) > 0.75
    ranked = risk.rank_customers(scored).collect()
    assert len(ranked) == 500 and sum(r.loans for r in ranked) == 3000
    assert ranked[0].risk_rank == 1 and all(a.default_score >= b.default_score for a, b in zip(ranked, ranked[1:]))
    # Customers whose rates are high on the whole stand in the upper half.
    worst = {f"c{i % 500}@example.com": max(r[3] for r in rows[i % 500 :: 500]) for i in range(500)}
    assert sum(worst[r.email] for r in ranked[:250]) > sum(worst[r.email] for r in ranked[250:])
