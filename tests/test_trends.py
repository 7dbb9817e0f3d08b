"""Trend reports: loans by month of origination, and rejects by load date."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from ledgerline.operators import credit, quality
from ledgerline.plans import card_jobs, credit_jobs


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_vintages_follow_each_loans_last_record(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    feed = spark.read.parquet(f"{data_dir}/credit_feed.parquet")
    loans = defaultdict(list)
    for row in credit.accepted(credit.parse_feed_lines(feed)).collect():
        loans[row.txid].append(row)
    total, late = Counter(), Counter()
    for rows in loans.values():
        last = max(rows, key=lambda r: (r.feed_file, r.line_no))
        group = (min(r.timestamp for r in rows).date().replace(day=1), last.credit_product)
        total[group] += 1
        late[group] += last.days_past_due > 0
    got = {tuple(r)[:2]: tuple(r)[2:] for r in credit_jobs.credit_vintage_delinquency(spark, data_dir).collect()}
    assert got == {g: (n, late[g], late[g] / n) for g, n in total.items()}


def test_reject_trend_keeps_days_without_rejects(spark):
    one, two = date(2026, 1, 1), date(2026, 1, 2)
    rows = [("a", one, None), ("a", one, "x"), ("a", one, "x"), ("a", one, "y"), ("a", two, None), ("b", None, "x")]
    judged = spark.createDataFrame(rows, "feed string, load_date date, reason string")
    got = {tuple(r) for r in quality.reject_trend(judged).collect()}
    assert got == {("a", one, "x", 2, 4), ("a", one, "y", 1, 4), ("a", two, None, 0, 1), ("b", None, "x", 1, 1)}
    assert quality.reject_trend(judged.limit(0)).count() == 0


def test_trend_adds_up_to_the_reject_reports(spark, odd):
    rejected = Counter()
    for row in credit_jobs.quarantine_trend(spark, odd).collect():
        assert row.rejected <= row.records
        if row.reason is not None:
            rejected[row.feed, row.reason] += row.rejected
    want = Counter()
    for row in card_jobs.card_quarantine_report(spark, odd).collect():
        want["card", row.reason] += row.docs
    for row in credit_jobs.credit_reject_summary(spark, odd).collect():
        want["credit", row.reason] += row.records
    assert rejected == want
