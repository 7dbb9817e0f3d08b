"""Refunds, roll rates, forecasts, anonymous records and uptime against plain Python."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import rows_equal
from ledgerline.operators import credit
from ledgerline.operators.refunds import unbacked_refunds
from ledgerline.operators.release import DETAILS, anonymous_release, customer_details
from ledgerline.operators.uptime import warehouse_uptime
from ledgerline.plans import card_jobs, credit_jobs, runlog_jobs
from ledgerline.schemas import CARD_TXN


def plain_refunds(rows):
    balance, out = defaultdict(int), []
    kept = [
        r for r in set(rows)
        if r.approved and (r.amount or 0) > 0 and r.transaction_type in ("PURCHASE", "REFUND")
        and None not in (r.card_number, r.merchant_id, r.transaction_ts)
    ]
    order = lambda r: (r.transaction_ts, r.transaction_type, r.amount, r.transaction_id is not None, r.transaction_id or 0)
    for r in sorted(kept, key=order):
        account = r.card_number, r.merchant_id, r.currency
        if r.transaction_type == "PURCHASE":
            balance[account] += r.amount
            continue
        taken = min(balance[account], r.amount)
        balance[account] -= taken
        out.append((r.transaction_id, *account, r.transaction_ts, r.amount, r.amount - taken))
    return sorted(out, key=repr)


def test_refunds_of_odd_rows(spark, odd):
    txns = spark.read.parquet(f"{odd}/card_txn.parquet")
    got = sorted(map(tuple, card_jobs.card_unbacked_refunds(spark, odd).collect()), key=repr)
    assert got == plain_refunds(txns.collect()) and got


def test_refunds_of_an_account_over_many_days(spark):
    start = datetime(2026, 1, 1)
    rows = [
        (i if i % 3 else None, "REFUND" if i * 7 % 10 > 4 else "PURCHASE", Decimal(i * 37 % 90 + 1), "USD" if i % 11 else None,
         start + timedelta(hours=5 * (i // 3)), True, "hot" if i % 4 else "c", 1, "f", start)
        for i in range(500)
    ]
    txns = spark.createDataFrame(rows, CARD_TXN)
    got = sorted(map(tuple, unbacked_refunds(txns.union(txns.limit(50))).collect()), key=repr)
    want = plain_refunds(txns.collect())
    assert got == want and {row[-1] > 0 for row in want} == {True, False}


def test_roll_rates_of_odd_rows(spark, odd):
    transit = spark.read.parquet(f"{odd}/credit_transit.parquet")
    rows = transit.select("TXID", credit.iso_time(F.col("TIMESTAMP")), "DAYS_PAST_DUE").collect()
    reports = defaultdict(dict)
    for txid, at, days in rows:
        if txid is not None and at is not None:
            known = [d for d in (days, reports[txid].get(at)) if d is not None]
            reports[txid][at] = max(known, default=None)

    def band(days):
        if days is None or days < 0:
            return None
        return next((name for low, high, name in credit.DPD_BANDS if low <= days <= high), "90+")

    moves = Counter()
    for own in reports.values():
        bands = [band(days) for _, days in sorted(own.items())]
        moves.update(zip(bands, bands[1:]))
    out_of = Counter()
    for (first, _), n in moves.items():
        out_of[first] += n
    want = [(*move, n, n / out_of[move[0]]) for move, n in moves.items()]
    equal, why = rows_equal(credit_jobs.credit_roll_rates(spark, odd).collect(), want)
    assert equal and want, why


def test_forecast_pays_back_every_loan(spark, odd):
    records = credit.judge_transit(spark.read.parquet(f"{odd}/credit_transit.parquet")).where("reason IS NULL").collect()
    loans = {}
    for r in records:
        terms = r.timestamp, r.loan_amount, r.interest_rate, r.tenor_months
        if r.loan_amount > 0 and r.interest_rate >= 0 and 1 <= r.tenor_months <= 600:
            loans[r.txid] = max(loans.get(r.txid, terms), terms)
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for began, amount, rate, tenor in loans.values():
        owed, monthly = float(amount), float(rate) / 1200
        instalment = owed * monthly / (1 - (1 + monthly) ** -tenor) if monthly else owed / tenor
        for number in range(1, tenor + 1):
            month = began.year * 12 + began.month - 1 + number
            due, interest = want[date(month // 12, month % 12 + 1, 1)], owed * monthly
            due[0] += 1
            due[1] += instalment - interest
            due[2] += interest
            owed -= instalment - interest
    got = credit_jobs.credit_repayment_forecast(spark, odd).collect()
    equal, why = rows_equal(got, [(month, *due) for month, due in want.items()], rel=1e-7)
    assert equal and got, why
    assert sum(row.principal for row in got) == pytest.approx(float(sum(terms[1] for terms in loans.values())))


@pytest.mark.parametrize("least", [2, 10])
def test_released_details_fit_enough_customers(spark, sf01, scratch, least):
    def write(frame, name):
        frame.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    records = write(customer_details(spark.read.parquet(f"{sf01}/credit_transit.parquet")), "records")
    left, want = [(row.email, tuple(row[c] for c in DETAILS), tuple(row)[5:11]) for row in records.collect()], []
    for hidden in ([], [0], [0, 3], [0, 1, 2, 3]):
        groups = defaultdict(set)
        told = [tuple(None if i in hidden else v for i, v in enumerate(details)) for _, details, _ in left]
        for (email, _, _), details in zip(left, told):
            groups[details] |= {email} - {None}
        large = [len(groups[details]) >= least for details in told]
        want += [details + row[2] for row, details, fits in zip(left, told, large) if fits]
        left = [row for row, fits in zip(left, large) if not fits]
    got = anonymous_release(records, write, least)
    assert got.columns == [*map(str.lower, DETAILS), "credit_product", "loan_amount", "interest_rate", "tenor_months", "payment_status", "days_past_due"]
    assert Counter(map(repr, map(tuple, got.collect()))) == Counter(map(repr, want))
    assert len({details[:4] for details in want}) > 1


def plain_uptime(rows, idle=timedelta(seconds=300)):
    days = defaultdict(lambda: [0, 0, 0.0, 0.0])

    def spend(spans, column):
        for begin, end in spans:
            while begin < end:
                midnight = datetime(begin.year, begin.month, begin.day) + timedelta(days=1)
                days[begin.date()][column] += (min(end, midnight) - begin).total_seconds()
                begin = midnight

    def merged(spans):
        out = []
        for begin, end in sorted(spans):
            if out and begin <= out[-1][1]:
                out[-1][1] = max(out[-1][1], end)
            else:
                out.append([begin, end])
        return out

    spans = [(start, max(start, end or start)) for start, end in rows]
    for start, _ in spans:
        days[start.date()][0] += 1
    up = merged([(start, end + idle) for start, end in spans])
    for start, _ in up:
        days[start.date()][1] += 1
    spend(up, 2)
    spend(merged(spans), 3)
    return [(day, *values) for day, values in days.items()]


def test_uptime_of_logged_and_made_up_statements(spark, odd, sf01):
    for folder in (odd, sf01):
        rows = spark.read.parquet(f"{folder}/statement_log.parquet").select("start_time", "end_time").collect()
        equal, why = rows_equal(runlog_jobs.warehouse_uptime(spark, folder).collect(), plain_uptime(map(tuple, rows)))
        assert equal, why
    night = datetime(2026, 3, 1, 23, 58)
    rows = [
        (night, night + timedelta(days=2)), (night + timedelta(hours=1), None), (night + timedelta(days=2, seconds=300), None),
        (night + timedelta(days=2, seconds=600, microseconds=1), night), (night + timedelta(days=9, seconds=-180), None),
    ]
    made = spark.createDataFrame(rows, "start_time timestamp, end_time timestamp")
    equal, why = rows_equal(warehouse_uptime(made).collect(), plain_uptime(rows))
    assert equal, why
    assert warehouse_uptime(made.limit(0)).count() == 0
