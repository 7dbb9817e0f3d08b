"""Raw card documents: flattening, rejects and extracts against a row-by-row Python version."""

import json
import os
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute
from compare import norm
from ledgerline.operators import cards
from ledgerline.plans import card_jobs
from ledgerline.schemas import CARD_FLAT_COLUMNS, CARD_RAW


def raw_rows(folder):
    t = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder, "card_raw.parquet")).to_pylist()
    return [(r["source_file"], r["raw"], norm(r["ingested_at"])) for r in t]


def counted(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_matches_row_by_row(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = card_jobs.card_flatten(spark, data_dir)
    assert got.columns == CARD_FLAT_COLUMNS
    want = brute.flatten(raw_rows(folder))
    assert counted(tuple(r) for r in got.collect()) == counted(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_accounts_for_every_row(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = raw_rows(folder)
    report = {(r.source_file, r.reason): r.docs for r in card_jobs.card_quarantine_report(spark, data_dir).collect()}
    want = Counter((s, brute.reason(r)) for s, r, _ in rows if brute.reason(r) is not None)
    assert report == dict(want)
    flat = card_jobs.card_flatten(spark, data_dir).count()
    assert flat + sum(report.values()) == len(rows)


def test_extracts_match(spark, sf01):
    rows = raw_rows("sf0.01")
    docs = [(brute.loads_strict(r), i) for _, r, i in rows if brute.reason(r) is None]
    cards_got = Counter(tuple(norm(x) for x in r) for r in card_jobs.card_number_extract(spark, sf01).collect())
    assert cards_got == Counter((brute.card_number(d), i) for d, i in docs)
    details = Counter(tuple(r) for r in card_jobs.txn_detail_extract(spark, sf01).collect())
    want = Counter(
        (
            brute.as_bigint(brute.text(d, "transaction.id")),
            brute.as_whole(brute.text(d, "transaction.amount")),
            brute.text(d, "transaction.currency"),
            brute.as_bool(brute.text(d, "transaction.approved")),
            brute.text(d, "transaction.type"),
            brute.text(d, "transaction.timestamp"),
        )
        for d, _ in docs
    )
    assert details == want
    small = Counter(tuple(r) for r in card_jobs.txn_small_amounts(spark, sf01).collect())
    want_small = Counter((k[0], k[1], k[4]) for k in want.elements() if k[1] is not None and k[1] < 600)
    assert small == want_small


def test_rekey_shifts_ids(spark, sf01):
    flat = brute.flatten(raw_rows("sf0.01"))
    got = Counter(tuple(norm(x) for x in r) for r in card_jobs.txn_rekey(spark, sf01).collect())
    want = Counter((f[3] + 1_000_000_000, f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[0]) for f in flat if f[3] is not None)
    assert got == want


def test_zero_row_rekey_inserts_nothing(spark, sf01):
    flat = card_jobs.card_flatten(spark, sf01)
    assert cards.rekey(flat, limit=0).count() == 0


def test_late_arrival_bands(spark, sf01):
    rows = raw_rows("sf0.01")
    want = Counter()
    for s, r, ing in rows:
        if brute.reason(r) is not None:
            continue
        ts = brute.as_instant(brute.text(brute.loads_strict(r), "transaction.timestamp"))
        if ts is None:
            band = "missing"
        else:
            lag = (ing - ts).total_seconds()
            band = "future" if lag < 0 else "under_1h" if lag < 3600 else "1h_to_1d" if lag < 86400 else "1d_to_30d" if lag < 30 * 86400 else "over_30d"
        want[(ing.date(), band)] += 1
    got = {(r.ingest_date, r.lag_band): r.docs for r in card_jobs.late_arrival_report(spark, sf01).collect()}
    assert got == dict(want)


def test_layer_reconciliation(spark, odd):
    rows = raw_rows("odd")
    txn = pq.read_table(os.path.join(odd, "card_txn.parquet")).to_pylist()
    want = {}
    for s, r, _ in rows:
        e = want.setdefault(s, [0, 0, 0, 0])
        e[0] += 1
        e[1 if brute.reason(r) is None else 2] += 1
    for t in txn:
        want.setdefault(t["source_file"], [0, 0, 0, 0])[3] += 1
    got = {r.source_file: [r.raw_rows, r.valid_docs, r.rejected_docs, r.curated_rows] for r in card_jobs.card_layer_reconciliation(spark, odd).collect()}
    assert got == want


# Made-up documents for the edge cases of the flat view.
EDGE_DOCS = [
    '{"element":1,"transaction":{"id":1,"amount":599.49,"currency":"NULL","timestamp":"2026-01-01T00:00:00Z","approved":true},"card":{"number":9223372036854775807}}',
    '{"element":2,"transaction":{"id":2,"amount":599.50,"currency":"","timestamp":"2026-01-01T00:00:00.5Z"},"card":{"number":" 4000-1234\\n"}}',
    '{"element":3,"transaction":{"id":3,"amount":"NULL","currency":"null","timestamp":"NULL"},"card":{"number":9999999999999999999}}',
    '{"element":4,"transaction":{"id":4,"amount":-2.5,"type":"refund"},"card":{"number":12.5},"merchant":{"id":7}}',
    '{"element":5,"transaction":{"id":5,"id":6}}',
    '{"element":6,"transaction":{"id":7}',
    '[{"element":7}]',
    '"text"',
]


def test_edge_documents(spark):
    df = spark.createDataFrame([("f", d, None) for d in EDGE_DOCS], CARD_RAW)
    flat = {r.element: r for r in cards.flatten(df).collect()}
    assert sorted(flat) == [1, 2, 3, 4]
    assert flat[1].amount == Decimal(599) and flat[1].currency is None
    assert flat[1].card_number == "9223372036854775807"
    assert flat[2].amount == Decimal(600) and flat[2].currency is None
    assert flat[2].card_number == " 4000-1234\n"
    assert flat[3].amount is None and flat[3].currency == "null" and flat[3].transaction_ts is None
    assert flat[3].card_number == "9999999999999999999"
    assert flat[4].amount == Decimal(-3) and flat[4].card_number is None and flat[4].transaction_type == "refund"
    reasons = sorted(r.reason for r in cards.quarantine(df).collect())
    assert reasons == ["invalid_json", "not_object", "not_object", "repeated_key"]
    small = sorted((r.transaction_id, r.amount) for r in cards.small_amounts(df).collect())
    assert small == [(1, Decimal(599)), (4, Decimal(-3))]
