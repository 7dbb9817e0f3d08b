"""Card activity, customer history, document fields and drift against plain Python."""

import hashlib
import json
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import merge
from ledgerline.operators.profile import document_profile
from ledgerline.operators.velocity import velocity_features
from ledgerline.plans import card_jobs, credit_jobs
from ledgerline.schemas import CARD_TXN

DAY = timedelta(days=1)


def plain_features(rows):
    cards = defaultdict(list)
    for row in set(rows):
        if row.card_number is not None and row.transaction_ts is not None:
            cards[row.card_number].append(row)
    for own in cards.values():
        for row in own:
            day = [r for r in own if row.transaction_ts - DAY < r.transaction_ts <= row.transaction_ts]
            amounts = [r.amount for r in day if r.amount is not None]
            before = [r for r in own if r.transaction_ts < row.transaction_ts]
            yield (
                row.transaction_id, row.card_number, row.merchant_id, row.transaction_ts, len(day),
                sum(amounts) if amounts else None, len({r.merchant_id for r in day} - {None}),
                max((r.transaction_ts for r in before), default=None),
                None if row.merchant_id is None else row.merchant_id not in {r.merchant_id for r in before},
            )


def test_velocity_of_odd_rows(spark, odd):
    txns = spark.read.parquet(f"{odd}/card_txn.parquet")
    got = list(map(tuple, card_jobs.card_velocity_features(spark, odd).collect()))
    assert sorted(got, key=repr) == sorted(plain_features(txns.collect()), key=repr)
    assert velocity_features(txns.limit(0)).count() == 0


def test_velocity_of_a_card_with_half_of_all_rows(spark):
    start = datetime(2026, 1, 1)
    # Steps of six hours give rows exactly a day apart, and several at one instant.
    rows = [
        (i, "PURCHASE", i % 7, "USD", start + timedelta(hours=6 * (i // 3 if i % 2 else i // 5)), True, "hot" if i % 2 else f"c{i % 9}", i % 4 or None, "f", start)
        for i in range(600)
    ]
    txns = spark.createDataFrame(rows, CARD_TXN.simpleString().replace("decimal(38,0)", "int"))
    txns = txns.withColumn("amount", F.col("amount").cast("decimal(38,0)"))
    got = list(map(tuple, velocity_features(txns).collect()))
    assert sorted(got, key=repr) == sorted(plain_features(txns.collect()), key=repr)


def one_object(text):
    """The JSON object, or None for other JSON and for repeated keys."""

    def pairs(items):
        if len(dict(items)) < len(items):
            raise ValueError
        return dict(items)

    def no_constant(name):
        raise ValueError

    try:
        value = json.loads(text, object_pairs_hook=pairs, parse_constant=no_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_history_of_odd_rows(spark, odd):
    versions = defaultdict(dict)
    for row in spark.read.parquet(f"{odd}/credit_transit.parquet").collect():
        customer = one_object(row.CUSTOMER or "")
        email = ((customer or {}).get("email") or "").strip().lower()
        if not email or not re.fullmatch(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d.*", row.TIMESTAMP or ""):
            continue
        address, income = customer.get("address") or {}, customer.get("annual_income")
        details = (address.get("city"), address.get("state"), customer.get("employment_status"), None if income is None else float(income))
        at, order = datetime.fromisoformat(row.TIMESTAMP), [(d is not None, d or 0) for d in details]
        versions[email][at] = max(versions[email].get(at, (order, details)), (order, details))
    want = []
    for email, own in versions.items():
        periods = []
        for at, (_, details) in sorted(own.items()):
            if not periods or periods[-1][1] != details:
                periods.append((at, details))
        for (at, details), following in zip(periods, [*periods[1:], (None, None)]):
            want.append((email, at, following[0], *details))
    assert sorted(map(tuple, credit_jobs.customer_history(spark, odd).collect()), key=repr) == sorted(want, key=repr)
    assert len(want) > len(versions) > 1


def paths(value, before=()):
    for key, inner in value.items():
        name = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(inner), "number")
        yield ".".join([*before, key]), name
        if name == "object":
            yield from paths(inner, (*before, key))


def plain_profile(rows):
    found = defaultdict(list)
    for row in rows:
        for field in set(paths(one_object(row.raw) or {})):
            found[field].append(row.ingested_at)
    return {(*field, len(times), min(times), max(times)) for field, times in found.items()}


def test_profile_of_odd_and_deep_documents(spark, odd):
    raw = spark.read.parquet(f"{odd}/card_raw.parquet")
    assert set(map(tuple, card_jobs.card_document_profile(spark, odd).collect())) == plain_profile(raw.collect())
    deep = '{"a":' * 60 + "1" + "}" * 60
    texts = [deep, '{"a b":1,"x.y":{"z":null,"`q<":[1,{"in":2}],"e:":{}, "q>,r":true},"n":1.50,"é":"s","":{"A":2}}', '{"x":{"y":1},"x.y":2}', "[1]", "{", '{"a":1,"a":2}', "{}"]
    made = spark.createDataFrame([(text, datetime(2026, 1, i + 1)) for i, text in enumerate(texts)], "raw string, ingested_at timestamp")
    assert set(map(tuple, document_profile(made).collect())) == plain_profile(made.collect())


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_drift_is_gone_after_the_merge(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    before = {row.field: row for row in card_jobs.card_curated_drift(spark, data_dir).collect()}
    assert len(before) == 7 and len({row.compared for row in before.values()}) == 1
    assert all(row.compared >= row.differing >= row.lost for row in before.values())
    assert before["amount"].differing > 0
    flat = card_jobs.card_flatten(spark, data_dir)
    merged = card_jobs.txn_upsert(spark, data_dir)
    assert {(row.differing, row.lost) for row in merge.drift(merged, flat).collect()} == {(0, 0)}
    assert [row.compared for row in merge.drift(merged.limit(0), flat).collect()] == [0] * 7
