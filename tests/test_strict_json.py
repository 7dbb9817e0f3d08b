"""Texts that look like JSON at first, late files and reset checkpoints."""

import json
import os
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import documents as D
from ledgerline.operators import credit, privacy
from ledgerline.plans import credit_jobs
from ledgerline.schemas import CARD_RAW, CARD_TXN
from ledgerline.streaming import jobs as streams

REASONS = {
    '{"a":1}': None,
    ' {"a":{"b":[1,2]}} ': None,
    '{"a":1} garbage': "invalid_json",
    '{"a":1}{"b":2}': "invalid_json",
    '{"a":1},{"b":2}': "invalid_json",
    '{"a":1},"#end#"': "invalid_json",
    "{'a':1}": "invalid_json",
    '{"a":1': "invalid_json",
    "[1]": "not_object",
    '"{}"': "not_object",
    '{"a":1,"a":2}': "repeated_key",
}


def test_exactly_one_document(spark):
    rows = spark.createDataFrame([(text,) for text in REASONS], "raw string")
    doc = D.parse_document(F.col("raw"))
    got = {r.raw: r.reason for r in rows.select("raw", D.rejection_reason(F.col("raw"), doc).alias("reason")).collect()}
    assert got == REASONS


def test_time_without_date_is_no_time(spark):
    doc = D.parse_document(F.lit('{"t":"10:00","u":"2026-01-02T03:04:05Z"}'))
    row = spark.range(1).select(D.field_as(doc, "$.t", "timestamp").alias("t"), D.field_as(doc, "$.u", "timestamp").alias("u"))
    assert row.first().t is None and row.first().u is not None


def test_late_file_with_an_old_time_is_landed_once(spark, scratch):
    os.makedirs(f"{scratch}/in")

    def land(name):
        with open(f"{scratch}/in/{name}.json", "w") as f:
            json.dump([{"name": name}], f)

    def run():
        streams.land_card_files_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/check")
        return sorted(r.raw for r in streams.read_batches(spark, f"{scratch}/out").collect())

    land("new")
    assert run() == ['{"name":"new"}']
    land("late")
    month_ago = time.time() - 30 * 86400
    os.utime(f"{scratch}/in/late.json", (month_ago, month_ago))
    assert run() == run() == ['{"name":"late"}', '{"name":"new"}']


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_fixed_times_do_not_follow_the_drivers_zone(spark, monkeypatch, zone):
    from ledgerline.plans.card_jobs import AS_OF

    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        assert spark.range(1).select(F.lit(AS_OF).cast("long")).first()[0] == AS_OF.timestamp()
    finally:
        monkeypatch.undo()
        time.tzset()


def test_reset_checkpoint_takes_new_rows(spark, scratch):
    def raw(name, number):
        doc = json.dumps({"transaction": {"id": number, "timestamp": "2026-01-02T03:04:05Z"}})
        rows = [(name, doc, datetime(2026, 1, 3, tzinfo=timezone.utc))]
        spark.createDataFrame(rows, CARD_RAW).write.parquet(f"{scratch}/{name}")

    empty = spark.createDataFrame([], CARD_TXN)
    for name, number in (("one", 1), ("two", 2)):
        # A different checkpoint folder's content at the same path: the old one is moved away.
        raw(name, number)
        streams.upsert_changes_stream(spark, f"{scratch}/{name}", empty, f"{scratch}/table", f"{scratch}/check", 4)
        assert not os.path.isdir(f"{scratch}/table/_stage") or not os.listdir(f"{scratch}/table/_stage")
        os.rename(f"{scratch}/check", f"{scratch}/old-{name}")
    ids = {r.transaction_id for r in streams.curated_table(spark, f"{scratch}/table").collect()}
    assert ids == {1, 2}


def test_reset_checkpoint_keeps_rows_without_id_once(spark, scratch):
    def raw(merchant):
        doc = json.dumps({"transaction": {"amount": 5}, "merchant": {"id": merchant}})
        rows = [("same", doc, datetime(2026, 1, 3, tzinfo=timezone.utc))] * 2
        spark.createDataFrame(rows, CARD_RAW).coalesce(1).write.mode("append").parquet(f"{scratch}/raw")

    empty = spark.createDataFrame([], CARD_TXN)
    for merchant in (1, 2):
        raw(merchant)
        streams.upsert_changes_stream(spark, f"{scratch}/raw", empty, f"{scratch}/table", f"{scratch}/check", 4)
        os.rename(f"{scratch}/check", f"{scratch}/old-{merchant}")
    # Both rows of each file: the first file was read twice.
    assert sorted(row.merchant_id for row in streams.curated_table(spark, f"{scratch}/table").collect()) == [1, 1, 2, 2]


def test_dates_and_times_are_whole_iso_texts(spark):
    texts = ["2026-01-05", "2026", "2026-01", "2026-01-05Tjunk", "2026-01-05 10:00", "2026-01-05T10:00:00.123456", "10:00", "2026-13-01", ""]
    rows = spark.createDataFrame([(text,) for text in texts], "t string")
    got = [tuple(row) for row in rows.select(credit.iso_date(F.col("t")).isNotNull(), credit.iso_time(F.col("t")).isNotNull()).collect()]
    assert got == [(True, True), *[(False, False)] * 3, (False, True), (False, True), *[(False, False)] * 3]


def test_constants_that_json_lacks_are_invalid(spark):
    row = spark.createDataFrame([('{"a":NaN}',)], "raw string")
    reason = D.rejection_reason(F.col("raw"), D.parse_document(F.col("raw")))
    assert row.select(reason).first()[0] == D.INVALID_JSON


def test_row_and_bulk_load_judge_empty_dates_alike(spark, odd, scratch):
    feed = spark.read.parquet(f"{odd}/credit_feed.parquet")
    good = feed.join(credit.accepted(credit.parse_feed_lines(feed)).select("feed_file", "line_no"), ["feed_file", "line_no"])
    emptied = good.limit(3).withColumn("line", F.regexp_replace("line", r'"last_payment_date": ?("[^"]*"|null)', '"last_payment_date":""'))
    emptied.union(good.limit(9).select(*emptied.columns)).write.parquet(f"{scratch}/credit_feed.parquet")
    loads = [credit_jobs.credit_row_load(spark, scratch), credit_jobs.credit_bulk_load(spark, scratch)]
    row, bulk = (sorted(map(repr, load.drop("feed_file", "line_no", "customer").collect())) for load in loads)
    assert row == bulk and len(row) == 9


def parse_calls(df):
    """Mentions of the parser in the plan; one parsed document has three, which share one call."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson(")


def test_customers_are_parsed_once_a_row(spark, odd):
    # The history looks at the parsed rows from four sides.
    for job, sides in ((credit_jobs.customer_segments, 1), (credit_jobs.customer_repayment_kpis, 1), (credit_jobs.customer_history, 4)):
        assert parse_calls(job(spark, odd)) == 3 * sides, job.__name__


def test_retention_parses_a_document_once(spark, odd):
    assert parse_calls(privacy.retain_documents(spark.read.parquet(f"{odd}/card_raw.parquet"), "2027-01-16")) == 3


def test_last_value_of_a_repeated_credit_key_counts(spark):
    record = {
        "txid": "t", "timestamp": "2026-01-05T10:00:00", "credit_product": "Loan", "loan_amount": 100.5, "interest_rate": 5,
        "tenor_months": 12, "payment_status": "Late", "days_past_due": 3, "last_payment_date": None, "monthly_transactions": 4,
        "avg_transaction_amount": 7.25, "common_category": "Food", "customer": {"name": "Zoë"},
    }
    text = json.dumps(record)
    lines = [
        text,
        text[:-1] + ', "loan_amount": 1234.505, "txid": "u"}',
        text[:-1] + ', "customer": {"name": "a", "name": "b"}}',
        text[:-1] + ', "txid": null}',
        text + text,
        text[:-1] + ', "txid": NaN}',
    ]
    feed = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "feed_file string, line_no long, line string")
    judged = {row.line_no: row for row in credit.parse_feed_lines(feed).collect()}
    assert [judged[i].reason for i in range(6)] == [None, None, None, credit.NULL_VALUE, credit.NOT_JSON, credit.NOT_JSON]
    assert (judged[1].txid, str(judged[1].loan_amount)) == ("u", "1234.51")
    assert json.loads(judged[2].customer) == {"name": "b"}
    staged = credit.feed_as_staged_texts(feed).collect()
    assert [(row.line_no, row.TXID) for row in sorted(staged)] == [(0, "t"), (1, "u"), (2, "t"), (3, None)]
