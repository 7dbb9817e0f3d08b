"""Merges into the curated table against a row-by-row merge, in batch and as a stream."""

import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pyarrow as pa

import brute
from compare import norm
from ledgerline.operators import cards, merge
from ledgerline.plans import card_jobs
from ledgerline.schemas import CARD_RAW, CARD_TXN_COLUMNS
from ledgerline.streaming import jobs as streams

AS_OF = datetime(2027, 1, 16)


def table(folder, name):
    rows = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet")).to_pylist()
    return [{k: norm(v) for k, v in r.items()} for r in rows]


def _nl(x):
    return (x is not None, x if x is not None else 0)


def brute_upsert(txn, flat, loaded_at, insert_source):
    cols = ["source_file", "element", "object_type", "transaction_id", "transaction_type", "amount", "currency",
            "transaction_ts", "approved", "card_number", "merchant_id", "ingested_at"]
    flat = [dict(zip(cols, f)) for f in flat]
    order = lambda f: (f["ingested_at"], _nl(f["transaction_ts"]), f["source_file"], _nl(f["element"]))
    by_id = {}
    for f in flat:
        if f["transaction_id"] is not None:
            by_id.setdefault(f["transaction_id"], []).append(f)
    win = {i: max(fs, key=order) for i, fs in by_id.items()}
    first = {i: min(fs, key=order) for i, fs in by_id.items()}
    payload = ["transaction_type", "amount", "currency", "transaction_ts", "approved", "card_number", "merchant_id"]
    out = []
    present = {t["transaction_id"] for t in txn if t["transaction_id"] is not None}
    for t in txn:
        w = win.get(t["transaction_id"])
        if w is None:
            out.append(tuple(t[c] for c in CARD_TXN_COLUMNS))
        else:
            out.append((t["transaction_id"], *[w[c] for c in payload], t["source_file"], loaded_at))
    for i, w in win.items():
        if i not in present:
            src = w["source_file"] if insert_source == "winner" else first[i]["source_file"]
            out.append((i, *[w[c] for c in payload], src, loaded_at))
    for f in flat:
        if f["transaction_id"] is None:
            out.append((None, *[f[c] for c in payload], f["source_file"], loaded_at))
    return out


def raw_triples(folder):
    return [(r["source_file"], r["raw"], r["ingested_at"]) for r in table(folder, "card_raw")]


def test_batch_upsert(spark, odd):
    got = Counter(tuple(norm(x) for x in r) for r in card_jobs.txn_upsert(spark, odd).collect())
    want = Counter(brute_upsert(table("odd", "card_txn"), brute.flatten(raw_triples("odd")), AS_OF, "winner"))
    assert got == want


def test_insert_missing(spark, odd):
    txn = table("odd", "card_txn")
    present = {t["transaction_id"] for t in txn if t["transaction_id"] is not None}
    flat = brute.flatten(raw_triples("odd"))
    want = Counter([tuple(t[c] for c in CARD_TXN_COLUMNS) for t in txn] + [
        (f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[0], AS_OF) for f in flat if f[3] is None or f[3] not in present
    ])
    got = Counter(tuple(norm(x) for x in r) for r in card_jobs.txn_insert_missing(spark, odd).collect())
    assert got == want


def test_upsert_rules_on_made_up_rows(spark):
    # Made-up curated rows and documents for the test.
    txn = spark.createDataFrame(
        [(1, "PURCHASE", Decimal(10), "USD", datetime(2026, 1, 2), True, "111", 5, "old.json", datetime(2026, 1, 3)),
         (None, "PURCHASE", Decimal(11), "USD", None, True, "222", 5, "old.json", datetime(2026, 1, 3))],
        "transaction_id bigint, transaction_type string, amount decimal(38,0), currency string, transaction_ts timestamp, "
        "approved boolean, card_number string, merchant_id bigint, source_file string, loaded_at timestamp",
    )
    docs = [
        ("new.json", '{"element":1,"transaction":{"id":1,"type":"REFUND","timestamp":"2020-01-01T00:00:00Z"}}', datetime(2026, 2, 1)),
        ("new.json", '{"element":2,"transaction":{"id":2,"amount":5}}', datetime(2026, 2, 1)),
        ("new.json", '{"element":3,"transaction":{"id":2,"amount":6}}', datetime(2026, 2, 1)),
        ("new.json", '{"element":4,"transaction":{"amount":7}}', datetime(2026, 2, 1)),
    ]
    flat = cards.flatten(spark.createDataFrame(docs, CARD_RAW))
    rows = merge.upsert(txn, flat, AS_OF).collect()
    by_id = {r.transaction_id: r for r in rows if r.transaction_id is not None}
    # The matched row takes the NULL amount and the older time, and keeps its own file.
    assert by_id[1].amount is None and by_id[1].transaction_ts == datetime(2020, 1, 1) and by_id[1].source_file == "old.json"
    assert by_id[2].amount == 6 and by_id[1].loaded_at == AS_OF
    assert sum(1 for r in rows if r.transaction_id is None) == 2
    again = merge.upsert(spark.createDataFrame(rows, txn.schema), flat, AS_OF).collect()
    assert Counter(tuple(r) for r in again if r.transaction_id is not None) == Counter(
        tuple(r) for r in rows if r.transaction_id is not None
    )


def split_by_load(spark, folder, out_dir, reverse=False):
    """Write card_raw as one Parquet file per load, newest first when ``reverse``."""
    t = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder, "card_raw.parquet"))
    loads = sorted({(r["source_file"], r["ingested_at"]) for r in t.select(["source_file", "ingested_at"]).to_pylist()}, key=lambda x: (x[1], x[0]))
    if reverse:
        loads = loads[::-1]
    os.makedirs(out_dir, exist_ok=True)
    rows = t.to_pylist()
    paths = []
    for i, (s, ing) in enumerate(loads):
        part = [r for r in rows if r["source_file"] == s and r["ingested_at"] == ing]
        path = f"{out_dir}/load_{i:05d}.parquet"
        pq.write_table(pa.Table.from_pylist(part, schema=t.schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def test_stream_upsert_equals_one_merge(spark, scratch):
    raw_dir = f"{scratch}/raw"
    split_by_load(spark, "odd", raw_dir, reverse=True)
    initial = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "card_txn.parquet"))
    table_dir, ck = f"{scratch}/card_txn", f"{scratch}/ck"
    streams.upsert_changes_stream(spark, raw_dir, initial, table_dir, ck, buckets=16, max_files_per_trigger=4)
    # A rerun with nothing new changes nothing.
    streams.upsert_changes_stream(spark, raw_dir, initial, table_dir, ck, buckets=16, max_files_per_trigger=4)
    got = streams.curated_table(spark, table_dir).collect()
    want = brute_upsert(table("odd", "card_txn"), brute.flatten(raw_triples("odd")), None, "earliest")
    strip = lambda r: tuple(r[:9])
    assert Counter(strip(tuple(norm(x) for x in r)) for r in got) == Counter(strip(w) for w in want)


def test_stream_append_and_restart(spark, scratch):
    raw_dir = f"{scratch}/raw"
    paths = split_by_load(spark, "odd", raw_dir)
    out, ck = f"{scratch}/appended", f"{scratch}/ck"
    streams.append_changes_stream(spark, raw_dir, out, ck, max_files_per_trigger=5)
    streams.append_changes_stream(spark, raw_dir, out, ck, max_files_per_trigger=5)
    got = Counter(tuple(norm(x) for x in r)[:9] for r in spark.read.parquet(out).select(*CARD_TXN_COLUMNS).collect())
    flat = brute.flatten(raw_triples("odd"))
    want = Counter((f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[0]) for f in flat)
    assert got == want


def test_land_refine_chain(spark, odd):
    import json as _json

    drops = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "card_drops.parquet")).to_pylist()
    loaded, _ = brute.land([(r["file_name"], r["body"]) for r in drops])
    raw = raw_triples("odd")
    txn = table("odd", "card_txn")
    present = {t["transaction_id"] for t in txn if t["transaction_id"] is not None}
    landed_docs = [(n, _json.dumps(e, default=str), None) for n, _, e in loaded]
    flat = brute.flatten(raw) + brute.flatten([(n, d, datetime(2027, 1, 1)) for n, d, _ in landed_docs])
    inserted = sum(1 for f in flat if f[3] is None or f[3] not in present)
    row = card_jobs.card_land_refine_chain(spark, odd).collect()[0]
    assert row.staging_rows == len(raw) + len(loaded)
    assert row.analytical_rows == len(txn) + inserted


def test_change_feed_tags_every_valid_row(spark, odd):
    rows = card_jobs.stream_changes(spark, odd).collect()
    assert {r.change_action for r in rows} == {"INSERT"}
    assert len(rows) == len(brute.flatten(raw_triples("odd")))


def test_parquet_batch_sink_caps_files(spark, sf01):
    from ledgerline.plans import credit_jobs

    files = credit_jobs.parquet_batch_sink(spark, sf01).collect()
    lines = [r for r in table("sf0.01", "credit_feed")]
    objects = [r for r in lines if brute.reason(r["line"]) in (None, "repeated_key")]
    assert all(f.rows <= 10_000 for f in files)
    assert sum(f.rows for f in files) == len(objects)


def test_stream_upsert_with_empty_batches_and_replayed_stage(spark, scratch):
    # Made-up documents: a batch with only a NULL id, then one with a new id.
    from ledgerline.schemas import CARD_TXN

    raw_dir, table_dir, ck = f"{scratch}/raw", f"{scratch}/t", f"{scratch}/ck"
    docs1 = [("f1", '{"element":1,"transaction":{"amount":5}}', datetime(2026, 1, 1))]
    docs2 = [("f2", '{"element":1,"transaction":{"id":9,"amount":6}}', datetime(2026, 1, 2))]
    initial = spark.createDataFrame([], CARD_TXN)
    spark.createDataFrame(docs1, CARD_RAW).write.parquet(f"{raw_dir}/a")
    streams.upsert_changes_stream(spark, f"{raw_dir}/a", initial, table_dir, ck, buckets=4)
    assert [r.amount for r in streams.curated_table(spark, table_dir).collect()] == [Decimal(5)]
    spark.createDataFrame(docs2, CARD_RAW).write.parquet(f"{raw_dir}/b")
    streams.upsert_changes_stream(spark, f"{raw_dir}/b", initial, table_dir, f"{ck}2", buckets=4)
    rows = sorted((r.transaction_id or 0, r.amount) for r in streams.curated_table(spark, table_dir).collect())
    assert rows == [(0, Decimal(5)), (9, Decimal(6))]


def test_upsert_batch_replay_and_lost_bucket(spark, scratch):
    import shutil

    from ledgerline.schemas import CARD_TXN

    # Made-up documents: two ids and a NULL id in one batch.
    docs = [
        ("f1", '{"element":1,"transaction":{"id":1,"amount":5}}', datetime(2026, 1, 1)),
        ("f1", '{"element":2,"transaction":{"id":2,"amount":6}}', datetime(2026, 1, 1)),
        ("f1", '{"element":3,"transaction":{"amount":7}}', datetime(2026, 1, 1)),
    ]
    table_dir = f"{scratch}/t"
    streams.bootstrap_curated(spark, spark.createDataFrame([], CARD_TXN), table_dir, 4)
    batch = spark.createDataFrame(docs, CARD_RAW)
    written = []
    streams.upsert_batch(spark, batch, 0, table_dir, "k", 4, written)
    once = Counter(tuple(r)[:9] for r in streams.curated_table(spark, table_dir).collect())
    # A replay of the same batch leaves the table as it was.
    streams.upsert_batch(spark, batch, 0, table_dir, "k", 4, written)
    assert Counter(tuple(r)[:9] for r in streams.curated_table(spark, table_dir).collect()) == once
    # A bucket lost while publishing is restored from the batch's stage on replay;
    # deleting it from this test's own output stands in for that crash.
    keyed = f"{table_dir}/keyed"
    lost = sorted(d for d in os.listdir(keyed) if d.startswith("bucket="))[0]
    shutil.rmtree(os.path.join(keyed, lost))
    streams.upsert_batch(spark, batch, 0, table_dir, "k", 4, written)
    assert Counter(tuple(r)[:9] for r in streams.curated_table(spark, table_dir).collect()) == once
    assert sum(once.values()) == 3
