"""Landing JSON-array files, the array sink, the inventory and the standing load."""

import gzip
import hashlib
import json
import os
import tracemalloc
from collections import Counter
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from ledgerline.plans import card_jobs
from ledgerline.session import prepare
from ledgerline.streaming import jobs as streams


def drops(folder):
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder, "card_drops.parquet")).to_pylist()


def write_files(root, rows, compress=True):
    for r in rows:
        path = os.path.join(root, r["file_name"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        data = r["body"].encode("utf-8")
        with open(path, "wb") as fh:
            fh.write(gzip.compress(data) if compress else data)


def _numbers_by_value(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, Decimal)):
        return "#" + str(Decimal(v).normalize())
    if isinstance(v, dict):
        return {k: _numbers_by_value(x) for k, x in v.items()}
    return [_numbers_by_value(x) for x in v]


def canonical(value):
    """JSON text of a parsed value with numbers compared by value (1500.00 equals 1500)."""
    return json.dumps(_numbers_by_value(value), sort_keys=True)


def as_value(text):
    return canonical(json.loads(text, parse_float=Decimal))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_landing_matches_row_by_row(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = drops(folder)
    loaded, rejected = brute.land([(r["file_name"], r["body"]) for r in rows])
    got = card_jobs.card_file_landing(spark, data_dir).collect()
    assert Counter((r.source_file, r.pos, as_value(r.raw)) for r in got) == Counter(
        (n, p, canonical(e)) for n, p, e in loaded
    )
    assert len({r.ingested_at for r in got}) <= 1


def test_standing_load_takes_each_file_once(spark, scratch):
    rows = sorted(drops("odd"), key=lambda r: (r["landed_at"], r["file_name"]))
    land, raw, ck = (f"{scratch}/{n}" for n in ("landing", "raw", "ck"))
    write_files(land, rows[:5])
    streams.land_card_files_stream(spark, land, raw, ck, max_files_per_trigger=2)
    first = streams.landed_documents(spark, raw).count()
    streams.land_card_files_stream(spark, land, raw, ck)
    assert streams.landed_documents(spark, raw).count() == first
    write_files(land, rows[5:])
    streams.land_card_files_stream(spark, land, raw, ck, max_files_per_trigger=3)
    got = streams.landed_documents(spark, raw).collect()
    loaded, _ = brute.land([(r["file_name"], r["body"]) for r in rows])
    assert Counter((r.source_file, r.pos) for r in got) == Counter((n, p) for n, p, _ in loaded)


def test_large_bodies_reach_python_in_small_batches(spark):
    @F.pandas_udf("long")
    def together(bodies: pd.Series) -> pd.Series:
        return pd.Series([int(bodies.str.len().sum())] * len(bodies))

    bodies = prepare(spark).range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("body"))
    assert bodies.select(together("body").alias("n")).agg(F.max("n")).first()[0] <= 10 << 20
