"""Joins and merges in which one id holds most of the rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import merge
from ledgerline.operators.frequent import frequent_keys, join_by_key
from ledgerline.schemas import CARD_PAYLOAD_COLUMNS, CARD_TXN


@pytest.fixture()
def no_broadcast(spark):
    """Joins shuffle as those of large tables do, and small partitions stay apart."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def largest_task(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture()
def skewed(spark):
    """20,000 rows, of which id 7 has four fifths; a few without id."""
    key = F.when(F.col("n") % 5 > 0, 7).when(F.col("n") % 1000 > 0, F.col("n"))
    return spark.range(0, 20_000, 1, 8).toDF("n").select(key.cast("long").alias("id"), "n")


def test_frequent_keys_are_few_and_cut_by_their_size(skewed):
    assert frequent_keys(skewed, "id") == {7: 16}
    assert frequent_keys(skewed.where("id <> 7"), "id") == {}
    assert frequent_keys(skewed.limit(0), "id") == {}


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_spread_join_equals_the_plain_one(spark, skewed, no_broadcast, how):
    for ids in ([7, 10, 25, -1], [10, 25]):
        per_key = spark.createDataFrame([(i, f"v{i}") for i in ids], "id long, value string")
        got = join_by_key(skewed, per_key, "id", how)
        want = skewed.join(per_key, "id", how)
        assert got.columns == want.columns
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
        if got.count() > 10_000:
            assert largest_task(got) < 8_000 < 16_000 <= largest_task(want)


def test_merges_with_a_hot_id_spread_its_rows(spark, skewed, no_broadcast):
    start = datetime(2026, 1, 1)
    types = {field.name: field.dataType for field in CARD_TXN.fields}
    blank = [F.lit(None).cast(types[c]).alias(c) for c in CARD_PAYLOAD_COLUMNS if c != "merchant_id"]
    rows = skewed.select(
        F.col("id").alias("transaction_id"), F.col("n").alias("merchant_id"), *blank,
        F.lit("f").alias("source_file"), F.lit(start).cast("timestamp").alias("loaded_at"),
    )
    flat = rows.select("*", F.col("merchant_id").alias("element"), F.col("loaded_at").alias("ingested_at"))
    merged = merge.upsert(rows, flat.where("transaction_id = 7"), start)
    assert largest_task(merged) < 8_000
    assert merged.where("transaction_id = 7").select("merchant_id").distinct().collect() == [(19_999,)]
    added = merge.inserts_for_missing(rows.where("transaction_id <> 7"), flat, start)
    assert largest_task(added) < 8_000
    assert added.count() == 16_000 + 20
