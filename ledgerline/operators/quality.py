"""Data-quality checks and metrics over the curated card table.

The four metrics of a scheduled run come from one aggregation over one scan,
so they describe the same snapshot; the rows are then unpivoted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Whole-value pattern for a well-formed card number: ASCII digits only.
# \A and \z anchor at the true ends, so a trailing newline does not pass.
CARD_DIGITS = r"\A[0-9]+\z"

ALLOWED_CURRENCIES = ("USD",)

DUPLICATE_IDS_SQL = """
SELECT transaction_id, count(*) AS cnt FROM card_txn GROUP BY transaction_id
HAVING count(*) > 1 ORDER BY cnt DESC, transaction_id ASC NULLS FIRST LIMIT 50
"""

INVALID_AMOUNTS_SQL = """
SELECT count(*) FILTER (WHERE amount <= 0 OR amount IS NULL) AS negative_amounts FROM card_txn
"""

MISSING_FIELDS_SQL = """
SELECT sum(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS missing_tx_id,
       sum(CASE WHEN card_number IS NULL THEN 1 ELSE 0 END) AS missing_card
FROM card_txn
"""

BAD_CARD_FORMAT_SQL = """
SELECT card_number, count(*) AS cnt FROM card_txn
WHERE card_number IS NOT NULL AND NOT regexp_full_match(card_number, '[0-9]+')
GROUP BY card_number ORDER BY cnt DESC, card_number ASC LIMIT 50
"""

LARGE_AMOUNTS_SQL = """
SELECT * FROM card_txn WHERE amount > 10000
ORDER BY amount DESC, transaction_id ASC NULLS LAST, loaded_at ASC LIMIT 50
"""

METRIC_COMPLETENESS_SQL = """
SELECT DATE '2027-01-16' AS metric_date, 'completeness_transaction_id' AS metric_name,
       count(*) - sum(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS metric_value,
       CASE WHEN count(*) = 0 THEN '{"total":0}'
            ELSE '{"total":' || count(*) || ',"missing_tx_id":'
                 || sum(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) || '}' END AS details
FROM card_txn
"""

METRIC_VALID_AMOUNTS_SQL = """
SELECT DATE '2027-01-16' AS metric_date, 'valid_amounts' AS metric_name,
       count(*) - sum(CASE WHEN amount <= 0 OR amount IS NULL THEN 1 ELSE 0 END) AS metric_value,
       CASE WHEN count(*) = 0 THEN '{"total":0}'
            ELSE '{"total":' || count(*) || ',"invalid_amounts":'
                 || sum(CASE WHEN amount <= 0 OR amount IS NULL THEN 1 ELSE 0 END) || '}' END AS details
FROM card_txn
"""

METRIC_VALID_CURRENCY_SQL = """
SELECT DATE '2027-01-16' AS metric_date, 'valid_currency' AS metric_name,
       count(*) - sum(CASE WHEN currency IS NULL OR currency <> 'USD' THEN 1 ELSE 0 END) AS metric_value,
       CASE WHEN count(*) = 0 THEN '{"total":0}'
            ELSE '{"total":' || count(*) || ',"invalid_currency":'
                 || sum(CASE WHEN currency IS NULL OR currency <> 'USD' THEN 1 ELSE 0 END) || '}' END AS details
FROM card_txn
"""

SNAPSHOT_SQL = """
SELECT DATE '2027-01-16' AS metric_date, 'dq_snapshot_total' AS metric_name,
       count(*) AS metric_value, '{"note":"snapshot"}' AS details
FROM card_txn
"""


def _flag_sum(cond: Column) -> Column:
    """SUM of a 0/1 flag: NULL on an empty table, as a SQL SUM is."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def bad_card(col: Column) -> Column:
    """True for a non-null card number that is not wholly ASCII digits."""
    return col.isNotNull() & ~col.rlike(CARD_DIGITS)


def invalid_amount(col: Column) -> Column:
    return (col <= 0) | col.isNull()


def invalid_currency(col: Column, allowed: tuple[str, ...] = ALLOWED_CURRENCIES) -> Column:
    return col.isNull() | ~col.isin(*allowed)


def duplicate_ids(txn: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most repeated ids, NULLs as one group; ties by id, NULL first."""
    return (
        txn.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > 1)
        .orderBy(F.col("cnt").desc(), F.col("transaction_id").asc_nulls_first())
        .limit(k)
    )


def invalid_amounts(txn: DataFrame) -> DataFrame:
    """One row: rows whose amount is zero, negative or missing."""
    return txn.agg(F.count(F.when(invalid_amount(F.col("amount")), 1)).alias("negative_amounts"))


def missing_fields(txn: DataFrame) -> DataFrame:
    """One row: rows with a NULL id and rows with a NULL card number (NULL when empty)."""
    return txn.agg(
        _flag_sum(F.col("transaction_id").isNull()).alias("missing_tx_id"),
        _flag_sum(F.col("card_number").isNull()).alias("missing_card"),
    )


def bad_card_format(txn: DataFrame, k: int = 50) -> DataFrame:
    """Up to ``k`` malformed card numbers with their counts, most frequent first."""
    return (
        txn.filter(bad_card(F.col("card_number")))
        .groupBy("card_number")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col("card_number").asc())
        .limit(k)
    )


def large_amounts(txn: DataFrame, threshold: int = 10000, k: int = 50) -> DataFrame:
    """The ``k`` largest rows above ``threshold``; a top-k, planned without a full sort."""
    return (
        txn.filter(F.col("amount") > threshold)
        .orderBy(
            F.col("amount").desc(),
            F.col("transaction_id").asc_nulls_last(),
            F.col("loaded_at").asc(),
        )
        .limit(k)
    )


def _metric_counts(txn: DataFrame) -> DataFrame:
    """All counts the metrics need, in one pass."""
    return txn.agg(
        F.count(F.lit(1)).alias("total"),
        _flag_sum(F.col("transaction_id").isNull()).alias("missing_tx_id"),
        _flag_sum(invalid_amount(F.col("amount"))).alias("invalid_amounts"),
        _flag_sum(invalid_currency(F.col("currency"))).alias("invalid_currency"),
    )


def _details(**fields: Column) -> Column:
    """JSON object text; a NULL field is left out, as ``to_json`` does."""
    return F.to_json(F.struct(*[v.alias(k) for k, v in fields.items()]))


# metric name -> counted failures, or None for the snapshot count.
METRICS = {
    "completeness_transaction_id": "missing_tx_id",
    "valid_amounts": "invalid_amounts",
    "valid_currency": "invalid_currency",
    "dq_snapshot_total": None,
}


def metrics(txn: DataFrame, as_of: datetime | str, names: list[str] | None = None) -> DataFrame:
    """Metric rows (metric_date, metric_name, metric_value, details) from one snapshot."""
    names = names or list(METRICS)
    counts = _metric_counts(txn)
    rows = []
    for name in names:
        bad = METRICS[name]
        if bad is None:
            value = F.col("total")
            details = F.to_json(F.struct(F.lit("snapshot").alias("note")))
        else:
            value = F.col("total") - F.col(bad)
            details = _details(total=F.col("total"), **{bad: F.col(bad)})
        rows.append(F.struct(F.lit(name).alias("metric_name"), value.alias("metric_value"), details.alias("details")))
    return counts.select(F.explode(F.array(*rows)).alias("m")).select(
        F.to_date(F.lit(as_of).cast("timestamp")).alias("metric_date"),
        F.col("m.metric_name").alias("metric_name"),
        F.col("m.metric_value").cast("bigint").alias("metric_value"),
        F.col("m.details").alias("details"),
    )


def reject_trend(judged: DataFrame) -> DataFrame:
    """Rejected records per feed, load date and reason, beside all records of that feed and date.

    ``judged`` has one row a record: ``feed``, ``load_date`` and ``reason``,
    NULL for accepted ones. A date without rejects keeps one row, with no
    reason and none rejected, so that a good day differs from a day without
    loads. The window runs over the counts, not the records.
    """
    counts = judged.groupBy("feed", "load_date", "reason").agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy("feed", "load_date")
    rejects = F.col("reason").isNotNull()
    return (
        counts.withColumn("records", F.sum("n").over(day))
        .withColumn("reasons", F.count("reason").over(day))
        .filter(rejects | (F.col("reasons") == 0))
        .select(
            "feed",
            "load_date",
            "reason",
            F.when(rejects, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("rejected"),
            "records",
        )
    )
