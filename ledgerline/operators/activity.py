"""Reports over the curated card table.

All are single ``groupBy`` aggregations with partial (map-side) aggregation,
so a hot merchant or card is pre-reduced in every task before the shuffle.
Exact distinct counts are planned by Spark as a two-level aggregation whose
first level is keyed by (group, value), which spreads a hot group over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# DuckDB text of the reports, over views named after the tables.
APPROVAL_SUMMARY_SQL = """
WITH g AS (
  SELECT approved, count(*) AS cnt, CAST(sum(amount) AS HUGEINT) AS s, count(amount) AS c
  FROM card_txn GROUP BY approved
), r AS (
  SELECT approved, cnt, s, c,
         CASE WHEN c > 0 THEN (abs(s) * 2000000 + c) // (2 * c) END AS q
  FROM g
)
SELECT approved, cnt,
       CAST(CASE WHEN s < 0 THEN '-' ELSE '' END || CAST(q // 1000000 AS VARCHAR) || '.'
            || lpad(CAST(q % 1000000 AS VARCHAR), 6, '0') AS DECIMAL(38,6)) AS avg_amount
FROM r
"""

ROW_COUNT_SQL = "SELECT count(*) AS analytical_count FROM card_txn"

LATEST_TXN_TS_SQL = "SELECT max(transaction_ts) AS latest_tx_ts FROM card_txn"

LAYER_COUNTS_SQL = """
SELECT 'staging' AS table_name, count(*) AS cnt FROM card_raw
UNION ALL
SELECT 'analytical' AS table_name, count(*) AS cnt FROM card_txn
"""

DAILY_ACTIVITY_SQL = """
SELECT CAST(transaction_ts AS DATE) AS txn_date,
       count(*) AS txns,
       count(*) FILTER (WHERE approved) AS approved_txns,
       count(*) FILTER (WHERE NOT approved) AS declined_txns,
       count(*) FILTER (WHERE transaction_type = 'REFUND') AS refunds,
       CAST(sum(amount) AS DECIMAL(38,0)) AS total_amount,
       count(DISTINCT card_number) AS distinct_cards
FROM card_txn WHERE transaction_ts IS NOT NULL
GROUP BY 1
"""

MERCHANT_ACTIVITY_SQL = """
SELECT merchant_id,
       count(*) AS txns,
       count(*) FILTER (WHERE approved) AS approved_txns,
       CAST(sum(amount) AS DECIMAL(38,0)) AS total_amount,
       count(DISTINCT card_number) AS distinct_cards,
       min(transaction_ts) AS first_ts,
       max(transaction_ts) AS last_ts
FROM card_txn GROUP BY merchant_id
"""

CARD_ACTIVITY_SQL = """
SELECT card_number,
       count(*) AS txns,
       CAST(sum(amount) AS DECIMAL(38,0)) AS total_amount,
       count(DISTINCT merchant_id) AS distinct_merchants,
       min(transaction_ts) AS first_ts,
       max(transaction_ts) AS last_ts
FROM card_txn WHERE card_number IS NOT NULL GROUP BY card_number
"""

MERCHANT_DAILY_ACTIVITY_SQL = """
SELECT merchant_id,
       CAST(transaction_ts AS DATE) AS txn_date,
       count(*) AS txns,
       count(*) FILTER (WHERE approved) AS approved_txns,
       CAST(sum(amount) AS DECIMAL(38,0)) AS total_amount
FROM card_txn WHERE transaction_ts IS NOT NULL
GROUP BY 1, 2
"""

REFUND_RATIO_SQL = """
WITH m AS (
  SELECT merchant_id,
         count(*) FILTER (WHERE transaction_type = 'PURCHASE') AS purchases,
         count(*) FILTER (WHERE transaction_type = 'REFUND') AS refunds,
         CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'PURCHASE'), 0) AS DECIMAL(38,0)) AS purchase_amount,
         CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'REFUND'), 0) AS DECIMAL(38,0)) AS refund_amount
  FROM card_txn WHERE transaction_type IN ('PURCHASE', 'REFUND') GROUP BY merchant_id
)
SELECT *,
       CASE WHEN purchases > 0 THEN CAST(refunds AS DOUBLE) / purchases END AS refund_count_ratio,
       CASE WHEN purchase_amount > 0 THEN CAST(refund_amount AS DOUBLE) / CAST(purchase_amount AS DOUBLE) END
         AS refund_amount_ratio
FROM m
"""


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def mean_whole_units(amount_col: str = "amount") -> F.Column:
    """Sum of non-null amounts over their count, rounded half up to 6 decimals.

    Decimal division keeps the exact quotient to 6 places; NULL for no amount.
    """
    total = F.sum(F.col(amount_col))
    n = F.count(F.col(amount_col))
    return F.when(n > 0, F.round(total / n, 6)).cast("decimal(38,6)")


def approval_summary(txn_df: DataFrame) -> DataFrame:
    """Row count and mean amount per approval flag, NULL being its own group."""
    return txn_df.groupBy("approved").agg(
        F.count(F.lit(1)).alias("cnt"), mean_whole_units("amount").alias("avg_amount")
    )


def row_count(txn_df: DataFrame) -> DataFrame:
    """One row: the number of curated rows."""
    return txn_df.agg(F.count(F.lit(1)).alias("analytical_count"))


def latest_txn_ts(txn_df: DataFrame) -> DataFrame:
    """One row: the newest non-null transaction time."""
    return txn_df.agg(F.max("transaction_ts").alias("latest_tx_ts"))


def preview(txn_df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows."""
    return txn_df.limit(n)


def latest_loaded(txn_df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows loaded last, newest first; a top-k, not a full sort."""
    return txn_df.orderBy(
        F.col("loaded_at").desc(), F.col("transaction_id").desc_nulls_last()
    ).limit(n)


def layer_counts(raw_df: DataFrame, txn_df: DataFrame) -> DataFrame:
    """One labelled row count for the raw table and one for the curated table."""
    staging = raw_df.agg(F.count(F.lit(1)).alias("cnt")).select(
        F.lit("staging").alias("table_name"), "cnt"
    )
    analytical = txn_df.agg(F.count(F.lit(1)).alias("cnt")).select(
        F.lit("analytical").alias("table_name"), "cnt"
    )
    return staging.unionByName(analytical)


def daily_activity(txn_df: DataFrame) -> DataFrame:
    """Transactions, approvals, refunds, amounts and distinct cards per UTC day."""
    return (
        txn_df.filter(F.col("transaction_ts").isNotNull())
        .groupBy(F.to_date("transaction_ts").alias("txn_date"))
        .agg(
            F.count(F.lit(1)).alias("txns"),
            _count_if(F.col("approved")).alias("approved_txns"),
            _count_if(~F.col("approved")).alias("declined_txns"),
            _count_if(F.col("transaction_type") == "REFUND").alias("refunds"),
            F.sum("amount").cast("decimal(38,0)").alias("total_amount"),
            F.count_distinct("card_number").alias("distinct_cards"),
        )
    )


def merchant_activity(txn_df: DataFrame) -> DataFrame:
    """Per merchant: transactions, approvals, amount, distinct cards, first and last time."""
    return txn_df.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("txns"),
        _count_if(F.col("approved")).alias("approved_txns"),
        F.sum("amount").cast("decimal(38,0)").alias("total_amount"),
        F.count_distinct("card_number").alias("distinct_cards"),
        F.min("transaction_ts").alias("first_ts"),
        F.max("transaction_ts").alias("last_ts"),
    )


def card_activity(txn_df: DataFrame) -> DataFrame:
    """Per card number: transactions, amount, distinct merchants, first and last time."""
    return (
        txn_df.filter(F.col("card_number").isNotNull())
        .groupBy("card_number")
        .agg(
            F.count(F.lit(1)).alias("txns"),
            F.sum("amount").cast("decimal(38,0)").alias("total_amount"),
            F.count_distinct("merchant_id").alias("distinct_merchants"),
            F.min("transaction_ts").alias("first_ts"),
            F.max("transaction_ts").alias("last_ts"),
        )
    )


def merchant_daily_activity(txn_df: DataFrame) -> DataFrame:
    """Transactions, approvals and amount per merchant and UTC day, to follow a merchant's trend."""
    return (
        txn_df.filter(F.col("transaction_ts").isNotNull())
        .groupBy("merchant_id", F.to_date("transaction_ts").alias("txn_date"))
        .agg(
            F.count(F.lit(1)).alias("txns"),
            _count_if(F.col("approved")).alias("approved_txns"),
            F.sum("amount").cast("decimal(38,0)").alias("total_amount"),
        )
    )


def refund_ratio(txn_df: DataFrame) -> DataFrame:
    """Per merchant: refunds as a share of purchases, by count and by amount.

    A ratio is NULL where there are no purchases, or no positive amount of
    them, to divide by.
    """
    kind, none = F.col("transaction_type"), F.lit(0).cast("decimal(38,0)")

    def amount(name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(kind == name, F.col("amount"))).cast("decimal(38,0)"), none)

    def ratio(part: str, whole: str) -> F.Column:
        return F.when(F.col(whole) > 0, F.col(part).cast("double") / F.col(whole).cast("double"))

    return (
        txn_df.filter(kind.isin("PURCHASE", "REFUND"))
        .groupBy("merchant_id")
        .agg(
            _count_if(kind == "PURCHASE").alias("purchases"),
            _count_if(kind == "REFUND").alias("refunds"),
            amount("PURCHASE").alias("purchase_amount"),
            amount("REFUND").alias("refund_amount"),
        )
        .withColumn("refund_count_ratio", ratio("refunds", "purchases"))
        .withColumn("refund_amount_ratio", ratio("refund_amount", "purchase_amount"))
    )


def merchant_distinct_cards_approx(txn_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct card numbers per merchant.

    One fixed-size sketch per merchant and task: no shuffle of card values.
    """
    return (
        txn_df.filter(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.approx_count_distinct("card_number", rsd).alias("distinct_cards"))
    )


def amount_quantiles_approx(txn_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of amounts per approval flag (rank error 1/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        txn_df.filter(F.col("amount").isNotNull())
        .groupBy("approved")
        .agg(q.alias("_q"))
        .select(
            "approved",
            F.col("_q")[0].cast("decimal(38,0)").alias("p50"),
            F.col("_q")[1].cast("decimal(38,0)").alias("p90"),
            F.col("_q")[2].cast("decimal(38,0)").alias("p99"),
        )
    )
