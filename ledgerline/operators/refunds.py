"""Refunds that return more than the card had spent at the merchant before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import CARD_TXN_COLUMNS

_OUT = ["transaction_id", "card_number", "merchant_id", "currency", "transaction_ts", "amount"]


def unbacked_refunds(txns: DataFrame) -> DataFrame:
    """Each approved refund with the part of its amount that earlier purchases do not cover.

    An account is a card at a merchant in one currency. Purchases fill it,
    refunds empty it, and it never falls below zero. So its balance is the sum
    of all changes so far, less the lowest that this sum has ever been (or
    zero). Sum and minimum are found within each account's days; each day adds
    one small row for the others, so an account with very many rows spreads.

    Rows equal in all columns count once. At one instant purchases come first,
    then refunds by amount and id. Rows without card, merchant, time or a
    positive amount are left out.
    """
    refund = F.col("transaction_type") == "REFUND"
    rows = (
        txns.select(*CARD_TXN_COLUMNS)
        .distinct()
        .where("approved AND amount > 0 AND transaction_type IN ('PURCHASE', 'REFUND')")
        .where("card_number IS NOT NULL AND merchant_id IS NOT NULL AND transaction_ts IS NOT NULL")
        .select(
            *_OUT,
            # Equal structs match in joins even where the currency is NULL.
            F.struct("card_number", "merchant_id", "currency").alias("account"),
            F.to_date("transaction_ts").alias("day"),
            refund.alias("refund"),
            F.when(refund, -F.col("amount")).otherwise(F.col("amount")).alias("change"),
        )
    )
    own = Window.partitionBy("account", "day").orderBy("transaction_ts", "refund", "amount", "transaction_id")
    sums = rows.withColumn("total", F.sum("change").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    lows = sums.withColumn("low", F.min("total").over(own.rowsBetween(Window.unboundedPreceding, -1)))

    earlier = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = sums.groupBy("account", "day").agg(F.sum("change").alias("change"), F.min("total").alias("day_low"))
    days = days.withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    days = days.withColumn("low_before", F.min(F.col("before") + F.col("day_low")).over(earlier)).drop("change", "day_low")

    total_before = F.col("before") + F.col("total") - F.col("change")
    balance = total_before - F.least(F.lit(0), "low_before", F.col("before") + F.col("low"))
    uncovered = F.greatest(F.lit(0), F.col("amount") - balance).cast("decimal(38,0)")
    return lows.where("refund").join(days, ["account", "day"]).select(*_OUT, uncovered.alias("uncovered"))
