"""What a card did before each of its transactions, as input for fraud scoring.

A transaction counts from its own time until a day later. So the count at any
time is the total of all changes up to then: plus one when a transaction comes,
minus one when it leaves. A merchant counts from a transaction that has none
with it in the day before, until a day after one that has none in the day
after. Totals need no second look at the rows of the day, however many a card has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordered import running_totals, with_neighbour
from ledgerline.schemas import CARD_TXN_COLUMNS

DAY = 86_400_000_000
_TOTALS = ["txns", "amounts", "amount", "merchants"]


def velocity_features(txns: DataFrame) -> DataFrame:
    """For each transaction, the card's count, amount and merchants of the last 24 hours, and what is new.

    Rows equal in all columns count once; rows without card number or time are
    left out. The 24 hours include the row's own instant, but not the one a
    day before.
    """
    rows = (
        txns.select(*CARD_TXN_COLUMNS)
        .distinct()
        .where("card_number IS NOT NULL AND transaction_ts IS NOT NULL")
        .select("transaction_id", "card_number", "merchant_id", "transaction_ts", "amount", F.unix_micros("transaction_ts").alias("at"))
    )
    day = F.floor(F.col("at") / DAY)
    visits = rows.where("merchant_id IS NOT NULL").select("card_number", "merchant_id", "at").distinct()
    pair = ["card_number", "merchant_id"]
    visits = with_neighbour(visits, pair, day, "at", F.col("at"), "last")
    visits = with_neighbour(visits, pair, day, "at", F.col("at"), "next", after=True)

    def change(sign: int, later: int, merchants: int, of: DataFrame, counted: bool) -> DataFrame:
        number = F.lit(sign if counted else 0).cast("long")
        has_amount = F.col("amount").isNotNull().cast("long") if counted else F.lit(0)
        amount = F.coalesce("amount", F.lit(0)) if counted else F.lit(0)
        return of.select(
            "card_number",
            (F.col("at") + later).alias("at"),
            number.alias("txns"),
            (number * has_amount).alias("amounts"),
            (amount * sign).cast("decimal(38,0)").alias("amount"),
            F.lit(merchants).cast("long").alias("merchants"),
        )

    changes = (
        change(1, 0, 0, rows, True)
        .union(change(-1, DAY, 0, rows, True))
        .union(change(1, 0, 1, visits.where(F.col("last").isNull() | (F.col("last") + DAY <= F.col("at"))), False))
        .union(change(1, DAY, -1, visits.where(F.col("next").isNull() | (F.col("next") - DAY >= F.col("at"))), False))
        .groupBy("card_number", "at")
        .agg(*[F.sum(c).alias(c) for c in _TOTALS])
    )
    totals = running_totals(changes, "card_number", day, "at", _TOTALS).withColumnRenamed("amount", "amount_24h")
    times = with_neighbour(rows.select("card_number", "at").distinct(), ["card_number"], day, "at", F.col("at"), "previous")
    return (
        rows.join(totals, ["card_number", "at"])
        .join(times, ["card_number", "at"])
        .join(visits.select(*pair, "at", F.col("last").isNull().alias("new_merchant")), [*pair, "at"], "left")
        .select(
            "transaction_id",
            "card_number",
            "merchant_id",
            "transaction_ts",
            F.col("txns").alias("txns_24h"),
            F.when(F.col("amounts") > 0, F.col("amount_24h")).cast("decimal(38,0)").alias("amount_24h"),
            F.col("merchants").alias("merchants_24h"),
            F.timestamp_micros("previous").alias("prev_ts"),
            "new_merchant",
        )
    )
