"""How loans are repaid: moves between days-past-due bands, and instalments still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.credit import dpd_band, iso_time, judge_transit
from ledgerline.operators.ordered import with_neighbour

LONGEST_TENOR = 600


def roll_rates(transit: DataFrame) -> DataFrame:
    """Moves of loans from one band to that of their next report, with their share of all moves from the band.

    Of a loan's reports at one time the one most days past due counts. Rows
    without TXID, or without an ISO time, say nothing. NULL is a band of its own.
    """
    reports = (
        transit.select("TXID", iso_time(F.col("TIMESTAMP")).alias("at"), "DAYS_PAST_DUE")
        .where("TXID IS NOT NULL AND at IS NOT NULL")
        .groupBy("TXID", "at")
        .agg(F.struct(dpd_band(F.max("DAYS_PAST_DUE")).alias("band")).alias("now"))
    )
    month = F.year("at") * 12 + F.month("at")
    moves = (
        with_neighbour(reports, ["TXID"], month, "at", F.col("now"), "next", after=True)
        .where("next IS NOT NULL")
        .groupBy(F.col("now.band").alias("from_band"), F.col("next.band").alias("to_band"))
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_band")))


def repayment_forecast(transit: DataFrame) -> DataFrame:
    """Loans, principal and interest due per month, as contracted, in equal monthly instalments.

    Takes the staged records that the constrained table accepts; a loan is a
    txid, and its latest record stands for it. Instalments are proportional to
    the amount, so loans that begin in one month at the same rate and tenor are
    added up before their instalments are listed.
    """
    records = judge_transit(transit).where("reason IS NULL")
    terms = F.max(F.struct("timestamp", "loan_amount", "interest_rate", "tenor_months"))
    loans = (
        records.where(f"loan_amount > 0 AND interest_rate >= 0 AND tenor_months BETWEEN 1 AND {LONGEST_TENOR}")
        .groupBy("txid")
        .agg(terms.alias("l"))
        .groupBy(F.trunc(F.to_date("l.timestamp"), "month").alias("began"), "l.interest_rate", "l.tenor_months")
        .agg(F.sum("l.loan_amount").cast("double").alias("amount"), F.count(F.lit(1)).alias("loans"))
    )
    dues = loans.select("*", F.explode(F.sequence(F.lit(1), F.col("tenor_months").cast("int"))).alias("number"))
    # Growth of the balance in a month, as a logarithm: small rates keep their digits.
    rate = F.col("interest_rate").cast("double") / 1200
    growth, left = F.log1p(rate), F.col("tenor_months") - F.col("number") + 1
    instalment = F.col("amount") * rate / -F.expm1(-F.col("tenor_months") * growth)
    free = F.col("interest_rate") == 0
    return (
        dues.select(
            F.add_months("began", F.col("number")).alias("due_month"),
            "loans",
            F.when(free, F.col("amount") / F.col("tenor_months")).otherwise(instalment * F.exp(-left * growth)).alias("principal"),
            F.when(free, F.lit(0.0)).otherwise(instalment * -F.expm1(-left * growth)).alias("interest"),
        )
        .groupBy("due_month")
        .agg(F.sum("loans").alias("loans"), F.sum("principal").alias("principal"), F.sum("interest").alias("interest"))
    )
