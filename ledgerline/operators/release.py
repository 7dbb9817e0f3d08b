"""Credit records for analysts outside the bank, with customers hidden in groups."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.fences import fence
from ledgerline.operators.credit import AS_OF, age_band, email_key, income_band, iso_date, whole_years, with_customer
from ledgerline.operators.frequent import join_by_key

DETAILS = ["state", "age_band", "employment_status", "income_band"]
LOAN = ["CREDIT_PRODUCT", "LOAN_AMOUNT", "INTEREST_RATE", "TENOR_MONTHS", "PAYMENT_STATUS", "DAYS_PAST_DUE"]
#: The details that each round still tells.
ROUNDS = [DETAILS, DETAILS[1:], DETAILS[1:3], []]


def _known(details: list[str]) -> list:
    return [(F.col(c) if c in details else F.lit(None).cast("string")).alias(c) for c in DETAILS]


def customer_details(transit: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """(email, the four details, the loan columns) of every staged record, and ``key``, which names its details."""
    customer = F.col("_customer")
    read = fence(
        with_customer(transit.select("CUSTOMER", *LOAN)).select(
            email_key(F.variant_get(customer, "$.email", "string")).alias("email"),
            F.variant_get(customer, "$.address.state", "string").alias("state"),
            age_band(whole_years(iso_date(F.variant_get(customer, "$.dob", "string")), as_of)).alias("age_band"),
            F.variant_get(customer, "$.employment_status", "string").alias("employment_status"),
            income_band(F.variant_get(customer, "$.annual_income", "string").try_cast("double")).alias("income_band"),
            *LOAN,
        )
    )
    return read.withColumn("key", F.to_json(F.struct(*DETAILS)))


def anonymous_release(records: DataFrame, write: Callable[[DataFrame, str], DataFrame], least: int = 10) -> DataFrame:
    """The loans of :func:`customer_details`, told with details that fit at least ``least`` customers.

    Each round releases the groups that are large enough and tells less of the
    others: no state, then no income, then nothing. What is left is withheld.
    ``write(frame, name)`` stores a frame and returns it as read back. Rounds
    work on the distinct combinations of details; only the last step joins them
    to the records, with frequent combinations spread over tasks.
    """
    left = write(records.select("key", *DETAILS, "email").distinct(), "customers")
    released = []
    for number, details in enumerate(ROUNDS):
        told = left.select("key", "email", F.to_json(F.struct(*_known(details))).alias("told"))
        large = told.groupBy("told").agg(F.count_distinct("email").alias("n")).where(F.col("n") >= least).select("told")
        keys = told.select("key", "told").distinct().join(large, "told").select("key")
        keys = write(keys, f"round-{number}")
        released.append(keys.select("key", F.lit(number).alias("round")))
        left = left.join(keys, "key", "left_anti")
    rounds = released[0].union(released[1]).union(released[2]).union(released[3])
    out = join_by_key(records, rounds, "key", "inner")
    told = [F.when(F.col("round") < sum(c in details for details in ROUNDS), F.col(c)).alias(c) for c in DETAILS]
    return out.select(*told, *[F.col(c).alias(c.lower()) for c in LOAN])
