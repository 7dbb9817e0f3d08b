"""Residence, employment and income of credit customers with the time each version was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.fences import fence
from ledgerline.operators.credit import email_key, iso_time, with_customer
from ledgerline.operators.ordered import with_neighbour

DETAILS = ["city", "state", "employment_status", "annual_income"]


def customer_history(transit: DataFrame) -> DataFrame:
    """One row for each period in which a customer's details stayed the same.

    A period ends when the next one begins. Details that return later begin a
    new period. If a customer has several records at one time, the greatest
    details count. Records without email, or without an ISO time, say nothing.
    """
    time = iso_time(F.col("TIMESTAMP"))
    parsed = with_customer(transit.select(time.alias("at"), "CUSTOMER"))
    customer = F.col("_customer")
    income = F.variant_get(customer, "$.annual_income", "string").try_cast("double")
    records = fence(
        parsed.where("at IS NOT NULL AND _customer IS NOT NULL").select(
            email_key(F.variant_get(customer, "$.email", "string")).alias("email"),
            "at",
            F.struct(
                F.variant_get(customer, "$.address.city", "string").alias("city"),
                F.variant_get(customer, "$.address.state", "string").alias("state"),
                F.variant_get(customer, "$.employment_status", "string").alias("employment_status"),
                F.when(~F.isnan(income), income).alias("annual_income"),
            ).alias("details"),
        )
    )
    versions = records.where("email IS NOT NULL").groupBy("email", "at").agg(F.max("details").alias("details"))
    month = F.year("at") * 12 + F.month("at")
    changed = with_neighbour(versions, ["email"], month, "at", F.col("details"), "before").where("NOT details <=> before")
    periods = with_neighbour(changed.drop("before"), ["email"], month, "at", F.col("at"), "valid_to", after=True)
    return periods.select("email", F.col("at").alias("valid_from"), "valid_to", *[f"details.{name}" for name in DETAILS])
