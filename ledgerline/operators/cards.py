"""Card documents: validation, flattening and field extraction.

Every operator here is a narrow (shuffle-free) projection of the raw table:
each document is parsed once and its fields are read from the VARIANT, so the
work scales with the number of documents and splits with the input files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import documents as D
from ledgerline.functions.fences import fence
from ledgerline.schemas import CARD_FLAT_COLUMNS

_DOC = "_doc"
_REASON = "_reason"


def with_document(raw_df: DataFrame) -> DataFrame:
    """Add the parsed document and its rejection reason (NULL when valid).

    The fence keeps a filter on the reason from re-parsing the document.
    """
    return fence(
        raw_df.withColumn(_DOC, D.parse_document(F.col("raw"))).withColumn(
            _REASON, D.rejection_reason(F.col("raw"), F.col(_DOC))
        )
    )


def valid_documents(raw_df: DataFrame) -> DataFrame:
    """Rows whose ``raw`` is one JSON object with no repeated key, with ``_doc`` added."""
    return with_document(raw_df).filter(F.col(_REASON).isNull())


def flat_columns(doc: Column) -> dict[str, Column]:
    """The typed fields of the flat card view, read from a parsed document."""
    return {
        "element": D.field_as(doc, "$.element", "bigint"),
        "object_type": D.field_text(doc, "$.object"),
        "transaction_id": D.field_as(doc, "$.transaction.id", "bigint"),
        "transaction_type": D.field_text(doc, "$.transaction.type"),
        "amount": D.whole_units(doc, "$.transaction.amount"),
        "currency": D.field_text(doc, "$.transaction.currency"),
        "transaction_ts": D.field_as(doc, "$.transaction.timestamp", "timestamp"),
        "approved": D.field_as(doc, "$.transaction.approved", "boolean"),
        "card_number": D.integer_digits(doc, "$.card.number"),
        "merchant_id": D.field_as(doc, "$.merchant.id", "bigint"),
    }


def flatten(raw_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat card view: one typed row per valid landed document, repeats included.

    Input columns: ``source_file``, ``raw``, ``ingested_at``. Output columns are
    the twelve of the flat view, in order, and those named in ``keep``.
    """
    doc = F.col(_DOC)
    cols = flat_columns(doc)
    return valid_documents(raw_df).select(
        F.col("source_file"), *[c.alias(n) for n, c in cols.items()], F.col("ingested_at"), *keep
    ).select(*CARD_FLAT_COLUMNS, *keep)


def quarantine(raw_df: DataFrame) -> DataFrame:
    """Rejected documents with their file, load time, reason and text."""
    return with_document(raw_df).filter(F.col(_REASON).isNotNull()).select(
        "source_file", "ingested_at", F.col(_REASON).alias("reason"), "raw"
    )


def flatten_with_rejects(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flat rows and quarantined rows; together they account for every input row."""
    return flatten(raw_df), quarantine(raw_df)


def quarantine_report(raw_df: DataFrame) -> DataFrame:
    """Rejected documents per landed file and reason."""
    return quarantine(raw_df).groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("docs"))


def judged_by_load_date(raw_df: DataFrame) -> DataFrame:
    """(load_date, reason) of every raw document, the reason NULL for valid ones."""
    return with_document(raw_df.select("raw", "ingested_at")).select(
        F.to_date("ingested_at").alias("load_date"), F.col(_REASON).alias("reason")
    )


def card_numbers(raw_df: DataFrame) -> DataFrame:
    """Card number of each valid document as text, with the load time."""
    return valid_documents(raw_df.select("raw", "ingested_at")).select(
        D.integer_digits(F.col(_DOC), "$.card.number").alias("card_number"), "ingested_at"
    )


def transaction_details(raw_df: DataFrame) -> DataFrame:
    """Id, whole-unit amount, currency, approval, type and timestamp text of each valid document."""
    doc = F.col(_DOC)
    return valid_documents(raw_df.select("raw")).select(
        D.field_as(doc, "$.transaction.id", "bigint").alias("transaction_id"),
        D.whole_units(doc, "$.transaction.amount").alias("amount"),
        D.field_text(doc, "$.transaction.currency").alias("currency"),
        D.field_as(doc, "$.transaction.approved", "boolean").alias("approved"),
        D.field_text(doc, "$.transaction.type").alias("tx_type"),
        D.field_text(doc, "$.transaction.timestamp").alias("tx_timestamp"),
    )


def small_amounts(raw_df: DataFrame, limit: int = 600) -> DataFrame:
    """Valid documents whose whole-unit amount is below ``limit``: id, amount, type."""
    doc = F.col(_DOC)
    amount = D.whole_units(doc, "$.transaction.amount")
    return (
        valid_documents(raw_df.select("raw"))
        .select(
            D.field_as(doc, "$.transaction.id", "bigint").alias("transaction_id"),
            amount.alias("amount"),
            D.field_text(doc, "$.transaction.type").alias("tx_type"),
        )
        .filter(F.col("amount") < F.lit(limit))
    )


REKEY_OFFSET = 1_000_000_000


def rekey(flat_df: DataFrame, offset: int = REKEY_OFFSET, limit: int | None = None) -> DataFrame:
    """Flat rows that have an id, with the id shifted by ``offset``, shaped for the curated table.

    ``limit`` caps the rows, as the chained refine step does with 0; ``None`` keeps all.
    """
    out = flat_df.filter(F.col("transaction_id").isNotNull()).select(
        F.try_add(F.col("transaction_id"), F.lit(offset).cast("bigint")).alias("transaction_id"),
        "transaction_type",
        "amount",
        "currency",
        "transaction_ts",
        "approved",
        "card_number",
        "merchant_id",
        "source_file",
    )
    return out if limit is None else out.limit(limit)


def late_arrival_report(raw_df: DataFrame) -> DataFrame:
    """Documents per load date and lag band (load time minus transaction time)."""
    doc = F.col(_DOC)
    ts = D.field_as(doc, "$.transaction.timestamp", "timestamp")
    lag_us = F.unix_micros(F.col("ingested_at")) - F.unix_micros(ts)
    hour = 3_600_000_000
    band = (
        F.when(lag_us.isNull(), "missing")
        .when(lag_us < 0, "future")
        .when(lag_us < hour, "under_1h")
        .when(lag_us < 24 * hour, "1h_to_1d")
        .when(lag_us < 30 * 24 * hour, "1d_to_30d")
        .otherwise("over_30d")
    )
    return (
        valid_documents(raw_df.select("raw", "ingested_at"))
        .select(F.to_date("ingested_at").alias("ingest_date"), band.alias("lag_band"))
        .groupBy("ingest_date", "lag_band")
        .agg(F.count(F.lit(1)).alias("docs"))
    )


def layer_reconciliation(raw_df: DataFrame, txn_df: DataFrame) -> DataFrame:
    """Per source file: raw rows, valid and rejected documents, and curated rows naming it.

    Both sides are tagged and unioned, then grouped once: one shuffle, with
    partial aggregation before it, and no join.
    """
    raw_side = with_document(raw_df.select("source_file", "raw")).select(
        "source_file",
        F.lit(1).alias("raw_rows"),
        F.col(_REASON).isNull().cast("int").alias("valid_docs"),
        F.col(_REASON).isNotNull().cast("int").alias("rejected_docs"),
        F.lit(0).alias("curated_rows"),
    )
    txn_side = txn_df.select(
        "source_file",
        F.lit(0).alias("raw_rows"),
        F.lit(0).alias("valid_docs"),
        F.lit(0).alias("rejected_docs"),
        F.lit(1).alias("curated_rows"),
    )
    counts = ["raw_rows", "valid_docs", "rejected_docs", "curated_rows"]
    return (
        raw_side.unionByName(txn_side)
        .groupBy("source_file")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
    )
