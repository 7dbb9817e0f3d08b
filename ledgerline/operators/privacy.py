"""Personal-data protection on the curated card table: classification, masks,
pseudonymisation and retention.

Masks are column expressions, so they fold into the scan's projection; the
role is an argument and a constant for the whole query, which Catalyst folds
away. Masking is not access control: whoever can read the files sees the
clear values, so pseudonymisation rewrites them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import documents as D
from ledgerline.functions.fences import fence
from ledgerline.schemas import CARD_TXN_COLUMNS

# Roles that see the partial mask; every other role sees the full mask.
PARTIAL_MASK_ROLES = ("DATA_ENG", "ANALYST_ROLE")
FULL_MASK = "****MASKED****"
AUDITOR_MASK = "AUDITOR_MASKED"

# Field ratings: field, sensitivity, reason, recommended action.
PII_CLASSIFICATION = [
    ("card_number", "HIGH", "Card number identifies payment instrument", "Masking, restricted access, encryption at rest"),
    ("transaction_id", "MEDIUM", "May identify transaction but not directly person", "Pseudonymize or restrict access"),
    ("merchant_id", "LOW", "Business identifier", "Role-based access"),
]

RETENTION_YEARS = 3

MASK_AUDITOR_SQL = """
SELECT transaction_id, transaction_type, amount, currency, transaction_ts, approved,
       'AUDITOR_MASKED' AS card_number_masked, merchant_id, source_file
FROM card_txn
"""

MASK_ANALYST_SQL = """
SELECT transaction_id, transaction_type, amount, currency, transaction_ts, approved,
       left(card_number, 6) || '******' || right(card_number, 4) AS card_number_masked,
       merchant_id, source_file
FROM card_txn
"""

MASK_COLUMN_POLICY_SQL = """
SELECT transaction_id, transaction_type, amount, currency, transaction_ts, approved,
       left(card_number, 6) || '******' || right(card_number, 4) AS card_number,
       merchant_id, source_file, loaded_at
FROM card_txn
"""

PII_CLASSIFICATION_SQL = """
SELECT * FROM (VALUES
  ('card_number', 'HIGH', 'Card number identifies payment instrument', 'Masking, restricted access, encryption at rest'),
  ('transaction_id', 'MEDIUM', 'May identify transaction but not directly person', 'Pseudonymize or restrict access'),
  ('merchant_id', 'LOW', 'Business identifier', 'Role-based access')
) AS t(field_name, sensitivity, reason, recommended_action)
WHERE field_name IN (SELECT column_name FROM (DESCRIBE card_txn))
"""

RETENTION_SQL = """
SELECT * FROM card_txn
WHERE transaction_ts IS NULL OR transaction_ts >= TIMESTAMPTZ '2024-01-16 00:00:00+00'
"""

PSEUDONYMIZE_SQL = """
SELECT transaction_id, transaction_type, amount, currency, transaction_ts, approved,
       sha256(card_number) AS card_number, merchant_id, source_file, loaded_at
FROM card_txn
"""


def pii_classification(spark: SparkSession, columns: list[str]) -> DataFrame:
    """Ratings of the classified fields that are present in ``columns``."""
    rows = [r for r in PII_CLASSIFICATION if r[0] in set(columns)]
    return spark.createDataFrame(
        rows, "field_name string, sensitivity string, reason string, recommended_action string"
    )


def partial_mask(col: Column) -> Column:
    """First 6 characters, six asterisks, last 4 characters; NULL stays NULL."""
    return F.concat(F.left(col, F.lit(6)), F.lit("******"), F.right(col, F.lit(4)))


def card_mask(col: Column, role: str) -> Column:
    """The masking rule for ``role``: partial for the privileged roles, else a constant."""
    if role in PARTIAL_MASK_ROLES:
        return partial_mask(col)
    return F.lit(FULL_MASK)


def _view(txn: DataFrame, masked: Column) -> DataFrame:
    cols = [c for c in CARD_TXN_COLUMNS if c != "loaded_at"]
    return txn.select(*[masked.alias("card_number_masked") if c == "card_number" else F.col(c) for c in cols])


def analyst_view(txn: DataFrame, role: str) -> DataFrame:
    """Nine columns, no load time, the card number masked by the rule for ``role``."""
    return _view(txn, card_mask(F.col("card_number"), role))


def auditor_view(txn: DataFrame) -> DataFrame:
    """Nine columns, no load time, the card number always the auditor constant."""
    return _view(txn, F.lit(AUDITOR_MASK))


def apply_column_policy(df: DataFrame, role: str, columns: tuple[str, ...] = ("card_number",)) -> DataFrame:
    """Mask ``columns`` in place for ``role``, keeping names, order and types."""
    return df.withColumns({c: card_mask(F.col(c), role).cast(df.schema[c].dataType) for c in columns})


def pseudonymize(df: DataFrame, column: str = "card_number") -> DataFrame:
    """Replace each non-null value by the lower-case hex SHA-256 of its UTF-8 bytes."""
    return df.withColumn(column, F.sha2(F.col(column), 256))


def retention_cutoff(as_of: datetime | str, years: int = RETENTION_YEARS) -> Column:
    """``as_of`` minus ``years`` calendar years, as a timestamp (29 February becomes 28)."""
    return F.timestamp_add("YEAR", F.lit(-years), F.lit(as_of).cast("timestamp"))


def retain(df: DataFrame, ts: Column, as_of: datetime | str, years: int = RETENTION_YEARS) -> DataFrame:
    """Rows whose time is at or after the cutoff, or unknown."""
    return df.filter(ts.isNull() | (ts >= retention_cutoff(as_of, years)))


def retain_transactions(txn: DataFrame, as_of: datetime | str, years: int = RETENTION_YEARS) -> DataFrame:
    """Curated rows kept by the retention rule on ``transaction_ts``."""
    return retain(txn, F.col("transaction_ts"), as_of, years)


def retain_documents(raw: DataFrame, as_of: datetime | str, years: int = RETENTION_YEARS) -> DataFrame:
    """Raw rows kept by the rule on the document's transaction time.

    Rows without a readable time, invalid documents included, are kept. Each
    document is parsed once, before the filter compares its time.
    """
    document = fence(raw.withColumn("_doc", D.parse_document(F.col("raw"))))
    timed = fence(document.withColumn("_ts", D.field_as(F.col("_doc"), "$.transaction.timestamp", "timestamp")).drop("_doc"))
    return retain(timed, F.col("_ts"), as_of, years).drop("_ts")
