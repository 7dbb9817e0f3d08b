"""Column layouts of the card and credit tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The landed raw card table: one JSON document per row.
CARD_RAW = StructType(
    [
        StructField("source_file", StringType()),
        StructField("raw", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

# Flat card view: one typed row per valid landed document.
CARD_FLAT_COLUMNS = [
    "source_file",
    "element",
    "object_type",
    "transaction_id",
    "transaction_type",
    "amount",
    "currency",
    "transaction_ts",
    "approved",
    "card_number",
    "merchant_id",
    "ingested_at",
]

# Curated card table, in its column order.
CARD_TXN = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("transaction_type", StringType()),
        StructField("amount", DecimalType(38, 0)),
        StructField("currency", StringType()),
        StructField("transaction_ts", TimestampType()),
        StructField("approved", BooleanType()),
        StructField("card_number", StringType()),
        StructField("merchant_id", LongType()),
        StructField("source_file", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)
CARD_TXN_COLUMNS = [f.name for f in CARD_TXN.fields]

# Payload columns that a merge copies from the incoming row onto a matched row.
CARD_PAYLOAD_COLUMNS = [
    "transaction_type",
    "amount",
    "currency",
    "transaction_ts",
    "approved",
    "card_number",
    "merchant_id",
]

# The staged card files: name, landing time and text of each file.
CARD_FILES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

# Landed documents as written by the file landing.
CARD_LANDED = StructType(
    [
        StructField("source_file", StringType()),
        StructField("pos", LongType()),
        StructField("raw", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)
