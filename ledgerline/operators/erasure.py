"""Erasing a cardholder's records from landed files, the raw table and the curated table.

Each function marks rows with two counts, ``_erased`` and ``_kept``: how many
of a row's records belong to a listed card, and how many don't. A stored card
number belongs to one if its digits alone spell it, or if it is its digest.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import documents as D
from ledgerline.functions.fences import fence
from ledgerline.operators.cards import with_document
from ledgerline.sources.card_files import element_texts


def is_listed(number: Column, cards: list[str]) -> Column:
    digests = [hashlib.sha256(card.encode()).hexdigest() for card in cards]
    digits = F.regexp_replace(number, "[^0-9]", "")
    return F.coalesce(digits.isin(cards) | F.lower(number).isin(digests), F.lit(False))


def _names_listed(text: Column, cards: list[str]) -> Column:
    found = F.lit(False)
    for card in cards:
        found = found | text.contains(card)
    return found


def _document_listed(raw: Column, doc: Column, reason: Column, cards: list[str]) -> Column:
    """A valid document by its card number, any other text by what it contains."""
    return F.when(reason.isNull(), is_listed(D.integer_digits(doc, "$.card.number"), cards)).otherwise(_names_listed(raw, cards))


def _counted(rows: DataFrame, listed: Column) -> DataFrame:
    erased = fence(rows.withColumn("_erased", listed.cast("long")))
    return erased.withColumn("_kept", 1 - F.col("_erased"))


def mark_transactions(txns: DataFrame, cards: list[str]) -> DataFrame:
    return _counted(txns, is_listed(F.col("card_number"), cards))


def mark_documents(raw_df: DataFrame, cards: list[str]) -> DataFrame:
    listed = _document_listed(F.col("raw"), F.col("_doc"), F.col("_reason"), cards)
    return _counted(with_document(raw_df), listed).drop("_doc", "_reason")


def mark_files(files: DataFrame, cards: list[str]) -> DataFrame:
    """Landed files with their counts, and in ``body`` what is left of those that hold a listed card.

    A body that isn't one JSON array is a single record; erased, it leaves NULL.
    """

    def other(text: Column) -> Column:
        doc = D.parse_document(text)
        return ~_document_listed(text, doc, D.rejection_reason(text, doc), cards)

    split = fence(files.withColumn("_texts", element_texts(F.col("body"))))
    left = fence(split.withColumn("_left", F.filter("_texts", other)))
    whole = _names_listed(F.col("body"), cards).cast("long")
    is_array = F.col("_texts").isNotNull()
    erased = F.when(is_array, F.size("_texts") - F.size("_left")).otherwise(whole).cast("long")
    kept = F.when(is_array, F.size("_left")).otherwise(1 - whole).cast("long")
    rest = F.when(is_array, F.concat(F.lit("["), F.array_join("_left", ","), F.lit("]")))
    counted = fence(left.withColumn("_erased", erased).withColumn("_kept", kept))
    return counted.withColumn("body", F.when(F.col("_erased") > 0, rest).otherwise(F.col("body"))).drop("_texts", "_left")


def erasure_report(marked: DataFrame, layer: str, file_column: str) -> DataFrame:
    """(layer, source_file, erased, kept) of every file that has a record."""
    counts = marked.groupBy(F.col(file_column).alias("source_file")).agg(F.sum("_erased").alias("erased"), F.sum("_kept").alias("kept"))
    return counts.where("erased + kept > 0").select(F.lit(layer).alias("layer"), "source_file", "erased", "kept")
