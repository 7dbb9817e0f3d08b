"""Which fields card documents carry, to notice when the producer changes its format."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.cards import _DOC, valid_documents


def fields_of(shape: Column) -> Column:
    """(path, json_type) of every field in the text that Spark gives for a document's schema."""
    # A key in backticks or plain, the start or end of an object or array, or a type.
    token = re.compile(r"(?:`((?:[^`]|``)*)`|(\w+)): |(OBJECT|ARRAY)<|(>)|([A-Z]+)(?:\(\d+,\d+\))?")
    names = {"STRING": "string", "VOID": "null", "BOOLEAN": "boolean"}

    # Defined here, it is sent to the executors as it is, where the library need not be installed.
    @F.udf("array<struct<path: string, json_type: string>>")
    def fields(text: str) -> list[tuple[str, str]]:
        found, path, in_array = set(), None, False
        around: list[tuple[str | None, bool]] = []
        for quoted, plain, container, end, scalar in token.findall(text):
            if end:
                path, in_array = around.pop()
            elif container or scalar:
                if path is not None and not in_array:
                    found.add((path, container.lower() or names.get(scalar, "number")))
                if container:
                    around.append((path, in_array))
                    in_array = in_array or container == "ARRAY"
            else:
                key = plain or quoted.replace("``", "`")
                path = key if around[-1][0] is None else f"{around[-1][0]}.{key}"
        return list(found)

    return fields(shape)


def document_profile(raw_df: DataFrame) -> DataFrame:
    """Per path and JSON type: valid documents that have it, and when the first and last were loaded.

    A path is the keys from the top down, joined by dots. Objects are entered,
    arrays aren't. Most documents share a few schemas, so these are counted
    first and taken apart once each.
    """
    shapes = (
        valid_documents(raw_df.select("raw", "ingested_at"))
        .groupBy(F.schema_of_variant(F.col(_DOC)).alias("shape"))
        .agg(F.count(F.lit(1)).alias("docs"), F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
    )
    return (
        shapes.select(F.explode(fields_of(F.col("shape"))).alias("field"), "docs", "first", "last")
        .groupBy("field.path", "field.json_type")
        .agg(F.sum("docs").alias("docs"), F.min("first").alias("first_ingested"), F.max("last").alias("last_ingested"))
    )
