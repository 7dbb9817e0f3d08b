"""Keeping computed columns from being recomputed by pushed-down filters.

Catalyst pushes a filter beneath the projection that computes the columns it
tests, inlining their expressions. For a cheap column that is right; for a
verdict built from a parsed JSON document it re-parses the document once per
reference. Passing the rows through ``inline`` of a one-element array turns
the columns into generator output, which a filter cannot be pushed beneath,
so every row is judged once. The generator is part of whole-stage codegen
and copies no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with filters on its columns evaluated above this point."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
