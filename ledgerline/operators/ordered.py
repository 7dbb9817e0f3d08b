"""Neighbours and running totals in the order of time, also for keys with very many rows.

A window over one card or customer sorts all its rows in one task. Here each
key's rows are cut into slices of time, which spread over tasks. What a slice
needs from the others is one small row for each slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, keys: list[str], slice_of: Column, at: str, value: Column, name: str, after: bool = False) -> DataFrame:
    """Add ``value`` of the key's row just before (or after) each row in the order of ``at``.

    ``at`` must be unique within a key, and ``slice_of`` must grow with it. The
    first row (or last) gets NULL; ``value`` itself may not be NULL.
    """
    own, sliced = Window.partitionBy(*keys, "_slice").orderBy(at), df.withColumn("_slice", slice_of)
    edge = (F.min_by if after else F.max_by)(value, F.col(at))
    step = F.lead if after else F.lag
    edges = sliced.groupBy(*keys, "_slice").agg(edge.alias("_edge"))
    beyond = edges.select(*keys, "_slice", step("_edge").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_beyond"))
    return (
        sliced.withColumn(name, step(value).over(own))
        .join(beyond, [*keys, "_slice"])
        .withColumn(name, F.coalesce(name, "_beyond"))
        .drop("_slice", "_beyond")
    )


def running_totals(df: DataFrame, key: str, slice_of: Column, at: str, columns: list[str]) -> DataFrame:
    """Replace each column by its total over the key's rows up to each row in the order of ``at``.

    ``at`` must be unique within a key, and ``slice_of`` must grow with it.
    """
    sliced = df.withColumn("_slice", slice_of)
    sums = sliced.groupBy(key, "_slice").agg(*[F.sum(c).alias(c) for c in columns])
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(key, "_slice", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    own = Window.partitionBy(key, "_slice").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    totals = sliced.select("*", *[F.sum(c).over(own).alias(f"_own_{c}") for c in columns]).drop(*columns)
    return totals.join(before, [key, "_slice"]).select(
        *[c for c in df.columns if c not in columns], *[(F.col(f"_own_{c}") + F.col(f"_{c}")).alias(c) for c in columns]
    )
