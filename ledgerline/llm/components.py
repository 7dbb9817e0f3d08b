"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to the smallest node near it, then ties itself and its smaller
    neighbours to that node. Components collapse into stars in a few passes,
    however long their chains are, and no task holds a component. Links of a
    node to itself keep single nodes in the result.
    """
    pairs = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    state = None
    while True:
        pairs = written(pairs, "components")
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state:
            return pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component"))
        state = found
        both = pairs.union(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min(F.least("high", "low")).alias("least"))
        large = both.join(least, "high").where("low >= high").select(F.col("low").alias("high"), "least")
        least = large.groupBy("high").agg(F.min("least").alias("root"))
        tied = large.join(least, "high")
        pairs = (
            tied.select("high", F.col("root").alias("low"))
            .union(tied.select(F.col("least").alias("high"), F.col("root").alias("low")))
            .distinct()
        )
