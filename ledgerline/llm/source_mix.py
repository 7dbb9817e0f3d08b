"""Mixing sources to target weights.

Every source should give its weight's share of all words, but none is
repeated more than a maximum number of times. Sources whose share exceeds
that are clamped there, and what they can't give is shared among the others
by weight, until no source is above its limit.

A source then gives whole repetitions of all its documents, and the rest from
documents in a seeded random order. The last of these gives a part, so the
source meets its target to the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import WORD, session_of, written

MAX_EPOCHS = 3
#: The random order is searched for a source's last document in this many steps' worth of bits at once.
TICKET_BITS = 12


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight) of each row of ``sources``: the weights in turn, by name, NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.get(F.array(*map(F.lit, cycle)), (rank % len(cycle)).cast("int")).alias("weight"))


def targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight), one row a source.

    Each round clamps the sources whose share by weight exceeds their limit.
    Only sums over the sources come to the driver.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level = 0.0
    while True:
        clamped = limit <= F.lit(level) * F.col("weight")
        taken, free = sizes.agg(
            F.coalesce(F.sum(F.when(clamped, limit)), F.lit(0.0)), F.sum(F.when(~clamped, F.col("weight")))
        ).first()
        raised = (total - taken) / free if free else level
        if raised <= level:
            return sizes.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))
        level = raised


def ticket(seed: int):
    """A document's place in the random order; equal rows share one."""
    return F.xxhash64(F.lit(seed), "doc_id", F.coalesce(F.col("text"), F.lit("")))


def mix_plan(sized: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How much each source gives, from (source, size, ticket) of its documents.

    Per source: ``whole`` repetitions of every document, one more of those
    with a ticket below ``last_ticket``, and ``part`` of one for that ticket.
    The last ticket is found through sums over ranges of tickets, first
    coarse, then within one range, so no task sorts a source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = totals.join(
        weights.select(F.col("source").alias("name"), "weight"), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    plan = targets(written(named, "source-sizes"), max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("whole", whole.cast("long"))
    plan = written(
        plan.withColumn("rest", (F.round("target") - F.col("whole") * F.col("source_size")).cast("long")), "source-targets"
    )

    def reach(groups: DataFrame, order: str) -> DataFrame:
        """Of each source's groups in order, the one in which the sum of sizes passes the rest."""
        before = F.sum("size").over(Window.partitionBy("source").orderBy(order)) - F.col("size")
        rest = plan.select(F.col("source").alias("name"), "rest")
        return (
            groups.select("*", before.alias("before"))
            .join(rest, F.col("source").eqNullSafe(F.col("name")))
            .where("before <= rest AND rest < before + size")
        )

    coarse = F.shiftright("ticket", 64 - TICKET_BITS)
    ranges = sized.groupBy("source", coarse.alias("range")).agg(F.sum("size").alias("size"))
    reached = reach(ranges, "range").select(F.col("source").alias("in_source"), F.col("range").alias("in_range"), "before")
    within = sized.join(reached, F.col("source").eqNullSafe(F.col("in_source")) & (coarse == F.col("in_range")))
    groups = within.groupBy("source", "ticket").agg(F.sum("size").alias("size"), F.first("before").alias("skipped"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("ticket")) - F.col("size") + F.col("skipped")
    last = (
        groups.select("source", "ticket", "size", running.alias("before"))
        .join(plan.select(F.col("source").alias("name"), "rest"), F.col("source").eqNullSafe(F.col("name")))
        .where("before <= rest AND rest < before + size")
        .select("name", F.col("ticket").alias("last_ticket"), ((F.col("rest") - F.col("before")) / F.col("size")).alias("part"))
    )
    return written(plan.join(last, F.col("source").eqNullSafe(F.col("name")), "left").drop("name", "rest"), "mix-plan")


def sized_documents(docs: DataFrame, seed: int) -> DataFrame:
    """(doc_id, source, size, ticket), the size in words."""
    size = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), ticket(seed).alias("ticket"))


def with_shares(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's plan and ``taken``, the words the mix takes of each document."""
    plan = plan.withColumnRenamed("source", "name")
    extra = F.when(F.col("ticket") < F.col("last_ticket"), F.col("size")).when(
        F.col("ticket") == F.col("last_ticket"), F.floor(F.col("size") * F.col("part"))
    )
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    return joined.withColumn("taken", F.col("whole") * F.col("size") + F.coalesce(extra, F.lit(0)).cast("long"))


def mix_report(docs: DataFrame, weights: DataFrame | None = None, seed: int = 11) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row of ``docs``.

    ``weights`` has (source, weight) with a positive weight for every source;
    without it, weights 1, 2 and 3 take turns. NULL texts have size 0, and a
    NULL source is a source.
    """
    session_of(docs)
    sized = written(sized_documents(docs, seed), "document-sizes")
    weights = weights or cyclic_weights(sized.select("source").distinct())
    return with_shares(sized, mix_plan(sized, weights)).select("doc_id", "size", "source_size", "target", "taken")


def mixed(docs: DataFrame, weights: DataFrame | None = None, seed: int = 11) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns unchanged.

    Texts are not cut: the document that a source takes in part comes whole if
    the part is at least a half.
    """
    session_of(docs)
    sized = written(sized_documents(docs, seed), "document-sizes")
    plan = mix_plan(sized, weights or cyclic_weights(sized.select("source").distinct()))
    rows = docs.select(F.struct("*").alias("row"), "source", ticket(seed).alias("ticket"))
    below = F.col("ticket") < F.col("last_ticket")
    half = (F.col("ticket") == F.col("last_ticket")) & (F.col("part") >= 0.5)
    times = F.col("whole") + F.coalesce(below | half, F.lit(False)).cast("long")
    planned = rows.join(plan.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("row.*")
