"""When a warehouse was up and when it worked, from the statements it ran."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR, DAY = 3_600_000_000, 86_400_000_000


def _by_day(rows: DataFrame, begin: Column, end: Column, name: str) -> DataFrame:
    """(day, ``name``): the microseconds from ``begin`` to ``end`` within each UTC day."""
    spans = rows.select(begin.alias("a"), end.alias("b")).where("b > a")
    days = spans.select("*", F.explode(F.sequence(F.floor(F.col("a") / DAY), F.floor((F.col("b") - 1) / DAY))).alias("day"))
    within = F.least("b", (F.col("day") + 1) * DAY) - F.greatest("a", F.col("day") * DAY)
    return days.select("day", within.alias(name))


def warehouse_uptime(statements: DataFrame, idle_seconds: int = 300) -> DataFrame:
    """Per UTC date: statements, how often the warehouse came up, and seconds up and busy.

    It goes down after ``idle_seconds`` without a running statement; one that
    starts at that moment keeps it up. Each statement adds only the time after
    the latest end before it, so overlaps count once. That end is found within
    each hour; the hours before add one small row each.
    """
    start, idle = F.unix_micros("start_time"), idle_seconds * 1_000_000
    end = F.greatest(start, F.coalesce(F.unix_micros("end_time"), start))
    times = statements.groupBy(start.alias("start")).agg(F.max(end).alias("end"), F.count(F.lit(1)).alias("statements"))
    times = times.withColumn("hour", F.floor(F.col("start") / HOUR))
    own = Window.partitionBy("hour").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each hour of the log.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = times.groupBy("hour").agg(F.max("end").alias("last")).select("hour", F.max("last").over(earlier).alias("earlier"))
    rows = times.withColumn("own", F.max("end").over(own)).join(hours, "hour")
    rows = rows.select("start", "end", "statements", F.greatest("own", "earlier").alias("before"))

    comes_up = F.col("before").isNull() | (F.col("start") > F.col("before") + idle)
    counts = rows.select(F.floor(F.col("start") / DAY).alias("day"), "statements", comes_up.cast("long").alias("starts"))
    up = _by_day(rows, F.greatest("start", F.col("before") + idle), F.col("end") + idle, "up")
    busy = _by_day(rows, F.greatest("start", "before"), F.col("end"), "busy")
    parts = counts.unionByName(up, allowMissingColumns=True).unionByName(busy, allowMissingColumns=True)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    return parts.groupBy("day").agg(
        total("statements").alias("statements"),
        total("starts").alias("starts"),
        (total("up") / 1_000_000).alias("up_seconds"),
        (total("busy") / 1_000_000).alias("busy_seconds"),
    ).select(F.date_from_unix_date(F.col("day").cast("int")).alias("usage_date"), "statements", "starts", "up_seconds", "busy_seconds")
