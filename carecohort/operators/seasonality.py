"""Split monthly counts into trend, yearly season and remainder.

The trend is a centred average over a year, the season the mean distance from it in each calendar month.  Months without
counts are filled in first, so the sliding frames always span a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seasonal_split(events: DataFrame, group: str, time: str, count: str = "fills") -> DataFrame:
    """Per group and month from the first to the last month of any group: the count, its trend, season and remainder.

    The trend is null in the first and last six months, the season where the months span less than two years.
    """
    counts = events.groupBy(group, F.trunc(time, "month").alias("month")).agg(F.count(F.lit(1)).alias(count))
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    first, last = (span.select(c).scalar() for c in ("first", "last"))
    months = F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")
    calendar = counts.select(group).distinct().select(group, months)
    full = calendar.join(counts, [group, "month"], "left").withColumn(count, F.coalesce(count, F.lit(0)))
    order = Window.partitionBy(group).orderBy("month")
    inner = F.sum(count).over(order.rowsBetween(-5, 5))
    full = full.withColumn("trend", (F.lag(count, 6).over(order) / 2 + inner + F.lead(count, 6).over(order) / 2) / 12)
    same_month = Window.partitionBy(group, F.month("month"))
    full = full.withColumn("_usual", F.avg(F.col(count) - F.col("trend")).over(same_month))
    # The plain mean of the twelve monthly means: each calendar month counts once, however many years it has.
    years = F.count(F.lit(1)).over(same_month)
    everything = Window.partitionBy(group)
    level = F.sum(F.col("_usual") / years).over(everything) / 12
    long_enough = F.count(F.lit(1)).over(everything) >= 24
    full = full.withColumn("seasonal", F.when(long_enough, F.col("_usual") - level))
    return full.select(group, "month", count, "trend", "seasonal", (F.col(count) - F.col("trend") - F.col("seasonal")).alias("remainder"))
