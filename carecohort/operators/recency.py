"""Visit recency and care gaps.

Days since the last visit are whole days from the parsed ``Last_Visit_Date``
to an explicit ``as_of`` time, rounded down; a missing or unparseable date is
null and never overdue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecohort.functions.parsing import as_of_literal, parse_datetime, whole_days_between
from carecohort.functions.stats import box_stats

OVERDUE_DAYS = 180

# Recency segments: label, order, lower (inclusive), upper (exclusive).
RECENCY_SEGMENTS = [
    ("<30d", 1, 0, 30),
    ("30-89d", 2, 30, 90),
    ("90-179d", 3, 90, 180),
    ("180-365d", 4, 180, 365),
    (">365d", 5, 365, None),
]


def with_days_since_visit(df: DataFrame, as_of: dt.datetime, name: str = "days_since_visit") -> DataFrame:
    """Add whole days since the last visit as a column.

    The parsed time and the day count are separate projections, so each is
    computed once per row and later expressions refer to the column by name.
    """
    ts = f"_{name}_ts"
    return (
        df.withColumn(ts, parse_datetime(F.col("Last_Visit_Date")))
        .withColumn(name, whole_days_between(F.col(ts), as_of_literal(as_of)))
        .drop(ts)
    )


def days_since_visit(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    return with_days_since_visit(df, as_of).select("Patient_ID", "Last_Visit_Date", "days_since_visit")


def overdue_visits(df: DataFrame, as_of: dt.datetime, days: int = OVERDUE_DAYS) -> DataFrame:
    """Rows whose last visit is more than ``days`` days before ``as_of``."""
    out = with_days_since_visit(df, as_of, "Days_Since_Last_Visit")
    return out.where(F.col("Days_Since_Last_Visit") > days)


def recency_kpis(df: DataFrame, as_of: dt.datetime, days: int = OVERDUE_DAYS) -> DataFrame:
    """Totals, overdue, dated and undated rows, and overdue rates over all and dated rows."""
    df = with_days_since_visit(df, as_of, "_d")
    d = F.col("_d")
    one = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(d > days).alias("overdue"),
        F.count(d).alias("dated"),
        F.count_if(F.col("Last_Visit_Date").isNull()).alias("undated_before_parse"),
        F.count_if(d.isNull()).alias("undated_after_parse"),
    )
    return one.select(
        *[F.col(c).cast("bigint") for c in ["total_rows", "overdue", "dated", "undated_before_parse", "undated_after_parse"]],
        F.try_divide(100 * F.col("overdue"), F.col("total_rows")).alias("overdue_rate_all"),
        F.when(F.col("dated") > 0, 100 * F.col("overdue") / F.col("dated")).alias("overdue_rate_dated"),
    )


def recency_ecdf(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Cumulative share per distinct day count, over distinct values (not raw rows)."""
    counts = (
        with_days_since_visit(df, as_of, "days")
        .select("days")
        .where(F.col("days").isNotNull())
        .groupBy("days")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy().orderBy("days")
    running = F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("days", F.col("count").cast("bigint"), (running / total).alias("cum_share"))


def recency_by_region(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    df = with_days_since_visit(df, as_of, "_d")
    d = F.col("_d")
    return df.groupBy("Region").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(d).cast("bigint").alias("dated"),
        F.avg(d).alias("mean_days"),
    )


def recency_segments(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Counts in five recency bands; negative and null day counts are in none."""
    df = with_days_since_visit(df, as_of, "_d")
    d = F.col("_d")
    aggs = []
    for label, order, lo, hi in RECENCY_SEGMENTS:
        cond = d >= lo
        if hi is not None:
            cond = cond & (d < hi)
        aggs.append(F.count_if(cond).alias(f"s{order}"))
    one = df.agg(*aggs)
    stack = ", ".join(f"'{label}', {order}, s{order}" for label, order, _, _ in RECENCY_SEGMENTS)
    return one.selectExpr(f"stack({len(RECENCY_SEGMENTS)}, {stack}) AS (segment, segment_order, count)").select(
        "segment", F.col("segment_order").cast("int"), F.col("count").cast("bigint")
    )


def overdue_worklist(overdue: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` most overdue rows, fully ordered, numbered 1..limit."""
    order = [
        F.col("Days_Since_Last_Visit").desc_nulls_last(),
        F.col("Patient_ID").asc_nulls_first(),
        F.col("Disease_Type").asc_nulls_first(),
        F.col("Insurance_Type").asc_nulls_first(),
    ]
    top = overdue.select("Patient_ID", "Days_Since_Last_Visit", "Disease_Type", "Insurance_Type").orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.partitionBy().orderBy(*order)).cast("int").alias("rank"),
        "Patient_ID",
        "Days_Since_Last_Visit",
        "Disease_Type",
        "Insurance_Type",
    )


def recency_box_by_disease(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    d = with_days_since_visit(df, as_of).where(F.col("Disease_Type").isNotNull() & F.col("days_since_visit").isNotNull())
    return box_stats(d, ["Disease_Type"], "days_since_visit")
