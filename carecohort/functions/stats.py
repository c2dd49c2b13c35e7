"""Distribution statistics as Spark aggregates.

Exact quantiles are computed from value counts: rows are first reduced to
``(group, value, count)`` with a map-side combine, and ``percentile`` then
weighs each distinct value by its count.  Memory per group is bounded by the
number of distinct values, not rows, which holds for the patient measures
(ages, one-decimal MPR, day counts) at any table size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 1) -> Column:
    """Round to ``digits`` decimals, halves to even (``rint`` on the scaled value)."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def rounded_mean(c: Column, digits: int = 1) -> Column:
    """Mean rounded half to even, computed in decimal so exact ties are seen as ties.

    Inputs are taken at their shortest decimal value (84.9 is 84.9), summed
    exactly and divided at a scale well beyond ``digits``.
    """
    return F.bround(F.avg(c.cast("decimal(38,10)")), digits).cast("double")


def value_counts(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """``(group..., value, _cnt)`` over non-null values."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_cols, F.col(value).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )


def quantiles_from_counts(counts: DataFrame, group_cols: list[str], probs: list[float], prefix: str = "_q") -> DataFrame:
    """Exact linear-interpolation quantiles per group from ``value_counts`` output."""
    q = F.percentile(F.col("_v"), F.array(*[F.lit(float(p)) for p in probs]), F.col("_cnt"))
    agg = counts.groupBy(*group_cols).agg(q.alias("_qs"), F.sum("_cnt").cast("bigint").alias("n"))
    return agg.select(*group_cols, "n", *[F.col("_qs")[i].alias(f"{prefix}{i}") for i in range(len(probs))])


def box_stats(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Box-plot statistics of ``value`` per group.

    n, q1, median, q3, iqr, lower_whisker (smallest value >= q1 - 1.5 iqr),
    upper_whisker (largest value <= q3 + 1.5 iqr) and outliers (values beyond
    either fence).  Quartiles interpolate linearly between order statistics.
    """
    counts = value_counts(df, group_cols, value)
    qs = quantiles_from_counts(counts, group_cols, [0.25, 0.5, 0.75]).select(
        *group_cols, "n", F.col("_q0").alias("q1"), F.col("_q1").alias("median"), F.col("_q2").alias("q3")
    )
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    if not group_cols:
        raise ValueError("box_stats needs at least one group column")
    fenced = counts.join(qs, group_cols, "inner")
    whiskers = fenced.groupBy(*group_cols).agg(
        F.min(F.when(F.col("_v") >= lo, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi, F.col("_v"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((F.col("_v") < lo) | (F.col("_v") > hi), F.col("_cnt"))), F.lit(0))
        .cast("bigint")
        .alias("outliers"),
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"),
    )
    return whiskers.select(
        *group_cols, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def adjusted_skewness(n: Column, m2: Column, m3: Column) -> Column:
    """Bias-corrected sample skewness from n and central moment means m2, m3.

    Null when n < 3; 0 when all values are equal.
    """
    g1 = m3 / F.pow(m2, 1.5)
    adj = F.sqrt(n * (n - 1)) / (n - 2) * g1
    return F.when(n < 3, F.lit(None).cast("double")).when(m2 == 0, F.lit(0.0)).otherwise(adj)


def moments(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Per group: n, mean, m2, m3 (mean squared and cubed deviations) of non-null values.

    Works on counts of distinct values, so what is joined follows those and not the rows; deviations are taken from
    the mean, for numerical stability.
    """
    values = df.where(F.col(value).isNotNull()).select(*group_cols, F.col(value).cast("double").alias("_x"))
    base = values.groupBy(*group_cols, "_x").agg(F.count(F.lit(1)).alias("_k"))
    means = base.groupBy(*group_cols).agg(F.sum("_k").alias("n"), (F.sum(F.col("_x") * F.col("_k")) / F.sum("_k")).alias("mean"))
    joined = base.join(means, group_cols, "inner")
    d = F.col("_x") - F.col("mean")
    return joined.groupBy(*group_cols).agg(
        F.first("n").alias("n"),
        F.first("mean").alias("mean"),
        (F.sum(d * d * F.col("_k")) / F.first("n")).alias("m2"),
        (F.sum(d * d * d * F.col("_k")) / F.first("n")).alias("m3"),
    )


def equal_width_bins(
    counts: DataFrame,
    bounds: DataFrame,
    group_cols: list[str],
    bins: int,
) -> DataFrame:
    """Equal-width histogram with every bin present.

    ``counts`` holds ``(group..., _v, _cnt)``; ``bounds`` holds
    ``(group..., lo, hi)`` with lo == hi already widened.  Bin i (1..bins)
    covers [lo + (i-1)w, lo + iw); the last bin also holds hi.
    """
    w = (F.col("hi") - F.col("lo")) / bins
    b = F.least(F.floor((F.col("_v") - F.col("lo")) / w).cast("int") + 1, F.lit(bins))
    b = F.greatest(b, F.lit(1))
    binned = (
        counts.join(bounds, group_cols, "inner")
        .groupBy(*group_cols, b.alias("bin"))
        .agg(F.sum("_cnt").cast("bigint").alias("count"))
    )
    grid = bounds.select(
        *group_cols, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    ).select(
        *group_cols,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * w).alias("bin_hi"),
    )
    return (
        grid.join(binned, [*group_cols, "bin"], "left")
        .select(*group_cols, "bin", "bin_lo", "bin_hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    )


def widened_bounds(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Widen a zero-width range by 0.5 on each side."""
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


SQRT_2PI = math.sqrt(2 * math.pi)


def _kde_expand(counts: DataFrame, keys: list[str], n, h, g_lo, g_step, points: int) -> DataFrame:
    """Expand each distinct value over the grid and sum kernel weights per grid point."""
    expanded = counts.select(
        *keys, "_v", "_cnt", n.alias("_n"), h.alias("_h"), g_lo.alias("_lo"), g_step.alias("_step"),
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
    )
    x = F.col("_lo") + (F.col("point") - 1) * F.col("_step")
    z = (x - F.col("_v")) / F.col("_h")
    return expanded.groupBy(*keys, "point").agg(
        F.first(x).alias("x"),
        (F.sum(F.col("_cnt") * F.exp(-z * z / 2)) / (F.first("_n") * F.first("_h") * F.lit(SQRT_2PI))).alias("density"),
    )


def value_stats(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Per group over non-null values: n, min, max and sample deviation s (one combined aggregate)."""
    x = F.col(value).cast("double")
    return df.where(x.isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.min(x).alias("vmin"), F.max(x).alias("vmax"), F.stddev_samp(x).alias("s")
    )


def gaussian_kde(
    counts: DataFrame,
    stats: DataFrame,
    group_cols: list[str],
    points: int,
    reach: float,
) -> DataFrame:
    """Gaussian kernel density per group on an even grid.

    ``counts`` holds ``(group..., _v, _cnt)`` and ``stats`` the
    :func:`value_stats` of the same values.  Bandwidth h = s * n^(-1/5)
    with s the sample deviation; grid of ``points`` from min - reach*h to
    max + reach*h.  Groups with n < 2 or s == 0 give no rows.  Each distinct
    value is expanded over the fixed-size grid of its group, so the work is
    distinct values x grid points, independent of the row count.  With no
    group columns the bandwidth reaches the expansion as scalar subqueries.
    """
    bw = stats.where((F.col("n") >= 2) & (F.col("s") > 0))
    bw = bw.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    bw = bw.withColumn("g_lo", F.col("vmin") - reach * F.col("h")).withColumn(
        "g_step", ((F.col("vmax") + reach * F.col("h")) - F.col("g_lo")) / (points - 1)
    )
    if group_cols:
        joined = counts.join(bw.select(*group_cols, "n", "h", "g_lo", "g_step"), group_cols, "inner")
        return _kde_expand(joined, group_cols, F.col("n"), F.col("h"), F.col("g_lo"), F.col("g_step"), points)
    n, h, g_lo, g_step = (bw.select(c).scalar() for c in ["n", "h", "g_lo", "g_step"])
    return _kde_expand(counts.where(h.isNotNull()), [], n, h, g_lo, g_step, points)
