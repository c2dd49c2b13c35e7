"""Histograms, frequency polygons and kernel densities behind the charts.

Every curve is computed from value counts, so its cost follows the number
of distinct values; bins and grids are fixed-size sequences generated per
group, never joined pairwise against rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.functions.stats import (
    SQRT_2PI,
    equal_width_bins,
    gaussian_kde,
    value_stats,
    quantiles_from_counts,
    value_counts,
    widened_bounds,
)


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x")) for c in columns])).alias("_p")
    ).select(F.col("_p.c").alias("column_name"), F.col("_p.x").alias("x"))


def histogram(df: DataFrame, columns: list[str], bins: int = 20) -> DataFrame:
    """Equal-width histogram per column from min to max, every bin present."""
    counts = value_counts(_long_values(df, columns), ["column_name"], "x")
    b = counts.groupBy("column_name").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    lo, hi = widened_bounds(F.col("_lo"), F.col("_hi"))
    bounds = b.select("column_name", lo.alias("lo"), hi.alias("hi"))
    return equal_width_bins(counts, bounds, ["column_name"], bins).select(
        "column_name", F.col("bin").cast("int"), "bin_lo", "bin_hi", "count"
    )


def mpr_frequency_polygon(df: DataFrame, edges: int = 30) -> DataFrame:
    """Counts in ``edges - 1`` half-open bins at their centres, plus a point counting values at the maximum."""
    counts = value_counts(df, [], "MPR")
    stats = counts.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    nb = edges - 1
    step = (hi - lo) / F.lit(float(nb))
    idx = F.floor((F.col("_v") - lo) / step).cast("int") + 1
    point = F.when(F.col("_v") >= hi, F.lit(edges)).otherwise(F.least(F.greatest(idx, F.lit(1)), F.lit(nb)))
    binned = counts.groupBy(point.alias("point")).agg(F.sum("_cnt").alias("count"))
    grid = counts.sparkSession.range(1, edges + 1).select(F.col("id").cast("int").alias("point"))
    x = F.when(
        F.col("point") == edges, hi
    ).otherwise(lo + (F.col("point") - 1) * step + step / 2)
    has_data = counts.agg(F.count(F.lit(1))).scalar() > 0
    return (
        grid.join(binned, "point", "left")
        .where(has_data)
        .select(F.col("point").cast("int"), x.alias("x"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    )


def mpr_density(df: DataFrame, points: int = 200, reach: float = 3.0) -> DataFrame:
    """Gaussian kernel density of MPR on an even grid reaching ``reach`` bandwidths past the data."""
    counts = value_counts(df, [], "MPR")
    kde = gaussian_kde(counts, value_stats(df, [], "MPR"), [], points, reach)
    return kde.select(F.col("point").cast("int"), "x", "density")


def age_density_by_insurance(df: DataFrame, points: int = 100, reach: float = 2.0) -> DataFrame:
    """Age density and quartiles per insurance type, as behind a violin plot."""
    counts = value_counts(df, ["Insurance_Type"], "Age")
    kde = gaussian_kde(counts, value_stats(df, ["Insurance_Type"], "Age"), ["Insurance_Type"], points, reach)
    qs = quantiles_from_counts(counts, ["Insurance_Type"], [0.25, 0.5, 0.75]).select(
        "Insurance_Type", F.col("_q0").alias("q1"), F.col("_q1").alias("median"), F.col("_q2").alias("q3")
    )
    return kde.join(qs, "Insurance_Type", "inner").select(
        "Insurance_Type", F.col("point").cast("int"), F.col("x").alias("age"), "density", "q1", "median", "q3"
    )


def visit_distribution(df: DataFrame, bins: int = 20) -> DataFrame:
    """Twenty-bin histogram of Total_Visits with a kernel density scaled to counts at bin centres.

    The range, count and deviation are one-row aggregates used as scalar
    subqueries; bins are joined on their number only.
    """
    counts = value_counts(df, [], "Total_Visits")
    stats = value_stats(df, [], "Total_Visits")
    n, s = stats.select("n").scalar(), stats.select("s").scalar()
    lo0, hi0 = stats.select("vmin").scalar(), stats.select("vmax").scalar()
    lo, hi = widened_bounds(lo0, hi0)
    w = (hi - lo) / F.lit(float(bins))
    b = F.greatest(F.least(F.floor((F.col("_v") - lo) / w).cast("int") + 1, F.lit(bins)), F.lit(1))
    binned = counts.groupBy(b.alias("bin")).agg(F.sum("_cnt").cast("bigint").alias("count"))
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    usable = (n >= 2) & (s > 0)
    expanded = counts.where(usable).select("_v", "_cnt", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    z = ((lo + (F.col("bin") - 0.5) * w) - F.col("_v")) / h
    dens = expanded.groupBy("bin").agg((F.sum(F.col("_cnt") * F.exp(-z * z / 2)) / (n * h * F.lit(SQRT_2PI))).alias("_d"))
    grid = counts.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(binned, "bin", "left").join(dens, "bin", "left").where(lo0.isNotNull())
    return out.select(
        F.col("bin").cast("int"),
        (lo + (F.col("bin") - 1) * w).alias("bin_lo"),
        (lo + F.col("bin") * w).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.when(usable, n * w * F.col("_d")).alias("smooth_count"),
    )
