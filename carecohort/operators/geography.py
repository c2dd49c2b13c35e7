"""Regional views: distribution, adherence, disease mix, map markers.

Region names are matched exactly; stray spellings stay separate regions.
Coordinates come from a caller-supplied lookup table, joined after the
patient rows are aggregated to one row per region.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecohort.functions.stats import round_half_even, rounded_mean
from carecohort.operators.recency import with_days_since_visit

# The lookup is broadcast only below this many rows; above it the join shuffles.
COORDS_BROADCAST_ROWS = 100_000


def join_coords(per_region: DataFrame, coords: DataFrame) -> DataFrame:
    """Inner join of per-region aggregates to the coordinates lookup by exact name.

    The lookup is checked for size before it is broadcast.
    """
    c = coords.select("Region", "Latitude", "Longitude")
    if c.limit(COORDS_BROADCAST_ROWS + 1).count() <= COORDS_BROADCAST_ROWS:
        c = F.broadcast(c)
    return per_region.join(c, "Region", "inner")


def region_distribution(df: DataFrame) -> DataFrame:
    g = df.groupBy("Region").agg(F.count(F.lit(1)).alias("count"))
    share = 100 * F.col("count") / F.sum("count").over(Window.partitionBy())
    return g.select("Region", F.col("count").cast("bigint"), round_half_even(share, 1).alias("share_pct"))


def region_adherence(df: DataFrame, top: int = 15) -> DataFrame:
    """Mean and median MPR per region, performance label and top-15 marker by mean.

    Regions rank by their rounded means, so those shown with equal means tie
    and the rank falls back to the region name.
    """
    r = df.rollup("Region").agg(
        rounded_mean(F.col("MPR"), 1).alias("m1"),
        F.median("MPR").alias("med"),
        F.count("MPR").alias("mpr_count"),
        F.grouping_id().alias("_gid"),
    )
    w_all = Window.partitionBy()
    overall = F.max(F.when(F.col("_gid") == 1, F.col("m1"))).over(w_all)
    r = r.withColumn("_overall", overall).where(F.col("_gid") == 0)
    mean_r = F.col("m1")
    perf = (
        F.when(F.col("mpr_count") == 0, None)
        .when(mean_r >= 80, "high_performing")
        .when(mean_r < 70, "needs_improvement")
        .otherwise("average")
    )
    has = mean_r.isNotNull()
    rank = F.when(has, F.row_number().over(Window.partitionBy(has).orderBy(mean_r.desc(), F.col("Region").asc())))
    return r.select(
        "Region",
        mean_r.alias("mean_mpr"),
        round_half_even(F.col("med"), 1).alias("median_mpr"),
        F.col("mpr_count").cast("bigint"),
        F.col("_overall").alias("overall_mean_mpr"),
        perf.alias("performance"),
        rank.cast("int").alias("top_rank"),
    ).withColumn("in_top15", F.coalesce(F.col("top_rank") <= top, F.lit(False)))


def top_diseases_by_region(df: DataFrame) -> DataFrame:
    g = df.where(F.col("Disease_Type").isNotNull()).groupBy("Region", "Disease_Type").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("Region").orderBy(F.col("count").desc(), F.col("Disease_Type").asc())
    return g.select("Region", "Disease_Type", F.col("count").cast("bigint"), F.row_number().over(w).cast("int").alias("rank"))


def region_concentration(df: DataFrame, top: int = 3) -> DataFrame:
    """The three largest regions with separate and joint shares of all rows, and a spread label."""
    g = df.groupBy("Region").agg(F.count(F.lit(1)).alias("k"))
    w_all = Window.partitionBy()
    ranked = g.select(
        "Region",
        F.row_number().over(w_all.orderBy(F.col("k").desc(), F.col("Region").asc())).alias("rank"),
        (100 * F.col("k") / F.sum("k").over(w_all)).alias("share_pct"),
        F.count(F.lit(1)).over(w_all).alias("region_count"),
    )
    listed = ranked.where(F.col("rank") <= top)
    joint = F.sum("share_pct").over(Window.partitionBy())
    spread = F.when(F.col("region_count") > 20, "High").when(F.col("region_count") > 10, "Moderate").otherwise("Concentrated")
    return listed.select(
        F.col("rank").cast("int"),
        "Region",
        "share_pct",
        joint.alias("joint_share"),
        F.col("region_count").cast("bigint"),
        spread.alias("spread"),
    )


def region_markers(df: DataFrame, coords: DataFrame) -> DataFrame:
    """Per region with coordinates: rows, mean MPR, colour tier and radius."""
    g = df.groupBy("Region").agg(F.count(F.lit(1)).alias("rows"), F.avg("MPR").alias("mean_mpr"))
    j = join_coords(g, coords)
    tier = F.when(F.col("rows") > 100, "red").when(F.col("rows") > 50, "orange").otherwise("green")
    return j.select(
        "Region",
        "Latitude",
        "Longitude",
        F.col("rows").cast("bigint"),
        "mean_mpr",
        tier.alias("tier"),
        F.least(F.col("rows") / 10, F.lit(50.0)).alias("radius"),
    )


def disease_hotspots(df: DataFrame, coords: DataFrame, divisor: float = 5.0, top: int = 3) -> DataFrame:
    """Per region with coordinates: disease burden weight and its three commonest diseases."""
    ranked = top_diseases_by_region(df)
    lead = ranked.where(F.col("rank") <= top).groupBy("Region").agg(
        F.sort_array(F.collect_list(F.struct("rank", "Disease_Type"))).alias("_t")
    )
    g = df.groupBy("Region").agg(F.count("Disease_Type").alias("disease_count"))
    g = g.join(lead, "Region", "left")
    j = join_coords(g, coords)
    top_list = F.coalesce(F.transform(F.col("_t"), lambda s: s["Disease_Type"]), F.array().cast("array<string>"))
    return j.select(
        "Region",
        "Latitude",
        "Longitude",
        F.col("disease_count").cast("bigint"),
        F.least(F.col("disease_count") / F.lit(float(divisor)), F.lit(1.0)).alias("weight"),
        top_list.alias("top_diseases"),
    )


def region_scorecard(df: DataFrame, as_of: dt.datetime, overdue_days: int = 180) -> DataFrame:
    """Per region: rows, mean MPR, adherent and overdue shares, and the leading disease."""
    df = with_days_since_visit(df, as_of, "_d")
    d = F.col("_d")
    rows = F.count(F.lit(1))
    return df.groupBy("Region").agg(
        rows.cast("bigint").alias("rows"),
        F.avg("MPR").alias("mean_mpr"),
        (100 * F.count_if(F.col("MPR") >= 80) / rows).alias("adherent_rate"),
        (100 * F.count_if(d > overdue_days) / rows).alias("overdue_rate"),
        F.mode("Disease_Type", True).alias("top_disease"),
    )
