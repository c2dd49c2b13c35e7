"""Population breakdowns: headline figures, value counts, roll-ups, segments.

Every breakdown is a grouping over the cleaned rows; ranks and shares are
windows over the already aggregated rows (one row per category), never over
raw patient rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecohort.functions.stats import round_half_even, rounded_mean

COUNT_COLUMNS = ["Region", "Gender", "Disease_Type", "Insurance_Type"]
SEGMENT_CANDIDATES = ["Disease_Type", "Insurance_Type", "Region", "Gender", "Comorbidities"]


def population_kpis(df: DataFrame) -> DataFrame:
    """Rows, mean age, most common gender (ties to the lowest text) and distinct diseases."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("Age").alias("mean_age"),
        F.mode("Gender", True).alias("top_gender"),
        F.count_distinct("Disease_Type").cast("bigint").alias("diseases"),
    )


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])).alias("_p")
    ).select(F.col("_p.c").alias("column_name"), F.col("_p.v").alias("value"))


def category_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column and non-null value: count, share of non-null rows and rank."""
    columns = [c for c in (columns or COUNT_COLUMNS) if c in df.columns]
    counts = (
        _long(df, columns).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("column_name")
    return counts.select(
        "column_name",
        "value",
        F.col("count").cast("bigint"),
        (100 * F.col("count") / F.sum("count").over(w)).alias("share_pct"),
        F.row_number().over(w.orderBy(F.col("count").desc(), F.col("value").asc())).alias("rank"),
    )


def demographic_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("Region", "Gender", "Insurance_Type").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def demographic_rollup(df: DataFrame) -> DataFrame:
    """Counts at each level of region > insurance type > gender, with the grand total at level 0."""
    r = df.rollup("Region", "Insurance_Type", "Gender").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"), F.grouping_id().alias("_gid")
    )
    level = (3 - F.bit_count(F.col("_gid"))).cast("int")
    return r.select(level.alias("level"), "Region", "Insurance_Type", "Gender", "count")


def disease_overview(df: DataFrame, top: int = 5) -> DataFrame:
    """Rows, distinct diseases, the five commonest, the leader and its share of all rows."""
    counts = df.groupBy("Disease_Type").agg(F.count(F.lit(1)).alias("k"))
    ranked = counts.withColumn(
        "_r",
        F.when(
            F.col("Disease_Type").isNotNull(),
            F.row_number().over(Window.partitionBy(F.col("Disease_Type").isNull()).orderBy(F.col("k").desc(), F.col("Disease_Type").asc())),
        ),
    )
    agg = ranked.agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("Disease_Type").cast("bigint").alias("diseases"),
        F.sort_array(F.collect_list(F.when(F.col("_r") <= top, F.struct("_r", "Disease_Type")))).alias("_top"),
        F.max(F.when(F.col("_r") == 1, F.col("k"))).alias("_lead_k"),
    )
    top5 = F.transform(F.col("_top"), lambda s: s["Disease_Type"])
    return agg.select(
        "rows",
        "diseases",
        top5.alias("top5"),
        F.try_element_at(top5, F.lit(1)).alias("leading_disease"),
        F.try_divide(100 * F.col("_lead_k"), F.col("rows")).alias("leading_share"),
        (F.col("diseases") > 15).alias("needs_specialization"),
        (F.col("diseases") > 20).alias("needs_care_teams"),
    )


def _with_overall(per_group: DataFrame, overall_col: str) -> DataFrame:
    """Spread the grand-total row's value (``_gid == 1``) over the group rows."""
    w = Window.partitionBy()
    overall = F.max(F.when(F.col("_gid") == 1, F.col(overall_col))).over(w)
    return per_group.withColumn("_overall", overall).where(F.col("_gid") == 0)


def age_by_disease(df: DataFrame) -> DataFrame:
    """Mean, median and sample deviation of age per disease, with the overall mean and a flag.

    The overall mean comes from the same ``rollup`` as the per-disease rows;
    the window that spreads it runs over the aggregated rows only.
    """
    r = df.rollup("Disease_Type").agg(
        rounded_mean(F.col("Age"), 1).alias("m"),
        F.median("Age").alias("med"),
        F.stddev_samp("Age").alias("sd"),
        F.grouping_id().alias("_gid"),
    )
    r = _with_overall(r, "m").where(F.col("Disease_Type").isNotNull())
    mean_r = F.col("m")
    flag = F.when(mean_r.isNull(), None).when(mean_r >= 65, "elderly").when(mean_r < 40, "younger").otherwise("middle")
    return r.select(
        "Disease_Type",
        mean_r.alias("mean_age"),
        round_half_even(F.col("med"), 1).alias("median_age"),
        round_half_even(F.col("sd"), 1).alias("sd_age"),
        F.col("_overall").alias("overall_mean_age"),
        flag.alias("age_flag"),
    )


def adherence_by_disease(df: DataFrame) -> DataFrame:
    """Mean and median supplied MPR per disease with a management flag."""
    g = df.where(F.col("Disease_Type").isNotNull()).groupBy("Disease_Type").agg(
        rounded_mean(F.col("MPR"), 1).alias("m"), F.median("MPR").alias("med"), F.count("MPR").cast("bigint").alias("mpr_count")
    )
    mean_r = F.col("m")
    flag = (
        F.when(F.col("mpr_count") == 0, None)
        .when(mean_r < 70, "problematic")
        .when(mean_r >= 85, "well_managed")
        .otherwise("moderate")
    )
    return g.select(
        "Disease_Type",
        mean_r.alias("mean_mpr"),
        round_half_even(F.col("med"), 1).alias("median_mpr"),
        "mpr_count",
        flag.alias("flag"),
    )


def pick_segment_column(df: DataFrame, by: str | None = None) -> str:
    if by and by in df.columns:
        return by
    for c in df.columns:
        if c in SEGMENT_CANDIDATES:
            return c
    raise ValueError("no segment column found")


def segment_profile(df: DataFrame, by: str | None = None) -> DataFrame:
    """Profile per segment: distinct patients, share, ages, dominant gender, commonest insurance, rank.

    One grouping by segment computes everything; ``mode`` keeps a count per
    distinct value, so its memory is bounded by the categories, not rows.
    """
    by = pick_segment_column(df, by)
    seg = df.where(F.col(by).isNotNull())
    aggs = [
        F.count_distinct("Patient_ID").alias("Patient_Count"),
        rounded_mean(F.col("Age"), 1).alias("_avg_age"),
        F.median("Age").alias("_med_age"),
    ]
    aggs.append((F.mode("Gender", True) if by != "Gender" and "Gender" in df.columns else F.lit(None).cast("string")).alias("Dominant_Gender"))
    aggs.append(
        (F.mode("Insurance_Type", True) if by != "Insurance_Type" and "Insurance_Type" in df.columns else F.lit(None).cast("string")).alias("_ins")
    )
    g = seg.groupBy(F.col(by).cast("string").alias("Segment")).agg(*aggs)
    w_all = Window.partitionBy()
    return g.select(
        "Segment",
        F.col("Patient_Count").cast("bigint"),
        round_half_even(100 * F.col("Patient_Count") / F.sum("Patient_Count").over(w_all), 1).alias("Percentage"),
        F.col("_avg_age").alias("Avg_Age"),
        round_half_even(F.col("_med_age"), 1).alias("Median_Age"),
        "Dominant_Gender",
        (F.coalesce(F.col("_ins"), F.lit("Unknown")) if by != "Insurance_Type" else F.col("_ins")).alias("Common_Insurance"),
        F.row_number().over(w_all.orderBy(F.col("Patient_Count").desc(), F.col("Segment").asc())).alias("Rank"),
    )


def segment_shares(df: DataFrame, by: str = "Physician_ID", detail: int = 5) -> DataFrame:
    """Segment sizes and shares, with the age/gender/insurance profile for the largest ``detail``."""
    p = segment_profile(df, by)
    top = F.col("Rank") <= detail
    return p.select(
        "Segment",
        "Patient_Count",
        "Percentage",
        "Rank",
        F.when(top, F.col("Avg_Age")).alias("Avg_Age"),
        F.when(top, F.col("Dominant_Gender")).alias("Dominant_Gender"),
        F.when(top, F.col("Common_Insurance")).alias("Common_Insurance"),
    )
