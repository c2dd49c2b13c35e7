"""Adherence views over a patient table's MPR (supplied or derived).

MPR >= 80 is adherent.  A null MPR counts as non-adherent in the all-rows
headline and is left out of the distribution summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecohort.functions.stats import box_stats
from carecohort.operators import fills as fill_ops

ADHERENT = 80.0

# MPR strata, lower bound inclusive: name, order, lower, upper (exclusive).
MPR_STRATA = [
    ("critical", 1, None, 50.0),
    ("high", 2, 50.0, 65.0),
    ("moderate", 3, 65.0, 80.0),
    ("good", 4, 80.0, 95.0),
    ("excellent", 5, 95.0, None),
]

# Age bands, upper bound inclusive: label, order, lower (exclusive), upper (inclusive).
AGE_BANDS = [
    ("0-18", 1, 0.0, 18.0),
    ("19-35", 2, 18.0, 35.0),
    ("36-50", 3, 35.0, 50.0),
    ("51-65", 4, 50.0, 65.0),
    ("66+", 5, 65.0, 120.0),
]


def resolve_mpr(df: DataFrame, fills: DataFrame | None = None) -> DataFrame:
    """Choose the MPR source by what the table holds.

    A table with an ``MPR`` column uses it row for row; otherwise a fill-grain
    table (Patient_ID, Prescription_Date, Days_Supplied) yields the derived
    per-patient MPR, of each fill's latest delivery where the table tells them apart.  The choice is made from the schema, not per row.
    """
    cols = df.columns
    if "MPR" in cols:
        supply = F.col("Total_Days_Supplied") if "Total_Days_Supplied" in cols else (
            F.col("Days_Supplied") if "Days_Supplied" in cols else F.lit(None)
        )
        count = F.col("Prescription_Count") if "Prescription_Count" in cols else (
            F.col("Total_Prescriptions") if "Total_Prescriptions" in cols else F.lit(None)
        )
        return df.select(
            "Patient_ID",
            F.col("MPR").cast("double").alias("MPR"),
            supply.cast("bigint").alias("Total_Days_Supplied"),
            count.cast("bigint").alias("Prescription_Count"),
            F.lit("supplied").alias("mpr_source"),
        )
    source = fills if fills is not None else df
    if {"Patient_ID", "Prescription_Date", "Days_Supplied"} <= set(source.columns):
        if {"fill_id", "received_at"} <= set(source.columns):
            source = fill_ops.latest_per_fill(source)
        if "fill_id" not in source.columns:
            source = source.withColumn("fill_id", F.monotonically_increasing_id())
        mpr = fill_ops.patient_mpr(fill_ops.valid_fills(fill_ops.classify_fills(source)))
        return mpr.select(
            "Patient_ID", "MPR", "Total_Days_Supplied", "Prescription_Count", F.lit("derived").alias("mpr_source")
        )
    raise ValueError("table has neither an MPR column nor fill columns to derive one")


def attach_mpr(df: DataFrame, mpr: DataFrame, how: str = "left") -> DataFrame:
    """Add each patient's derived MPR to their rows."""
    return df.join(mpr.select("Patient_ID", F.col("MPR").alias("Derived_MPR")), "Patient_ID", how)


def adherence_kpis(df: DataFrame) -> DataFrame:
    """Adherent count and rate over all rows; null MPR counts as non-adherent."""
    adherent = F.count_if(F.col("MPR") >= ADHERENT)
    rows = F.count(F.lit(1))
    return df.agg(
        rows.cast("bigint").alias("rows"),
        adherent.cast("bigint").alias("adherent"),
        F.try_divide(100 * adherent, rows).alias("adherence_rate"),
        (rows - adherent).cast("bigint").alias("non_adherent"),
        F.avg("MPR").alias("mean_mpr"),
        F.median("MPR").alias("median_mpr"),
    )


def mpr_summary(df: DataFrame) -> DataFrame:
    """Distribution summary of non-null MPR with adherence counts."""
    m = F.col("MPR")
    v = df.where(m.isNotNull())
    ge80 = F.count_if(m >= ADHERENT)
    q = F.percentile(m, F.array(F.lit(0.25), F.lit(0.75)))
    return v.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(m).alias("mean"),
        F.median(m).alias("median"),
        F.stddev_samp(m).alias("sd"),
        q[0].alias("q1"),
        q[1].alias("q3"),
        F.try_divide(100 * ge80, F.count(F.lit(1))).alias("adherence_rate"),
        ge80.cast("bigint").alias("n_ge80"),
        F.count_if(m < ADHERENT).cast("bigint").alias("n_lt80"),
        F.count_if(m < 50).cast("bigint").alias("n_lt50"),
        F.count_if(m >= 95).cast("bigint").alias("n_ge95"),
    )


def mpr_strata(df: DataFrame) -> DataFrame:
    """Counts of non-null MPR in five strata, empty strata included."""
    m = F.col("MPR")
    aggs = []
    for name, _, lo, hi in MPR_STRATA:
        cond = m.isNotNull()
        if lo is not None:
            cond = cond & (m >= lo)
        if hi is not None:
            cond = cond & (m < hi)
        aggs.append(F.count_if(cond).cast("bigint").alias(name))
    one = df.agg(*aggs)
    stack = ", ".join(f"'{n}', {o}, `{n}`" for n, o, _, _ in MPR_STRATA)
    return one.selectExpr(f"stack({len(MPR_STRATA)}, {stack}) AS (stratum, stratum_order, count)").select(
        "stratum", F.col("stratum_order").cast("int"), F.col("count").cast("bigint")
    )


def adherence_status(summary: DataFrame) -> DataFrame:
    """Status, gap to the 80% goal, programme and outreach flags from :func:`mpr_summary`."""
    rate = F.col("adherence_rate")
    return summary.select(
        rate.alias("adherence_rate"),
        F.when(rate >= 85, "excellent").when(rate >= 70, "moderate").otherwise("poor").alias("status"),
        (rate - 80).alias("gap_to_goal"),
        (rate < 70).alias("needs_programme"),
        F.col("n_lt50").alias("critical_patients"),
        (F.col("n_lt50") > 0).alias("needs_outreach"),
    )


def economic_impact(summary: DataFrame, saving: int = 2500, loss: int = 8000) -> DataFrame:
    """Savings from adherent patients, losses from non-adherent ones, and the net."""
    s = F.col("n_ge80") * F.lit(saving).cast("bigint")
    lo = F.col("n_lt80") * F.lit(loss).cast("bigint")
    return summary.select(
        F.col("n_ge80").alias("adherent_patients"),
        F.col("n_lt80").alias("non_adherent_patients"),
        s.cast("bigint").alias("estimated_savings"),
        lo.cast("bigint").alias("potential_loss"),
        (s - lo).cast("bigint").alias("net_impact"),
    )


def mpr_by_age_band(df: DataFrame) -> DataFrame:
    """Rows and mean MPR in five age bands; age 0 and null ages have no band."""
    a = F.col("Age")
    aggs = []
    for label, order, lo, hi in AGE_BANDS:
        inb = (a > lo) & (a <= hi)
        aggs += [
            F.count_if(inb).alias(f"r{order}"),
            F.avg(F.when(inb, F.col("MPR"))).alias(f"m{order}"),
        ]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{label}', {order}, r{order}, m{order}" for label, order, _, _ in AGE_BANDS)
    return one.selectExpr(f"stack({len(AGE_BANDS)}, {stack}) AS (age_band, band_order, rows, mean_mpr)").select(
        "age_band", F.col("band_order").cast("int"), F.col("rows").cast("bigint"), F.col("mean_mpr").cast("double")
    )


def non_adherent_worklist(df: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` lowest MPRs under 80, with the total count under 80 on every row.

    The top-k is a distributed ``TakeOrderedAndProject``; the window that
    numbers it runs over those ``limit`` rows only.
    """
    under = df.where(F.col("MPR") < ADHERENT)
    order = [
        F.col("MPR").asc_nulls_first(),
        F.col("Patient_ID").asc_nulls_first(),
        F.col("Total_Days_Supplied").asc_nulls_first(),
        F.col("Prescription_Count").asc_nulls_first(),
    ]
    top = under.select("Patient_ID", "MPR", "Total_Days_Supplied", "Prescription_Count").orderBy(*order).limit(limit)
    total = under.agg(F.count(F.lit(1)).cast("bigint")).scalar()
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy().orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"),
        "Patient_ID",
        "MPR",
        "Total_Days_Supplied",
        "Prescription_Count",
        total.alias("total_under_80"),
    )


def mpr_box(df: DataFrame, group: str) -> DataFrame:
    """Box statistics of non-null MPR per group."""
    return box_stats(df.where(F.col("MPR").isNotNull()), [group], "MPR")


def top_k_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values of a column, ties by value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_k"))
    return counts.orderBy(F.col("_k").desc(), F.col(column).asc()).limit(k).select(column)


def mpr_box_top_diseases(df: DataFrame, k: int = 10) -> DataFrame:
    """Box statistics of MPR for the ``k`` commonest diseases (bounded semi-join list)."""
    top = top_k_values(df, "Disease_Type", k)
    kept = df.join(F.broadcast(top), "Disease_Type", "left_semi")
    return mpr_box(kept, "Disease_Type")
