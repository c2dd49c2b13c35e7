"""Pharmacy fill feed: current fills, validation and medication possession ratio.

The feed re-sends rows and restates fills with a later ``received_at``.  The
current-fill table keeps, per ``fill_id``, the delivery with the greatest
``received_at``.  Merging is a max over a struct led by ``received_at``, so it
is idempotent and independent of delivery order and batching, and it reduces
map-side before the shuffle by ``fill_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecohort.functions.parsing import parse_datetime, whole_days_between

MAX_DAYS_SUPPLIED = 365
ADHERENT_MPR = 80.0

REJECT_REASONS = ["bad_date", "bad_supply", "no_patient"]


def latest_per_fill(deliveries: DataFrame, key: str = "fill_id", version: str = "received_at") -> DataFrame:
    """One row per ``key``: the delivery with the greatest ``version``."""
    cols = deliveries.columns
    others = [c for c in cols if c not in (key, version)]
    latest = deliveries.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in [version, *others]]).select(*cols)


def merge_fills(current: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Merge new deliveries into a current-fill table; a later ``received_at`` wins.

    Re-delivered rows change nothing, and the result does not depend on the
    order or batching of deliveries.
    """
    combined = deliveries if current is None else current.unionByName(deliveries)
    return latest_per_fill(combined)


def with_fill_time(deliveries: DataFrame) -> DataFrame:
    """Add ``fill_time``, the parsed dispensing date (null when unparseable)."""
    return deliveries.withColumn("fill_time", parse_datetime(F.col("Prescription_Date")))


def classify_fills(current: DataFrame) -> DataFrame:
    """Add ``fill_time`` (parsed dispensing date) and ``reject_reason`` (null when valid).

    A fill is rejected as ``bad_date`` when its date is missing or does not
    parse, else ``bad_supply`` when ``Days_Supplied`` is null or outside
    (0, 365], else ``no_patient`` when it has no patient.
    """
    with_time = current if "fill_time" in current.columns else with_fill_time(current)
    fill_time = F.col("fill_time")
    supply = F.col("Days_Supplied")
    reason = (
        F.when(fill_time.isNull(), F.lit("bad_date"))
        .when(supply.isNull() | (supply <= 0) | (supply > MAX_DAYS_SUPPLIED), F.lit("bad_supply"))
        .when(F.col("Patient_ID").isNull(), F.lit("no_patient"))
    )
    return with_time.withColumn("reject_reason", reason)


def valid_fills(classified: DataFrame) -> DataFrame:
    """Usable fills: fill_id, Patient_ID, fill_time, Days_Supplied."""
    return classified.where(F.col("reject_reason").isNull()).select(
        "fill_id", "Patient_ID", "fill_time", F.col("Days_Supplied").cast("bigint").alias("Days_Supplied")
    )


def rejected_fills(classified: DataFrame) -> DataFrame:
    """Rejected fills with every feed column and their reason, for quarantine."""
    return classified.where(F.col("reject_reason").isNotNull())


def reject_counts(classified: DataFrame) -> DataFrame:
    """Exactly one row per reject reason with its count, zero included."""
    counts = classified.agg(
        *[F.count_if(F.col("reject_reason") == r).cast("bigint").alias(r) for r in REJECT_REASONS]
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in REJECT_REASONS)
    return counts.selectExpr(f"stack({len(REJECT_REASONS)}, {stack}) AS (reason, count)")


def with_mpr(totals: DataFrame) -> DataFrame:
    """The per-patient adherence table from each patient's supply, first and last fill and number of fills."""
    period, _, _ = mpr_columns(
        F.col("Total_Days_Supplied"), F.col("First_Prescription"), F.col("Last_Prescription"), F.col("Prescription_Count")
    )
    ratio = F.col("Total_Days_Supplied") / F.col("Days_In_Period") * 100
    return (
        totals.withColumn("Days_In_Period", period)
        .withColumn("MPR", F.least(F.lit(100.0), ratio))
        .withColumn("Adherent", F.col("MPR") >= ADHERENT_MPR)
        .select(
            "Patient_ID",
            "Total_Days_Supplied",
            "First_Prescription",
            "Last_Prescription",
            "Prescription_Count",
            "Days_In_Period",
            "MPR",
            "Adherent",
        )
    )


def patient_mpr(valid: DataFrame) -> DataFrame:
    """Medication possession ratio per patient from valid fills.

    Days_In_Period is the whole days from the first to the last fill plus one,
    or the total supply for a single fill; the last fill adds supply but does
    not extend the period.  MPR = min(100, supply / period x 100); adherent
    when MPR >= 80.  The aggregate is sum/min/max/count, all combined map-side,
    so one patient holding a large share of the fills does not pin one task.
    """
    agg = valid.groupBy("Patient_ID").agg(
        F.sum("Days_Supplied").cast("bigint").alias("Total_Days_Supplied"),
        F.min("fill_time").alias("First_Prescription"),
        F.max("fill_time").alias("Last_Prescription"),
        F.count(F.lit(1)).cast("bigint").alias("Prescription_Count"),
    )
    return with_mpr(agg)


def patient_mpr_from_classified(classified: DataFrame) -> DataFrame:
    """:func:`patient_mpr` straight from classified fills, using conditional aggregates.

    Invalid fills are skipped inside the aggregate rather than by a filter,
    so the optimizer has no filter to push below the date parsing (which
    would parse every row twice); patients without a valid fill are dropped
    after the reduction.
    """
    valid = F.col("reject_reason").isNull()
    agg = classified.groupBy("Patient_ID").agg(
        F.sum(F.when(valid, F.col("Days_Supplied"))).cast("bigint").alias("Total_Days_Supplied"),
        F.min(F.when(valid, F.col("fill_time"))).alias("First_Prescription"),
        F.max(F.when(valid, F.col("fill_time"))).alias("Last_Prescription"),
        F.count_if(valid).cast("bigint").alias("Prescription_Count"),
    ).where(F.col("Prescription_Count") > 0)
    return with_mpr(agg)


def patient_month_summary(classified: DataFrame) -> DataFrame:
    """One row per patient and calendar month of dated fills, with their valid-fill figures.

    ``n_dated`` counts current fills with a patient and a parseable date (the
    activity measure of cohorts); the ``valid_*`` figures cover valid fills
    only (the MPR inputs).  Grouping by patient and month combines map-side
    and spreads a patient with a large share of the fills over months, so
    every later step works on small rows.
    """
    valid = F.col("reject_reason").isNull()
    grouped = classified.groupBy("Patient_ID", F.trunc("fill_time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_dated"),
        F.count_if(valid).alias("n_valid"),
        F.sum(F.when(valid, F.col("Days_Supplied"))).alias("valid_days"),
        F.min(F.when(valid, F.col("fill_time"))).alias("valid_first"),
        F.max(F.when(valid, F.col("fill_time"))).alias("valid_last"),
    )
    # Undated fills and fills without a patient form their own groups; drop them after the reduction.
    return grouped.where(F.col("Patient_ID").isNotNull() & F.col("month").isNotNull())


def mpr_columns(total, first, last, count):
    """Days_In_Period, MPR and Adherent from per-patient totals (see :func:`patient_mpr`)."""
    period = F.when(count == 1, total).otherwise(whole_days_between(first, last) + 1).cast("bigint")
    mpr = F.least(F.lit(100.0), total / period * 100)
    return period, mpr, mpr >= ADHERENT_MPR


def with_patient_mpr(summary: DataFrame) -> DataFrame:
    """Attach each patient's whole-history MPR to their patient-month rows (null without valid fills).

    A window per patient over its month rows (a few dozen at most) replaces
    a join back to a per-patient table.  ``new_quarter`` marks the patient's
    first row in each quarter.
    """
    # The ordered window comes first, so that one sort serves both.
    before = F.lag("month").over(Window.partitionBy("Patient_ID").orderBy("month"))
    new_quarter = F.coalesce(F.trunc(before, "quarter") < F.trunc("month", "quarter"), F.lit(True))
    summary = summary.withColumn("new_quarter", new_quarter)
    w = Window.partitionBy("Patient_ID")
    total = F.sum("valid_days").over(w)
    count = F.sum("n_valid").over(w)
    first = F.min("valid_first").over(w)
    last = F.max("valid_last").over(w)
    staged = summary.select("*", total.alias("_total"), count.alias("_count"), first.alias("_first"), last.alias("_last"))
    _, mpr, _ = mpr_columns(F.col("_total"), F.col("_first"), F.col("_last"), F.col("_count"))
    return staged.withColumn("MPR", F.when(F.col("_count") > 0, mpr)).drop("_total", "_count", "_first", "_last")


def refill_gaps(valid: DataFrame) -> DataFrame:
    """Runs of days without supply between a patient's fills: Patient_ID, gap_start, gap_end, gap_days.

    A fill covers ``Days_Supplied`` days from its own.  Fills of one patient and day fold into the longest first, so even
    an account with very many fills sorts no more rows than there are days.
    """
    day = F.to_date("fill_time")
    spans = valid.groupBy("Patient_ID", day.alias("start")).agg(F.max(F.col("Days_Supplied").cast("int")).alias("days"))
    spans = spans.withColumn("last", F.date_add("start", F.col("days") - 1))
    earlier = Window.partitionBy("Patient_ID").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    gaps = spans.withColumn("covered", F.max("last").over(earlier)).where(F.date_diff("start", "covered") > 1)
    return gaps.select(
        "Patient_ID",
        F.date_add("covered", 1).alias("gap_start"),
        F.date_sub("start", 1).alias("gap_end"),
        (F.date_diff("start", "covered") - 1).cast("bigint").alias("gap_days"),
    )
