"""Activity cohorts and time series.

A cohort is an activity period (the month or quarter of a fill), not a
first-seen period.  Fills are first reduced to one row per patient and
month, so joins to per-patient attributes see patient-month rows and a
patient with a large share of the fills cannot skew them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecohort.functions.parsing import parse_datetime

DATE_PRIORITY = ["Last_Visit_Date", "Prescription_Date", "Date_of_Birth", "Visit_Date"]


PERIOD_TYPES = {"month": "Monthly", "quarter": "Quarterly"}


def _period_label(unit: str):
    if unit == "month":
        return F.date_format(F.col("month"), "yyyy-MM")
    if unit == "quarter":
        return F.concat(F.year("month").cast("string"), F.lit("Q"), F.quarter("month").cast("string"))
    raise ValueError(unit)


def cohort_tables(months: DataFrame, attributes: DataFrame, units: tuple[str, ...] = ("month", "quarter")) -> DataFrame:
    """Activity cohorts for several period types in one pass.

    ``months`` is the patient-month summary with MPR attached
    (:func:`carecohort.operators.fills.with_patient_mpr`).  Each patient-month
    row takes the patient's age and then adds to the month and the quarter it
    lies in; a patient active in three months of a quarter counts once there.
    No table of patients and periods is built.  Per period: distinct patients
    and fill-weighted mean age and MPR.  Output: Period_Type, Cohort,
    Patient_Count, Avg_Age, Avg_MPR.
    """
    firsts = {"month": F.lit(True), "quarter": F.col("new_quarter")}
    keys = F.array(*[F.struct(F.lit(PERIOD_TYPES[u]).alias("t"), _period_label(u).alias("c"), firsts[u].alias("first")) for u in units])
    ages = attributes.select("Patient_ID", F.col("Age").alias("_age"))
    aged = months.where(F.col("n_dated") > 0).join(ages, "Patient_ID", "left")
    per = aged.select(F.col("n_dated").alias("n"), F.col("MPR").alias("_mpr"), "_age", F.explode(keys).alias("_k"))
    return per.groupBy(F.col("_k.t").alias("Period_Type"), F.col("_k.c").alias("Cohort")).agg(
        F.count_if("_k.first").cast("bigint").alias("Patient_Count"),
        F.try_divide(F.sum(F.col("n") * F.col("_age")), F.sum(F.when(F.col("_age").isNotNull(), F.col("n")))).alias("Avg_Age"),
        F.try_divide(F.sum(F.col("n") * F.col("_mpr")), F.sum(F.when(F.col("_mpr").isNotNull(), F.col("n")))).alias("Avg_MPR"),
    )


def cohort_table(months: DataFrame, attributes: DataFrame, unit: str, with_mpr: bool = True) -> DataFrame:
    """Cohorts for one period type: Cohort, Patient_Count, Avg_Age (and Avg_MPR)."""
    out = cohort_tables(months, attributes, (unit,)).drop("Period_Type")
    return out if with_mpr else out.drop("Avg_MPR")


def cohort_trends(stacked: DataFrame) -> DataFrame:
    """Stacked cohorts with growth in active patients from the previous observed period of the same type.

    Quarterly rows carry no MPR.
    """
    prev = F.lag("Patient_Count").over(Window.partitionBy("Period_Type").orderBy("Cohort"))
    return stacked.select(
        "Period_Type",
        "Cohort",
        "Patient_Count",
        "Avg_Age",
        F.when(F.col("Period_Type") == "Monthly", F.col("Avg_MPR")).alias("Avg_MPR"),
        (100 * (F.col("Patient_Count") - prev) / prev).alias("Patient_Growth"),
    )


def detect_date_column(df: DataFrame) -> str | None:
    """The date column that drives time-series views, or None.

    Candidates come from the schema; whether a candidate holds date-like
    text is one ``bool_or`` aggregate over all its values, so row order
    does not matter.
    """
    cands = []
    for c in df.columns:
        low = c.lower()
        if ("date" in low and "visit" not in low) or ("birth" in low and "date" in low) or c in DATE_PRIORITY:
            cands.append(c)
    if not cands:
        return None

    def looks(c: str):
        v = F.col(c).cast("string")
        return F.coalesce(F.bool_or(v.contains("-") | v.contains("/") | (F.length(v) >= 8)), F.lit(False))

    row = df.agg(*[looks(c).alias(c) for c in cands]).first()
    ok = [c for c in cands if row[c]]
    for c in DATE_PRIORITY:
        if c in ok:
            return c
    return ok[0] if ok else None


def date_column_frame(df: DataFrame) -> DataFrame:
    """One row with the detected date column's name, or no row."""
    name = detect_date_column(df)
    spark = df.sparkSession
    return spark.createDataFrame([(name,)] if name else [], "date_column string")


def plausible_dates(df: DataFrame, column: str, as_of: dt.datetime) -> DataFrame:
    """Rows whose date parses and is plausible: birth dates 1900..as_of, others 1990..2050."""
    parsed = df.withColumn("_ts", parse_datetime(F.col(column).cast("string")))
    ts = F.col("_ts")
    low = column.lower()
    if "birth" in low:
        lo, hi = dt.datetime(1900, 1, 1), as_of
    else:
        lo, hi = dt.datetime(1990, 1, 1), dt.datetime(2050, 12, 31)
    keep = ts.between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))
    return parsed.where(keep).select("Patient_ID", ts.alias("date_time"))


def activity_timeline(dated: DataFrame) -> DataFrame:
    """Row counts per month, week (Monday) or day, chosen by how many rows there are.

    Monthly above 50 rows, weekly above 20, else daily.  The row count is a
    scalar subquery, so the choice is made inside the one plan.  Fewer than
    two periods give no rows.
    """
    n = dated.agg(F.count(F.lit(1))).scalar()
    gran = F.when(n > 50, "monthly").when(n > 20, "weekly").otherwise("daily")
    t = F.col("date_time")
    start = (
        F.when(n > 50, F.trunc(t, "month"))
        .when(n > 20, F.date_trunc("week", t).cast("date"))
        .otherwise(t.cast("date"))
    )
    g = dated.groupBy(start.alias("period_start"), gran.alias("granularity")).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    periods = g.agg(F.count(F.lit(1))).scalar()
    return g.where(periods >= 2).select("period_start", "granularity", "count")


def visit_cohorts(df: DataFrame) -> DataFrame:
    """Monthly and quarterly cohorts by last visit, for a patient table without fills.

    Each dated row counts in its month and its quarter: distinct patients, the rows' mean age, and the growth in
    patients since the previous period that has a row.
    """
    visits = df.select("Patient_ID", "Age", F.trunc(parse_datetime(F.col("Last_Visit_Date")), "month").alias("month")).where("month is not null")
    keys = F.array(*[F.struct(F.lit(PERIOD_TYPES[u]).alias("t"), _period_label(u).alias("c")) for u in ("month", "quarter")])
    periods = visits.select("Patient_ID", F.col("Age").cast("double").alias("Age"), F.explode(keys).alias("k"))
    cohorts = periods.groupBy(F.col("k.t").alias("Period_Type"), F.col("k.c").alias("Cohort")).agg(
        F.count_distinct("Patient_ID").alias("Patient_Count"), F.avg("Age").alias("Avg_Age")
    )
    before = F.lag("Patient_Count").over(Window.partitionBy("Period_Type").orderBy("Cohort"))
    return cohorts.withColumn("Patient_Growth", 100 * (F.col("Patient_Count") - before) / before)
