"""Per-patient summary joining attributes, fill-derived adherence and recency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.operators.recency import with_days_since_visit
from carecohort.operators.risk import mpr_rule_score


def patient_summary(attributes: DataFrame, mpr: DataFrame, as_of: dt.datetime, overdue_days: int = 180) -> DataFrame:
    """Attributes left-joined to per-patient MPR, with visit recency and an MPR rule score.

    Both sides are one row per patient and hash-partitioned by Patient_ID
    after their aggregations, so the join reuses that partitioning.
    """
    m = mpr.select(
        "Patient_ID", F.col("MPR").alias("derived_mpr"), "Adherent", F.col("Prescription_Count").alias("_rx")
    )
    j = with_days_since_visit(attributes.join(m, "Patient_ID", "left"), as_of, "_d")
    d = F.col("_d")
    return j.select(
        "Patient_ID",
        "Age",
        "Gender",
        "Disease_Type",
        "Insurance_Type",
        "Region",
        F.col("MPR").alias("supplied_mpr"),
        "derived_mpr",
        "Adherent",
        F.col("_rx").alias("Prescription_Count"),
        d.alias("days_since_visit"),
        F.coalesce(d > overdue_days, F.lit(False)).alias("overdue"),
        mpr_rule_score(F.col("derived_mpr")).alias("mpr_risk"),
    )


def care_gaps(summary: DataFrame, adherent: float = 80.0, overdue_days: int = 180) -> DataFrame:
    """Patients with derived MPR under 80 and more than 180 days since their visit; no cap."""
    return summary.where((F.col("derived_mpr") < adherent) & (F.col("days_since_visit") > overdue_days)).select(
        "Patient_ID", "derived_mpr", "days_since_visit", "Disease_Type", "Insurance_Type", "Region"
    )
