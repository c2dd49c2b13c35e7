"""Jobs over the pharmacy fill feed: current fills, validation, per-patient MPR."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.operators import fills
from carecohort.plans import common
from carecohort.plans import sql_common as sql
from carecohort.session import new_output_dir
from carecohort.sources import tables


def fill_upsert(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Merge the feed's deliveries into the ``current`` fill table, if there is one, and write the result."""
    deliveries = tables.prescription_fills(spark, data_dir)
    merged = fills.merge_fills(current, deliveries)
    return tables.write_and_reload(spark, merged, new_output_dir(spark, "current_fills"))


def fill_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current fills; rejected fills are written to quarantine, whole and with their reason, beside their counts."""
    classified = fills.classify_fills(common.current_fills(spark, data_dir))
    base = new_output_dir(spark, "fill_validation")
    classified = tables.write_and_reload(spark, classified, f"{base}/classified")
    tables.write_parquet(fills.rejected_fills(classified), f"{base}/quarantine")
    tables.write_parquet(fills.reject_counts(classified), f"{base}/reject_counts")
    return fills.valid_fills(classified)


def fill_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected current fills per reason."""
    return fills.reject_counts(common.classified_fills(spark, data_dir))


def patient_mpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive per-patient MPR from valid fills and write the adherence table."""
    mpr = common.patient_mpr(spark, data_dir)
    return tables.write_and_reload(spark, mpr, new_output_dir(spark, "patient_mpr"))


def monthly_mpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-weighted mean of the patients' derived MPR per dispensing month.

    Built from the patient-month summary: one pass over the fills, and the
    walk-in account's share of fills is spread over months before any
    per-patient step.
    """
    pm = common.patient_months(spark, data_dir).where(F.col("n_valid") > 0)
    return pm.groupBy("month").agg(
        F.sum("n_valid").cast("bigint").alias("fills"),
        (F.sum(F.col("n_valid") * F.col("MPR")) / F.sum("n_valid")).alias("mean_mpr"),
    ).select(F.col("month").cast("date"), "fills", "mean_mpr")


def approx_monthly_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dispensing month: exact valid-fill count and a HyperLogLog estimate of distinct patients.

    The sketch runs over the patient-month summary (one row per patient and
    month with a valid fill), so sketches stay small and merge map-side.
    """
    pm = fills.patient_month_summary(common.classified_fills(spark, data_dir)).where(F.col("n_valid") > 0)
    return (
        pm.groupBy("month")
        .agg(
            F.sum("n_valid").cast("bigint").alias("fills"),
            F.approx_count_distinct("Patient_ID", 0.01).cast("bigint").alias("patients_approx"),
        )
        .select(F.col("month").cast("date"), "fills", "patients_approx")
    )


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.
FILL_UPSERT_SQL = sql.over_fills("SELECT * FROM current_fills")

FILL_VALIDATION_SQL = sql.over_fills("SELECT * FROM valid_fills")

FILL_REJECT_COUNTS_SQL = sql.over_fills(
    """SELECT r.reason, count(c.reject_reason) AS count
    FROM (VALUES ('bad_date'), ('bad_supply'), ('no_patient')) AS r(reason)
    LEFT JOIN classified_fills c ON c.reject_reason = r.reason GROUP BY r.reason"""
)

PATIENT_MPR_SQL = sql.over_fills("SELECT * FROM patient_mpr")

MONTHLY_MPR_SQL = sql.over_fills(
    """SELECT CAST(date_trunc('month', v.fill_time) AS DATE) AS month, count(*) AS fills, avg(m.MPR) AS mean_mpr
    FROM valid_fills v JOIN patient_mpr m USING (Patient_ID) GROUP BY 1"""
)


def refill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a patient had no medication supply between fills."""
    return fills.refill_gaps(common.valid_fills(spark, data_dir))
