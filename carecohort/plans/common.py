"""Building blocks shared by the jobs: cleaned patients, current fills, MPR."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carecohort.operators import cleaning, fills
from carecohort.session import new_output_dir
from carecohort.sources import tables

# Reference time for visit recency in the published jobs.
AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def raw_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.patient_records(spark, data_dir)


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned patient table (lazy)."""
    return cleaning.clean(raw_patients(spark, data_dir))


def stored_clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned patient table, written once for jobs that read it many times."""
    return tables.write_and_reload(spark, clean_patients(spark, data_dir), new_output_dir(spark, "clean_patients"))


def patient_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned attribute row per patient ID, the first in sort order."""
    return cleaning.first_row_per_key(clean_patients(spark, data_dir), "Patient_ID")


# Feed columns the adherence jobs need; other columns are never read for them.
MPR_FILL_COLUMNS = ["fill_id", "received_at", "Patient_ID", "Prescription_Date", "Days_Supplied"]


def current_fills(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest delivery per fill_id from the feed, optionally over a subset of columns.

    Deliveries sharing fill_id and received_at are identical, so reducing a
    projection gives the same values as reducing whole rows, and the scan
    reads only the projected columns.
    """
    feed = tables.prescription_fills(spark, data_dir)
    if columns:
        feed = feed.select(*columns)
    return fills.latest_per_fill(feed)


def classified_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fills with their parsed time and reject reason.

    Dates are parsed after the reduction to one row per fill_id, so the
    parsing runs once per current fill in the parallel reduce tasks.
    """
    return fills.classify_fills(current_fills(spark, data_dir, MPR_FILL_COLUMNS))


def valid_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return fills.valid_fills(classified_fills(spark, data_dir))


def patient_mpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patient fill-derived adherence (lazy)."""
    return fills.patient_mpr_from_classified(classified_fills(spark, data_dir))


def patient_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient-month fill summary with each patient's whole-history MPR attached."""
    return fills.with_patient_mpr(fills.patient_month_summary(classified_fills(spark, data_dir)))
