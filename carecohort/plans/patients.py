"""Jobs over the patient-level table: cleaning, its report, attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecohort.operators import cleaning
from carecohort.plans import common
from carecohort.plans import sql_common as sql
from carecohort.session import new_output_dir
from carecohort.sources import tables


def clean_patient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the patient records and write the cleaned table; returns the written rows."""
    cleaned = common.clean_patients(spark, data_dir)
    return tables.write_and_reload(spark, cleaned, new_output_dir(spark, "clean_patients"))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row account of what cleaning removed, filled and corrected."""
    return cleaning.cleaning_report(common.raw_patients(spark, data_dir))


def patient_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per patient ID; repeated IDs keep the row that sorts first."""
    return common.patient_attributes(spark, data_dir)


def before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw against cleaned row and column counts."""
    return cleaning.before_after(common.raw_patients(spark, data_dir))


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as CSV with a header; returns the files read back."""
    from carecohort.schema import CLEAN_PATIENT_SCHEMA
    from carecohort.sources import csv_export

    cleaned = common.clean_patients(spark, data_dir)
    path = new_output_dir(spark, "clean_patients_csv")
    csv_export.write_csv(cleaned, path)
    return csv_export.read_csv(spark, path, CLEAN_PATIENT_SCHEMA)


def ingest_patient_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded CSV lines into a typed patient table and write it."""
    from carecohort.sources import upload_csv

    typed = upload_csv.ingest_patient_csv(tables.upload_lines(spark, data_dir))
    return tables.write_and_reload(spark, typed, new_output_dir(spark, "ingested_patients"))


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.
CLEAN_PATIENT_TABLE_SQL = sql.over_clean("SELECT * FROM clean_patients")

CLEANING_REPORT_SQL = sql.with_ctes(
    f"""dist AS (SELECT *, count(*) AS _n FROM patient_records GROUP BY ALL),
    kept AS (SELECT * FROM dist WHERE Patient_ID IS NOT NULL)""",
    body=f"""SELECT
      (SELECT CAST(sum(_n) AS BIGINT) FROM dist) AS rows_before,
      CAST(18 AS BIGINT) AS columns_before,
      (SELECT CAST(sum(_n) - count(*) AS BIGINT) FROM dist) AS duplicates_removed,
      (SELECT count(*) FROM dist WHERE Patient_ID IS NULL) AS missing_id_removed,
      (SELECT count(*) FROM kept WHERE Insurance_Type IS NULL) AS insurance_filled,
      (SELECT count(*) FROM kept WHERE Region IS NULL) AS region_filled,
      (SELECT count(*) FROM kept WHERE Gender IS NULL) AS gender_filled,
      (SELECT count(*) FROM kept WHERE Comorbidities IS NULL) AS comorbidities_filled,
      (SELECT count(*) FROM kept WHERE Diagnosis_Stage IS NULL) AS stage_filled,
      (SELECT count(*) FROM kept WHERE NOT ({sql.lenient_double_sql('Age')} BETWEEN 0 AND 120)) AS invalid_ages,
      (SELECT count(*) FROM kept WHERE NOT isnan(MPR) AND (MPR < 0 OR MPR > 100)) AS invalid_mprs,
      (SELECT count(*) FROM kept) AS rows_after,
      CAST(18 AS BIGINT) AS columns_after""",
)

PATIENT_ATTRIBUTES_SQL = sql.with_ctes(
    sql.CLEAN_PATIENTS_CTE, sql.PATIENT_ATTRIBUTES_CTE, body="SELECT * FROM patient_attributes"
)

BEFORE_AFTER_SQL = sql.over_clean(
    """SELECT (SELECT count(*) FROM patient_records) AS raw_rows,
      (SELECT count(*) FROM clean_patients) AS clean_rows,
      (SELECT count(*) FROM patient_records) - (SELECT count(*) FROM clean_patients) AS rows_removed,
      CAST(18 AS BIGINT) AS columns, CAST(5 AS BIGINT) AS numeric_columns"""
)

EXPORT_CLEAN_CSV_SQL = CLEAN_PATIENT_TABLE_SQL


def cleaning_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded patient record beside its cleaned values."""
    return cleaning.cleaning_comparison(common.raw_patients(spark, data_dir))
