"""Jobs over uploaded files: workbooks, the intake of all uploads, and risk scores for newly uploaded patients."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.operators import cleaning, intake, risk
from carecohort.plans import models
from carecohort.schema import PATIENT_COLUMNS
from carecohort.session import new_output_dir
from carecohort.sources import tables, upload_csv, workbooks

log = logging.getLogger(__name__)


def _keep(df: DataFrame, name: str) -> DataFrame:
    return tables.write_and_reload(df.sparkSession, df, new_output_dir(df.sparkSession, name))


def _report_unreadable(parts: DataFrame) -> None:
    """Write the names of the files that are no workbooks, and log where they are."""
    path = new_output_dir(parts.sparkSession, "unreadable_workbooks")
    unreadable = tables.write_and_reload(parts.sparkSession, workbooks.unreadable_files(parts), path)
    if count := unreadable.count():
        log.warning("%d uploaded workbooks can't be opened; their names are in %s", count, path)


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded workbooks into the typed patient table and write it; unreadable files are reported by name."""
    parts = workbooks.open_workbooks(tables.upload_workbooks(spark, data_dir))
    _report_unreadable(parts)
    return _keep(workbooks.ingest_workbooks(parts, workbooks.workbook_headers(parts)), "ingested_workbooks")


def _both(csv: DataFrame, workbook: DataFrame) -> DataFrame:
    return csv.withColumn("source", F.lit("csv")).unionByName(workbook.withColumn("source", F.lit("workbook")))


def upload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade and clean every uploaded CSV file and workbook by itself; writes the cleaned patients with their file's name."""
    lines, uploads = tables.upload_lines(spark, data_dir), tables.upload_workbooks(spark, data_dir)
    parts = workbooks.open_workbooks(uploads)
    _report_unreadable(parts)
    places = workbooks.workbook_headers(parts)
    headers = _keep(_both(upload_csv.csv_headers(lines), places.select("file_name", "name")), "upload_headers")
    rows = _both(upload_csv.ingest_patient_csv(lines).drop("line_no"), workbooks.ingest_workbooks(parts, places).drop("row_no"))
    cleaned = _keep(intake.clean_each_file(rows, headers), "graded_uploads")
    _keep(cleaned.where("kept").select("source", "file_name", *PATIENT_COLUMNS), "cleaned_uploads")
    return intake.intake_report(cleaned, _both(lines.select("file_name"), uploads.select("file_name")), headers)


def score_new_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the non-adherence model on the patient table, keep it, and score the patients of the uploaded CSV files with it."""
    path = new_output_dir(spark, "risk_model")
    risk.fit_forest(models.risk_training_table(spark, data_dir)).write().save(path)
    uploaded = upload_csv.ingest_patient_csv(tables.upload_lines(spark, data_dir)).transform(cleaning.drop_missing_key)
    patients = uploaded.transform(cleaning.fill_defaults).transform(cleaning.null_invalid_age).transform(cleaning.clip_mpr)
    scored = risk.score_patients(PipelineModel.load(path), patients)
    return scored.select(
        "file_name", "line_no", F.col("Patient_ID").alias("patient_id"), F.col("MPR").alias("mpr"), "risk_score", "risk_category"
    )
