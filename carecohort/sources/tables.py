"""Read the patient tables from a folder of Parquet files.

Each table is one Parquet file or folder named ``<table>.parquet``.  Reads are
lazy, so Catalyst pushes column pruning and filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PATIENT_RECORDS = "patient_records"
PRESCRIPTION_FILLS = "prescription_fills"
UPLOAD_LINES = "upload_lines"
UPLOAD_WORKBOOKS = "upload_workbooks"
REGION_COORDS = "region_coords"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw patient-level upload table, one row per uploaded record."""
    return read_table(spark, data_dir, PATIENT_RECORDS)


def prescription_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row of the pharmacy fill feed, resends and restatements included."""
    return read_table(spark, data_dir, PRESCRIPTION_FILLS)


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of uploaded patient CSV files."""
    return read_table(spark, data_dir, UPLOAD_LINES)


def upload_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded .xlsx patient workbooks, one row per upload."""
    return read_table(spark, data_dir, UPLOAD_WORKBOOKS)


def region_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region name to map coordinates lookup."""
    return read_table(spark, data_dir, REGION_COORDS)


def write_parquet(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a table as Parquet, replacing a folder this job owns; the session's compression is the default."""
    df.write.mode("overwrite").parquet(path, compression=compression)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write a table and read it back, which also cuts the lineage behind it."""
    write_parquet(df, path, compression)
    return spark.read.parquet(path)
