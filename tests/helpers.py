"""Builders for small hand-made patient and fill tables used by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecohort.schema import FILL_SCHEMA, PATIENT_COLUMNS

RAW_TYPES = {
    "MPR": "double",
    "Total_Visits": "bigint",
    "Total_Days_Supplied": "bigint",
    "Prescription_Count": "bigint",
}


def raw_patients(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A raw patient table (Age as text, like the upload) from partial row dicts."""
    schema = ", ".join(f"{c} {RAW_TYPES.get(c, 'string')}" for c in PATIENT_COLUMNS)
    data = [tuple(r.get(c) for c in PATIENT_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schema)


def fills(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Fill rows of (fill_id, Patient_ID, Prescription_Date, Days_Supplied[, received_at])."""
    import datetime as dt

    out = []
    for r in rows:
        received = r[4] if len(r) > 4 else dt.datetime(2024, 1, 1)
        out.append((r[0], r[1], r[2], r[3], "Cardolex 10 mg", 0, "RX0001", "DR1", received))
    return spark.createDataFrame(out, FILL_SCHEMA)
