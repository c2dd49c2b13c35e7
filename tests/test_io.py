"""CSV ingest of uploaded lines and CSV export round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from carecohort.operators import cleaning
from carecohort.schema import CLEAN_PATIENT_SCHEMA, MISSING_TOKENS, PATIENT_COLUMNS
from carecohort.session import checkpoint_dir
from carecohort.sources import csv_export, tables, upload_csv
from tests.conftest import data_root
from tests.helpers import raw_patients

HEADER = ",".join(PATIENT_COLUMNS)
SHORT_HEADER = ",".join(c if c != "Prescription_Count" else "Total_Prescriptions" for c in PATIENT_COLUMNS if c not in ("First_Name", "Last_Name", "Date_of_Birth"))


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_ingest_quotes_tokens_and_headers(spark):
    # Made-up upload lines for the test: a quoted comma, a doubled quote, spaces kept, tokens as null.
    full = [
        ("f1.csv", 0, HEADER),
        ("f1.csv", 1, 'PT1,Ann,"O""Neil",1980-01-02, 57 ,Female,Asthma,"Asthma; Obesity",Medicare,"Harrow Bay, North",Early,DR1,84.9,2024-01-02,5,Wellness,540,9'),
        ("f1.csv", 1, 'PT1,Ann,"O""Neil",1980-01-02, 57 ,Female,Asthma,"Asthma; Obesity",Medicare,"Harrow Bay, North",Early,DR1,84.9,2024-01-02,5,Wellness,540,9'),
        ("f1.csv", 2, "PT2,NA,None,#N/A,fifty, Male,,NULL,n/a,-nan,<NA>,DR2,1.#QNAN,,#NA,N/A,-1.#IND,null"),
        ("f2.csv", 0, SHORT_HEADER),
        ("f2.csv", 1, "PT3,4 5,M,Flu,None,Medicaid,Eastholm,Late,DR3,-5.5,3/7/2023,12,Telehealth,30,3"),
    ]
    out = {(r["file_name"], r["line_no"]): r for r in upload_csv.ingest_patient_csv(_lines(spark, full)).collect()}
    assert len(out) == 3
    a = out[("f1.csv", 1)]
    assert (a["Last_Name"], a["Region"], a["Comorbidities"], a["Age"], a["MPR"]) == ("O\"Neil", "Harrow Bay, North", "Asthma; Obesity", 57.0, 84.9)
    assert (a["Total_Visits"], a["Total_Days_Supplied"], a["Prescription_Count"]) == (5, 540, 9)
    b = out[("f1.csv", 2)]
    assert all(b[c] is None for c in ["First_Name", "Last_Name", "Date_of_Birth", "Age", "Disease_Type", "Comorbidities",
                                       "Insurance_Type", "Region", "Diagnosis_Stage", "MPR", "Last_Visit_Date", "Total_Visits",
                                       "Most_Common_Visit_Type", "Total_Days_Supplied", "Prescription_Count"])
    assert b["Gender"] == " Male"
    c = out[("f2.csv", 1)]
    assert (c["First_Name"], c["Date_of_Birth"], c["Age"], c["Gender"], c["Comorbidities"]) == (None, None, None, "M", None)
    assert (c["Prescription_Count"], c["MPR"], c["Last_Visit_Date"]) == (3, -5.5, "3/7/2023")


def test_every_missing_token_is_null(spark):
    rows = [("f.csv", 0, "Patient_ID,Gender")] + [("f.csv", i + 1, f"P{i},{t}") for i, t in enumerate(MISSING_TOKENS)]
    got = upload_csv.ingest_patient_csv(_lines(spark, rows)).select("Gender").collect()
    assert len(got) == len(MISSING_TOKENS) and all(r["Gender"] is None for r in got)


def test_ingest_covers_every_upload_line(spark):
    lines = tables.upload_lines(spark, f"{data_root()}/sf0.01")
    expected = lines.where(F.col("line_no") > 0).select("file_name", "line_no").distinct().count()
    assert upload_csv.ingest_patient_csv(lines).count() == expected


def test_export_round_trip(spark):
    # Made-up rows for the test: commas, quotes, an empty string, spaces and nulls.
    raw = raw_patients(spark, [
        {"Patient_ID": "a", "First_Name": 'Jo "JJ"', "Region": "Harrow Bay, North", "Age": "40", "MPR": 81.5, "Total_Visits": 3},
        {"Patient_ID": "b", "First_Name": "", "Last_Name": " pad ", "Comorbidities": "x\ny"},
        {"Patient_ID": "c"},
    ])
    cleaned = cleaning.clean(raw)
    path = f"{checkpoint_dir(spark)}/test-csv/{uuid.uuid4().hex}"
    csv_export.write_csv(cleaned, path)
    back = csv_export.read_csv(spark, path, CLEAN_PATIENT_SCHEMA)
    def key(r):
        return tuple(str(x) for x in r)

    assert sorted(map(tuple, back.collect()), key=key) == sorted(map(tuple, cleaned.collect()), key=key)
    header = spark.read.text(path).where(F.col("value").startswith("Patient_ID")).first()["value"]
    assert header == ",".join(PATIENT_COLUMNS)
