"""Column names and types of the patient tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the patient-level upload table, in table order.
PATIENT_COLUMNS = [
    "Patient_ID",
    "First_Name",
    "Last_Name",
    "Date_of_Birth",
    "Age",
    "Gender",
    "Disease_Type",
    "Comorbidities",
    "Insurance_Type",
    "Region",
    "Diagnosis_Stage",
    "Physician_ID",
    "MPR",
    "Last_Visit_Date",
    "Total_Visits",
    "Most_Common_Visit_Type",
    "Total_Days_Supplied",
    "Prescription_Count",
]

# Types of the cleaned patient table.
CLEAN_PATIENT_SCHEMA = T.StructType(
    [
        T.StructField(name, typ, True)
        for name, typ in [
            ("Patient_ID", T.StringType()),
            ("First_Name", T.StringType()),
            ("Last_Name", T.StringType()),
            ("Date_of_Birth", T.StringType()),
            ("Age", T.DoubleType()),
            ("Gender", T.StringType()),
            ("Disease_Type", T.StringType()),
            ("Comorbidities", T.StringType()),
            ("Insurance_Type", T.StringType()),
            ("Region", T.StringType()),
            ("Diagnosis_Stage", T.StringType()),
            ("Physician_ID", T.StringType()),
            ("MPR", T.DoubleType()),
            ("Last_Visit_Date", T.StringType()),
            ("Total_Visits", T.LongType()),
            ("Most_Common_Visit_Type", T.StringType()),
            ("Total_Days_Supplied", T.LongType()),
            ("Prescription_Count", T.LongType()),
        ]
    ]
)

# Numeric measures of the cleaned patient table, in table order.
NUMERIC_COLUMNS = ["Age", "MPR", "Total_Visits", "Total_Days_Supplied", "Prescription_Count"]

# Columns of the pharmacy fill feed, in table order.
FILL_COLUMNS = [
    "fill_id",
    "Patient_ID",
    "Prescription_Date",
    "Days_Supplied",
    "Medication",
    "Refill_Number",
    "Pharmacy_ID",
    "Physician_ID",
    "received_at",
]

FILL_SCHEMA = T.StructType(
    [
        T.StructField("fill_id", T.LongType(), True),
        T.StructField("Patient_ID", T.StringType(), True),
        T.StructField("Prescription_Date", T.StringType(), True),
        T.StructField("Days_Supplied", T.LongType(), True),
        T.StructField("Medication", T.StringType(), True),
        T.StructField("Refill_Number", T.LongType(), True),
        T.StructField("Pharmacy_ID", T.StringType(), True),
        T.StructField("Physician_ID", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

# Default category fills applied by cleaning; Disease_Type is left as is.
DEFAULT_FILLS = {
    "Insurance_Type": "Unknown",
    "Region": "Unknown",
    "Gender": "Not Specified",
    "Comorbidities": "None Listed",
    "Diagnosis_Stage": "Not Documented",
}

# pandas' default missing-value tokens, read as null in uploaded CSV text.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]
