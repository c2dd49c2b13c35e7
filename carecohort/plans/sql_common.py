"""DuckDB SQL building blocks for checking the jobs against an independent engine.

Each job with a fully determined result has a ``*_SQL`` constant beside it
that states the result over the raw tables registered as views under their
names.  The fragments here spell out the shared steps (cleaning, current
fills, validation, MPR) once.
"""

from __future__ import annotations

AS_OF_SQL = "TIMESTAMP '2025-01-01 00:00:00'"

DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def parse_ts_sql(expr: str) -> str:
    """Date text to TIMESTAMP under the accepted shapes, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({expr}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime({expr}, '%m/%d/%Y') END)"
    )


def days_between_sql(start: str, end: str) -> str:
    """Whole days from start to end, rounded down."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


def lenient_double_sql(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


_AGE = lenient_double_sql("Age")

CLEAN_PATIENTS_CTE = f"""
dedup_patients AS (SELECT DISTINCT * FROM patient_records),
clean_patients AS (
  SELECT Patient_ID, First_Name, Last_Name, Date_of_Birth,
    CASE WHEN {_AGE} BETWEEN 0 AND 120 THEN {_AGE} END AS Age,
    coalesce(Gender, 'Not Specified') AS Gender,
    Disease_Type,
    coalesce(Comorbidities, 'None Listed') AS Comorbidities,
    coalesce(Insurance_Type, 'Unknown') AS Insurance_Type,
    coalesce(Region, 'Unknown') AS Region,
    coalesce(Diagnosis_Stage, 'Not Documented') AS Diagnosis_Stage,
    Physician_ID,
    CASE WHEN isnan(MPR) THEN NULL WHEN MPR < 0 THEN 0.0 WHEN MPR > 100 THEN 100.0 ELSE MPR END AS MPR,
    Last_Visit_Date, Total_Visits, Most_Common_Visit_Type, Total_Days_Supplied, Prescription_Count
  FROM dedup_patients WHERE Patient_ID IS NOT NULL)"""

PATIENT_ATTRIBUTES_CTE = """
patient_attributes AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Patient_ID ORDER BY
      First_Name ASC NULLS FIRST, Last_Name ASC NULLS FIRST, Date_of_Birth ASC NULLS FIRST,
      Age ASC NULLS FIRST, Gender ASC NULLS FIRST, Disease_Type ASC NULLS FIRST,
      Comorbidities ASC NULLS FIRST, Insurance_Type ASC NULLS FIRST, Region ASC NULLS FIRST,
      Diagnosis_Stage ASC NULLS FIRST, Physician_ID ASC NULLS FIRST, MPR ASC NULLS FIRST,
      Last_Visit_Date ASC NULLS FIRST, Total_Visits ASC NULLS FIRST,
      Most_Common_Visit_Type ASC NULLS FIRST, Total_Days_Supplied ASC NULLS FIRST,
      Prescription_Count ASC NULLS FIRST) AS _rn
    FROM clean_patients) WHERE _rn = 1)"""

_FILL_TIME = parse_ts_sql("Prescription_Date")

FILLS_CTE = f"""
current_fills AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fill_id ORDER BY received_at DESC) AS _rn
    FROM prescription_fills) WHERE _rn = 1),
classified_fills AS (
  SELECT *, {_FILL_TIME} AS fill_time,
    CASE WHEN {_FILL_TIME} IS NULL THEN 'bad_date'
         WHEN Days_Supplied IS NULL OR Days_Supplied <= 0 OR Days_Supplied > 365 THEN 'bad_supply'
         WHEN Patient_ID IS NULL THEN 'no_patient' END AS reject_reason
  FROM current_fills),
valid_fills AS (
  SELECT fill_id, Patient_ID, fill_time, Days_Supplied FROM classified_fills WHERE reject_reason IS NULL),
mpr_base AS (
  SELECT Patient_ID, CAST(sum(Days_Supplied) AS BIGINT) AS Total_Days_Supplied,
    min(fill_time) AS First_Prescription, max(fill_time) AS Last_Prescription,
    count(*) AS Prescription_Count
  FROM valid_fills GROUP BY Patient_ID),
mpr_period AS (
  SELECT *, CASE WHEN Prescription_Count = 1 THEN Total_Days_Supplied
    ELSE {days_between_sql('First_Prescription', 'Last_Prescription')} + 1 END AS Days_In_Period
  FROM mpr_base),
patient_mpr AS (
  SELECT Patient_ID, Total_Days_Supplied, First_Prescription, Last_Prescription, Prescription_Count,
    Days_In_Period, least(100.0, Total_Days_Supplied / Days_In_Period * 100) AS MPR,
    least(100.0, Total_Days_Supplied / Days_In_Period * 100) >= 80 AS Adherent
  FROM mpr_period)"""


def zero_count_if(text: str) -> str:
    """Wrap every ``count_if(...)`` in ``coalesce(..., 0)``: DuckDB gives NULL when no condition is true or false."""
    out, i, token = [], 0, "count_if("
    while True:
        j = text.find(token, i)
        if j < 0 or text[j - len("coalesce("):j] == "coalesce(":
            if j < 0:
                out.append(text[i:])
                return "".join(out)
            out.append(text[i : j + len(token)])
            i = j + len(token)
            continue
        depth, k = 1, j + len(token)
        while depth:
            depth += {"(": 1, ")": -1}.get(text[k], 0)
            k += 1
        out.append(text[i:j] + "coalesce(" + text[j:k] + ", 0)")
        i = k


def with_ctes(*ctes: str, body: str) -> str:
    return zero_count_if("WITH " + ",".join(ctes) + "\n" + body)

VISIT_DAYS = days_between_sql(parse_ts_sql("Last_Visit_Date"), AS_OF_SQL)

CLEAN_COLUMNS_SQL = (
    "Patient_ID, First_Name, Last_Name, Date_of_Birth, Age, Gender, Disease_Type, Comorbidities, "
    "Insurance_Type, Region, Diagnosis_Stage, Physician_ID, MPR, Last_Visit_Date, Total_Visits, "
    "Most_Common_Visit_Type, Total_Days_Supplied, Prescription_Count"
)


def over_clean(body: str, *extra: str) -> str:
    """A statement over the cleaned patients (and any extra CTEs)."""
    return with_ctes(CLEAN_PATIENTS_CTE, *extra, body=body)


def over_fills(body: str, *extra: str) -> str:
    """A statement over current, classified and valid fills and per-patient MPR."""
    return with_ctes(FILLS_CTE, *extra, body=body)


def over_all(body: str) -> str:
    return with_ctes(CLEAN_PATIENTS_CTE, PATIENT_ATTRIBUTES_CTE, FILLS_CTE, body=body)


def rounded_mean_sql(x: str, digits: int = 1) -> str:
    """Mean of non-negative values rounded half to even, in exact integer arithmetic."""
    total = f"sum(CAST(CAST({x} AS DECIMAL(38,10)) * 10000000000 AS HUGEINT))"
    den = f"(count({x}) * CAST({10 ** (10 - digits)} AS HUGEINT))"
    q = f"({total} // {den})"
    r = f"({total} % {den})"
    bump = f"CASE WHEN 2 * {r} > {den} THEN 1 WHEN 2 * {r} = {den} AND {q} % 2 = 1 THEN 1 ELSE 0 END"
    return f"(CASE WHEN count({x}) = 0 THEN NULL ELSE CAST({q} + {bump} AS DOUBLE) / {10 ** digits} END)"
