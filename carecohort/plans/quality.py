"""Data-quality jobs over the raw and cleaned patient tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecohort.operators import quality, sampling
from carecohort.plans import common
from carecohort.plans import sql_common as sql
from carecohort.session import new_output_dir
from carecohort.sources import tables


def schema_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.schema_recommendation(common.raw_patients(spark, data_dir))


def narrow_patient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw patient table in its recommended types; returns the figures of the written columns."""
    narrow = quality.narrow_types(common.raw_patients(spark, data_dir))
    return quality.column_figures(tables.write_and_reload(spark, narrow, new_output_dir(spark, "narrow_patients")))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_by_column(common.raw_patients(spark, data_dir))


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_stats(common.raw_patients(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(common.clean_patients(spark, data_dir))


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.completeness(common.clean_patients(spark, data_dir))


def validity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validity_score(common.clean_patients(spark, data_dir))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_score(common.clean_patients(spark, data_dir))


def quality_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_level(common.raw_patients(spark, data_dir))


def missing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value pattern of a reproducible 1,000-row sample of the raw table."""
    sample = sampling.fixed_sample(common.raw_patients(spark, data_dir), 1000, 42)
    return quality.missing_matrix(sample)


def categorical_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.categorical_balance(common.clean_patients(spark, data_dir))


def numeric_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.numeric_skewness(common.clean_patients(spark, data_dir))


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.clean_patients(spark, data_dir)
    return quality.quality_alerts(quality.categorical_balance(cleaned), quality.numeric_skewness(cleaned))


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.
_RAW_COLUMNS = [
    ("Patient_ID", "string"), ("First_Name", "string"), ("Last_Name", "string"), ("Date_of_Birth", "string"),
    ("Age", "string"), ("Gender", "string"), ("Disease_Type", "string"), ("Comorbidities", "string"),
    ("Insurance_Type", "string"), ("Region", "string"), ("Diagnosis_Stage", "string"), ("Physician_ID", "string"),
    ("MPR", "double"), ("Last_Visit_Date", "string"), ("Total_Visits", "bigint"),
    ("Most_Common_Visit_Type", "string"), ("Total_Days_Supplied", "bigint"), ("Prescription_Count", "bigint"),
]


def _missing(c: str, t: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if t == "double" else f"({c} IS NULL)"


SCHEMA_RECOMMENDATION_SQL = "SELECT column_name, current_type, recommended_type FROM (" + " UNION ALL ".join(
    "(" + (
        f"""SELECT {i} AS pos, '{c}' AS column_name, 'bigint' AS current_type,
        CASE WHEN min({c}) IS NULL THEN 'bigint' WHEN min({c}) > -128 AND max({c}) < 127 THEN 'tinyint'
             WHEN min({c}) > -32768 AND max({c}) < 32767 THEN 'smallint'
             WHEN min({c}) > -2147483648 AND max({c}) < 2147483647 THEN 'int' ELSE 'bigint' END AS recommended_type
        FROM patient_records"""
        if t == "bigint"
        else (
            f"""SELECT {i} AS pos, '{c}' AS column_name, 'string' AS current_type,
            CASE WHEN (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)) / count(*) < 0.5
                 THEN 'category' ELSE 'string' END AS recommended_type FROM patient_records"""
            if t == "string"
            else f"SELECT {i} AS pos, '{c}' AS column_name, 'double' AS current_type, 'double' AS recommended_type"
        )
    ) + ")"
    for i, (c, t) in enumerate(_RAW_COLUMNS)
) + ") ORDER BY pos"

NARROW_PATIENT_TABLE_SQL = (
    f"""SELECT column_name, replace(recommended_type, 'category', 'string') AS stored_type, f.* EXCLUDE (name)
    FROM ({SCHEMA_RECOMMENDATION_SQL}) JOIN ("""
    + " UNION ALL ".join(
        f"""SELECT '{c}' AS name, count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values,
        {f"min({c})" if t == "bigint" else "CAST(NULL AS BIGINT)"} AS min_value,
        {f"max({c})" if t == "bigint" else "CAST(NULL AS BIGINT)"} AS max_value FROM patient_records"""
        for c, t in _RAW_COLUMNS
    )
    + ") f ON f.name = column_name"
)

MISSING_BY_COLUMN_SQL = "SELECT column_name, missing_count, missing_pct FROM (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count_if({_missing(c, t)}) AS missing_count,
        100 * count_if({_missing(c, t)}) / count(*) AS missing_pct FROM patient_records"""
    for c, t in _RAW_COLUMNS
) + ") WHERE missing_count > 0"

DUPLICATE_STATS_SQL = """SELECT count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_records)) AS duplicate_rows,
  100 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_records))) / count(*) AS duplicate_pct,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT Patient_ID FROM patient_records)) AS duplicate_ids
FROM patient_records"""

_CLEAN_TYPES = [(c, "double" if c in ("Age", "MPR") else t) for c, t in _RAW_COLUMNS]

_CELL_NULLS = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c, _ in _CLEAN_TYPES)

COMPLETENESS_SQL = sql.over_clean(
    f"""SELECT count(*) * 18 AS cells, CAST(coalesce(sum({_CELL_NULLS}), 0) AS BIGINT) AS null_cells,
      100 * (1 - sum({_CELL_NULLS}) / (count(*) * 18)) AS completeness,
      100 - 100 * (1 - sum({_CELL_NULLS}) / (count(*) * 18)) AS missing_pct FROM clean_patients"""
)

_CHECKS = "CAST(Age IS NOT NULL AS BIGINT) + CAST(Date_of_Birth IS NOT NULL AS BIGINT) + CAST(Last_Visit_Date IS NOT NULL AS BIGINT)"
_ISSUES = (
    "coalesce(CAST(NOT (Age BETWEEN 0 AND 120) AS BIGINT), 0)"
    f" + CAST(Date_of_Birth IS NOT NULL AND {sql.parse_ts_sql('Date_of_Birth')} IS NULL AS BIGINT)"
    f" + CAST(Last_Visit_Date IS NOT NULL AND {sql.parse_ts_sql('Last_Visit_Date')} IS NULL AS BIGINT)"
)

VALIDITY_SCORE_SQL = sql.over_clean(
    f"""SELECT CAST(coalesce(sum({_CHECKS}), 0) AS BIGINT) AS checks, CAST(coalesce(sum({_ISSUES}), 0) AS BIGINT) AS issues,
      CASE WHEN coalesce(sum({_CHECKS}), 0) = 0 THEN 100.0 ELSE 100 * (1 - sum({_ISSUES}) / sum({_CHECKS})) END
        AS validity_score FROM clean_patients"""
)

QUALITY_SCORE_SQL = sql.over_clean(
    f"""SELECT completeness, duplicate_pct, validity,
      0.6 * completeness + 0.2 * (100 - duplicate_pct) + 0.2 * validity AS quality_score,
      CASE WHEN 0.6 * completeness + 0.2 * (100 - duplicate_pct) + 0.2 * validity > 80 THEN 'Excellent'
           WHEN 0.6 * completeness + 0.2 * (100 - duplicate_pct) + 0.2 * validity > 60 THEN 'Needs Review'
           ELSE 'Poor Quality' END AS quality_label
    FROM (SELECT 100 * (1 - sum({_CELL_NULLS}) / (count(*) * 18)) AS completeness,
        100 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_patients))) / count(*) AS duplicate_pct,
        CASE WHEN sum({_CHECKS}) = 0 THEN 100.0 ELSE 100 * (1 - sum({_ISSUES}) / sum({_CHECKS})) END AS validity
      FROM clean_patients)"""
)

_RAW_MISSING = " + ".join(f"CAST({_missing(c, t)} AS BIGINT)" for c, t in _RAW_COLUMNS)
_CRIT_MISSING = " + ".join(f"CAST({_missing(c, t)} AS BIGINT)" for c, t in _RAW_COLUMNS if c in ("Patient_ID", "Age", "Gender"))

QUALITY_LEVEL_SQL = f"""SELECT missing_pct, critical_missing_pct,
  CASE WHEN missing_pct < 5 AND critical_missing_pct < 1 THEN 'high_quality'
       WHEN missing_pct < 15 AND critical_missing_pct < 5 THEN 'moderate_quality' ELSE 'low_quality' END AS quality_level
FROM (SELECT 100 * sum({_RAW_MISSING}) / (count(*) * 18) AS missing_pct,
        100 * sum({_CRIT_MISSING}) / (count(*) * 3) AS critical_missing_pct FROM patient_records)"""

_BALANCE_BODY = """long AS (
    SELECT 'Disease_Type' AS c, Disease_Type AS v FROM clean_patients UNION ALL
    SELECT 'Insurance_Type', Insurance_Type FROM clean_patients UNION ALL
    SELECT 'Region', Region FROM clean_patients UNION ALL
    SELECT 'Gender', Gender FROM clean_patients UNION ALL
    SELECT 'Diagnosis_Stage', Diagnosis_Stage FROM clean_patients),
  counts AS (SELECT c, v, count(*) AS k FROM long WHERE v IS NOT NULL GROUP BY 1, 2),
  ranked AS (SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY k DESC, v) AS rank,
      100 * k / sum(k) OVER (PARTITION BY c) AS share_pct, count(*) OVER (PARTITION BY c) AS categories FROM counts),
  balance AS (SELECT c AS column_name, CAST(rank AS INTEGER) AS rank, v AS value, share_pct, categories,
      max(CASE WHEN rank = 1 THEN share_pct END) OVER (PARTITION BY c) AS largest_share FROM ranked)"""

CATEGORICAL_BALANCE_SQL = sql.over_clean(
    """SELECT column_name, rank, value, share_pct, categories, largest_share,
      CASE WHEN largest_share > 80 THEN 'Highly Imbalanced' WHEN largest_share > 60 THEN 'Moderately Imbalanced'
           ELSE 'Well Balanced' END AS balance_label FROM balance WHERE rank <= 3""",
    _BALANCE_BODY,
)

_SKEW_BODY = """vals AS (
    SELECT 'Age' AS column_name, Age AS x FROM clean_patients UNION ALL
    SELECT 'MPR', MPR FROM clean_patients UNION ALL
    SELECT 'Total_Days_Supplied', CAST(Total_Days_Supplied AS DOUBLE) FROM clean_patients),
  m AS (SELECT column_name, count(x) AS n, avg(x) AS mean, median(x) AS median FROM vals GROUP BY 1),
  mom AS (SELECT v.column_name, avg((x - mean) * (x - mean)) AS m2, avg((x - mean) * (x - mean) * (x - mean)) AS m3
    FROM vals v JOIN m USING (column_name) WHERE x IS NOT NULL GROUP BY 1),
  skew AS (SELECT m.column_name, m.n,
      CASE WHEN m.n < 3 THEN NULL WHEN mom.m2 = 0 THEN 0.0
           ELSE sqrt(m.n * (m.n - 1)) / (m.n - 2) * mom.m3 / pow(mom.m2, 1.5) END AS skewness, m.mean, m.median
    FROM m JOIN mom USING (column_name))"""

NUMERIC_SKEWNESS_SQL = sql.over_clean(
    """SELECT column_name, n, skewness, mean, median,
      CASE WHEN abs(skewness) > 1 THEN 'Highly ' || CASE WHEN skewness > 0 THEN 'Right Skewed' ELSE 'Left Skewed' END
           WHEN abs(skewness) > 0.5 THEN 'Moderately ' || CASE WHEN skewness > 0 THEN 'Right Skewed' ELSE 'Left Skewed' END
           ELSE 'Approximately Normal' END AS shape FROM skew""",
    _SKEW_BODY,
)

QUALITY_ALERTS_SQL = sql.over_clean(
    """SELECT column_name, 'imbalance' AS alert_type, largest_share AS value, CAST(NULL AS VARCHAR) AS direction
      FROM balance WHERE rank = 1 AND largest_share > 80
    UNION ALL
    SELECT column_name, 'skewness', skewness, CASE WHEN skewness > 0 THEN 'Right' ELSE 'Left' END
      FROM skew WHERE abs(skewness) > 1""",
    _BALANCE_BODY,
    _SKEW_BODY,
)

COLUMN_PROFILE_SQL = sql.over_clean(
    "SELECT column_name, data_type, null_count, null_pct, distinct_count, distinct_pct, mode FROM ("
    + " UNION ALL ".join(
        f"""SELECT {i} AS pos, '{c}' AS column_name, '{t}' AS data_type, count_if({c} IS NULL) AS null_count,
          100 * count_if({c} IS NULL) / count(*) AS null_pct, count(DISTINCT {c}) AS distinct_count,
          100 * count(DISTINCT {c}) / count(*) AS distinct_pct,
          coalesce((SELECT CAST({c} AS VARCHAR) FROM clean_patients WHERE {c} IS NOT NULL GROUP BY {c}
            ORDER BY count(*) DESC, {c} LIMIT 1), 'N/A') AS mode FROM clean_patients"""
        for i, (c, t) in enumerate(_CLEAN_TYPES)
    )
    + ") ORDER BY pos"
)
