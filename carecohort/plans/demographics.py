"""Population, segmentation, filter and sampling jobs over the cleaned patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecohort.operators import demographics, sampling
from carecohort.plans import common
from carecohort.plans import sql_common as sql

# Default selection of the population filter job.
DEFAULT_DISEASES = ["Hypertension", "Type 2 Diabetes", "Asthma"]
DEFAULT_REGIONS: list[str] = []
DEFAULT_INSURANCE = ["Medicare", "Medicaid"]


def population_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.population_kpis(common.clean_patients(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.category_counts(common.clean_patients(spark, data_dir))


def demographic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.demographic_counts(common.clean_patients(spark, data_dir))


def demographic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.demographic_rollup(common.clean_patients(spark, data_dir))


def disease_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.disease_overview(common.clean_patients(spark, data_dir))


def age_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.age_by_disease(common.clean_patients(spark, data_dir))


def adherence_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.adherence_by_disease(common.clean_patients(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.segment_profile(common.clean_patients(spark, data_dir), "Disease_Type")


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.segment_shares(common.clean_patients(spark, data_dir), "Physician_ID")


def filter_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.filter_population(
        common.clean_patients(spark, data_dir), DEFAULT_DISEASES, DEFAULT_REGIONS, DEFAULT_INSURANCE
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.filter_options(common.clean_patients(spark, data_dir))


def patient_points(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.clean_patients(spark, data_dir)
    return sampling.patient_points(cleaned, sampling.filter_options(cleaned))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.preview(common.clean_patients(spark, data_dir))


def fixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.fixed_sample(common.clean_patients(spark, data_dir), 1000, 42)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_sample(common.clean_patients(spark, data_dir), 5000, 42)


def adaptive_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.adaptive_sample(common.clean_patients(spark, data_dir), 42)


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.
def _mode_sql(column: str, source: str = "clean_patients", where: str = "TRUE") -> str:
    return (
        f"(SELECT {column} FROM {source} WHERE {column} IS NOT NULL AND {where} GROUP BY 1 "
        f"ORDER BY count(*) DESC, {column} LIMIT 1)"
    )


POPULATION_KPIS_SQL = sql.over_clean(
    f"""SELECT count(*) AS rows, avg(Age) AS mean_age, {_mode_sql('Gender')} AS top_gender,
      count(DISTINCT Disease_Type) AS diseases FROM clean_patients"""
)

CATEGORY_COUNTS_SQL = sql.over_clean(
    """SELECT column_name, value, count, 100 * count / sum(count) OVER (PARTITION BY column_name) AS share_pct,
      CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank
    FROM (SELECT column_name, value, count(*) AS count FROM (
        SELECT 'Region' AS column_name, Region AS value FROM clean_patients UNION ALL
        SELECT 'Gender', Gender FROM clean_patients UNION ALL
        SELECT 'Disease_Type', Disease_Type FROM clean_patients UNION ALL
        SELECT 'Insurance_Type', Insurance_Type FROM clean_patients) WHERE value IS NOT NULL GROUP BY 1, 2)"""
)

DEMOGRAPHIC_COUNTS_SQL = sql.over_clean(
    "SELECT Region, Gender, Insurance_Type, count(*) AS count FROM clean_patients GROUP BY 1, 2, 3"
)

DEMOGRAPHIC_ROLLUP_SQL = sql.over_clean(
    """SELECT CAST(3 - (CASE WHEN grouping(Region) = 1 THEN 1 ELSE 0 END + CASE WHEN grouping(Insurance_Type) = 1 THEN 1 ELSE 0 END
        + CASE WHEN grouping(Gender) = 1 THEN 1 ELSE 0 END) AS INTEGER) AS level,
      Region, Insurance_Type, Gender, count(*) AS count
    FROM clean_patients GROUP BY ROLLUP (Region, Insurance_Type, Gender)"""
)

DISEASE_OVERVIEW_SQL = sql.over_clean(
    """SELECT t.rows, t.diseases, top.top5, top.top5[1] AS leading_disease, 100 * top.lead_k / t.rows AS leading_share,
      t.diseases > 15 AS needs_specialization, t.diseases > 20 AS needs_care_teams
    FROM (SELECT count(*) AS rows, count(DISTINCT Disease_Type) AS diseases FROM clean_patients) t,
      (SELECT list(Disease_Type ORDER BY k DESC, Disease_Type) AS top5, max(k) AS lead_k FROM (
        SELECT Disease_Type, count(*) AS k FROM clean_patients WHERE Disease_Type IS NOT NULL GROUP BY 1
        ORDER BY k DESC, Disease_Type LIMIT 5)) top"""
)

AGE_BY_DISEASE_SQL = sql.over_clean(
    f"""SELECT Disease_Type, {sql.rounded_mean_sql('Age')} AS mean_age, round_even(median(Age) * 10, 0) / 10 AS median_age,
      round_even(stddev_samp(Age) * 10, 0) / 10 AS sd_age,
      (SELECT {sql.rounded_mean_sql('Age')} FROM clean_patients) AS overall_mean_age,
      CASE WHEN avg(Age) IS NULL THEN NULL WHEN {sql.rounded_mean_sql('Age')} >= 65 THEN 'elderly'
           WHEN {sql.rounded_mean_sql('Age')} < 40 THEN 'younger' ELSE 'middle' END AS age_flag
    FROM clean_patients WHERE Disease_Type IS NOT NULL GROUP BY 1"""
)

ADHERENCE_BY_DISEASE_SQL = sql.over_clean(
    f"""SELECT Disease_Type, {sql.rounded_mean_sql('MPR')} AS mean_mpr, round_even(median(MPR) * 10, 0) / 10 AS median_mpr,
      count(MPR) AS mpr_count,
      CASE WHEN count(MPR) = 0 THEN NULL WHEN {sql.rounded_mean_sql('MPR')} < 70 THEN 'problematic'
           WHEN {sql.rounded_mean_sql('MPR')} >= 85 THEN 'well_managed' ELSE 'moderate' END AS flag
    FROM clean_patients WHERE Disease_Type IS NOT NULL GROUP BY 1"""
)


def _segment_sql(by: str) -> str:
    return f"""seg AS (
      SELECT {by} AS Segment, count(DISTINCT Patient_ID) AS Patient_Count,
        {sql.rounded_mean_sql('Age')} AS Avg_Age, round_even(median(Age) * 10, 0) / 10 AS Median_Age
      FROM clean_patients WHERE {by} IS NOT NULL GROUP BY 1),
    g AS (SELECT {by} AS Segment, Gender, row_number() OVER (PARTITION BY {by} ORDER BY count(*) DESC, Gender) AS r
      FROM clean_patients WHERE {by} IS NOT NULL AND Gender IS NOT NULL GROUP BY 1, 2),
    i AS (SELECT {by} AS Segment, Insurance_Type, row_number() OVER (PARTITION BY {by} ORDER BY count(*) DESC, Insurance_Type) AS r
      FROM clean_patients WHERE {by} IS NOT NULL AND Insurance_Type IS NOT NULL GROUP BY 1, 2),
    prof AS (SELECT s.Segment, s.Patient_Count,
        round_even(100 * s.Patient_Count / sum(s.Patient_Count) OVER () * 10, 0) / 10 AS Percentage,
        s.Avg_Age, s.Median_Age, g.Gender AS Dominant_Gender, coalesce(i.Insurance_Type, 'Unknown') AS Common_Insurance,
        CAST(row_number() OVER (ORDER BY s.Patient_Count DESC, s.Segment) AS INTEGER) AS Rank
      FROM seg s LEFT JOIN g ON g.Segment = s.Segment AND g.r = 1 LEFT JOIN i ON i.Segment = s.Segment AND i.r = 1)"""


SEGMENT_PROFILE_SQL = sql.over_clean("SELECT * FROM prof", _segment_sql("Disease_Type"))

SEGMENT_SHARES_SQL = sql.over_clean(
    """SELECT Segment, Patient_Count, Percentage, Rank, CASE WHEN Rank <= 5 THEN Avg_Age END AS Avg_Age,
      CASE WHEN Rank <= 5 THEN Dominant_Gender END AS Dominant_Gender,
      CASE WHEN Rank <= 5 THEN Common_Insurance END AS Common_Insurance FROM prof""",
    _segment_sql("Physician_ID"),
)

FILTER_POPULATION_SQL = sql.over_clean(
    """SELECT * FROM clean_patients WHERE Disease_Type IN ('Hypertension', 'Type 2 Diabetes', 'Asthma')
      AND Insurance_Type IN ('Medicare', 'Medicaid')"""
)

_ORDER_ALL = ", ".join(f"{c} NULLS FIRST" for c in sql.CLEAN_COLUMNS_SQL.split(", "))

_OPTIONS_BODY = f"""ordered AS (SELECT *, row_number() OVER (ORDER BY {_ORDER_ALL}) AS _pos FROM clean_patients),
  firsts AS (
    SELECT 'Disease_Type' AS column_name, Disease_Type AS value, min(_pos) AS p FROM ordered WHERE Disease_Type IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'Region', Region, min(_pos) FROM ordered WHERE Region IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'Insurance_Type', Insurance_Type, min(_pos) FROM ordered WHERE Insurance_Type IS NOT NULL GROUP BY 2),
  options AS (SELECT column_name, value,
      CAST(row_number() OVER (PARTITION BY column_name ORDER BY p) AS INTEGER) AS position FROM firsts)"""

FILTER_OPTIONS_SQL = sql.over_clean(
    """SELECT column_name, value, position,
      CASE column_name WHEN 'Disease_Type' THEN position <= 5 WHEN 'Region' THEN position <= 10 ELSE true END AS selected
    FROM options""",
    _OPTIONS_BODY,
)

PATIENT_POINTS_SQL = sql.over_clean(
    """SELECT Patient_ID, Age, MPR, Disease_Type, Insurance_Type FROM clean_patients
    WHERE Age IS NOT NULL AND MPR IS NOT NULL AND Disease_Type IN (
      SELECT value FROM options WHERE column_name = 'Disease_Type' AND position <= 20)""",
    _OPTIONS_BODY,
)

PREVIEW_SQL = sql.over_clean(
    f"""SELECT CAST(row_number() OVER (ORDER BY {_ORDER_ALL}) AS INTEGER) AS row_no, *
    FROM clean_patients ORDER BY {_ORDER_ALL} LIMIT 20"""
)


def segment_by_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the segments that share the same recorded comorbidities."""
    return demographics.segment_profile(common.clean_patients(spark, data_dir), "Comorbidities")
