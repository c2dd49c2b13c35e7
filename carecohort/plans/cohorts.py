"""Cohort and time-series jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecohort.operators import cohorts
from carecohort.plans import common
from carecohort.plans import sql_common as sql


def monthly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_table(common.patient_months(spark, data_dir), common.patient_attributes(spark, data_dir), "month")


def quarterly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_table(
        common.patient_months(spark, data_dir), common.patient_attributes(spark, data_dir), "quarter", with_mpr=False
    )


def cohort_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and quarterly cohorts from one pass over the fills, with growth per period type."""
    stacked = cohorts.cohort_tables(common.patient_months(spark, data_dir), common.patient_attributes(spark, data_dir))
    return cohorts.cohort_trends(stacked)


def detect_date_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.date_column_frame(common.clean_patients(spark, data_dir))


def plausible_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.clean_patients(spark, data_dir)
    column = cohorts.detect_date_column(cleaned) or "Last_Visit_Date"
    return cohorts.plausible_dates(cleaned, column, common.AS_OF)


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.activity_timeline(plausible_dates(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.
_COHORT_FILLS = """cohort_fills AS (SELECT c.Patient_ID, c.fill_time, a.Age, m.MPR FROM classified_fills c
    LEFT JOIN patient_attributes a USING (Patient_ID) LEFT JOIN patient_mpr m USING (Patient_ID)
    WHERE c.Patient_ID IS NOT NULL AND c.fill_time IS NOT NULL)"""

_MONTHLY = """SELECT strftime(fill_time, '%Y-%m') AS Cohort, count(DISTINCT Patient_ID) AS Patient_Count,
      avg(Age) AS Avg_Age, avg(MPR) AS Avg_MPR FROM cohort_fills GROUP BY 1"""
_QUARTERLY = """SELECT CAST(year(fill_time) AS VARCHAR) || 'Q' || CAST(quarter(fill_time) AS VARCHAR) AS Cohort,
      count(DISTINCT Patient_ID) AS Patient_Count, avg(Age) AS Avg_Age FROM cohort_fills GROUP BY 1"""

MONTHLY_COHORTS_SQL = sql.with_ctes(
    sql.CLEAN_PATIENTS_CTE, sql.PATIENT_ATTRIBUTES_CTE, sql.FILLS_CTE, _COHORT_FILLS, body=_MONTHLY
)

QUARTERLY_COHORTS_SQL = sql.with_ctes(
    sql.CLEAN_PATIENTS_CTE, sql.PATIENT_ATTRIBUTES_CTE, sql.FILLS_CTE, _COHORT_FILLS, body=_QUARTERLY
)

COHORT_TRENDS_SQL = sql.with_ctes(
    sql.CLEAN_PATIENTS_CTE,
    sql.PATIENT_ATTRIBUTES_CTE,
    sql.FILLS_CTE,
    _COHORT_FILLS,
    f"""stacked AS (SELECT 'Monthly' AS Period_Type, * FROM ({_MONTHLY})
      UNION ALL SELECT 'Quarterly', Cohort, Patient_Count, Avg_Age, CAST(NULL AS DOUBLE) FROM ({_QUARTERLY}))""",
    body="""SELECT Period_Type, Cohort, Patient_Count, Avg_Age, Avg_MPR,
      100 * (Patient_Count - lag(Patient_Count) OVER w) / lag(Patient_Count) OVER w AS Patient_Growth
    FROM stacked WINDOW w AS (PARTITION BY Period_Type ORDER BY Cohort)""",
)

DETECT_DATE_COLUMN_SQL = sql.over_clean(
    """SELECT 'Last_Visit_Date' AS date_column FROM clean_patients
    WHERE Last_Visit_Date LIKE '%-%' OR Last_Visit_Date LIKE '%/%' OR length(Last_Visit_Date) >= 8 LIMIT 1"""
)

_PLAUSIBLE = f"""plausible AS (SELECT Patient_ID, {sql.parse_ts_sql('Last_Visit_Date')} AS date_time FROM clean_patients
    WHERE {sql.parse_ts_sql('Last_Visit_Date')} BETWEEN TIMESTAMP '1990-01-01' AND TIMESTAMP '2050-12-31')"""

PLAUSIBLE_DATES_SQL = sql.over_clean("SELECT * FROM plausible", _PLAUSIBLE)

ACTIVITY_TIMELINE_SQL = sql.over_clean(
    """SELECT period_start, granularity, count FROM (
      SELECT CAST(CASE WHEN n > 50 THEN date_trunc('month', date_time) WHEN n > 20 THEN date_trunc('week', date_time)
               ELSE date_trunc('day', date_time) END AS DATE) AS period_start,
        CASE WHEN n > 50 THEN 'monthly' WHEN n > 20 THEN 'weekly' ELSE 'daily' END AS granularity, count(*) AS count
      FROM plausible, (SELECT count(*) AS n FROM plausible) GROUP BY 1, 2)
    WHERE (SELECT count(*) FROM (SELECT DISTINCT CAST(CASE WHEN n > 50 THEN date_trunc('month', date_time)
        WHEN n > 20 THEN date_trunc('week', date_time) ELSE date_trunc('day', date_time) END AS DATE)
        FROM plausible, (SELECT count(*) AS n FROM plausible))) >= 2""",
    _PLAUSIBLE,
)


def visit_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and quarterly cohorts by last visit."""
    return cohorts.visit_cohorts(common.clean_patients(spark, data_dir))
