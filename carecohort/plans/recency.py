"""Visit-recency jobs over the cleaned patients, as of 2025-01-01."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecohort.operators import recency
from carecohort.plans import common
from carecohort.plans.adherence import box_sql
from carecohort.plans import sql_common as sql


def days_since_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency.days_since_visit(common.clean_patients(spark, data_dir), common.AS_OF)


def overdue_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency.overdue_visits(common.clean_patients(spark, data_dir), common.AS_OF)


def recency_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency.recency_kpis(common.clean_patients(spark, data_dir), common.AS_OF)


def recency_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency.recency_ecdf(common.clean_patients(spark, data_dir), common.AS_OF)


def recency_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency.recency_by_region(common.clean_patients(spark, data_dir), common.AS_OF)


def recency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency.recency_segments(common.clean_patients(spark, data_dir), common.AS_OF)


def overdue_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency.overdue_worklist(recency.overdue_visits(common.clean_patients(spark, data_dir), common.AS_OF))


def recency_box_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency.recency_box_by_disease(common.clean_patients(spark, data_dir), common.AS_OF)


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.
_WITH_DAYS = f"dated AS (SELECT *, {sql.VISIT_DAYS} AS d FROM clean_patients)"

DAYS_SINCE_VISIT_SQL = sql.over_clean(f"SELECT Patient_ID, Last_Visit_Date, {sql.VISIT_DAYS} AS days_since_visit FROM clean_patients")

OVERDUE_VISITS_SQL = sql.over_clean(
    f"SELECT {sql.CLEAN_COLUMNS_SQL}, d AS Days_Since_Last_Visit FROM dated WHERE d > 180", _WITH_DAYS
)

RECENCY_KPIS_SQL = sql.over_clean(
    """SELECT count(*) AS total_rows, count_if(d > 180) AS overdue, count(d) AS dated,
      count_if(Last_Visit_Date IS NULL) AS undated_before_parse, count_if(d IS NULL) AS undated_after_parse,
      100 * count_if(d > 180) / count(*) AS overdue_rate_all,
      CASE WHEN count(d) > 0 THEN 100 * count_if(d > 180) / count(d) END AS overdue_rate_dated FROM dated""",
    _WITH_DAYS,
)

RECENCY_ECDF_SQL = sql.over_clean(
    """SELECT d AS days, count(*) AS count,
      sum(count(*)) OVER (ORDER BY d) / sum(count(*)) OVER () AS cum_share
    FROM dated WHERE d IS NOT NULL GROUP BY d""",
    _WITH_DAYS,
)

RECENCY_BY_REGION_SQL = sql.over_clean(
    "SELECT Region, count(*) AS rows, count(d) AS dated, avg(d) AS mean_days FROM dated GROUP BY 1", _WITH_DAYS
)

RECENCY_SEGMENTS_SQL = sql.over_clean(
    """SELECT s.segment, CAST(s.o AS INTEGER) AS segment_order, count(x.d) AS count
    FROM (VALUES ('<30d', 1, 0, 30), ('30-89d', 2, 30, 90), ('90-179d', 3, 90, 180), ('180-365d', 4, 180, 365),
                 ('>365d', 5, 365, 9223372036854775807)) AS s(segment, o, lo, hi)
    LEFT JOIN dated x ON x.d >= s.lo AND x.d < s.hi GROUP BY 1, 2""",
    _WITH_DAYS,
)

OVERDUE_WORKLIST_SQL = sql.over_clean(
    """SELECT CAST(row_number() OVER (ORDER BY d DESC, Patient_ID NULLS FIRST, Disease_Type NULLS FIRST,
        Insurance_Type NULLS FIRST) AS INTEGER) AS rank, Patient_ID, d AS Days_Since_Last_Visit, Disease_Type, Insurance_Type
    FROM dated WHERE d > 180 ORDER BY rank LIMIT 20""",
    _WITH_DAYS,
)

RECENCY_BOX_BY_DISEASE_SQL = (
    "WITH "
    + sql.CLEAN_PATIENTS_CTE
    + ", "
    + _WITH_DAYS
    + ", vals AS (SELECT Disease_Type, CAST(d AS DOUBLE) AS d FROM dated WHERE Disease_Type IS NOT NULL AND d IS NOT NULL), "
    + box_sql("vals", "Disease_Type", "d")
)
