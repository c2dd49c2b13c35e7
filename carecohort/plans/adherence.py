"""Adherence jobs combining fill-derived MPR with patient attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.operators import adherence, summary
from carecohort.plans import common
from carecohort.plans import sql_common as sql
from carecohort.session import new_output_dir
from carecohort.sources import tables


def adherence_by_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of adherent patients per insurance type, from fill-derived MPR.

    Both inputs are one row per patient and already hash-partitioned by
    Patient_ID after their aggregations, so the join adds no exchange of its own.
    """
    joined = common.patient_mpr(spark, data_dir).join(
        common.patient_attributes(spark, data_dir).select("Patient_ID", "Insurance_Type"), "Patient_ID", "inner"
    )
    return joined.groupBy("Insurance_Type").agg(
        F.count(F.lit(1)).cast("bigint").alias("patients"),
        F.count_if("Adherent").cast("bigint").alias("adherent"),
        (100 * F.count_if("Adherent") / F.count(F.lit(1))).alias("adherence_rate"),
        F.avg("MPR").alias("mean_mpr"),
        F.median("MPR").alias("median_mpr"),
    )


def approx_mpr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate MPR percentiles per insurance type (bounded-memory sketch)."""
    joined = common.patient_mpr(spark, data_dir).join(
        common.patient_attributes(spark, data_dir).select("Patient_ID", "Insurance_Type"), "Patient_ID", "inner"
    )
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    q = joined.groupBy("Insurance_Type").agg(
        F.percentile_approx("MPR", F.array(*[F.lit(p) for p in probs]), 10000).alias("_q")
    )
    return q.select(
        "Insurance_Type",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("v"))),
    ).select("Insurance_Type", F.col("col.p").alias("p"), F.col("col.v").alias("mpr_p"))


def _supplied(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.clean_patients(spark, data_dir)


def resolve_mpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """MPR source for adherence views: the supplied column here, else derived from fills."""
    return adherence.resolve_mpr(_supplied(spark, data_dir))


def adherence_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return adherence.adherence_kpis(_supplied(spark, data_dir))


def mpr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return adherence.mpr_summary(_supplied(spark, data_dir))


def mpr_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    return adherence.mpr_strata(_supplied(spark, data_dir))


def adherence_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return adherence.adherence_status(adherence.mpr_summary(_supplied(spark, data_dir)))


def economic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return adherence.economic_impact(adherence.mpr_summary(_supplied(spark, data_dir)))


def mpr_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return adherence.mpr_by_age_band(_supplied(spark, data_dir))


def non_adherent_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return adherence.non_adherent_worklist(_supplied(spark, data_dir))


def mpr_box_by_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    return adherence.mpr_box(_supplied(spark, data_dir), "Insurance_Type")


def mpr_box_top_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    return adherence.mpr_box_top_diseases(_supplied(spark, data_dir))


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    attrs = common.patient_attributes(spark, data_dir)
    mpr = common.patient_mpr(spark, data_dir)
    return summary.patient_summary(attrs, mpr, common.AS_OF)


def patient_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per patient: attributes, fill-derived adherence, recency and rule risk; written."""
    return tables.write_and_reload(spark, _summary(spark, data_dir), new_output_dir(spark, "patient_summary"))


def care_gap_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient both non-adherent by fills and overdue for a visit."""
    return summary.care_gaps(_summary(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.
ADHERENCE_BY_INSURANCE_SQL = sql.over_all(
    """SELECT a.Insurance_Type, count(*) AS patients, count_if(m.Adherent) AS adherent,
      100 * count_if(m.Adherent) / count(*) AS adherence_rate, avg(m.MPR) AS mean_mpr, median(m.MPR) AS median_mpr
    FROM patient_mpr m JOIN patient_attributes a USING (Patient_ID) GROUP BY 1"""
)

RESOLVE_MPR_SQL = sql.over_clean(
    """SELECT Patient_ID, MPR, Total_Days_Supplied, Prescription_Count, 'supplied' AS mpr_source FROM clean_patients"""
)

ADHERENCE_KPIS_SQL = sql.over_clean(
    """SELECT count(*) AS rows, count_if(MPR >= 80) AS adherent, 100 * count_if(MPR >= 80) / count(*) AS adherence_rate,
      count(*) - count_if(MPR >= 80) AS non_adherent, avg(MPR) AS mean_mpr, median(MPR) AS median_mpr
    FROM clean_patients"""
)

_SUMMARY_BODY = """SELECT count(*) AS n, avg(MPR) AS mean, median(MPR) AS median, stddev_samp(MPR) AS sd,
      quantile_cont(MPR, 0.25) AS q1, quantile_cont(MPR, 0.75) AS q3,
      100 * count_if(MPR >= 80) / count(*) AS adherence_rate, count_if(MPR >= 80) AS n_ge80,
      count_if(MPR < 80) AS n_lt80, count_if(MPR < 50) AS n_lt50, count_if(MPR >= 95) AS n_ge95
    FROM clean_patients WHERE MPR IS NOT NULL"""

MPR_SUMMARY_SQL = sql.over_clean(_SUMMARY_BODY)

MPR_STRATA_SQL = sql.over_clean(
    """SELECT s.stratum, CAST(s.o AS INTEGER) AS stratum_order, count(c.MPR) AS count
    FROM (VALUES ('critical', 1, -1e308, 50.0), ('high', 2, 50.0, 65.0), ('moderate', 3, 65.0, 80.0),
                 ('good', 4, 80.0, 95.0), ('excellent', 5, 95.0, 1e308)) AS s(stratum, o, lo, hi)
    LEFT JOIN clean_patients c ON c.MPR >= s.lo AND c.MPR < s.hi OR (s.o = 1 AND c.MPR < 50)
    GROUP BY 1, 2"""
)

ADHERENCE_STATUS_SQL = sql.with_ctes(
    sql.CLEAN_PATIENTS_CTE,
    f"summary AS ({_SUMMARY_BODY})",
    body="""SELECT adherence_rate,
      CASE WHEN adherence_rate >= 85 THEN 'excellent' WHEN adherence_rate >= 70 THEN 'moderate' ELSE 'poor' END AS status,
      adherence_rate - 80 AS gap_to_goal, adherence_rate < 70 AS needs_programme,
      n_lt50 AS critical_patients, n_lt50 > 0 AS needs_outreach FROM summary""",
)

ECONOMIC_IMPACT_SQL = sql.with_ctes(
    sql.CLEAN_PATIENTS_CTE,
    f"summary AS ({_SUMMARY_BODY})",
    body="""SELECT n_ge80 AS adherent_patients, n_lt80 AS non_adherent_patients,
      CAST(2500 * n_ge80 AS BIGINT) AS estimated_savings, CAST(8000 * n_lt80 AS BIGINT) AS potential_loss,
      CAST(2500 * n_ge80 - 8000 * n_lt80 AS BIGINT) AS net_impact FROM summary""",
)

MPR_BY_AGE_BAND_SQL = sql.over_clean(
    """SELECT b.age_band, CAST(b.o AS INTEGER) AS band_order, count(c.Age) AS rows, avg(c.MPR) AS mean_mpr
    FROM (VALUES ('0-18', 1, 0.0, 18.0), ('19-35', 2, 18.0, 35.0), ('36-50', 3, 35.0, 50.0),
                 ('51-65', 4, 50.0, 65.0), ('66+', 5, 65.0, 120.0)) AS b(age_band, o, lo, hi)
    LEFT JOIN clean_patients c ON c.Age > b.lo AND c.Age <= b.hi GROUP BY 1, 2"""
)

NON_ADHERENT_WORKLIST_SQL = sql.over_clean(
    """SELECT CAST(rank AS INTEGER) AS rank, Patient_ID, MPR, Total_Days_Supplied, Prescription_Count, total_under_80
    FROM (SELECT row_number() OVER (ORDER BY MPR, Patient_ID NULLS FIRST, Total_Days_Supplied NULLS FIRST,
            Prescription_Count NULLS FIRST) AS rank, Patient_ID, MPR, Total_Days_Supplied, Prescription_Count,
          count(*) OVER () AS total_under_80
        FROM clean_patients WHERE MPR < 80)
    WHERE rank <= 20"""
)


def box_sql(source: str, group: str, value: str) -> str:
    """Box statistics of ``value`` per ``group`` over the relation ``source``."""
    return f"""q AS (SELECT {group}, count(*) AS n, quantile_cont({value}, 0.25) AS q1, median({value}) AS median,
        quantile_cont({value}, 0.75) AS q3 FROM {source} GROUP BY 1)
    SELECT q.{group}, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
      min(CASE WHEN s.{value} >= q.q1 - 1.5 * (q.q3 - q.q1) THEN s.{value} END) AS lower_whisker,
      max(CASE WHEN s.{value} <= q.q3 + 1.5 * (q.q3 - q.q1) THEN s.{value} END) AS upper_whisker,
      count_if(s.{value} < q.q1 - 1.5 * (q.q3 - q.q1) OR s.{value} > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
    FROM {source} s JOIN q USING ({group}) GROUP BY q.{group}, q.n, q.q1, q.median, q.q3"""


MPR_BOX_BY_INSURANCE_SQL = (
    "WITH "
    + sql.CLEAN_PATIENTS_CTE
    + ", vals AS (SELECT Insurance_Type, MPR FROM clean_patients WHERE MPR IS NOT NULL), "
    + box_sql("vals", "Insurance_Type", "MPR")
)

MPR_BOX_TOP_DISEASES_SQL = (
    "WITH "
    + sql.CLEAN_PATIENTS_CTE
    + """, top AS (SELECT Disease_Type FROM clean_patients WHERE Disease_Type IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, Disease_Type LIMIT 10),
      vals AS (SELECT Disease_Type, MPR FROM clean_patients WHERE MPR IS NOT NULL
        AND Disease_Type IN (SELECT Disease_Type FROM top)), """
    + box_sql("vals", "Disease_Type", "MPR")
)

_SUMMARY_TABLE_BODY = f"""SELECT a.Patient_ID, a.Age, a.Gender, a.Disease_Type, a.Insurance_Type, a.Region,
      a.MPR AS supplied_mpr, m.MPR AS derived_mpr, m.Adherent, m.Prescription_Count,
      {sql.days_between_sql(sql.parse_ts_sql('a.Last_Visit_Date'), sql.AS_OF_SQL)} AS days_since_visit,
      coalesce({sql.days_between_sql(sql.parse_ts_sql('a.Last_Visit_Date'), sql.AS_OF_SQL)} > 180, false) AS overdue,
      CAST(CASE WHEN m.MPR >= 90 THEN 0.1 WHEN m.MPR >= 80 THEN 0.3 WHEN m.MPR >= 60 THEN 0.6 ELSE 0.9 END AS DOUBLE) AS mpr_risk
    FROM patient_attributes a LEFT JOIN patient_mpr m USING (Patient_ID)"""

PATIENT_SUMMARY_TABLE_SQL = sql.over_all(_SUMMARY_TABLE_BODY)

CARE_GAP_WORKLIST_SQL = sql.over_all(
    f"""SELECT Patient_ID, derived_mpr, days_since_visit, Disease_Type, Insurance_Type, Region
    FROM ({_SUMMARY_TABLE_BODY}) WHERE derived_mpr < 80 AND days_since_visit > 180"""
)
