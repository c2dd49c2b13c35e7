"""Feature, clustering and risk-scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecohort.operators import cleaning, features, personas, risk
from carecohort.plans import common
from carecohort.plans import sql_common as sql
from carecohort.session import new_output_dir
from carecohort.sources import tables


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.impute_median(common.clean_patients(spark, data_dir))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.one_hot(common.clean_patients(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.standardize(features.impute_median(common.clean_patients(spark, data_dir)))


def persona_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return personas.persona_clusters(common.stored_clean_patients(spark, data_dir), k=3)


def fill_personas(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Personas of patients whose table has no MPR: it is taken from their fills.

    The joined table is written first, since clustering reads it many times.
    """
    attributes = common.patient_attributes(spark, data_dir).select("Patient_ID", "Age", *personas.CATEGORY_COLUMNS)
    known = attributes.join(common.patient_mpr(spark, data_dir).select("Patient_ID", "MPR"), "Patient_ID", "left")
    return personas.persona_clusters(tables.write_and_reload(spark, known, new_output_dir(spark, "fill_personas")), k)


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return personas.cluster_summary(persona_clusters(spark, data_dir))


def cluster_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return personas.cluster_examples(persona_clusters(spark, data_dir))


def risk_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_training_table(common.clean_patients(spark, data_dir), common.patient_attributes(spark, data_dir))


def forest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.stored_clean_patients(spark, data_dir)
    training = risk.risk_training_table(cleaned, cleaning.first_row_per_key(cleaned))
    return risk.forest_risk(tables.write_and_reload(spark, training, new_output_dir(spark, "risk_training")))


def mpr_rule_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.mpr_rule_risk(common.clean_patients(spark, data_dir))


def visit_rule_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.visit_rule_risk(common.clean_patients(spark, data_dir), common.AS_OF)


def adherence_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = common.stored_clean_patients(spark, data_dir)
    return risk.adherence_risk(cleaned, cleaning.first_row_per_key(cleaned), common.AS_OF)


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_tiers(risk.mpr_rule_risk(common.clean_patients(spark, data_dir)))


def high_risk_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.high_risk_worklist(risk.mpr_rule_risk(common.clean_patients(spark, data_dir)))


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.
_IMPUTED = """imputed AS (SELECT Patient_ID,
      coalesce(Age, (SELECT median(Age) FROM clean_patients)) AS Age,
      coalesce(MPR, (SELECT median(MPR) FROM clean_patients)) AS MPR,
      Age IS NULL AND (SELECT median(Age) FROM clean_patients) IS NOT NULL AS Age_filled,
      MPR IS NULL AND (SELECT median(MPR) FROM clean_patients) IS NOT NULL AS MPR_filled FROM clean_patients)"""

IMPUTE_MEDIAN_SQL = sql.over_clean("SELECT * FROM imputed", _IMPUTED)

STANDARDIZE_SQL = sql.over_clean(
    """SELECT Patient_ID,
      CASE WHEN Age IS NULL THEN NULL WHEN (SELECT stddev_pop(Age) FROM imputed) = 0 THEN 0.0
           ELSE (Age - (SELECT avg(Age) FROM imputed)) / (SELECT stddev_pop(Age) FROM imputed) END AS Age_z,
      CASE WHEN MPR IS NULL THEN NULL WHEN (SELECT stddev_pop(MPR) FROM imputed) = 0 THEN 0.0
           ELSE (MPR - (SELECT avg(MPR) FROM imputed)) / (SELECT stddev_pop(MPR) FROM imputed) END AS MPR_z
    FROM imputed""",
    _IMPUTED,
)


def _onehot_sql(c: str) -> str:
    cats = f"(SELECT list(DISTINCT {c} ORDER BY {c}) FROM clean_patients WHERE {c} IS NOT NULL)"
    return (
        f"list_concat(list_transform(coalesce({cats}, []::VARCHAR[]), lambda x: CAST(x = {c} AND {c} IS NOT NULL AS BIGINT)),"
        f" [CAST({c} IS NULL AS BIGINT)])"
    )


ONE_HOT_SQL = sql.over_clean(
    f"""SELECT Patient_ID, {_onehot_sql('Gender')} AS Gender_onehot, {_onehot_sql('Insurance_Type')} AS Insurance_onehot,
      {_onehot_sql('Region')} AS Region_onehot FROM clean_patients"""
)

RISK_TRAINING_TABLE_SQL = sql.with_ctes(
    sql.CLEAN_PATIENTS_CTE,
    sql.PATIENT_ATTRIBUTES_CTE,
    body="""SELECT c.Patient_ID, c.MPR, a.Age, a.Gender, a.Region, a.Insurance_Type, a.Disease_Type,
      CAST(CASE WHEN c.MPR < 80 THEN 1 ELSE 0 END AS INTEGER) AS Non_Adherent
    FROM clean_patients c LEFT JOIN patient_attributes a USING (Patient_ID)""",
)

_RULE = """rule AS (SELECT Patient_ID AS patient_id, MPR AS mpr,
      CAST(CASE WHEN MPR >= 90 THEN 0.1 WHEN MPR >= 80 THEN 0.3 WHEN MPR >= 60 THEN 0.6 ELSE 0.9 END AS DOUBLE) AS risk_score,
      coalesce(MPR >= 80, false) AS current_adherent FROM clean_patients),
  scored AS (SELECT patient_id, mpr, risk_score,
      CASE WHEN risk_score > 0.7 THEN 'High' WHEN risk_score > 0.3 THEN 'Medium' ELSE 'Low' END AS risk_category,
      current_adherent FROM rule)"""

MPR_RULE_RISK_SQL = sql.over_clean("SELECT * FROM scored", _RULE)

VISIT_RULE_RISK_SQL = sql.over_clean(
    f"""SELECT patient_id, days_since_visit, risk_score,
      CASE WHEN risk_score > 0.7 THEN 'High' WHEN risk_score > 0.3 THEN 'Medium' ELSE 'Low' END AS risk_category
    FROM (SELECT Patient_ID AS patient_id, {sql.VISIT_DAYS} AS days_since_visit,
        CAST(CASE WHEN {sql.VISIT_DAYS} IS NULL THEN 0.8 WHEN {sql.VISIT_DAYS} > 365 THEN 0.9
             WHEN {sql.VISIT_DAYS} > 180 THEN 0.7 WHEN {sql.VISIT_DAYS} > 90 THEN 0.4 ELSE 0.2 END AS DOUBLE) AS risk_score
      FROM clean_patients)"""
)

RISK_TIERS_SQL = sql.over_clean(
    """SELECT t.risk_category, CAST(t.o AS INTEGER) AS tier_order, count(s.risk_category) AS count,
      100 * count(s.risk_category) / (SELECT count(*) FROM scored) AS pct
    FROM (VALUES ('High', 1), ('Medium', 2), ('Low', 3)) AS t(risk_category, o)
    LEFT JOIN scored s USING (risk_category) GROUP BY 1, 2""",
    _RULE,
)

HIGH_RISK_WORKLIST_SQL = sql.over_clean(
    """SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, patient_id NULLS FIRST, mpr NULLS FIRST) AS INTEGER) AS rank,
      patient_id, mpr, risk_score FROM scored WHERE risk_score > 0.7 ORDER BY rank LIMIT 20""",
    _RULE,
)
