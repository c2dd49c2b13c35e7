"""Regional jobs; coordinates come from the region lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecohort.operators import geography
from carecohort.plans import common
from carecohort.plans import sql_common as sql
from carecohort.sources import tables


def region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.region_distribution(common.clean_patients(spark, data_dir))


def region_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.region_adherence(common.clean_patients(spark, data_dir))


def top_diseases_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.top_diseases_by_region(common.clean_patients(spark, data_dir))


def region_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.region_concentration(common.clean_patients(spark, data_dir))


def region_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.region_markers(common.clean_patients(spark, data_dir), tables.region_coords(spark, data_dir))


def disease_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.disease_hotspots(common.clean_patients(spark, data_dir), tables.region_coords(spark, data_dir))


def region_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.region_scorecard(common.clean_patients(spark, data_dir), common.AS_OF)


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.
REGION_DISTRIBUTION_SQL = sql.over_clean(
    """SELECT Region, count(*) AS count, round_even(100 * count(*) / sum(count(*)) OVER () * 10, 0) / 10 AS share_pct
    FROM clean_patients GROUP BY 1"""
)

REGION_ADHERENCE_SQL = sql.over_clean(
    f"""SELECT Region, m1 AS mean_mpr, round_even(med * 10, 0) / 10 AS median_mpr, mpr_count,
      (SELECT {sql.rounded_mean_sql('MPR')} FROM clean_patients) AS overall_mean_mpr,
      CASE WHEN mpr_count = 0 THEN NULL WHEN m1 >= 80 THEN 'high_performing'
           WHEN m1 < 70 THEN 'needs_improvement' ELSE 'average' END AS performance,
      CASE WHEN m1 IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY m1 IS NULL ORDER BY m1 DESC, Region) AS INTEGER) END
        AS top_rank,
      coalesce(CASE WHEN m1 IS NOT NULL THEN row_number() OVER (PARTITION BY m1 IS NULL ORDER BY m1 DESC, Region) <= 15 END,
        false) AS in_top15
    FROM (SELECT Region, {sql.rounded_mean_sql('MPR')} AS m1, median(MPR) AS med, count(MPR) AS mpr_count
      FROM clean_patients GROUP BY 1)"""
)

_TOP_DISEASES = """ranked_diseases AS (SELECT Region, Disease_Type, count(*) AS count,
      CAST(row_number() OVER (PARTITION BY Region ORDER BY count(*) DESC, Disease_Type) AS INTEGER) AS rank
    FROM clean_patients WHERE Disease_Type IS NOT NULL GROUP BY 1, 2)"""

TOP_DISEASES_BY_REGION_SQL = sql.over_clean("SELECT * FROM ranked_diseases", _TOP_DISEASES)

REGION_CONCENTRATION_SQL = sql.over_clean(
    """SELECT CAST(rank AS INTEGER) AS rank, Region, share_pct, sum(share_pct) OVER () AS joint_share, region_count,
      CASE WHEN region_count > 20 THEN 'High' WHEN region_count > 10 THEN 'Moderate' ELSE 'Concentrated' END AS spread
    FROM (SELECT Region, row_number() OVER (ORDER BY count(*) DESC, Region) AS rank,
        100 * count(*) / sum(count(*)) OVER () AS share_pct, count(*) OVER () AS region_count
      FROM clean_patients GROUP BY Region) WHERE rank <= 3"""
)

REGION_MARKERS_SQL = sql.over_clean(
    """SELECT g.Region, c.Latitude, c.Longitude, g.rows, g.mean_mpr,
      CASE WHEN g.rows > 100 THEN 'red' WHEN g.rows > 50 THEN 'orange' ELSE 'green' END AS tier,
      least(g.rows / 10, 50.0) AS radius
    FROM (SELECT Region, count(*) AS rows, avg(MPR) AS mean_mpr FROM clean_patients GROUP BY 1) g
    JOIN region_coords c USING (Region)"""
)

DISEASE_HOTSPOTS_SQL = sql.over_clean(
    """SELECT g.Region, c.Latitude, c.Longitude, g.disease_count, least(g.disease_count / 5.0, 1.0) AS weight,
      coalesce((SELECT list(Disease_Type ORDER BY rank) FROM ranked_diseases r WHERE r.Region = g.Region AND rank <= 3),
        []::VARCHAR[]) AS top_diseases
    FROM (SELECT Region, count(Disease_Type) AS disease_count FROM clean_patients GROUP BY 1) g
    JOIN region_coords c USING (Region)""",
    _TOP_DISEASES,
)

REGION_SCORECARD_SQL = sql.over_clean(
    f"""SELECT Region, count(*) AS rows, avg(MPR) AS mean_mpr, 100 * count_if(MPR >= 80) / count(*) AS adherent_rate,
      100 * count_if({sql.VISIT_DAYS} > 180) / count(*) AS overdue_rate,
      (SELECT Disease_Type FROM clean_patients p WHERE p.Region = c.Region AND Disease_Type IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, Disease_Type LIMIT 1) AS top_disease
    FROM clean_patients c GROUP BY Region"""
)
