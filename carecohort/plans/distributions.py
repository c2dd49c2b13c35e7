"""Distribution, correlation and outlier jobs over the cleaned patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecohort.operators import correlation, distributions, outliers
from carecohort.plans import common
from carecohort.plans import sql_common as sql


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.histogram(common.clean_patients(spark, data_dir), ["Age", "MPR"], 20)


def mpr_frequency_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.mpr_frequency_polygon(common.clean_patients(spark, data_dir))


def mpr_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.mpr_density(common.clean_patients(spark, data_dir))


def age_density_by_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.age_density_by_insurance(common.clean_patients(spark, data_dir))


def visit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.visit_distribution(common.clean_patients(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.correlation_matrix(common.clean_patients(spark, data_dir))


def ranked_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.ranked_correlations(common.clean_patients(spark, data_dir))


def correlation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.correlation_findings(correlation.ranked_correlations(common.clean_patients(spark, data_dir)))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.iqr_fences(common.clean_patients(spark, data_dir))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outliers(common.clean_patients(spark, data_dir))


def outlier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_stats(outliers.outliers(common.clean_patients(spark, data_dir)))


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.
def _hist_sql(column: str, label: str) -> str:
    return f"""SELECT '{label}' AS column_name, CAST(b.i AS INTEGER) AS bin, lo + (b.i - 1) * w AS bin_lo, lo + b.i * w AS bin_hi,
        (SELECT count(*) FROM clean_patients WHERE {column} IS NOT NULL AND
          greatest(least(CAST(floor(({column} - lo) / w) AS BIGINT) + 1, 20), 1) = b.i) AS count
      FROM (SELECT CASE WHEN min({column}) = max({column}) THEN min({column}) - 0.5 ELSE min({column}) END AS lo,
              (CASE WHEN min({column}) = max({column}) THEN max({column}) + 0.5 ELSE max({column}) END
               - CASE WHEN min({column}) = max({column}) THEN min({column}) - 0.5 ELSE min({column}) END) / 20 AS w
            FROM clean_patients) s, range(1, 21) AS b(i) WHERE s.lo IS NOT NULL"""


HISTOGRAM_SQL = sql.over_clean(_hist_sql("Age", "Age") + " UNION ALL " + _hist_sql("MPR", "MPR"))

MPR_FREQUENCY_POLYGON_SQL = sql.over_clean(
    """SELECT CAST(p.i AS INTEGER) AS point,
      CASE WHEN p.i = 30 THEN hi ELSE lo + (p.i - 1) * (hi - lo) / 29 + (hi - lo) / 29 / 2 END AS x,
      (SELECT count(*) FROM clean_patients WHERE MPR IS NOT NULL AND
        CASE WHEN MPR >= hi THEN 30 ELSE greatest(least(CAST(floor((MPR - lo) / ((hi - lo) / 29)) AS BIGINT) + 1, 29), 1) END
          = p.i) AS count
    FROM (SELECT min(MPR) AS lo, max(MPR) AS hi FROM clean_patients) s, range(1, 31) AS p(i) WHERE s.lo IS NOT NULL"""
)


def _kde_sql(value: str, group: str | None, points: int, reach: int, source: str) -> str:
    g = f"{group}, " if group else ""
    on = f"ON v.{group} = s.{group}" if group else "ON TRUE"
    return f"""stats AS (SELECT {g}count(*) AS n, min({value}) AS vmin, max({value}) AS vmax, stddev_samp({value}) AS sd
        FROM {source} WHERE {value} IS NOT NULL {'GROUP BY ' + group if group else ''}),
      bw AS (SELECT *, sd * pow(n, -0.2) AS h FROM stats WHERE n >= 2 AND sd > 0),
      grid AS (SELECT bw.*, g.i AS point,
          (vmin - {reach} * h) + (g.i - 1) * ((vmax + {reach} * h) - (vmin - {reach} * h)) / {points - 1} AS x
        FROM bw, range(1, {points + 1}) AS g(i)),
      kde AS (SELECT {'s.' + group + ', ' if group else ''}s.point, s.x,
          sum(exp(-((s.x - v.{value}) / s.h) * ((s.x - v.{value}) / s.h) / 2)) / (s.n * s.h * sqrt(2 * pi())) AS density
        FROM grid s JOIN (SELECT * FROM {source} WHERE {value} IS NOT NULL) v {on}
        GROUP BY {'s.' + group + ', ' if group else ''}s.point, s.x, s.n, s.h)"""


MPR_DENSITY_SQL = sql.over_clean(
    "SELECT CAST(point AS INTEGER) AS point, x, density FROM kde", _kde_sql("MPR", None, 200, 3, "clean_patients")
)

AGE_DENSITY_BY_INSURANCE_SQL = sql.over_clean(
    """SELECT k.Insurance_Type, CAST(k.point AS INTEGER) AS point, k.x AS age, k.density, q.q1, q.median, q.q3
    FROM kde k JOIN (SELECT Insurance_Type, quantile_cont(Age, 0.25) AS q1, median(Age) AS median,
        quantile_cont(Age, 0.75) AS q3 FROM clean_patients WHERE Age IS NOT NULL GROUP BY 1) q USING (Insurance_Type)""",
    _kde_sql("Age", "Insurance_Type", 100, 2, "clean_patients"),
)

VISIT_DISTRIBUTION_SQL = sql.over_clean(
    """SELECT CAST(b.i AS INTEGER) AS bin, lo + (b.i - 1) * w AS bin_lo, lo + b.i * w AS bin_hi,
      (SELECT count(*) FROM clean_patients WHERE Total_Visits IS NOT NULL AND
        greatest(least(CAST(floor((Total_Visits - lo) / w) AS BIGINT) + 1, 20), 1) = b.i) AS count,
      CASE WHEN n >= 2 AND sd > 0 THEN n * w * (SELECT avg(exp(-((lo + (b.i - 0.5) * w - Total_Visits) / h)
          * ((lo + (b.i - 0.5) * w - Total_Visits) / h) / 2) / (h * sqrt(2 * pi())))
        FROM clean_patients WHERE Total_Visits IS NOT NULL) END AS smooth_count
    FROM (SELECT lo, w, n, sd, sd * pow(n, -0.2) AS h FROM (
        SELECT CASE WHEN min(Total_Visits) = max(Total_Visits) THEN min(Total_Visits) - 0.5 ELSE min(Total_Visits) END AS lo,
          (CASE WHEN min(Total_Visits) = max(Total_Visits) THEN max(Total_Visits) + 0.5 ELSE max(Total_Visits) END
           - CASE WHEN min(Total_Visits) = max(Total_Visits) THEN min(Total_Visits) - 0.5 ELSE min(Total_Visits) END) / 20 AS w,
          count(Total_Visits) AS n, stddev_samp(Total_Visits) AS sd FROM clean_patients)) s, range(1, 21) AS b(i)
    WHERE s.lo IS NOT NULL"""
)

_NUM = ["Age", "MPR", "Total_Visits", "Total_Days_Supplied", "Prescription_Count"]


def _r_sql(a: str, b: str, source: str) -> str:
    return f"""(SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END
        FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM {source}) WHERE x IS NOT NULL AND y IS NOT NULL)"""


CORRELATION_MATRIX_SQL = sql.over_clean(
    " UNION ALL ".join(
        f"""SELECT '{a}' AS col_x, '{b}' AS col_y,
          (SELECT count(*) FROM clean_patients WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
          {_r_sql(a, b, 'clean_patients') if a != b else
           f"(SELECT CASE WHEN count({a}) >= 2 AND var_pop({a}) > 0 THEN 1.0 END FROM clean_patients)"} AS r"""
        for a in _NUM
        for b in _NUM
    )
)

_FEATURES = """feat_rows AS (SELECT * FROM clean_patients WHERE Age BETWEEN 0 AND 120 AND MPR BETWEEN 0 AND 100),
  feats AS (SELECT """ + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), (SELECT median(CAST({c} AS DOUBLE)) FROM feat_rows)) AS {c}" for c in _NUM
) + """ FROM feat_rows),
  kept AS (SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT {i} AS pos, '{c}' AS c, coalesce(var_pop({c}), 0) > 0 AS keep FROM feats" for i, c in enumerate(_NUM)
) + """)),
  pairs AS (SELECT a.c AS col_a, b.c AS col_b, a.pos AS pa, b.pos AS pb FROM kept a JOIN kept b ON a.pos < b.pos
    WHERE a.keep AND b.keep),
  rs AS (""" + " UNION ALL ".join(
    f"SELECT '{_NUM[i]}' AS col_a, '{_NUM[j]}' AS col_b, corr({_NUM[j]}, {_NUM[i]}) AS r FROM feats"
    for i in range(len(_NUM))
    for j in range(i + 1, len(_NUM))
) + """),
  sig AS (SELECT p.col_a, p.col_b, rs.r FROM pairs p JOIN rs USING (col_a, col_b) WHERE abs(rs.r) > 0.05),
  ranked AS (SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, col_a, col_b) AS INTEGER) AS rank, col_a, col_b, r,
      CASE WHEN abs(r) > 0.7 THEN 'Strong' WHEN abs(r) > 0.4 THEN 'Moderate' ELSE 'Weak' END AS strength,
      (SELECT count(*) FROM pairs) AS total_pairs, (SELECT count(*) FROM sig) AS significant_pairs FROM sig)"""

RANKED_CORRELATIONS_SQL = sql.over_clean("SELECT * FROM ranked WHERE rank <= 20", _FEATURES)

CORRELATION_FINDINGS_SQL = sql.over_clean(
    """SELECT rank, finding, col_a, col_b, r, CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction FROM (
      SELECT *, CASE
        WHEN list_sort([col_a, col_b]) = ['Age', 'MPR'] THEN 'age_mpr'
        WHEN list_sort([col_a, col_b]) = ['MPR', 'Total_Visits'] THEN 'visits_mpr'
        WHEN list_sort([col_a, col_b]) = ['Age', 'Total_Visits'] THEN 'age_visits'
        WHEN abs(r) > 0.3 THEN 'other' END AS finding FROM ranked WHERE rank <= 8) WHERE finding IS NOT NULL""",
    _FEATURES,
)

_FENCES = "fences AS (" + " UNION ALL ".join(
    f"""SELECT {i} AS pos, '{c}' AS column_name, count({c}) AS n, quantile_cont({c}, 0.25) AS q1,
        quantile_cont({c}, 0.75) AS q3 FROM clean_patients"""
    for i, c in enumerate(_NUM)
) + ")"

IQR_FENCES_SQL = sql.over_clean(
    """SELECT column_name, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM fences WHERE n > 0 AND q3 - q1 <> 0""",
    _FENCES,
)


def _reason(c: str) -> str:
    lo = f"(SELECT q1 - 1.5 * (q3 - q1) FROM fences WHERE column_name = '{c}' AND q3 <> q1)"
    hi = f"(SELECT q3 + 1.5 * (q3 - q1) FROM fences WHERE column_name = '{c}' AND q3 <> q1)"
    v = f"printf('%.1f', CAST({c} AS DOUBLE))"
    return f"""CASE WHEN {c} < {lo} THEN '{c}: ' || {v} || ' (below ' || printf('%.1f', {lo}) || ')'
      WHEN {c} > {hi} THEN '{c}: ' || {v} || ' (above ' || printf('%.1f', {hi}) || ')' END"""


_OUTLIER_ROWS = "flagged AS (SELECT *, list_filter([" + ", ".join(_reason(c) for c in _NUM) + """,
    CASE WHEN Age < 0 OR Age > 120 THEN 'Age: ' || printf('%.1f', Age) || ' (impossible age)' END], lambda x: x IS NOT NULL)
    AS _r FROM clean_patients)"""

OUTLIER_ROWS_SQL = sql.over_clean(
    f"""SELECT {sql.CLEAN_COLUMNS_SQL}, array_to_string(_r, '; ') AS Outlier_Reasons,
      CAST(len(_r) AS BIGINT) AS Outlier_Severity FROM flagged WHERE len(_r) > 0""",
    _FENCES,
    _OUTLIER_ROWS,
)

OUTLIER_STATS_SQL = sql.over_clean(
    "SELECT column_name, outlier_count, mn AS min, mx AS max, av AS mean FROM ("
    + " UNION ALL ".join(
        f"""SELECT {i} AS pos, '{c}' AS column_name, count(*) AS outlier_count, CAST(min({c}) AS DOUBLE) AS mn,
          CAST(max({c}) AS DOUBLE) AS mx, avg({c}) AS av FROM (SELECT *, CAST(len(_r) AS BIGINT) AS Outlier_Severity
          FROM flagged WHERE len(_r) > 0)"""
        for i, c in enumerate(_NUM + ["Outlier_Severity"])
    )
    + ")",
    _FENCES,
    _OUTLIER_ROWS,
)


def adherence_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which patient measures and attribute values go with high or low supplied MPR."""
    return correlation.adherence_correlates(common.clean_patients(spark, data_dir))
