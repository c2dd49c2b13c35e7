"""IQR outlier detection over numeric patient measures.

Quartiles of every column come from one grouping of value counts and exact
``percentile`` (bounded by distinct values); the handful of fences then
reach the row filter as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.functions.parsing import one_decimal_text
from carecohort.functions.stats import quantiles_from_counts, value_counts
from carecohort.schema import NUMERIC_COLUMNS

STATS_COLUMNS = [*NUMERIC_COLUMNS, "Outlier_Severity"]


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x")) for c in cols])).alias("_p")
    ).select(F.col("_p.c").alias("column_name"), F.col("_p.x").alias("x"))


def iqr_fences(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column with values and a nonzero IQR: n, quartiles and 1.5 IQR fences."""
    cols = [c for c in (columns or NUMERIC_COLUMNS) if c in df.columns]
    counts = value_counts(_long(df, cols), ["column_name"], "x")
    q = quantiles_from_counts(counts, ["column_name"], [0.25, 0.75])
    iqr = F.col("_q1") - F.col("_q0")
    return q.where(iqr != 0).select(
        "column_name",
        "n",
        F.col("_q0").alias("q1"),
        F.col("_q1").alias("q3"),
        iqr.alias("iqr"),
        (F.col("_q0") - 1.5 * iqr).alias("lower_fence"),
        (F.col("_q1") + 1.5 * iqr).alias("upper_fence"),
    )


def _one_decimal(value: float) -> str:
    """One-decimal text of a float, half to even on its exact binary value."""
    return f"{round(value, 1):.1f}"


def outliers(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows outside any column's fences or with an impossible age, with reasons and severity.

    The fences are at most one row per measure; they are gathered to the
    driver and enter the row filter as literals.
    """
    cols = [c for c in (columns or NUMERIC_COLUMNS) if c in df.columns]
    fences = {r["column_name"]: (r["lower_fence"], r["upper_fence"]) for r in iqr_fences(df, cols).collect()}
    reasons = []
    for c in cols:
        if c not in fences:
            continue
        lo, hi = fences[c]
        x = F.col(c).cast("double")
        side = F.when(x < F.lit(lo), F.lit(f" (below {_one_decimal(lo)})")).when(
            x > F.lit(hi), F.lit(f" (above {_one_decimal(hi)})")
        )
        reasons.append(F.when(side.isNotNull(), F.concat(F.lit(f"{c}: "), one_decimal_text(x), side)))
    if "Age" in cols:
        age = F.col("Age").cast("double")
        reasons.append(
            F.when((age < 0) | (age > 120), F.concat(F.lit("Age: "), one_decimal_text(age), F.lit(" (impossible age)")))
        )
    arr = F.array_compact(F.array(*reasons)) if reasons else F.array().cast("array<string>")
    flagged = df.withColumn("_reasons", arr).where(F.size("_reasons") > 0)
    return flagged.select(
        *df.columns,
        F.array_join("_reasons", "; ").alias("Outlier_Reasons"),
        F.size("_reasons").cast("bigint").alias("Outlier_Severity"),
    )


def outlier_stats(flagged: DataFrame) -> DataFrame:
    """Outlier count, and min, max and mean of each measure over the outlier rows."""
    cols = [c for c in STATS_COLUMNS if c in flagged.columns]
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"), F.avg(x).alias(f"av{i}")]
    one = flagged.agg(*aggs)
    entries = ", ".join(f"'{c}', mn{i}, mx{i}, av{i}" for i, c in enumerate(cols))
    return one.selectExpr("__n", f"stack({len(cols)}, {entries}) AS (column_name, min, max, mean)").select(
        "column_name", F.col("__n").cast("bigint").alias("outlier_count"), "min", "max", "mean"
    )
