"""Model features: median imputation, one-hot indicators and standardisation.

Medians, means and deviations are global one-row aggregates that reach the
row-level projection as scalar subqueries; category lists are the distinct
values of each column (bounded by the categories, not rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ONE_HOT_COLUMNS = {"Gender": "Gender_onehot", "Insurance_Type": "Insurance_onehot", "Region": "Region_onehot"}


def median_of(df: DataFrame, column: str) -> Column:
    """Exact median of a column's non-null values, as a scalar subquery."""
    return df.agg(F.median(F.col(column).cast("double"))).scalar()


def impute_median(df: DataFrame, columns: tuple[str, ...] = ("Age", "MPR")) -> DataFrame:
    """Patient_ID, each column with nulls replaced by its median, and a ``<col>_filled`` flag."""
    out = [F.col("Patient_ID")]
    for c in columns:
        out.append(F.coalesce(F.col(c).cast("double"), median_of(df, c)).alias(c))
    for c in columns:
        out.append((F.col(c).isNull() & median_of(df, c).isNotNull()).alias(f"{c}_filled"))
    return df.select(*out)


def category_lists(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Per column, its sorted distinct non-null values (code-point order).

    The lists are bounded by the number of categories, not rows, and are
    gathered to the driver to become literal arrays in the row projection.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])).alias("_p")
    ).select("_p.c", "_p.v").where(F.col("v").isNotNull()).distinct()
    rows = long.groupBy("c").agg(F.array_sort(F.collect_list("v")).alias("vs")).collect()
    found = {r["c"]: list(r["vs"]) for r in rows}
    return {c: found.get(c, []) for c in columns}


def one_hot(df: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Patient_ID and, per column, 0/1 indicators over sorted categories plus a final null slot."""
    columns = columns or ONE_HOT_COLUMNS
    present = [c for c in columns if c in df.columns]
    cats = category_lists(df, present)
    out = [F.col("Patient_ID")]
    for c in present:
        v = F.col(c).cast("string")
        slots = [F.when(v == F.lit(x), 1).otherwise(0).cast("bigint") for x in cats[c]]
        slots.append(F.when(v.isNull(), 1).otherwise(0).cast("bigint"))
        out.append(F.array(*slots).alias(columns[c]))
    return df.select(*out)


def standardize(imputed: DataFrame, columns: tuple[str, ...] = ("Age", "MPR")) -> DataFrame:
    """z = (value - mean) / population deviation; 0 for a constant column, null for null."""
    stats = imputed.agg(
        *[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]
    )
    out = [F.col("Patient_ID")]
    for c in columns:
        m = stats.select(f"m_{c}").scalar()
        s = stats.select(f"s_{c}").scalar()
        x = F.col(c)
        out.append(F.when(x.isNull(), None).when(s == 0, F.lit(0.0)).otherwise((x - m) / s).alias(f"{c}_z"))
    return imputed.select(*out)
