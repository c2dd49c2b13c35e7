"""Filters, previews and reproducible samples of patient tables.

Samples order rows by a seeded hash of the row plus a seeded random tie
break, so a given seed and input give the same rows.  Per-stratum caps use
``row_number`` within the stratum, which Spark plans as a group limit: only
the first rows of each stratum leave their partition, however large the
stratum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTER_COLUMNS = {"Disease_Type": 5, "Region": 10, "Insurance_Type": None}


def sort_key(df: DataFrame, first: str = "Patient_ID") -> list[Column]:
    """Patient_ID then the other columns in table order, ascending, nulls first."""
    cols = [first] + [c for c in df.columns if c != first] if first in df.columns else list(df.columns)
    return [F.col(c).asc_nulls_first() for c in cols]


def filter_population(
    df: DataFrame,
    diseases: list[str] | None = None,
    regions: list[str] | None = None,
    insurance_types: list[str] | None = None,
) -> DataFrame:
    """AND of up to three IN-lists; an empty list or absent column adds no condition."""
    cond = F.lit(True)
    for column, values in [("Disease_Type", diseases), ("Region", regions), ("Insurance_Type", insurance_types)]:
        if values and column in df.columns:
            cond = cond & F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    return df.where(cond)


def filter_options(df: DataFrame, defaults: dict[str, int | None] | None = None) -> DataFrame:
    """Distinct values per filter column in first-seen order, with default selections.

    The first-seen order is the minimum of a struct sort key per value, an
    aggregate with a map-side combine; the numbering window then runs over
    distinct values only.
    """
    defaults = defaults or FILTER_COLUMNS
    cols = [c for c in defaults if c in df.columns]
    key_cols = ["Patient_ID"] + [c for c in df.columns if c != "Patient_ID"]
    key = F.struct(*[F.col(c) for c in key_cols])
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])).alias("_p"),
        key.alias("_k"),
    ).select(F.col("_p.c").alias("column_name"), F.col("_p.v").alias("value"), "_k")
    firsts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.min("_k").alias("_k"))
    pos = F.row_number().over(Window.partitionBy("column_name").orderBy("_k", "value"))
    limit = F.lit(None).cast("int")
    for c, n in defaults.items():
        limit = F.when(F.col("column_name") == c, F.lit(n).cast("int")).otherwise(limit)
    ranked = firsts.select("column_name", "value", pos.cast("int").alias("position"))
    return ranked.select(
        "column_name", "value", "position", F.coalesce(F.col("position") <= limit, F.lit(True)).alias("selected")
    )


def patient_points(df: DataFrame, options: DataFrame, top: int = 20) -> DataFrame:
    """Rows with age and MPR for the first ``top`` diseases seen (a bounded semi-join list)."""
    first = options.where((F.col("column_name") == "Disease_Type") & (F.col("position") <= top)).select(
        F.col("value").alias("Disease_Type")
    )
    kept = df.where(F.col("Age").isNotNull() & F.col("MPR").isNotNull()).join(F.broadcast(first), "Disease_Type", "left_semi")
    return kept.select("Patient_ID", "Age", "MPR", "Disease_Type", "Insurance_Type")


def _shuffled(df: DataFrame, seed: int) -> DataFrame:
    """Add ``_place``, a row's place in a random order that a seed repeats.

    Copies of a row are numbered, so each has a place of its own, and nulls count as values of their column.
    """
    value = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    numbered = df.withColumn("_row", value).withColumn("_copy", F.row_number().over(Window.partitionBy("_row").orderBy("_row")))
    return numbered.withColumn("_place", F.xxhash64(F.lit(seed), "_row", "_copy")).drop("_row", "_copy")


def fixed_sample(df: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """min(n, rows) rows without replacement, reproducible for a seed (a distributed top-n)."""
    return _shuffled(df, seed).orderBy("_place").limit(n).drop("_place")


def stratified_sample(df: DataFrame, max_points: int = 5000, seed: int = 42) -> DataFrame:
    """Whole table when small; else up to max(1, max_points // 20) rows per disease and insurance pair."""
    rows = df.count()
    if rows <= max_points:
        return df
    cap = max(1, max_points // 20)
    d = _shuffled(df.where(F.col("Disease_Type").isNotNull() & F.col("Insurance_Type").isNotNull()), seed)
    w = Window.partitionBy("Disease_Type", "Insurance_Type").orderBy("_place")
    return d.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap).drop("_place", "_rn")


def adaptive_sample(df: DataFrame, seed: int = 42) -> DataFrame:
    """Keep 10,000 rows above 50,000, 5,000 above 10,000, else every row."""
    rows = df.count()
    if rows > 50_000:
        return fixed_sample(df, 10_000, seed)
    if rows > 10_000:
        return fixed_sample(df, 5_000, seed)
    return df


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in the fixed sort order, numbered from 1."""
    order = sort_key(df)
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.partitionBy().orderBy(*order)).cast("int").alias("row_no"), *df.columns)
