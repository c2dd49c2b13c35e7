"""Cleaning of the patient-level table.

The cleaning steps run in a fixed order: drop whole-row repeats, drop rows
without a patient ID, fill default categories, null impossible ages, clamp
MPR.  Rows made equal by filling are not merged again.  The only shuffle is
the whole-row de-duplication, which combines map-side first, so a value
repeated across a third of the table collapses before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecohort.functions.parsing import lenient_double
from carecohort.schema import DEFAULT_FILLS

AGE_MIN, AGE_MAX = 0.0, 120.0
MPR_MIN, MPR_MAX = 0.0, 100.0


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal to another row in every column (nulls and NaN equal themselves)."""
    return df.dropDuplicates()


def drop_missing_key(df: DataFrame, key: str = "Patient_ID") -> DataFrame:
    """Drop rows whose key is null."""
    if key not in df.columns:
        return df
    return df.where(F.col(key).isNotNull())


def fill_defaults(df: DataFrame, fills: dict[str, str] | None = None) -> DataFrame:
    """Replace nulls of the category columns that exist with their default labels."""
    fills = DEFAULT_FILLS if fills is None else fills
    present = {k: v for k, v in fills.items() if k in df.columns}
    return df.fillna(present) if present else df


def age_value(df: DataFrame, column: str = "Age") -> Column:
    """Age as a double from text or number; null for non-numbers."""
    return lenient_double(F.col(column), df.schema[column].dataType)


def null_invalid_age(df: DataFrame, column: str = "Age") -> DataFrame:
    """Age becomes a double, null unless a number within [0, 120]."""
    if column not in df.columns:
        return df
    # Parse once into the column, then range-check the parsed value by name.
    parsed = df.withColumn(column, age_value(df, column))
    age = F.col(column)
    return parsed.withColumn(column, F.when(age.between(AGE_MIN, AGE_MAX), age))


def mpr_value(df: DataFrame, column: str = "MPR") -> Column:
    """MPR as a double; NaN and non-numbers become null."""
    return lenient_double(F.col(column), df.schema[column].dataType)


def clip_mpr(df: DataFrame, column: str = "MPR") -> DataFrame:
    """Clamp MPR to [0, 100]; NaN becomes null and null stays null."""
    if column not in df.columns:
        return df
    parsed = df.withColumn(column, mpr_value(df, column))
    m = F.col(column)
    clamped = F.when(m < MPR_MIN, F.lit(MPR_MIN)).when(m > MPR_MAX, F.lit(MPR_MAX)).otherwise(m)
    return parsed.withColumn(column, clamped)


def clean(df: DataFrame) -> DataFrame:
    """All cleaning steps in order; the columns keep their order."""
    return (
        df.transform(dedup_rows)
        .transform(drop_missing_key)
        .transform(fill_defaults)
        .transform(null_invalid_age)
        .transform(clip_mpr)
    )


def cleaning_report(df: DataFrame) -> DataFrame:
    """One-row account of what :func:`clean` removes, fills and corrects.

    Each count is taken after the steps before it.  Whole rows are grouped
    once with their multiplicity; every count then comes from one aggregate
    over the distinct rows.
    """
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    has_id = F.col("Patient_ID").isNotNull() if "Patient_ID" in cols else F.lit(True)
    aggs = [
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.lit(len(cols)).cast("bigint").alias("columns_before"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicates_removed"),
        F.count_if(~has_id).cast("bigint").alias("missing_id_removed"),
    ]
    for column, out in [
        ("Insurance_Type", "insurance_filled"),
        ("Region", "region_filled"),
        ("Gender", "gender_filled"),
        ("Comorbidities", "comorbidities_filled"),
        ("Diagnosis_Stage", "stage_filled"),
    ]:
        if column in cols:
            aggs.append(F.count_if(has_id & F.col(column).isNull()).cast("bigint").alias(out))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(out))
    if "Age" in cols:
        age = age_value(df, "Age")
        aggs.append(F.count_if(has_id & ~age.between(AGE_MIN, AGE_MAX)).cast("bigint").alias("invalid_ages"))
    else:
        aggs.append(F.lit(0).cast("bigint").alias("invalid_ages"))
    if "MPR" in cols:
        m = mpr_value(df, "MPR")
        aggs.append(F.count_if(has_id & ((m < MPR_MIN) | (m > MPR_MAX))).cast("bigint").alias("invalid_mprs"))
    else:
        aggs.append(F.lit(0).cast("bigint").alias("invalid_mprs"))
    aggs += [
        F.count_if(has_id).cast("bigint").alias("rows_after"),
        F.lit(len(cols)).cast("bigint").alias("columns_after"),
    ]
    return distinct.agg(*aggs)


def before_after(raw: DataFrame) -> DataFrame:
    """Raw and cleaned row counts, rows removed, columns and numeric columns.

    Cleaning keeps exactly the distinct rows that have a patient ID, so both
    counts come from one grouping of the raw rows by whole row.
    """
    cols = raw.columns
    cleaned_schema = clean(raw).schema
    numeric = sum(1 for f in cleaned_schema.fields if isinstance(f.dataType, T.NumericType))
    has_id = F.col("Patient_ID").isNotNull() if "Patient_ID" in cols else F.lit(True)
    grouped = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    agg = grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("raw_rows"), F.count_if(has_id).alias("clean_rows")
    )
    return agg.select(
        F.col("raw_rows").cast("bigint"),
        F.col("clean_rows").cast("bigint"),
        (F.col("raw_rows") - F.col("clean_rows")).cast("bigint").alias("rows_removed"),
        F.lit(len(cleaned_schema.fields)).cast("bigint").alias("columns"),
        F.lit(numeric).cast("bigint").alias("numeric_columns"),
    )


def first_row_per_key(df: DataFrame, key: str = "Patient_ID", order: list[str] | None = None) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (default: the other columns in table order).

    Ascending, nulls first, text by code point.  ``min`` over a struct is an
    ordinary aggregate with a map-side partial step, so a key holding a large
    share of the rows is reduced before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    order = order or others
    rest = [c for c in others if c not in order]
    picked = df.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in others]).select(*df.columns)


COMPARED_COLUMNS = ["Age", "Gender", "Comorbidities", "Insurance_Type", "Region", "Diagnosis_Stage", "MPR"]


def cleaning_comparison(df: DataFrame) -> DataFrame:
    """Every raw row's values beside its cleaned ones, and whether cleaning kept it.

    Equal rows are counted once and spread out again: one is kept (or lacks its patient), the others are duplicates.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    raw = counted.withColumns({f"raw_{c}": F.col(c) for c in COMPARED_COLUMNS})
    cleaned = raw.transform(fill_defaults).transform(null_invalid_age).transform(clip_mpr)
    spread = cleaned.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))))
    outcome = F.when(F.col("_copy") > 1, "duplicate").when(F.col("Patient_ID").isNull(), "missing_id").otherwise("kept")
    shown = [x for c in COMPARED_COLUMNS for x in (F.col(f"raw_{c}"), F.when(outcome == "kept", F.col(c)).alias(f"clean_{c}"))]
    return spread.select("Patient_ID", outcome.alias("outcome"), *shown)
