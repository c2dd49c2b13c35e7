"""Grade and clean many uploaded files at once, each by itself.

All files go through one plan: every step groups by file as well, so no file's result depends on another's.  A file is judged
over the patient columns that its own header names; rules for other columns are skipped.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.operators.cleaning import clip_mpr, null_invalid_age
from carecohort.operators.quality import CRITICAL_COLUMNS, level_of, score_of, validity_counts
from carecohort.schema import DEFAULT_FILLS, PATIENT_COLUMNS

FILE = ["source", "file_name"]


def _named(column: str) -> Column:
    return F.array_contains("named", column)


def _missing(columns: list[str]) -> Column:
    """Missing cells of a row among the named ones of ``columns``."""
    return reduce(add, [(_named(c) & F.col(c).isNull()).cast("long") for c in columns])


def clean_each_file(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Every distinct row of each file after cleaning, with ``copies`` (its number in the upload) and whether it is ``kept``.

    ``rows`` has source, file_name and the typed patient columns, ``headers`` source, file_name and each patient column
    ``name`` that the file has.  ``missing`` and ``critical`` count the row's missing cells before cleaning.
    """
    named = headers.groupBy(*FILE).agg(F.array_sort(F.collect_set("name")).alias("named"))
    distinct = rows.groupBy(*FILE, *PATIENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    judged = distinct.join(named, FILE).withColumns(
        {
            "missing": _missing(PATIENT_COLUMNS),
            "critical": _missing(CRITICAL_COLUMNS),
            "kept": ~_named("Patient_ID") | F.col("Patient_ID").isNotNull(),
        }
    )
    filled = {c: F.coalesce(F.col(c), F.when(_named(c), default)) for c, default in DEFAULT_FILLS.items()}
    return judged.withColumns(filled).transform(null_invalid_age).transform(clip_mpr)


def intake_report(cleaned: DataFrame, files: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per uploaded file with its status, grade, what cleaning removed, and the score of what is left.

    ``cleaned`` comes from :func:`clean_each_file`; ``files`` names every upload (source, file_name), the unreadable ones too.
    """
    checks, issues = validity_counts(cleaned)
    # Rows that cleaning made equal count as duplicates in the score, so they are grouped once more.
    merged = cleaned.groupBy(*FILE, "kept", *PATIENT_COLUMNS).agg(
        F.first("named").alias("named"),
        F.sum("copies").alias("raw"),
        F.count(F.lit(1)).alias("distinct"),
        *[F.sum(F.col(c) * F.col("copies")).alias(c) for c in ("missing", "critical")],
    )
    left = F.when(F.col("kept"), F.col("distinct")).otherwise(0)
    sums = merged.groupBy(*FILE).agg(
        *[F.sum(c).alias(c) for c in ("raw", "distinct", "missing", "critical")],
        F.sum(left).alias("clean_rows"),
        F.count_if("kept").alias("different"),
        F.sum(left * _missing(PATIENT_COLUMNS)).alias("nulls"),
        F.sum(left * checks).alias("checks"),
        F.sum(left * issues).alias("issues"),
    )
    per_file = headers.groupBy(*FILE).agg(
        F.count_distinct("name").alias("columns"), F.count_distinct(F.when(F.col("name").isin(CRITICAL_COLUMNS), F.col("name"))).alias("vital")
    )
    all_files = files.select(*FILE).distinct().join(per_file, FILE, "left").join(sums, FILE, "left")
    loaded = F.col("columns").isNotNull()

    def number(column: str) -> Column:
        return F.when(loaded, F.coalesce(F.col(column), F.lit(0)))

    def share(part: str, cells: Column) -> Column:
        return F.try_divide(100 * F.col(part), cells)

    missing_pct = share("missing", F.col("raw") * F.col("columns"))
    critical_pct = F.coalesce(share("critical", F.col("raw") * F.col("vital")), F.lit(0.0))
    completeness = 100 - share("nulls", F.col("clean_rows") * F.col("columns"))
    duplicate_pct = 100 * F.try_divide(F.col("clean_rows") - F.col("different"), F.col("clean_rows"))
    validity = 100 - F.coalesce(share("issues", F.col("checks")), F.lit(0.0))
    return all_files.select(
        *FILE,
        F.when(loaded, "loaded").otherwise("unreadable").alias("status"),
        "columns",
        number("raw").alias("raw_rows"),
        missing_pct.alias("missing_pct"),
        F.when(loaded, level_of(number("raw"), missing_pct, critical_pct)).alias("quality_level"),
        (number("raw") - number("distinct")).alias("duplicates_removed"),
        (number("distinct") - number("clean_rows")).alias("missing_id_removed"),
        number("clean_rows").alias("clean_rows"),
        F.when(loaded, score_of(number("clean_rows"), completeness, duplicate_pct, validity)).alias("quality_score"),
    )
