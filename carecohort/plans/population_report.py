"""Headline figures of a chosen population, all from one cleaned and filtered table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecohort.operators import adherence, demographics, recency, sampling
from carecohort.plans import common
from carecohort.session import new_output_dir
from carecohort.sources import tables


def _figures(report: str, df: DataFrame, item: Column) -> DataFrame:
    """One row per number of a report; columns that only order rows are left out."""
    numbers = [f.name for f in df.schema if isinstance(f.dataType, T.NumericType) and not f.name.endswith("_order")]
    pairs = F.array(*[F.struct(F.lit(n).alias("figure"), F.col(n).cast("double").alias("value")) for n in numbers])
    return df.select(F.lit(report).alias("report"), item.alias("item"), F.inline(pairs))


def population_report(people: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Demographic, adherence and recency figures of cleaned patient rows: report, item, figure, value."""
    every = F.lit("all")
    parts = [
        _figures("population_kpis", demographics.population_kpis(people), every),
        _figures("adherence_kpis", adherence.adherence_kpis(people), every),
        _figures("mpr_strata", adherence.mpr_strata(people), F.col("stratum")),
        _figures("recency_kpis", recency.recency_kpis(people, as_of), every),
        _figures("recency_segments", recency.recency_segments(people, as_of), F.col("segment")),
    ]
    counts = demographics.category_counts(people).withColumnRenamed("value", "category")
    parts.append(_figures("category_counts", counts, F.concat_ws("=", "column_name", "category")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def selected_population_report(
    spark: SparkSession,
    data_dir: str,
    diseases: list[str] | None = None,
    regions: list[str] | None = None,
    insurance_types: list[str] | None = None,
    as_of: dt.datetime = common.AS_OF,
) -> DataFrame:
    """Headline figures of the patients that pass three filters; an empty list does not filter.

    A list that is not given holds the values that the filter options select by default.  Patients are cleaned and
    filtered once, and every figure is taken from the written result.
    """
    cleaned = tables.write_and_reload(spark, common.clean_patients(spark, data_dir), new_output_dir(spark, "clean_patients"))
    given = {"Disease_Type": diseases, "Region": regions, "Insurance_Type": insurance_types}
    if None in given.values():
        chosen = sampling.filter_options(cleaned).where("selected").select("column_name", "value").collect()
        for column, values in given.items():
            if values is None:
                given[column] = [r["value"] for r in chosen if r["column_name"] == column]
    return population_report(sampling.filter_population(cleaned, *given.values()), as_of)
