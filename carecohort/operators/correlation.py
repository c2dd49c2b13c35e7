"""Pearson correlations between numeric patient measures.

All pairs come from one aggregate of ``regr_sxx``/``regr_syy``/``regr_sxy``
(which only use rows where both values are present), then are unpivoted.
A constant column gives a null correlation instead of a division error.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecohort.functions.parsing import lenient_double
from carecohort.schema import NUMERIC_COLUMNS

CORE_PAIRS = {
    frozenset(("Age", "MPR")): "age_mpr",
    frozenset(("Total_Visits", "MPR")): "visits_mpr",
    frozenset(("Age", "Total_Visits")): "age_visits",
}


def _r(x: str, y: str) -> Column:
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """r and pair count for every ordered pair of columns, diagonal included."""
    cols = [c for c in (columns or NUMERIC_COLUMNS) if c in df.columns]
    d = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    pairs = list(combinations(range(len(cols)), 2))
    for i, j in pairs:
        a, b = cols[i], cols[j]
        aggs += [F.regr_count(F.col(b), F.col(a)).alias(f"n_{i}_{j}"), _r(a, b).alias(f"r_{i}_{j}")]
    for i, a in enumerate(cols):
        n = F.count(a)
        aggs += [n.alias(f"n_{i}_{i}"), F.when((n >= 2) & (F.var_pop(a) > 0), F.lit(1.0)).alias(f"r_{i}_{i}")]
    one = d.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            entries.append(f"'{a}', '{b}', n_{lo}_{hi}, r_{lo}_{hi}")
    long = one.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) AS (col_x, col_y, n, r)")
    n = F.col("n").cast("bigint")
    return long.select("col_x", "col_y", n.alias("n"), F.when(n >= 2, F.col("r").cast("double")).alias("r"))


def _number(df: DataFrame, column: str) -> Column:
    """A column's values as doubles: text that reads as a number counts, and true is 1."""
    kind = df.schema[column].dataType
    return F.col(column).cast("double") if isinstance(kind, T.BooleanType) else lenient_double(F.col(column), kind)


def measurable_columns(df: DataFrame) -> list[str]:
    """Columns that correlations can use: numbers, booleans, and text of which any value reads as a number."""
    kinds = (T.NumericType, T.BooleanType, T.StringType)
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]
    found = df.agg(*[F.count(_number(df, c)).alias(f"n_{i}") for i, c in enumerate(cols)]).first()
    return [c for c, n in zip(cols, found) if n]


def correlation_features(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with a valid age and MPR, other nulls filled with the column median over those rows.

    ``columns`` may name boolean and text columns too, for example all :func:`measurable_columns`.
    """
    cols = [c for c in (columns or NUMERIC_COLUMNS) if c in df.columns]
    rows = df.where(_number(df, "Age").between(0, 120) & _number(df, "MPR").between(0, 100)).select(
        *[_number(df, c).alias(c) for c in cols]
    )
    meds = rows.agg(*[F.median(c).alias(c) for c in cols])
    return rows.select(*[F.coalesce(F.col(c), meds.select(c).scalar()).alias(c) for c in cols])


def ranked_correlations(df: DataFrame, columns: list[str] | None = None, top: int = 20, threshold: float = 0.05) -> DataFrame:
    """Strongest unordered pairs of kept (non-constant) feature columns, ranked by |r|."""
    cols = [c for c in (columns or NUMERIC_COLUMNS) if c in df.columns]
    feats = correlation_features(df, cols)
    aggs = []
    for i, c in enumerate(cols):
        aggs.append((F.coalesce(F.var_pop(c), F.lit(0.0)) > 0).alias(f"k_{i}"))
    pairs = list(combinations(range(len(cols)), 2))
    for i, j in pairs:
        aggs.append(_r(cols[i], cols[j]).alias(f"r_{i}_{j}"))
    one = feats.agg(*aggs)
    kept = sum((F.col(f"k_{i}").cast("int") for i in range(len(cols))), F.lit(0))
    entries = [f"'{cols[i]}', '{cols[j]}', r_{i}_{j}, k_{i} AND k_{j}" for i, j in pairs]
    long = one.select(
        "*", (kept * (kept - 1) / 2).cast("bigint").alias("total_pairs")
    ).selectExpr("total_pairs", f"stack({len(entries)}, {', '.join(entries)}) AS (col_a, col_b, r, keep)")
    long = long.where(F.col("keep") & F.col("r").isNotNull())
    sig = long.where(F.abs("r") > threshold)
    w_all = Window.partitionBy()
    order = [F.abs(F.col("r")).desc(), F.col("col_a").asc(), F.col("col_b").asc()]
    ranked = sig.select(
        "col_a",
        "col_b",
        "r",
        "total_pairs",
        F.count(F.lit(1)).over(w_all).cast("bigint").alias("significant_pairs"),
        F.row_number().over(w_all.orderBy(*order)).alias("rank"),
    ).where(F.col("rank") <= top)
    a = F.abs(F.col("r"))
    strength = F.when(a > 0.7, "Strong").when(a > 0.4, "Moderate").otherwise("Weak")
    return ranked.select(
        F.col("rank").cast("int"), "col_a", "col_b", "r", strength.alias("strength"), "total_pairs", "significant_pairs"
    )


def correlation_findings(ranked: DataFrame, top: int = 8, other_threshold: float = 0.3) -> DataFrame:
    """Tag the leading pairs with a finding code and direction."""
    pair = F.array_sort(F.array("col_a", "col_b"))
    finding = F.lit(None).cast("string")
    for members, code in CORE_PAIRS.items():
        finding = F.when(pair == F.array_sort(F.array(*[F.lit(m) for m in sorted(members)])), F.lit(code)).otherwise(finding)
    finding = F.coalesce(finding, F.when(F.abs(F.col("r")) > other_threshold, F.lit("other")))
    out = ranked.where(F.col("rank") <= top).select(
        "rank", finding.alias("finding"), "col_a", "col_b", "r",
        F.when(F.col("r") > 0, "positive").otherwise("negative").alias("direction"),
    )
    return out.where(F.col("finding").isNotNull())


NUMBER_MEASURES = ["Age", "Total_Visits", "Total_Days_Supplied", "Prescription_Count"]
ATTRIBUTES = ["Gender", "Disease_Type", "Insurance_Type", "Region", "Diagnosis_Stage"]


def adherence_correlates(df: DataFrame) -> DataFrame:
    """Correlation with MPR of each patient measure and of having each attribute value, over rows with an age and MPR.

    A value's correlation follows from its row count and MPR sum, so rows are reduced to one per value.  Measures and
    values that do not vary are left out.
    """
    rows = df.where(F.col("Age").isNotNull() & F.col("MPR").isNotNull())
    filled = correlation_features(rows, [*NUMBER_MEASURES, "MPR"])
    varies = {c: F.min(c) < F.max(c) for c in [*NUMBER_MEASURES, "MPR"]}
    one = filled.agg(*[F.when(varies[c] & varies["MPR"], _r(c, "MPR")).alias(c) for c in NUMBER_MEASURES])
    known = rows.agg(*[F.count(c).alias(c) for c in NUMBER_MEASURES])
    entries = ", ".join(f"'{c}', {c}" for c in NUMBER_MEASURES)
    measures = one.selectExpr(f"stack({len(NUMBER_MEASURES)}, {entries}) AS (column_name, r)").join(
        known.selectExpr(f"stack({len(NUMBER_MEASURES)}, {entries}) AS (column_name, rows)"), "column_name"
    ).select("column_name", F.lit("").alias("value"), "rows", "r")

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ATTRIBUTES])
    counts = rows.select("MPR", F.inline(pairs)).where("value is not null").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("MPR").alias("total")
    )
    whole = rows.agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.avg("MPR").alias("mean"), F.var_pop("MPR").alias("var"), varies["MPR"].alias("varies"))
    ).scalar()
    counts = counts.withColumn("all", whole).where("all.varies and rows < all.n")
    r = F.expr("(total - rows * all.mean) / sqrt(all.var * rows * (all.n - rows))")
    both = measures.union(counts.select("column_name", "value", "rows", r.alias("r"))).where("r is not null")
    size = F.abs("r")
    return both.withColumn("strength", F.when(size > 0.7, "Strong").when(size > 0.4, "Moderate").otherwise("Weak"))
