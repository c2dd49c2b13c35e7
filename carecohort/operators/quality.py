"""Data-quality measures of patient tables.

Each measure is one aggregate (or one grouping by whole row) over the
table; per-column results are unpivoted with ``stack`` rather than computed
in a loop of jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecohort.functions.parsing import parse_datetime
from carecohort.functions.stats import adjusted_skewness, moments

CRITICAL_COLUMNS = ["Patient_ID", "Age", "Gender"]
BALANCE_COLUMNS = ["Disease_Type", "Insurance_Type", "Region", "Gender", "Diagnosis_Stage"]
SKEW_COLUMNS = ["Age", "MPR", "Total_Days_Supplied"]


def _is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_by_column(raw: DataFrame) -> DataFrame:
    """Missing count and share for each column that has any (null, or NaN in doubles)."""
    cols = raw.columns
    agg = raw.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_is_missing(raw, c)).alias(c) for c in cols],
    )
    long = agg.selectExpr("__rows", f"stack({len(cols)}, " + ", ".join(f"'{c}', `{c}`" for c in cols) + ") AS (column_name, missing_count)")
    return long.where(F.col("missing_count") > 0).select(
        "column_name",
        F.col("missing_count").cast("bigint"),
        F.try_divide(100 * F.col("missing_count"), F.col("__rows")).alias("missing_pct"),
    )


def duplicate_stats(raw: DataFrame, key: str = "Patient_ID") -> DataFrame:
    """Surplus whole-row copies and surplus patient IDs (null counts as one ID)."""
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    ids = (
        F.count_distinct(F.col(key)) + F.max(F.when(F.col(key).isNull(), 1).otherwise(0))
        if key in raw.columns
        else F.lit(0)
    )
    # Distinct IDs are counted over the distinct rows: every ID survives de-duplication.
    agg = grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        ids.alias("distinct_ids"),
    )
    return agg.select(
        F.col("rows").cast("bigint"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        F.try_divide(100 * (F.col("rows") - F.col("distinct_rows")), F.col("rows")).alias("duplicate_pct"),
        (F.col("rows") - F.coalesce(F.col("distinct_ids"), F.lit(0))).cast("bigint").alias("duplicate_ids"),
    )


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def _for_every_column(df: DataFrame, figures: DataFrame) -> DataFrame:
    """Figures per column name ``c`` beside each column's name, type and place; null where a table has no rows."""
    columns = [(i, f.name, _type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    listed = df.sparkSession.createDataFrame(columns, "_order int, column_name string, data_type string")
    return listed.join(figures, F.col("column_name") == F.col("c"), "left")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, nulls, distinct non-null values and the mode as text; a table without rows has zero counts.

    All columns are unpivoted once to ``(column, text, number)``; one grouping
    by column and value gives every figure.  Mode ties go to the smallest
    value, numerically for numeric columns.
    """
    fields = df.schema.fields
    numeric = {f.name for f in fields if isinstance(f.dataType, T.NumericType)}
    parts = []
    for f in fields:
        c = F.col(f.name)
        num = c.cast("double") if f.name in numeric else F.lit(None).cast("double")
        parts.append(F.struct(F.lit(f.name).alias("c"), c.cast("string").alias("t"), num.alias("x")))
    long = df.select(F.explode(F.array(*parts)).alias("_p")).select("_p.c", "_p.t", "_p.x")
    per_value = long.groupBy("c", "t", "x").agg(F.count(F.lit(1)).alias("k"))
    per_col = per_value.groupBy("c").agg(
        F.sum("k").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("t").isNull(), F.col("k"))), F.lit(0)).alias("null_count"),
        F.count(F.when(F.col("t").isNotNull(), F.lit(1))).alias("distinct_count"),
        F.min(F.when(F.col("t").isNotNull(), F.struct((-F.col("k")).alias("nk"), F.col("x"), F.col("t")))).alias("_m"),
    )
    return _for_every_column(df, per_col).select(
        "column_name",
        "data_type",
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        F.try_divide(100 * F.col("null_count"), F.col("rows")).alias("null_pct"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.try_divide(100 * F.col("distinct_count"), F.col("rows")).alias("distinct_pct"),
        F.coalesce(F.col("_m.t"), F.lit("N/A")).alias("mode"),
        "_order",
    ).orderBy("_order").drop("_order")


def completeness(df: DataFrame) -> DataFrame:
    """Cells, null cells, completeness % and missing %."""
    cols = df.columns
    nulls = sum((F.col(c).isNull().cast("bigint") for c in cols), F.lit(0).cast("bigint"))
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("null_cells"))
    cells = F.col("rows") * len(cols)
    comp = 100 * (1 - F.try_divide(F.col("null_cells"), cells))
    return agg.select(
        cells.cast("bigint").alias("cells"),
        F.coalesce(F.col("null_cells"), F.lit(0)).cast("bigint").alias("null_cells"),
        comp.alias("completeness"),
        (100 - comp).alias("missing_pct"),
    )


def _date_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if "Date" in c]


def validity_counts(df: DataFrame) -> tuple[Column, Column]:
    """Row-level (checks, issues) for ages and date columns."""
    checks = F.lit(0).cast("bigint")
    issues = F.lit(0).cast("bigint")
    if "Age" in df.columns:
        age = F.col("Age").cast("double")
        checks = checks + age.isNotNull().cast("bigint")
        issues = issues + F.coalesce((~age.between(0, 120)).cast("bigint"), F.lit(0).cast("bigint"))
    for c in _date_columns(df):
        v = F.col(c)
        checks = checks + v.isNotNull().cast("bigint")
        issues = issues + (v.isNotNull() & parse_datetime(v.cast("string")).isNull()).cast("bigint")
    return checks, issues


def validity_score(df: DataFrame) -> DataFrame:
    """Share of checked ages and date cells that are valid; 100 when nothing is checked."""
    checks, issues = validity_counts(df)
    agg = df.agg(F.sum(checks).alias("checks"), F.sum(issues).alias("issues"))
    chk = F.coalesce(F.col("checks"), F.lit(0))
    iss = F.coalesce(F.col("issues"), F.lit(0))
    return agg.select(
        chk.cast("bigint").alias("checks"),
        iss.cast("bigint").alias("issues"),
        F.when(chk == 0, F.lit(100.0)).otherwise(100 * (1 - iss / chk)).alias("validity_score"),
    )


def score_of(rows: Column, completeness: Column, duplicate_pct: Column, validity: Column) -> Column:
    """The weighted score of a table's completeness, duplicates and validity; 0 without rows."""
    return F.when(rows == 0, F.lit(0.0)).otherwise(0.6 * completeness + 0.2 * (100 - duplicate_pct) + 0.2 * validity)


def quality_score(df: DataFrame) -> DataFrame:
    """0.6 completeness + 0.2 (100 - duplicate %) + 0.2 validity, with a label.

    Rows are grouped by whole row once; completeness and validity are then
    summed over the distinct rows weighted by their multiplicity.
    """
    cols = df.columns
    nulls = sum((F.col(c).isNull().cast("bigint") for c in cols), F.lit(0).cast("bigint"))
    checks, issues = validity_counts(df)
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    agg = grouped.agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(nulls * F.col("_n")).alias("null_cells"),
        F.sum(checks * F.col("_n")).alias("checks"),
        F.sum(issues * F.col("_n")).alias("issues"),
    )
    rows = F.coalesce(F.col("rows"), F.lit(0))
    comp = 100 * (1 - F.try_divide(F.col("null_cells"), rows * len(cols)))
    dup = F.try_divide(100 * (rows - F.col("distinct_rows")), rows)
    chk = F.coalesce(F.col("checks"), F.lit(0))
    val = F.when(chk == 0, F.lit(100.0)).otherwise(100 * (1 - F.col("issues") / chk))
    scored = agg.select(
        F.when(rows > 0, comp).alias("completeness"),
        F.when(rows > 0, dup).alias("duplicate_pct"),
        val.alias("validity"),
        rows.alias("_rows"),
    )
    score = score_of(F.col("_rows"), F.col("completeness"), F.col("duplicate_pct"), F.col("validity"))
    scored = scored.withColumn("quality_score", score)
    label = (
        F.when(F.col("quality_score") > 80, "Excellent")
        .when(F.col("quality_score") > 60, "Needs Review")
        .otherwise("Poor Quality")
    )
    return scored.select("completeness", "duplicate_pct", "validity", "quality_score", label.alias("quality_label"))


def level_of(rows: Column, missing_pct: Column, critical_missing_pct: Column) -> Column:
    """The grade that goes with a table's shares of missing cells."""
    return (
        F.when(rows == 0, "no_data")
        .when((missing_pct < 5) & (critical_missing_pct < 1), "high_quality")
        .when((missing_pct < 15) & (critical_missing_pct < 5), "moderate_quality")
        .otherwise("low_quality")
    )


def quality_level(raw: DataFrame) -> DataFrame:
    """Grade from overall and critical-column missingness (null or NaN)."""
    cols = raw.columns
    crit = [c for c in CRITICAL_COLUMNS if c in cols]
    miss = sum((_is_missing(raw, c).cast("bigint") for c in cols), F.lit(0).cast("bigint"))
    cmiss = sum((_is_missing(raw, c).cast("bigint") for c in crit), F.lit(0).cast("bigint"))
    agg = raw.agg(F.count(F.lit(1)).alias("rows"), F.sum(miss).alias("m"), F.sum(cmiss).alias("cm"))
    mp = F.try_divide(100 * F.col("m"), F.col("rows") * len(cols))
    cmp_ = F.try_divide(100 * F.col("cm"), F.col("rows") * len(crit)) if crit else F.lit(0.0)
    out = agg.select(
        F.when(F.col("rows") > 0, mp).alias("missing_pct"),
        F.when(F.col("rows") > 0, cmp_).alias("critical_missing_pct"),
        F.col("rows"),
    )
    level = level_of(F.col("rows"), F.col("missing_pct"), F.col("critical_missing_pct"))
    return out.select("missing_pct", "critical_missing_pct", level.alias("quality_level"))


def missing_matrix(sample: DataFrame) -> DataFrame:
    """Per column of a sampled table: sample size and missing cells in it."""
    cols = sample.columns
    agg = sample.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_is_missing(sample, c)).alias(c) for c in cols],
    )
    long = agg.selectExpr(
        "__rows", f"stack({len(cols)}, " + ", ".join(f"'{c}', `{c}`" for c in cols) + ") AS (column_name, m)"
    )
    return long.select(
        "column_name", F.col("__rows").cast("bigint").alias("sampled_rows"), F.col("m").cast("bigint").alias("missing_in_sample")
    )


def categorical_balance(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Top-three value shares per categorical column with a balance label."""
    columns = [c for c in (columns or BALANCE_COLUMNS) if c in df.columns]
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])).alias("_p")
    ).select("_p.c", "_p.v").where(F.col("v").isNotNull())
    counts = long.groupBy("c", "v").agg(F.count(F.lit(1)).alias("k"))
    wc = Window.partitionBy("c")
    ranked = counts.select(
        "c",
        "v",
        "k",
        F.row_number().over(wc.orderBy(F.col("k").desc(), F.col("v").asc())).alias("rank"),
        (100 * F.col("k") / F.sum("k").over(wc)).alias("share_pct"),
        F.count(F.lit(1)).over(wc).alias("categories"),
    )
    top = ranked.where(F.col("rank") <= 3)
    largest = F.max(F.when(F.col("rank") == 1, F.col("share_pct"))).over(wc)
    top = top.withColumn("largest_share", largest)
    label = (
        F.when(F.col("largest_share") > 80, "Highly Imbalanced")
        .when(F.col("largest_share") > 60, "Moderately Imbalanced")
        .otherwise("Well Balanced")
    )
    return top.select(
        F.col("c").alias("column_name"),
        F.col("rank").cast("int"),
        F.col("v").alias("value"),
        "share_pct",
        F.col("categories").cast("bigint"),
        "largest_share",
        label.alias("balance_label"),
    )


def numeric_skewness(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Bias-corrected skewness, mean and median per numeric column, with a shape label."""
    columns = [c for c in (columns or SKEW_COLUMNS) if c in df.columns]
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x")) for c in columns])).alias("_p")
    ).select(F.col("_p.c").alias("column_name"), F.col("_p.x").alias("x"))
    mom = moments(long, ["column_name"], "x")
    med = long.where(F.col("x").isNotNull()).groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("k")).groupBy(
        "column_name"
    ).agg(F.percentile("x", F.lit(0.5), F.col("k")).alias("median"))
    out = mom.join(med, "column_name", "inner").select(
        "column_name",
        F.col("n").cast("bigint"),
        adjusted_skewness(F.col("n"), F.col("m2"), F.col("m3")).alias("skewness"),
        "mean",
        "median",
    )
    a = F.abs(F.col("skewness"))
    side = F.when(F.col("skewness") > 0, "Right Skewed").otherwise("Left Skewed")
    shape = (
        F.when(a > 1, F.concat(F.lit("Highly "), side))
        .when(a > 0.5, F.concat(F.lit("Moderately "), side))
        .otherwise("Approximately Normal")
    )
    return out.withColumn("shape", shape)


def quality_alerts(balance: DataFrame, skew: DataFrame) -> DataFrame:
    """Alerts for columns with a top share above 80% or |skewness| above 1."""
    imb = (
        balance.where((F.col("rank") == 1) & (F.col("largest_share") > 80))
        .select(
            "column_name",
            F.lit("imbalance").alias("alert_type"),
            F.col("largest_share").alias("value"),
            F.lit(None).cast("string").alias("direction"),
        )
    )
    sk = skew.where(F.abs(F.col("skewness")) > 1).select(
        "column_name",
        F.lit("skewness").alias("alert_type"),
        F.col("skewness").alias("value"),
        F.when(F.col("skewness") > 0, "Right").otherwise("Left").alias("direction"),
    )
    return imb.unionByName(sk)


def schema_recommendation(raw: DataFrame) -> DataFrame:
    """Recommend a narrower type per column from min/max or distinct share.

    Integers get the smallest signed type whose bounds strictly contain the
    column's range; text gets ``category`` when distinct values (null
    counting as one) are under half the rows; without rows, types stay.  All
    columns are unpivoted once and grouped by (column, value), so one shuffle
    yields every figure.
    """
    fields = raw.schema.fields
    parts = []
    for f in fields:
        c = F.col(f.name)
        num = c.cast("bigint") if isinstance(f.dataType, T.IntegralType) else F.lit(None).cast("bigint")
        parts.append(F.struct(F.lit(f.name).alias("c"), c.cast("string").alias("t"), num.alias("x")))
    long = raw.select(F.explode(F.array(*parts)).alias("_p")).select("_p.c", "_p.t", "_p.x")
    per_value = long.groupBy("c", "t", "x").agg(F.count(F.lit(1)).alias("k"))
    per_col = per_value.groupBy("c").agg(
        F.sum("k").alias("rows"),
        F.count(F.lit(1)).alias("distinct_with_null"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    )
    current = F.col("data_type")
    lo, hi = F.col("lo"), F.col("hi")
    narrow = (
        F.when(lo.isNull(), "bigint")
        .when((lo > -128) & (hi < 127), "tinyint")
        .when((lo > -32768) & (hi < 32767), "smallint")
        .when((lo > -2147483648) & (hi < 2147483647), "int")
        .otherwise("bigint")
    )
    is_int = current.isin("tinyint", "smallint", "int", "bigint")
    cat = F.when(F.try_divide(F.col("distinct_with_null"), F.col("rows")) < 0.5, "category").otherwise("string")
    rec = F.when(F.col("rows").isNull(), current).when(is_int, narrow).when(current == "string", cat).otherwise(current)
    return (
        _for_every_column(raw, per_col)
        .select("column_name", current.alias("current_type"), rec.alias("recommended_type"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


def narrow_types(raw: DataFrame) -> DataFrame:
    """Cast every column to its recommended type; ``category`` columns stay text."""
    found = {r["column_name"]: r["recommended_type"] for r in schema_recommendation(raw).collect()}
    types = {c: found.get(c, t).replace("category", "string") for c, t in raw.dtypes}
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def column_figures(df: DataFrame) -> DataFrame:
    """Per column: its type, non-null cells, distinct values, and the range of whole numbers.

    One shuffle by (column, value) yields all figures; a table without rows has zero counts.
    """
    cells = []
    for f in df.schema.fields:
        c = F.col(f.name)
        whole = c.cast("bigint") if isinstance(f.dataType, T.IntegralType) else F.lit(None).cast("bigint")
        text = c + F.lit(0.0) if isinstance(f.dataType, T.FractionalType) else c  # -0.0 and 0.0 are one value
        cells.append(F.struct(F.lit(f.name).alias("column_name"), text.cast("string").alias("t"), whole.alias("x")))
    values = df.select(F.explode(F.array(*cells)).alias("_p")).select("_p.*").where(F.col("t").isNotNull())
    figures = (
        values.groupBy("column_name", "t", "x")
        .agg(F.count(F.lit(1)).alias("k"))
        .groupBy("column_name")
        .agg(F.sum("k").alias("k"), F.count(F.lit(1)).alias("d"), F.min("x").alias("min_value"), F.max("x").alias("max_value"))
    )
    columns = df.sparkSession.createDataFrame(df.dtypes, "column_name string, stored_type string")
    return columns.join(figures, "column_name", "left").select(
        "column_name",
        "stored_type",
        F.coalesce("k", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("d", F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value",
        "max_value",
    )
