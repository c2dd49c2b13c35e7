"""Non-adherence risk: rule-based scores and a random-forest model.

Every scorer returns the same shape (patient_id, mpr, risk_score,
risk_category) so tiers and worklists apply to any of them.  Tiers: above
0.7 is High, above 0.3 Medium, else Low.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecohort.operators.recency import with_days_since_visit
from carecohort.session import new_output_dir
from carecohort.sources.tables import write_and_reload

FEATURE_CATEGORIES = ["Gender", "Region", "Insurance_Type", "Disease_Type"]
ATTRIBUTE_COLUMNS = ["Age", "Gender", "Region", "Insurance_Type", "Disease_Type"]
TIERS = [("High", 1), ("Medium", 2), ("Low", 3)]


def risk_category(score: Column) -> Column:
    return F.when(score > 0.7, "High").when(score > 0.3, "Medium").otherwise("Low")


def mpr_rule_score(mpr: Column) -> Column:
    return F.when(mpr >= 90, 0.1).when(mpr >= 80, 0.3).when(mpr >= 60, 0.6).otherwise(0.9)


def mpr_rule_risk(df: DataFrame) -> DataFrame:
    """Score from MPR alone: >= 90 is 0.1, >= 80 0.3, >= 60 0.6, else (null too) 0.9."""
    m = F.col("MPR").cast("double")
    s = mpr_rule_score(m)
    return df.select(
        F.col("Patient_ID").alias("patient_id"),
        m.alias("mpr"),
        s.alias("risk_score"),
        risk_category(s).alias("risk_category"),
        F.coalesce(m >= 80, F.lit(False)).alias("current_adherent"),
    )


def visit_rule_risk(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Score from days since the last visit, for tables without MPR."""
    df = with_days_since_visit(df, as_of, "_d")
    d = F.col("_d")
    s = F.when(d.isNull(), 0.8).when(d > 365, 0.9).when(d > 180, 0.7).when(d > 90, 0.4).otherwise(0.2)
    scored = df.select(F.col("Patient_ID").alias("patient_id"), d.alias("days_since_visit"), s.alias("risk_score"))
    return scored.withColumn("risk_category", risk_category(F.col("risk_score")))


def risk_training_table(df: DataFrame, attributes: DataFrame) -> DataFrame:
    """Each row's MPR left-joined to its patient's fixed attribute row, with the label.

    Non_Adherent is 1 when MPR < 80 and 0 otherwise, a null MPR included.
    The attribute side is one row per patient and already partitioned by
    Patient_ID, so the join does not multiply rows.
    """
    attrs = attributes.select("Patient_ID", *[c for c in ATTRIBUTE_COLUMNS if c in attributes.columns])
    base = df.select("Patient_ID", F.col("MPR").cast("double").alias("MPR"))
    j = base.join(attrs, "Patient_ID", "left")
    label = F.when(F.col("MPR") < 80, 1).otherwise(0).cast("int")
    return j.select("Patient_ID", "MPR", *[c for c in ATTRIBUTE_COLUMNS if c in attrs.columns], label.alias("Non_Adherent"))


def fit_forest(
    training: DataFrame, num_trees: int = 100, max_depth: int = 10, seed: int = 42, partition_rows: int = 50_000
) -> PipelineModel:
    """Train a random forest on age and category indicators; the model holds every step, so it can be saved and applied to new rows.

    A null age becomes the training median.  Null is a category of its own; a value unseen in training sets no indicator.
    """
    cats = [c for c in FEATURE_CATEGORIES if c in training.columns]
    age_med, rows = training.agg(F.median("Age"), F.count(F.lit(1))).first()
    # A sign before each value keeps null apart from every text.
    texts = [f"coalesce(concat('=', cast({c} AS string)), 'null') AS _s_{c}" for c in cats]
    numbers = f"coalesce(cast(Age AS double), {age_med or 0.0}D) AS _age"
    stages = [SQLTransformer(statement=f"SELECT *, {', '.join([numbers, *texts])} FROM __THIS__")]
    for c in cats:
        stages.append(
            StringIndexer(inputCol=f"_s_{c}", outputCol=f"_i_{c}", handleInvalid="keep", stringOrderType="alphabetAsc")
        )
    if cats:
        # The last category stands for unseen values; dropped, it leaves all indicators at 0.
        stages.append(OneHotEncoder(inputCols=[f"_i_{c}" for c in cats], outputCols=[f"_o_{c}" for c in cats], dropLast=True))
    stages.append(VectorAssembler(inputCols=["_age", *[f"_o_{c}" for c in cats]], outputCol="_features"))
    stages.append(
        RandomForestClassifier(
            labelCol="Non_Adherent", featuresCol="_features", numTrees=num_trees, maxDepth=max_depth, seed=seed,
            probabilityCol="_prob",
        )
    )
    # Fix the partitioning and order so the seed reproduces the forest; whole rows part evenly even if an ID repeats often.
    columns = ["Age", *cats, "Non_Adherent", "Patient_ID"]
    ordered = training.select(columns).repartition(max(8, rows // partition_rows), *columns).sortWithinPartitions(*columns)
    ordered.persist()
    try:
        return Pipeline(stages=stages).fit(ordered)
    finally:
        ordered.unpersist()


def score_patients(model: PipelineModel, patients: DataFrame) -> DataFrame:
    """Add each patient's predicted probability of non-adherence and its tier."""
    score = vector_to_array(F.col("_prob"))[1]
    scored = model.transform(patients).withColumn("risk_score", score)
    return scored.select(*patients.columns, "risk_score", risk_category(F.col("risk_score")).alias("risk_category"))


def forest_risk(training: DataFrame, num_trees: int = 100, max_depth: int = 10, seed: int = 42) -> DataFrame:
    """Train the forest and score the same rows: in-sample probabilities of non-adherence."""
    return score_patients(fit_forest(training, num_trees, max_depth, seed), training).select(
        F.col("Patient_ID").alias("patient_id"),
        F.col("MPR").alias("mpr"),
        "risk_score",
        "risk_category",
        F.coalesce(F.col("MPR") >= 80, F.lit(False)).alias("current_adherent"),
    )


def adherence_risk(
    df: DataFrame,
    attributes: DataFrame | None,
    as_of: dt.datetime,
    fills: DataFrame | None = None,
) -> DataFrame:
    """Pick the scorer by what the table holds: forest, MPR rule or visit rule.

    Visit rule when no MPR column exists and no fills can supply one; MPR
    rule when there are no attribute columns or the label takes one value;
    otherwise the forest.  The label check is one aggregate.
    """
    out_cols = ["patient_id", "mpr", "risk_score", "risk_category"]
    if "MPR" not in df.columns:
        if fills is not None:
            from carecohort.operators.adherence import resolve_mpr

            mpr = resolve_mpr(fills)
            df = df.join(mpr.select("Patient_ID", "MPR"), "Patient_ID", "left")
        else:
            v = visit_rule_risk(df, as_of)
            return v.select("patient_id", F.lit(None).cast("double").alias("mpr"), "risk_score", "risk_category").withColumn(
                "method", F.lit("visit_rule")
            )
    attrs = attributes if attributes is not None else df
    has_features = any(c in attrs.columns for c in ATTRIBUTE_COLUMNS)
    training = None
    if has_features:
        # Written once: the label check, the forest and the scoring all read it.
        spark = df.sparkSession
        training = write_and_reload(spark, risk_training_table(df, attrs), new_output_dir(spark, "risk_training"))
    labels = training.agg(F.count_distinct("Non_Adherent")).first()[0] if training is not None else 0
    if not has_features or labels < 2:
        return mpr_rule_risk(df).select(*out_cols).withColumn("method", F.lit("mpr_rule"))
    return forest_risk(training).select(*out_cols).withColumn("method", F.lit("forest"))


def risk_tiers(scored: DataFrame) -> DataFrame:
    """Count and share of rows per risk tier, all three tiers present."""
    one = scored.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col("risk_category") == t).alias(t) for t, _ in TIERS],
    )
    entries = ", ".join(f"'{t}', {o}, `{t}`" for t, o in TIERS)
    return one.selectExpr("__n", f"stack({len(TIERS)}, {entries}) AS (risk_category, tier_order, count)").select(
        "risk_category",
        F.col("tier_order").cast("int"),
        F.col("count").cast("bigint"),
        F.try_divide(100 * F.col("count"), F.col("__n")).alias("pct"),
    )


def high_risk_worklist(scored: DataFrame, limit: int = 20, threshold: float = 0.7) -> DataFrame:
    order = [F.col("risk_score").desc(), F.col("patient_id").asc_nulls_first(), F.col("mpr").asc_nulls_first()]
    top = scored.where(F.col("risk_score") > threshold).select("patient_id", "mpr", "risk_score").orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.partitionBy().orderBy(*order)).cast("int").alias("rank"), "patient_id", "mpr", "risk_score"
    )
