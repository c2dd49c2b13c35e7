"""Clustering, the risk forest, method dispatch and the approximate aggregates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carecohort.operators import cleaning, personas, risk
from carecohort.plans import adherence, common, fills
from tests.conftest import data_root
from tests.helpers import raw_patients

AS_OF = common.AS_OF


def test_personas_recover_planted_groups(spark):
    rows = []
    for g, (age, mpr) in enumerate([(25, 95.0), (50, 60.0), (80, 20.0)]):
        for i in range(30):
            rows.append({"Patient_ID": f"g{g}_{i:02d}", "Age": str(age + (i % 5)), "MPR": mpr + (i % 3),
                         "Gender": "Female", "Insurance_Type": "Medicare", "Region": "R"})
    rows.append(dict(rows[0]) | {"MPR": 94.0})  # a repeated ID with another row
    df = cleaning.clean(raw_patients(spark, rows))
    out = personas.persona_clusters(df, k=3, n_init=3)
    got = out.collect()
    assert len(got) == len(rows)
    by_group = {}
    for r in got:
        by_group.setdefault(r["Patient_ID"][:2], set()).add(r["Cluster"])
    assert by_group == {"g0": {0}, "g1": {1}, "g2": {2}}
    names = {r["Cluster"]: r["Cluster_Description"] for r in got}
    assert names[0] == "Low Risk Profile" and names[2] == "High Risk Profile"
    summary = {r["Cluster"]: r["Patient_Count"] for r in personas.cluster_summary(out).collect()}
    assert summary == {0: 31, 1: 30, 2: 30}
    ex = personas.cluster_examples(out).collect()
    assert len(ex) == 30 and all(r["example_rank"] <= 10 for r in ex)


@pytest.mark.parametrize("column", ["Age", "MPR"])
def test_personas_without_a_measure_use_the_others(spark, column):
    rows = [{"Patient_ID": f"{g}{i}", "Age": str(age), "MPR": mpr, "Gender": g} for g, age, mpr in [("F", 30, 90.0), ("M", 70, 40.0)] for i in range(5)]
    got = personas.persona_clusters(cleaning.clean(raw_patients(spark, rows)).drop(column), k=2, n_init=2).collect()
    assert len(got) == 10 and all(r[column] is None for r in got)
    assert len({(r["Patient_ID"][0], r["Cluster"]) for r in got}) == 2


def _auc(scored, label_col="label", score_col="risk_score"):
    w = scored.select(F.col(score_col).alias("s"), F.col(label_col).alias("y"))
    ranked = w.withColumn("r", F.expr("rank() OVER (ORDER BY s)") + (F.expr("count(*) OVER (PARTITION BY s)") - 1) / 2)
    agg = ranked.agg(F.sum(F.when(F.col("y") == 1, F.col("r"))).alias("sr"), F.sum("y").alias("p"), F.count("*").alias("n")).first()
    p, n = agg["p"], agg["n"] - agg["p"]
    return (agg["sr"] - p * (p + 1) / 2) / (p * n)


def test_forest_scores_are_probabilities_with_signal(spark):
    data_dir = f"{data_root()}/sf0.01"
    training = risk.risk_training_table(common.clean_patients(spark, data_dir), common.patient_attributes(spark, data_dir))
    scored = risk.forest_risk(training, num_trees=30)
    rows = scored.count()
    assert rows == training.count()
    bad = scored.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1) | F.col("risk_score").isNull()).count()
    assert bad == 0
    labelled = scored.withColumn("label", F.when(F.col("mpr") < 80, 1).otherwise(0))
    assert _auc(labelled) >= 0.62


def test_method_dispatch(spark):
    no_mpr = cleaning.clean(raw_patients(spark, [{"Patient_ID": "a", "Last_Visit_Date": "2024-01-01"}])).drop("MPR")
    assert risk.adherence_risk(no_mpr, None, AS_OF).first()["method"] == "visit_rule"
    mpr_only = spark.createDataFrame([("a", 90.0), ("b", 50.0)], "Patient_ID string, MPR double")
    assert risk.adherence_risk(mpr_only, mpr_only, AS_OF).first()["method"] == "mpr_rule"
    one_label = cleaning.clean(raw_patients(spark, [{"Patient_ID": p, "MPR": 90.0, "Age": "40"} for p in "ab"]))
    assert risk.adherence_risk(one_label, cleaning.first_row_per_key(one_label), AS_OF).first()["method"] == "mpr_rule"
    two = cleaning.clean(raw_patients(spark, [{"Patient_ID": p, "MPR": m, "Age": "40"} for p, m in [("a", 90.0), ("b", 50.0)]]))
    assert risk.adherence_risk(two, cleaning.first_row_per_key(two), AS_OF).first()["method"] == "forest"


def test_approx_quantiles_within_rank_error(spark):
    data_dir = f"{data_root()}/sf0.01"
    approx = {(r[0], r[1]): r[2] for r in adherence.approx_mpr_quantiles(spark, data_dir).collect()}
    joined = common.patient_mpr(spark, data_dir).join(
        common.patient_attributes(spark, data_dir).select("Patient_ID", "Insurance_Type"), "Patient_ID"
    )
    values = {}
    for r in joined.select("Insurance_Type", "MPR").collect():
        values.setdefault(r[0], []).append(r[1])
    for (ins, p), q in approx.items():
        v = values[ins]
        n = len(v)
        share_le = sum(1 for x in v if x <= q) / n
        share_lt = sum(1 for x in v if x < q) / n
        assert q in v
        assert share_lt - 0.01 - 1 / n <= p <= share_le + 0.01 + 1 / n, (ins, p, q)


def test_approx_monthly_patients_within_tolerance(spark):
    data_dir = f"{data_root()}/sf0.01"
    approx = {r["month"]: r for r in fills.approx_monthly_patients(spark, data_dir).collect()}
    valid = common.valid_fills(spark, data_dir)
    exact = valid.groupBy(F.trunc("fill_time", "month").alias("month")).agg(
        F.count("*").alias("fills"), F.count_distinct("Patient_ID").alias("patients")
    ).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[r["month"]]
        assert a["fills"] == r["fills"]
        tol = 2 if r["patients"] < 40 else 0.05 * r["patients"]
        assert abs(a["patients_approx"] - r["patients"]) <= tol


@pytest.mark.parametrize("job", ["persona_clusters", "fill_personas", "cluster_summary", "cluster_examples", "forest_risk", "adherence_risk"])
def test_model_jobs_run_on_small_tables(spark, job):
    from carecohort.plans import models

    df = getattr(models, job)(spark, f"{data_root()}/sf0.001")
    assert df.count() > 0


@pytest.mark.parametrize("job", ["persona_clusters", "cluster_examples", "forest_risk", "adherence_risk"])
def test_model_jobs_clean_the_patient_table_once(spark, job):
    from carecohort.plans import models

    read = getattr(models, job)(spark, f"{data_root()}/sf0.001").inputFiles()
    assert read and not [f for f in read if "patient_records" in f]
