"""Hand-worked thresholds and statistics: recency bands, risk rules, skewness, outliers, cohorts, segments."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carecohort.operators import (
    adherence,
    cleaning,
    cohorts,
    demographics,
    geography,
    outliers,
    quality,
    recency,
    risk,
)
from tests.helpers import raw_patients

AS_OF = dt.datetime(2025, 1, 1)


def _visit(days: int | None) -> str | None:
    return None if days is None else (AS_OF - dt.timedelta(days=days)).strftime("%Y-%m-%d")


RECENCY_CASES = [
    (None, False, None, 0.8, "High"),
    (-1, False, None, 0.2, "Low"),
    (0, False, "<30d", 0.2, "Low"),
    (29, False, "<30d", 0.2, "Low"),
    (30, False, "30-89d", 0.2, "Low"),
    (90, False, "90-179d", 0.2, "Low"),
    (91, False, "90-179d", 0.4, "Medium"),
    (180, False, "180-365d", 0.4, "Medium"),
    (181, True, "180-365d", 0.7, "Medium"),
    (365, True, ">365d", 0.7, "Medium"),
    (366, True, ">365d", 0.9, "High"),
]


def test_recency_bands_and_visit_rule(spark):
    df = cleaning.clean(raw_patients(spark, [{"Patient_ID": f"p{i:02d}", "Last_Visit_Date": _visit(c[0])} for i, c in enumerate(RECENCY_CASES)]))
    overdue = {r["Patient_ID"] for r in recency.overdue_visits(df, AS_OF).collect()}
    scores = {r["patient_id"]: (r["risk_score"], r["risk_category"]) for r in risk.visit_rule_risk(df, AS_OF).collect()}
    for i, (days, is_overdue, _, score, tier) in enumerate(RECENCY_CASES):
        pid = f"p{i:02d}"
        assert (pid in overdue) == is_overdue, days
        assert scores[pid] == (score, tier), days
    seg = {r["segment"]: r["count"] for r in recency.recency_segments(df, AS_OF).collect()}
    assert seg == {"<30d": 2, "30-89d": 1, "90-179d": 2, "180-365d": 2, ">365d": 2}
    kpi = recency.recency_kpis(df, AS_OF).first()
    assert (kpi["total_rows"], kpi["overdue"], kpi["dated"], kpi["undated_after_parse"]) == (11, 3, 10, 1)


def test_mpr_rule_tiers(spark):
    df = cleaning.clean(raw_patients(spark, [{"Patient_ID": f"p{i}", "MPR": m} for i, m in enumerate([90.0, 80.0, 60.0, 59.9, None])]))
    got = {r["patient_id"]: (r["risk_score"], r["risk_category"], r["current_adherent"]) for r in risk.mpr_rule_risk(df).collect()}
    assert [got[f"p{i}"] for i in range(5)] == [
        (0.1, "Low", True), (0.3, "Low", True), (0.6, "Medium", False), (0.9, "High", False), (0.9, "High", False)
    ]
    tiers = {r["risk_category"]: r["count"] for r in risk.risk_tiers(risk.mpr_rule_risk(df)).collect()}
    assert tiers == {"High": 2, "Medium": 1, "Low": 2}
    top = risk.high_risk_worklist(risk.mpr_rule_risk(df)).collect()
    assert [r["patient_id"] for r in top] == ["p3", "p4"]


def test_null_mpr_semantics_differ_by_view(spark):
    df = cleaning.clean(raw_patients(spark, [{"Patient_ID": "a", "MPR": 90.0}, {"Patient_ID": "b", "MPR": 70.0}, {"Patient_ID": "c"}]))
    assert adherence.adherence_kpis(df).first()["adherence_rate"] == pytest.approx(100 / 3)
    assert adherence.mpr_summary(df).first()["adherence_rate"] == pytest.approx(50.0)
    attrs = cleaning.first_row_per_key(df)
    labels = {r["Patient_ID"]: r["Non_Adherent"] for r in risk.risk_training_table(df, attrs).collect()}
    assert labels == {"a": 0, "b": 1, "c": 0}


def test_age_bands(spark):
    df = cleaning.clean(raw_patients(spark, [{"Patient_ID": f"p{i}", "Age": a, "MPR": 50.0} for i, a in enumerate(["0", "18", "18.5", "120"])]))
    bands = {r["age_band"]: r["rows"] for r in adherence.mpr_by_age_band(df).collect()}
    assert bands == {"0-18": 1, "19-35": 1, "36-50": 0, "51-65": 0, "66+": 1}


def test_skewness_matches_bias_corrected_value(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]], "Age double").withColumn("MPR", F.lit(5.0)).withColumn(
        "Total_Days_Supplied", F.lit(None).cast("bigint")
    )
    got = {r["column_name"]: r for r in quality.numeric_skewness(df).collect()}
    assert got["Age"]["skewness"] == pytest.approx(1.697056, abs=1e-6)
    assert got["Age"]["shape"] == "Highly Right Skewed"
    assert got["MPR"]["skewness"] == 0.0 and got["MPR"]["shape"] == "Approximately Normal"
    assert "Total_Days_Supplied" not in got


def test_outlier_fences_and_reasons(spark):
    df = cleaning.clean(raw_patients(spark, [{"Patient_ID": f"p{i}", "Age": a} for i, a in enumerate(["30", "32", "34", "36", "38", "40", "200"])]))
    # Age 200 is nulled by cleaning; run the detector on the raw ages typed as numbers.
    typed = df.drop("Age").join(
        spark.createDataFrame([(f"p{i}", float(a)) for i, a in enumerate([30, 32, 34, 36, 38, 40, 200])], "Patient_ID string, Age double"),
        "Patient_ID",
    )
    fence = {r["column_name"]: r for r in outliers.iqr_fences(typed).collect()}["Age"]
    assert (fence["lower_fence"], fence["upper_fence"]) == (24.0, 48.0)
    rows = outliers.outliers(typed).collect()
    assert len(rows) == 1
    assert rows[0]["Outlier_Reasons"] == "Age: 200.0 (above 48.0); Age: 200.0 (impossible age)"
    assert rows[0]["Outlier_Severity"] == 2


@pytest.mark.parametrize("value,text", [(0.25, "0.2"), (0.35, "0.3"), (0.75, "0.8"), (2.675, "2.7"), (1.25, "1.2"), (-1.25, "-1.2"), (200.0, "200.0"), (48.0, "48.0"), (0.05, "0.1"), (84.95, "85.0")])
def test_one_decimal_text_is_half_even_on_binary_value(spark, value, text):
    from carecohort.functions.parsing import one_decimal_text

    got = spark.createDataFrame([(value,)], "x double").select(one_decimal_text(F.col("x")).alias("t")).first()["t"]
    assert got == text == f"{round(value, 1):.1f}"


def test_cohort_growth_against_previous_observed_period(spark):
    from carecohort.operators import fills as fill_ops

    classified = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 5)), ("b", dt.datetime(2024, 1, 6)), ("a", dt.datetime(2024, 2, 1)),
         ("b", dt.datetime(2024, 2, 2)), ("c", dt.datetime(2024, 2, 3)), ("a", dt.datetime(2024, 4, 1))],
        "Patient_ID string, fill_time timestamp_ntz",
    ).withColumn("Days_Supplied", F.lit(30).cast("bigint")).withColumn("reject_reason", F.lit(None).cast("string"))
    months = fill_ops.with_patient_mpr(fill_ops.patient_month_summary(classified))
    attrs = spark.createDataFrame([("a", 30.0), ("b", 50.0), ("c", None)], "Patient_ID string, Age double")
    trends = {(r["Period_Type"], r["Cohort"]): r for r in cohorts.cohort_trends(cohorts.cohort_tables(months, attrs)).collect()}
    assert trends[("Monthly", "2024-01")]["Patient_Growth"] is None
    assert trends[("Monthly", "2024-02")]["Patient_Growth"] == pytest.approx(50.0)
    assert trends[("Monthly", "2024-04")]["Patient_Growth"] == pytest.approx(-66.6667, abs=1e-3)
    assert trends[("Quarterly", "2024Q1")]["Patient_Count"] == 3
    assert trends[("Quarterly", "2024Q2")]["Patient_Count"] == 1
    assert trends[("Monthly", "2024-02")]["Avg_Age"] == pytest.approx(40.0)


def test_segments_count_patients_in_each_segment(spark):
    df = cleaning.clean(raw_patients(spark, [
        {"Patient_ID": "a", "Disease_Type": "x", "Age": "40", "Gender": "Male"},
        {"Patient_ID": "a", "Disease_Type": "y", "Age": "40", "Gender": "Male"},
        {"Patient_ID": "b", "Disease_Type": "x", "Age": "60", "Gender": "Female"},
    ]))
    got = {r["Segment"]: r for r in demographics.segment_profile(df, "Disease_Type").collect()}
    assert (got["x"]["Patient_Count"], got["x"]["Percentage"], got["x"]["Rank"]) == (2, 66.7, 1)
    assert (got["y"]["Patient_Count"], got["y"]["Percentage"], got["y"]["Rank"]) == (1, 33.3, 2)
    assert got["x"]["Dominant_Gender"] == "Female" and got["x"]["Common_Insurance"] == "Unknown"


@pytest.mark.parametrize("n,granularity", [(20, "daily"), (21, "weekly"), (50, "weekly"), (51, "monthly")])
def test_timeline_granularity(spark, n, granularity):
    base = dt.datetime(2023, 1, 2)
    dated = spark.createDataFrame([(f"p{i}", base + dt.timedelta(days=3 * i)) for i in range(n)], "Patient_ID string, date_time timestamp_ntz")
    rows = cohorts.activity_timeline(dated).collect()
    assert rows and {r["granularity"] for r in rows} == {granularity}
    assert sum(r["count"] for r in rows) == n


def test_timeline_needs_two_periods(spark):
    dated = spark.createDataFrame([("p", dt.datetime(2023, 1, 2))], "Patient_ID string, date_time timestamp_ntz")
    assert cohorts.activity_timeline(dated).count() == 0


@pytest.mark.parametrize("rows,tier", [(50, "green"), (51, "orange"), (100, "orange"), (101, "red")])
def test_marker_tiers(spark, rows, tier):
    df = cleaning.clean(raw_patients(spark, [{"Patient_ID": f"p{i}", "Region": "R"} for i in range(rows)]))
    coords = spark.createDataFrame([("R", 1.0, 2.0), ("S", 3.0, 4.0)], "Region string, Latitude double, Longitude double")
    got = geography.region_markers(df, coords).collect()
    assert len(got) == 1 and got[0]["tier"] == tier and got[0]["radius"] == min(rows / 10, 50)


def test_empty_and_single_row_tables(spark):
    empty = cleaning.clean(raw_patients(spark, []))
    assert adherence.adherence_kpis(empty).first()["rows"] == 0
    assert adherence.mpr_strata(empty).count() == 5
    assert quality.quality_level(raw_patients(spark, [])).first()["quality_level"] == "no_data"
    assert quality.quality_score(empty).first()["quality_score"] == 0.0
    assert quality.validity_score(empty).first()["validity_score"] == 100.0
    one = cleaning.clean(raw_patients(spark, [{"Patient_ID": "a", "Age": "50", "MPR": 80.0}]))
    assert quality.numeric_skewness(one).where(F.col("column_name") == "Age").first()["skewness"] is None
    assert adherence.mpr_summary(one).first()["sd"] is None


def test_constant_columns_in_curves(spark):
    from carecohort.operators import distributions

    df = cleaning.clean(raw_patients(spark, [{"Patient_ID": f"p{i}", "Age": "50", "MPR": 80.0, "Total_Visits": 3} for i in range(4)]))
    poly = {r["point"]: r["count"] for r in distributions.mpr_frequency_polygon(df).collect()}
    assert poly[30] == 4 and sum(poly.values()) == 4 and len(poly) == 30
    hist = distributions.histogram(df, ["Age", "MPR"]).collect()
    assert len(hist) == 40 and sum(r["count"] for r in hist) == 8
    assert {r["bin_lo"] for r in hist if r["column_name"] == "Age" and r["bin"] == 1} == {49.5}
    assert distributions.mpr_density(df).count() == 0
    visits = distributions.visit_distribution(df).collect()
    assert len(visits) == 20 and sum(r["count"] for r in visits) == 4 and all(r["smooth_count"] is None for r in visits)
    empty = cleaning.clean(raw_patients(spark, []))
    assert distributions.mpr_frequency_polygon(empty).count() == 0
    assert distributions.histogram(empty, ["Age"]).count() == 0


def test_resolve_mpr_derives_from_fill_grain_tables(spark):
    from tests.helpers import fills as fill_rows

    grain = fill_rows(spark, [(1, "a", "2024-01-01", 10), (2, "a", "2024-01-31", 10), (3, "b", "2024-01-01", 10)])
    out = {r["Patient_ID"]: r for r in adherence.resolve_mpr(grain).collect()}
    assert {r["mpr_source"] for r in out.values()} == {"derived"}
    assert out["a"]["MPR"] == pytest.approx(20 / 31 * 100) and out["b"]["MPR"] == 100.0
    supplied = cleaning.clean(raw_patients(spark, [{"Patient_ID": "a", "MPR": 70.0, "Prescription_Count": 4}]))
    row = adherence.resolve_mpr(supplied).first()
    assert (row["MPR"], row["Prescription_Count"], row["mpr_source"]) == (70.0, 4, "supplied")
    attached = {r["Patient_ID"]: r["Derived_MPR"] for r in adherence.attach_mpr(supplied, adherence.resolve_mpr(grain)).collect()}
    assert attached["a"] == pytest.approx(20 / 31 * 100)


def test_narrow_types_keep_every_value(spark):
    from carecohort.operators import quality

    rows = [("a", 5, 0.0, 3_000_000_000), ("a", None, -0.0, 1), ("a", -7, float("nan"), 1)]
    narrow = quality.narrow_types(spark.createDataFrame(rows, "t string, i bigint, d double, big bigint"))
    assert dict(narrow.dtypes) == {"t": "string", "i": "tinyint", "d": "double", "big": "bigint"}
    got = {r[0]: tuple(r)[1:] for r in quality.column_figures(narrow).collect()}
    assert got["t"] == ("string", 3, 1, None, None)
    assert got["i"] == ("tinyint", 2, 2, -7, 5)
    assert got["d"] == ("double", 3, 2, None, None)
    assert got["big"] == ("bigint", 3, 2, 1, 3_000_000_000)
    empty = quality.narrow_types(spark.createDataFrame([], "t string, i bigint"))
    assert {tuple(r) for r in quality.column_figures(empty).collect()} == {("t", "string", 0, 0, None, None), ("i", "bigint", 0, 0, None, None)}
