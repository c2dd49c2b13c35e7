"""Rules with ties, thresholds and empty tables, worked out by hand on made-up rows."""

from __future__ import annotations

import pytest

from carecohort.operators import adherence, cleaning, correlation, geography, quality
from carecohort.schema import PATIENT_COLUMNS
from tests.helpers import RAW_TYPES, raw_patients


def test_regions_with_equal_rounded_means_rank_by_name(spark):
    # Means 83.74, 83.66 and 90: the first two both show as 83.7.
    values = {"Rookwood": [83.7, 83.78], "Jasper Lake": [83.6, 83.72], "Eastholm": [90.0], "Nowhere": [None]}
    raw = raw_patients(spark, [{"Patient_ID": f"{r}{i}", "Region": r, "MPR": m} for r, own in values.items() for i, m in enumerate(own)])
    rows = {r["Region"]: r for r in geography.region_adherence(cleaning.clean(raw), top=2).collect()}
    assert {k: (r["mean_mpr"], r["top_rank"], r["in_top15"]) for k, r in rows.items()} == {
        "Eastholm": (90.0, 1, True),
        "Jasper Lake": (83.7, 2, True),
        "Rookwood": (83.7, 3, False),
        "Nowhere": (None, None, False),
    }


@pytest.fixture(scope="module")
def nobody(spark):
    return raw_patients(spark, [])


def test_an_empty_table_keeps_its_types(nobody):
    got = [tuple(r) for r in quality.schema_recommendation(nobody).collect()]
    assert got == [(c, RAW_TYPES.get(c, "string"), RAW_TYPES.get(c, "string")) for c in PATIENT_COLUMNS]


def test_an_empty_table_has_a_profile_for_every_column(nobody):
    got = [tuple(r) for r in quality.column_profile(nobody).collect()]
    assert got == [(c, RAW_TYPES.get(c, "string"), 0, None, 0, None, "N/A") for c in PATIENT_COLUMNS]


def test_booleans_and_numbers_held_as_text_take_part_in_correlations(spark):
    rows = [(str(20 + 10 * i), 50.0 + 5 * i, i % 2 == 0, "x", f" {i} " if i else "none") for i in range(6)]
    df = spark.createDataFrame(rows, "Age string, MPR double, Smoker boolean, Region string, Score string")
    assert correlation.measurable_columns(df) == ["Age", "MPR", "Smoker", "Score"]
    features = correlation.correlation_features(df, correlation.measurable_columns(df)).collect()
    assert sorted(tuple(r) for r in features)[:2] == [(20.0, 50.0, 1.0, 3.0), (30.0, 55.0, 0.0, 1.0)]
    pairs = {(r["col_a"], r["col_b"]): r["r"] for r in correlation.ranked_correlations(df, correlation.measurable_columns(df)).collect()}
    assert pairs[("Age", "MPR")] == pytest.approx(1) and ("Age", "Smoker") in pairs


@pytest.mark.parametrize("rate, status, programme", [(85.0, "excellent", False), (84.9, "moderate", False), (70.0, "moderate", False), (69.9, "poor", True)])
def test_status_changes_at_its_thresholds(spark, rate, status, programme):
    summary = spark.createDataFrame([(rate, 0)], "adherence_rate double, n_lt50 long")
    got = adherence.adherence_status(summary).first()
    assert (got["status"], got["needs_programme"], got["needs_outreach"]) == (status, programme, False)
    assert got["gap_to_goal"] == pytest.approx(rate - 80)


def test_savings_and_losses(spark):
    summary = spark.createDataFrame([(7, 3)], "n_ge80 long, n_lt80 long")
    assert tuple(adherence.economic_impact(summary).first()) == (7, 3, 17_500, 24_000, -6_500)


@pytest.mark.parametrize("regions, spread", [(10, "Concentrated"), (11, "Moderate"), (20, "Moderate"), (21, "High")])
def test_largest_regions_with_ties(spark, regions, spread):
    names = [f"R{k:02}" for k in range(regions)]
    rows = [(n,) for n in [*names, "R05", "R05", "R07", "R03"]]  # R05 has three rows, R03 and R07 two
    got = geography.region_concentration(spark.createDataFrame(rows, "Region string")).orderBy("rank").collect()
    assert [(r["rank"], r["Region"], r["region_count"], r["spread"]) for r in got] == [(k + 1, n, regions, spread) for k, n in enumerate(("R05", "R03", "R07"))]
    assert [r["share_pct"] for r in got] == pytest.approx([100 * k / len(rows) for k in (3, 2, 2)])
    assert {round(r["joint_share"], 9) for r in got} == {round(700 / len(rows), 9)}


def test_findings_name_core_pairs_and_strong_others(spark):
    pairs = [(1, "Age", "Fills", -0.5), (2, "Age", "Stay", 0.3), (3, "MPR", "Total_Visits", 0.2), (4, "Age", "MPR", -0.15), (5, "Age", "Total_Visits", 0.12), (9, "Fills", "MPR", 0.9)]
    ranked = spark.createDataFrame(pairs, "rank int, col_a string, col_b string, r double")
    got = {r["rank"]: (r["finding"], r["direction"]) for r in correlation.correlation_findings(ranked).collect()}
    assert got == {1: ("other", "negative"), 3: ("visits_mpr", "positive"), 4: ("age_mpr", "negative"), 5: ("age_visits", "positive")}
