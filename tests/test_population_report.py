"""Figures of a chosen population, and what goes with adherence."""

from __future__ import annotations

import numpy as np
import pytest

from carecohort.operators import cleaning, correlation
from carecohort.plans import adherence, population_report
from tests.helpers import raw_patients


def test_report_without_filters_has_the_figures_of_the_single_jobs(spark, small_dir):
    report = population_report.selected_population_report(spark, small_dir, [], [], [])
    got = {(r["report"], r["item"], r["figure"]): r["value"] for r in report.collect()}
    for name, value in adherence.adherence_kpis(spark, small_dir).first().asDict().items():
        assert got["adherence_kpis", "all", name] == pytest.approx(value)
    for r in adherence.mpr_strata(spark, small_dir).collect():
        assert got["mpr_strata", r["stratum"], "count"] == r["count"]


def test_report_covers_chosen_patients_only(spark, small_dir):
    report = population_report.selected_population_report(spark, small_dir, [], [], ["Medicare"])
    insured = {r["item"] for r in report.where("item like 'Insurance_Type=%'").collect()}
    assert insured == {"Insurance_Type=Medicare"}


def test_correlates_match_numpy(spark):
    rows = [("a", 30, 90.0, "F"), ("b", 40, 70.0, "M"), ("c", 50, 40.0, "M"), ("d", 60, 65.0, "F"), ("e", None, 10.0, "F")]
    table = raw_patients(spark, [{"Patient_ID": p, "Age": a and str(a), "MPR": m, "Gender": g} for p, a, m, g in rows])
    got = {(r["column_name"], r["value"]): r for r in correlation.adherence_correlates(cleaning.clean(table)).collect()}
    mpr = [90.0, 70.0, 40.0, 65.0]
    assert set(got) == {("Age", ""), ("Gender", "F"), ("Gender", "M")}
    assert got["Age", ""]["r"] == pytest.approx(np.corrcoef([30, 40, 50, 60], mpr)[0, 1])
    assert got["Gender", "M"]["r"] == pytest.approx(np.corrcoef([0, 1, 1, 0], mpr)[0, 1])
    assert got["Gender", "M"]["rows"] == 2


def test_no_correlates_where_mpr_is_constant(spark):
    table = raw_patients(spark, [{"Patient_ID": p, "Age": a, "MPR": 0.1, "Gender": p} for p, a in [("a", "3"), ("b", "4"), ("c", "5")]])
    assert correlation.adherence_correlates(cleaning.clean(table)).count() == 0
