"""Plan shape: built-in expressions only, no pairwise joins, pruned and filtered scans."""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.conftest import data_root

MODULES = ["patients", "fills", "adherence", "quality", "demographics", "recency", "cohorts", "geography", "distributions"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]
SKIP = {"export_clean_csv", "ingest_patient_csv"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"carecohort.plans.{m}")
        for k in sorted(dir(mod)):
            fn = getattr(mod, k)
            if k.isupper() or k.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != mod.__name__:
                continue
            if k not in SKIP and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                out.append((m, k))
    return out


JOBS = _jobs()


@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_plan_has_no_python_or_pairwise_join(spark, module, job):
    fn = getattr(importlib.import_module(f"carecohort.plans.{module}"), job)
    plan = _plan(fn(spark, f"{data_root()}/sf0.001"))
    for word in FORBIDDEN:
        assert word not in plan, f"{job}: {word}"


def test_adherence_scans_only_needed_fill_columns(spark):
    from carecohort.plans import adherence

    plan = _plan(adherence.adherence_by_insurance(spark, f"{data_root()}/sf0.001"))
    fill_scan = [line for line in plan.splitlines() if "prescription_fills" in line][0]
    for unused in ["Medication", "Pharmacy_ID", "Refill_Number"]:
        assert unused not in fill_scan


def test_key_filter_reaches_the_scan(spark):
    from carecohort.plans import patients

    plan = _plan(patients.patient_attributes(spark, f"{data_root()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(Patient_ID)]" in plan


def test_cohorts_build_no_table_of_patients_and_periods(spark):
    from carecohort.operators import cohorts

    # Made-up patients: "a" fills in two months of a quarter, "b" in two quarters.
    rows = [("a", "2024-01-01", 1, 50.0, True), ("a", "2024-02-01", 3, 50.0, False), ("b", "2024-02-01", 1, 90.0, True), ("b", "2024-04-01", 1, 90.0, True)]
    months = spark.createDataFrame(rows, "Patient_ID string, month string, n_dated long, MPR double, new_quarter boolean")
    months = months.withColumn("month", months["month"].cast("date"))
    found = cohorts.cohort_tables(months, spark.createDataFrame([("a", 20.0), ("b", 40.0)], "Patient_ID string, Age double"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
    got = {r.Cohort: (r.Patient_Count, r.Avg_Age, r.Avg_MPR) for r in found.collect()}
    assert got == {"2024-01": (1, 20, 50), "2024-02": (2, 25, 60), "2024-04": (1, 40, 90), "2024Q1": (2, 24, 58), "2024Q2": (1, 40, 90)}
