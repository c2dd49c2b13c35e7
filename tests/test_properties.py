"""Properties: ranges hold, counts reconcile, and results do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carecohort.operators import cleaning, demographics, distributions, fills
from carecohort.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def _mpr(raw_fills):
    return fills.patient_mpr_from_classified(fills.classify_fills(fills.latest_per_fill(raw_fills)))


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_mpr_in_range_and_counts_reconcile(spark, folder):
    raw = tables.prescription_fills(spark, folder)
    mpr = _mpr(raw)
    assert mpr.where((F.col("MPR") <= 0) | (F.col("MPR") > 100)).count() == 0
    classified = fills.classify_fills(fills.latest_per_fill(raw))
    rejects = sum(r["count"] for r in fills.reject_counts(classified).collect())
    valid = fills.valid_fills(classified).count()
    assert valid + rejects == raw.select("fill_id").distinct().count()
    assert mpr.agg(F.sum("Prescription_Count")).first()[0] == valid


def test_results_survive_repartitioning(spark, folder):
    raw = tables.prescription_fills(spark, folder)
    shuffled = raw.repartition(13, "received_at").sortWithinPartitions(F.rand(7))
    assert _rows(_mpr(raw)) == _rows(_mpr(shuffled))
    patients = tables.patient_records(spark, folder)
    other = patients.repartition(5)
    assert _rows(cleaning.first_row_per_key(cleaning.clean(patients))) == _rows(cleaning.first_row_per_key(cleaning.clean(other)))
    assert _rows(demographics.category_counts(cleaning.clean(patients))) == _rows(demographics.category_counts(cleaning.clean(other)))
    assert _rows(cleaning.cleaning_report(patients)) == _rows(cleaning.cleaning_report(other))


def test_cleaning_counts_reconcile(spark, folder):
    raw = tables.patient_records(spark, folder)
    rep = cleaning.cleaning_report(raw).first()
    assert rep["rows_before"] - rep["duplicates_removed"] - rep["missing_id_removed"] == rep["rows_after"]
    assert cleaning.clean(raw).count() == rep["rows_after"]


def test_histogram_counts_add_up(spark, folder):
    cleaned = cleaning.clean(tables.patient_records(spark, folder))
    hist = distributions.histogram(cleaned, ["Age", "MPR"]).groupBy("column_name").agg(F.sum("count").alias("n")).collect()
    want = cleaned.agg(F.count("Age").alias("Age"), F.count("MPR").alias("MPR")).first()
    assert {r["column_name"]: r["n"] for r in hist} == {"Age": want["Age"], "MPR": want["MPR"]}
