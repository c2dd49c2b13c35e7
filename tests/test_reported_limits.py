"""Hand-worked cases: wide uploads, old stream files, quarantine, empty tables, sampling, gaps and cohorts."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import pytest
from pyspark.sql import Row

from carecohort.operators import adherence, cleaning, cohorts, demographics, fills, quality, sampling
from carecohort.sources import csv_export, upload_csv
from carecohort.streaming import fill_stream
from tests import helpers


def test_upload_of_100_columns_keeps_its_patient_columns(spark):
    header = ",".join([f"x{i}" for i in range(98)] + ["Patient_ID", "Age"])
    line = ",".join([str(i) for i in range(98)] + ["PT1", "57"])
    lines = spark.createDataFrame([("a.csv", 0, header), ("a.csv", 1, line)], "file_name string, line_no long, line string")
    row = upload_csv.ingest_patient_csv(lines).first()
    assert (row["Patient_ID"], row["Age"]) == ("PT1", 57.0)


def test_stream_reads_a_file_much_older_than_the_newest(spark, tmp_path):
    feed = tmp_path / "feed"
    helpers.fills(spark, [(1, "PT1", "2024-01-01", 30)]).coalesce(1).write.parquet(str(feed))
    for file in feed.glob("*.parquet"):
        os.utime(file, (time.time() - 20 * 86400,) * 2)
    helpers.fills(spark, [(2, "PT2", "2024-01-01", 30)]).coalesce(1).write.mode("append").parquet(str(feed))
    fill_stream.run_to_end(spark, str(feed), str(tmp_path / "state"))
    got = fill_stream.current_patient_mpr(spark, str(tmp_path / "state"))
    assert {r["Patient_ID"] for r in got.collect()} == {"PT1", "PT2"}


def test_derived_mpr_counts_resends_and_corrections_once(spark):
    late = dt.datetime(2024, 2, 1)
    feed = helpers.fills(spark, [(1, "PT1", "2024-01-01", 30), (1, "PT1", "2024-01-01", 30), (1, "PT1", "2024-01-01", 60, late), (2, "PT1", "2024-03-01", 30)])
    row = adherence.resolve_mpr(feed).first()
    assert (row["Total_Days_Supplied"], row["Prescription_Count"]) == (90, 2)


def test_reports_on_an_empty_table_count_zero(spark):
    empty = helpers.raw_patients(spark, [])
    assert cleaning.cleaning_report(empty).first()["rows_before"] == 0
    assert quality.duplicate_stats(empty).first()["duplicate_rows"] == 0
    overview = demographics.disease_overview(cleaning.clean(empty)).first()
    assert (overview["rows"], overview["diseases"], overview["leading_disease"]) == (0, 0, None)


def test_copies_of_a_row_are_drawn_one_by_one(spark):
    rows = spark.createDataFrame([("same",)] * 99 + [("odd",)], "name string").coalesce(1).cache()
    drawn = Counter(sampling.fixed_sample(rows, 50, seed).where("name = 'odd'").count() for seed in range(30))
    assert 5 <= drawn[1] <= 25
    assert sampling.fixed_sample(rows, 10, 1).count() == 10


@pytest.mark.parametrize(("rows", "kept"), [(10_000, 10_000), (10_001, 5_000), (50_001, 10_000)])
def test_adaptive_sample_size(spark, rows, kept):
    assert sampling.adaptive_sample(spark.range(rows)).count() == kept


def test_small_and_large_numbers_are_written_without_exponent(spark, tmp_path):
    values = [0.0005, 57.0, 12345678.5, -0.00025, None]
    csv_export.write_csv(spark.createDataFrame([(v,) for v in values], "x double").coalesce(1), str(tmp_path / "csv"))
    text = "".join(p.read_text() for p in (tmp_path / "csv").glob("*.csv"))
    assert "E" not in text and "0.0005\n" in text
    assert [r["x"] for r in csv_export.read_csv(spark, str(tmp_path / "csv"), "x double").collect() if r["x"] is not None] == values[:-1]


def test_gaps_between_fills(spark):
    feed = helpers.fills(spark, [(1, "PT1", "2024-03-01", 30), (2, "PT1", "2024-03-10", 5), (3, "PT1", "2024-04-03", 7), (4, "PT1", "2024-04-10", 7), (5, "PT2", "2024-01-01", 7)])
    got = fills.refill_gaps(fills.valid_fills(fills.classify_fills(feed))).collect()
    assert got == [Row(Patient_ID="PT1", gap_start=dt.date(2024, 3, 31), gap_end=dt.date(2024, 4, 2), gap_days=3)]


def test_cohorts_by_visit(spark):
    rows = [("PT1", 40.0, "2024-01-05"), ("PT1", 50.0, "1/9/2024"), ("PT2", None, "2024-02-01 10:00:00"), ("PT3", 30.0, "2024-02-30"), ("PT3", 30.0, "2024-04-01")]
    got = cohorts.visit_cohorts(spark.createDataFrame(rows, "Patient_ID string, Age double, Last_Visit_Date string"))
    assert {tuple(r) for r in got.collect()} == {
        ("Monthly", "2024-01", 1, 45.0, None),
        ("Monthly", "2024-02", 1, None, 0.0),
        ("Monthly", "2024-04", 1, 30.0, 0.0),
        ("Quarterly", "2024Q1", 2, 45.0, None),
        ("Quarterly", "2024Q2", 1, 30.0, -50.0),
    }


def test_comparison_accounts_for_every_record(spark):
    rows = [{"Patient_ID": "PT1", "Age": "200", "MPR": 120.0}] * 3 + [{"Age": "40"}]
    got = cleaning.cleaning_comparison(helpers.raw_patients(spark, rows)).collect()
    assert Counter(r["outcome"] for r in got) == {"duplicate": 2, "kept": 1, "missing_id": 1}
    kept = next(r for r in got if r["outcome"] == "kept")
    assert (kept["raw_Age"], kept["clean_Age"], kept["raw_MPR"], kept["clean_MPR"]) == ("200", None, 120.0, 100.0)
