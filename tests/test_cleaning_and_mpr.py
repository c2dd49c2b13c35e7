"""Hand-worked cases for cleaning, fill validation and medication possession ratio."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carecohort.functions.parsing import parse_datetime, whole_days_between
from carecohort.operators import cleaning, fills as fill_ops
from tests.helpers import fills, raw_patients


def test_age_rules(spark):
    df = raw_patients(spark, [{"Patient_ID": f"p{i}", "Age": a} for i, a in enumerate(["-1", "0", "120", "121", "abc", " 57 ", "57.0", "+5", ".5", "4 5", "NaN", None])])
    out = {r["Patient_ID"]: r["Age"] for r in cleaning.clean(df).collect()}
    assert [out[f"p{i}"] for i in range(12)] == [None, 0.0, 120.0, None, None, 57.0, 57.0, 5.0, 0.5, None, None, None]
    rep = cleaning.cleaning_report(df).first()
    assert rep["invalid_ages"] == 2


def test_mpr_clamp_keeps_null(spark):
    df = raw_patients(spark, [{"Patient_ID": f"p{i}", "MPR": m} for i, m in enumerate([-5.0, 50.0, 130.0, None, float("nan")])])
    out = {r["Patient_ID"]: r["MPR"] for r in cleaning.clean(df).collect()}
    assert [out[f"p{i}"] for i in range(5)] == [0.0, 50.0, 100.0, None, None]
    assert cleaning.cleaning_report(df).first()["invalid_mprs"] == 2


def test_rows_made_equal_by_filling_both_survive(spark):
    df = raw_patients(spark, [{"Patient_ID": "a", "Region": None}, {"Patient_ID": "a", "Region": "Unknown"}])
    rows = cleaning.clean(df).collect()
    assert len(rows) == 2 and {r["Region"] for r in rows} == {"Unknown"}


def test_exact_repeats_and_missing_ids_dropped_in_order(spark):
    base = {"Patient_ID": "a", "Age": "40", "MPR": float("nan")}
    df = raw_patients(spark, [base, dict(base), {"Patient_ID": None}, {"Patient_ID": None}, {"Patient_ID": "b", "Gender": None}])
    rep = cleaning.cleaning_report(df).first()
    assert (rep["rows_before"], rep["duplicates_removed"], rep["missing_id_removed"], rep["rows_after"]) == (5, 2, 1, 2)
    assert rep["gender_filled"] == 2
    assert cleaning.clean(df).count() == 2


def test_first_row_per_key_sorts_nulls_first(spark):
    df = raw_patients(spark, [
        {"Patient_ID": "a", "First_Name": "Zed"},
        {"Patient_ID": "a", "First_Name": None, "Last_Name": "Y"},
        {"Patient_ID": "a", "First_Name": "Amy"},
    ])
    row = cleaning.first_row_per_key(cleaning.clean(df)).first()
    assert row["First_Name"] is None and row["Last_Name"] == "Y"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-15", dt.datetime(2024, 1, 15)),
        ("1/20/2024", dt.datetime(2024, 1, 20)),
        ("12/31/2023", dt.datetime(2023, 12, 31)),
        ("2023-03-07 14:45:00", dt.datetime(2023, 3, 7, 14, 45)),
        ("2024-02-30", None),
        ("13/45/2023", None),
        ("20230715", None),
        ("15.03.2022", None),
        ("not recorded", None),
        ("2023-03-07 24:00:00", None),
        ("2023-03-07 12:00:60", None),
        ("001/5/2023", None),
        ("2024-1-5", None),
        (" 2024-01-15", None),
        ("2024-01-15\n", None),
        (None, None),
    ],
)
def test_date_shapes(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_datetime(F.col("s")).alias("t")).first()["t"]
    assert got == expected


@pytest.mark.parametrize(
    "start,end,days",
    [
        ("2024-12-31 20:00:00", "2025-01-01 00:00:00", 0),
        ("2025-01-01 04:00:00", "2025-01-01 00:00:00", -1),
        ("2024-01-01 23:00:00", "2024-01-05 01:00:00", 3),
        ("2024-01-01 00:00:00", "2024-04-09 00:00:00", 99),
    ],
)
def test_whole_days_round_down(spark, start, end, days):
    df = spark.createDataFrame([(start, end)], "a string, b string")
    got = df.select(whole_days_between(parse_datetime(F.col("a")), parse_datetime(F.col("b"))).alias("d")).first()["d"]
    assert got == days


def test_mpr_small_cases(spark):
    rows = [
        (1, "a", "2024-01-01", 30), (2, "a", "2024-01-31", 30), (3, "a", "2024-04-09", 30),
        (4, "b", "2024-01-01", 40), (5, "b", "2024-04-09", 40),
        (6, "c", "2024-01-01", 30),
        (7, "d", "2024-01-01", 30), (8, "d", "2024-01-01", 15),
        (9, "e", "2024-01-01", 10), (10, "e", "2024-04-09", 10), (11, "e", "2024-05-01", 0),
        (12, "e", "2024-06-01", 366), (13, "e", "bad date", 30),
        (14, "f", "2024-01-01", None),
        (15, "g", "2024-01-01 23:00:00", 1), (16, "g", "2024-01-05 01:00:00", 1),
        (17, None, "2024-01-01", 30),
    ]
    classified = fill_ops.classify_fills(fills(spark, rows))
    mpr = {r["Patient_ID"]: r for r in fill_ops.patient_mpr(fill_ops.valid_fills(classified)).collect()}
    expect = {"a": (90, 100, 90.0, True), "b": (80, 100, 80.0, True), "c": (30, 30, 100.0, True),
              "d": (45, 1, 100.0, True), "e": (20, 100, 20.0, False), "g": (2, 4, 50.0, False)}
    assert set(mpr) == set(expect)
    for p, (total, period, value, adherent) in expect.items():
        r = mpr[p]
        assert (r["Total_Days_Supplied"], r["Days_In_Period"], r["Adherent"]) == (total, period, adherent), p
        assert r["MPR"] == pytest.approx(value)
    counts = {r["reason"]: r["count"] for r in fill_ops.reject_counts(classified).collect()}
    assert counts == {"bad_date": 1, "bad_supply": 3, "no_patient": 1}


def test_merge_is_idempotent_and_order_free(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    first = fills(spark, [(1, "a", "2024-01-01", 30, t0), (2, "a", "2024-01-10", 30, t0)])
    correction = fills(spark, [(1, "a", "2024-01-01", 60, t1), (2, "a", "2024-01-10", 30, t0)])
    merged = fill_ops.merge_fills(fill_ops.merge_fills(None, first), correction)
    again = fill_ops.merge_fills(merged, correction)
    reversed_order = fill_ops.merge_fills(fill_ops.merge_fills(None, correction), first)
    def rows(d):
        return sorted(tuple(r) for r in d.collect())

    assert rows(merged) == rows(again) == rows(reversed_order)
    assert {r["fill_id"]: r["Days_Supplied"] for r in merged.collect()} == {1: 60, 2: 30}
