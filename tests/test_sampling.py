"""Reproducible samples, per-stratum caps, previews and filters."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from carecohort.operators import cleaning, quality, sampling
from carecohort.sources import tables
from tests.conftest import data_root


def _cleaned(spark, folder="sf0.01"):
    return cleaning.clean(tables.patient_records(spark, f"{data_root()}/{folder}"))


def _multiset(df):
    return Counter(tuple(str(x) for x in r) for r in df.collect())


def test_fixed_sample_is_a_reproducible_sub_multiset(spark):
    df = _cleaned(spark)
    a = sampling.fixed_sample(df, 300, 42)
    b = sampling.fixed_sample(df, 300, 42)
    c = sampling.fixed_sample(df, 300, 7)
    assert a.count() == 300
    assert _multiset(a) == _multiset(b)
    assert _multiset(a) != _multiset(c)
    whole = _multiset(df)
    assert all(whole[k] >= v for k, v in _multiset(a).items())
    assert sampling.fixed_sample(df.limit(10), 300, 42).count() == 10


def test_stratified_sample_caps_each_pair(spark):
    df = _cleaned(spark)
    out = sampling.stratified_sample(df, max_points=200, seed=42)
    cap = 200 // 20
    pairs = df.where(F.col("Disease_Type").isNotNull() & F.col("Insurance_Type").isNotNull()).groupBy(
        "Disease_Type", "Insurance_Type"
    ).count()
    expected = {(r[0], r[1]): min(r[2], cap) for r in pairs.collect()}
    got = {(r[0], r[1]): r[2] for r in out.groupBy("Disease_Type", "Insurance_Type").count().collect()}
    assert got == expected
    whole = _multiset(df)
    assert all(whole[k] >= v for k, v in _multiset(out).items())
    small = df.limit(50)
    assert sampling.stratified_sample(small, max_points=200).count() == 50


def test_adaptive_sample_keeps_small_tables_whole(spark):
    df = _cleaned(spark)
    assert sampling.adaptive_sample(df).count() == df.count()


def test_missing_matrix_bounds(spark):
    raw = tables.patient_records(spark, f"{data_root()}/sf0.01")
    out = quality.missing_matrix(sampling.fixed_sample(raw, 1000, 42)).collect()
    assert len(out) == 18
    for r in out:
        assert r["sampled_rows"] == 1000 and 0 <= r["missing_in_sample"] <= 1000


def test_filter_population_semantics(spark):
    df = _cleaned(spark, "odd")
    out = sampling.filter_population(df, ["Asthma"], [], ["Medicare"])
    assert out.where((F.col("Disease_Type") != "Asthma") | (F.col("Insurance_Type") != "Medicare")).count() == 0
    assert out.count() == df.where((F.col("Disease_Type") == "Asthma") & (F.col("Insurance_Type") == "Medicare")).count()
    assert sampling.filter_population(df, [], [], []).count() == df.count()
