"""Importance resampling against a plain one-process version, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from carecohort.llm import importance
from tests.llm.conftest import ODD


def _features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 500 for r in runs]


def _plain(rows, target, longest, percent, min_words):
    found = {i: _features(t, longest) for i, t in rows}
    s, t = Counter(b for _, x in found.values() for b in x), Counter(b for _, text in target for b in _features(text, longest)[1])
    share = (s.total() + 500) / (t.total() + 500)
    gain = [math.floor(1000 * math.log((t[b] + 1) * share / (s[b] + 1))) for b in range(500)]
    out = {}
    for i, (n_words, x) in found.items():
        weight = sum(gain[b] for b in x) // len(x) if x else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [i, n_words, len(x), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((r for r in out.values() if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    for place, row in enumerate(able[: percent * len(able) // 100]):
        row[5] = place + 1
    return sorted(map(tuple, out.values()))


@pytest.mark.parametrize("longest", [1, 2])
def test_equal_to_a_plain_version(make_docs, longest):
    words = "Tide moon Été harbour 42 rope-knot sail, keel".split()
    rows = [(k, " ".join(words[(k * j) % 8] for j in range(1, 3 + k % 9))) for k in range(120)] + ODD
    target = [(1, "tide moon tide"), (2, None), (3, "Sail keel")]
    got = importance.resample(make_docs(rows), make_docs(target), percent=30, longest=longest, buckets=500, min_words=4, seed=7)
    columns = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.select(columns).collect())) == _plain(rows, target, longest, 30, 4)


def test_ties_at_the_cutoff_go_to_smaller_ids(spark):
    rows = [(i, 100 if i < 5 else -3) for i in range(40)] + [(39, -3), (None, 900)]
    scored = spark.createDataFrame(rows, "doc_id long, score long")
    ranks = {r.doc_id: r.rank for r in importance.draw_highest(scored, F.lit(True), 20).collect() if r["rank"]}
    assert ranks == {i: i + 1 for i in range(8)}


def test_equal_rows_share_the_last_places(spark):
    scored = spark.createDataFrame([(1, 5)] * 10, "doc_id long, score long")
    assert sorted(r["rank"] or 0 for r in importance.draw_highest(scored, F.lit(True), 30).collect()) == [0] * 7 + [1, 2, 3]


def test_empty_tables(make_docs):
    assert importance.resample(make_docs([]), make_docs([(1, "a")])).count() == 0
    assert importance.resample(make_docs([(1, "a b " * 20)]), make_docs([]), percent=100).first()["rank"] == 1


def test_likeness_raises_the_weight(make_docs):
    rows = [(k, "storm wave gull " * 10 if k % 2 else "ledger invoice tax " * 10) for k in range(40)]
    got = importance.resample(make_docs(rows), make_docs([(0, "gull and storm and wave " * 5)])).toPandas()
    assert got[got.doc_id % 2 == 1].weight.min() > got[got.doc_id % 2 == 0].weight.max()
