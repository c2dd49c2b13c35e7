"""The corpus pipeline, stage by stage, on a small made-up corpus with one case planted for each stage."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.conftest import ODD

ITEM = "which of these seven rivers crosses the old border twice before it reaches the northern salt lake near Verlund"


@pytest.fixture(scope="module")
def corpus(spark, make_docs, tmp_path_factory):
    """Folder with 300 labelled documents, an invented insult in every third, and the planted cases from 1000 on."""
    rng = np.random.default_rng(4)
    texts = [["".join(chr(97 + int(d)) for d in str(n)) for n in rng.integers(100, 400, 30)] for _ in range(300)]
    for k in range(0, 300, 3):
        texts[k][k % 29] = "Zorgface!"
    rows = [(k, " ".join(words)) for k, words in enumerate(texts)]
    rows += [rows[5], (1000, "\n ".join(texts[1])), (1001, " ".join([*texts[2][:-1], "changed"])), (1002, f"{rows[4][1]} {ITEM.upper()}"), (None, "without an id"), *ODD]
    folder = tmp_path_factory.mktemp("corpus")
    make_docs(rows).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_drops_its_own_cases_only(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns = docs.columns
    dropped = {"toxicity": set(range(0, 300, 3)), "exact dedup": {901, 1000}, "near duplicates": {1001}, "benchmark decontamination": {1002}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = sorted(str(r["doc_id"]) for r in docs.select("doc_id").collect())
        docs = corpus_pipeline.store(stage(spark, docs, corpus), "stage")
        after = sorted(str(r["doc_id"]) for r in docs.select("doc_id").collect())
        assert docs.columns == columns
        assert after == [k for k in before if k not in set(map(str, dropped[name]))], name
    pieces = corpus_pipeline.pack_sequences(spark, docs, corpus).toPandas()
    assert len(pieces) == docs.count() and pieces.groupby("sequence_id").length.sum().max() <= 2048


def test_every_stage_takes_an_empty_table(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0
