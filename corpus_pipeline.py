"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those it keeps, with all their columns; the last
returns the packed pieces.  Every stage's result is written before the next one starts, so a lost executor repeats
one stage at most.

Null and empty texts are copies of each other: one such document stays, and is packed as its end token.  Rows that repeat a
doc_id are one document, kept or dropped together.  Rows without a doc_id are always kept.  An empty table stays
empty through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


from carecohort.llm import decontamination, exact_dedup, near_duplicates, packing, toxicity
from carecohort.llm.tables import documents, store
from carecohort.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """Documents whose id is not among the rejected; a null id is never rejected."""
    return docs.join(store(rejected.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that more likely than not are toxic."""
    field = toxicity.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, toxicity.score_texts(docs, field).where("score >= 0.5"), "toxic")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the copy with the smallest doc_id of every text."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"), "copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near copies."""
    return _without(docs, near_duplicates.near_duplicate_groups(docs).where("doc_id != component_id"), "near-copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold a test item."""
    return _without(docs, decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark")), "leaks")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_pieces(store(packing.token_pieces(docs, path), "token-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
