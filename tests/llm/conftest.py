"""Small document tables for the text operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, node long, hub string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with further columns whose names the operators also use inside."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "k", 7, "h") for i, t in rows], SCHEMA)

    return make


# Texts with nothing in them, made up for the tests.
ODD = [(900, None), (901, ""), (902, " \t\n "), (903, "…"), (904, "x")]
