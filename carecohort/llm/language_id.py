"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier a bit, over letter trigrams, predicts the bit; the
language whose codeword has the least weighted loss wins, so a few wrong bits are put right by the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.llm.tables import documents, fold, training_sample
from carecohort.llm.words import NOT_LETTERS, text_chunks

BUCKETS = 1 << 15
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[NOT_LETTERS] = 32


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 for each class: every split in two for up to six classes, else random splits far apart."""
    if classes <= 1:
        return np.ones((classes, 1))
    if classes <= 6:
        splits = np.arange(1, 1 << (classes - 1))
        return np.where(splits[None, :] >> np.arange(classes)[:, None] & 1, 1.0, -1.0)
    rng, bits = np.random.default_rng(3), int(np.ceil(10 * np.log2(classes)))
    tries = [np.where(rng.random((classes, bits)) < 0.5, 1.0, -1.0) for _ in range(200)]
    return max(tries, key=lambda m: -np.max(m @ m.T - 2 * bits * np.eye(classes)))


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letter trigrams of all texts, and where each text's begin (one more entry for the end).

    A text of n bytes has n: its last two run on into spaces.  Runs of other characters count as spaces.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = _FOLD[np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]]] if raw is not None else np.zeros(0, np.uint32)
    bounds = offsets - offsets[0]
    later = np.concatenate([data, np.full(2, 32, np.uint32)])
    second, third = later[1:-1].copy(), later[2:].copy()
    ends = bounds[1:][np.diff(bounds) > 0]
    second[ends - 1] = third[ends - 1] = 32
    third[(ends - 2)[np.diff(bounds)[np.diff(bounds) > 0] > 1]] = 32
    return ((data * np.uint32(0x9E3779B1) ^ second * np.uint32(0x85EBCA77) ^ third * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)) >> np.uint32(17), bounds


@dataclass
class LanguageCodes:
    """Fitted classifiers: trigram weights a bit, each bit's weight in decoding, and the margin's scale."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    scale: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Mean trigram weight of each text for each bit."""
        grams, bounds = trigrams(texts)
        sizes = np.diff(bounds)
        out = np.zeros((len(sizes), self.weights.shape[1]))
        if len(grams):
            full = sizes > 0
            out[full] = np.add.reduceat(self.weights[grams], bounds[:-1][full], axis=0) / sizes[full, None]
        return out

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest codeword, its chance against all others, and the chance of the second."""
        losses = np.stack([(np.logaddexp(0, -self.scale * margins * code) * self.trust).sum(1) for code in self.codes], 1)
        chances = np.exp(losses.min(1, keepdims=True) - losses)
        chances /= chances.sum(1, keepdims=True)
        best = chances.argmax(1)
        ranked = np.sort(chances, axis=1)
        return best, ranked[:, -1], ranked[:, -2] if ranked.shape[1] > 1 else np.zeros(len(best))


def train(sample: pa.Table) -> LanguageCodes:
    """Fit to rows of (text, lang)."""
    langs = np.array(sample.column("lang").to_pylist(), object)
    languages = sorted(set(langs))
    if not languages:
        return LanguageCodes([], np.ones((0, 1)), np.zeros((BUCKETS, 1), np.float32), np.ones(1), 1.0)
    truth = np.searchsorted(languages, langs)
    counts = np.full((len(languages), BUCKETS), 0.5)
    row = 0
    for batch in sample.select(["text"]).to_batches():
        for chunk in text_chunks(batch, "text"):
            grams, bounds = trigrams(chunk.column("text"))
            owner = np.repeat(truth[row : row + chunk.num_rows], np.diff(bounds))
            counts += np.bincount(owner * BUCKETS + grams, minlength=counts.size).reshape(counts.shape)
            row += chunk.num_rows
    share = counts / counts.sum(1, keepdims=True)
    codes = codewords(len(languages))
    sides = [[np.log(share[codes[:, b] == side].mean(0)) if (codes[:, b] == side).any() else 0.0 for side in (1, -1)] for b in range(codes.shape[1])]
    weights = np.stack([np.clip(up - down, -4, 4) * np.ones(BUCKETS) for up, down in sides], 1).astype(np.float32)
    model = LanguageCodes(languages, codes, weights, np.ones(codes.shape[1]), 1.0)
    margins = np.concatenate([model.margins(c.column("text")) for b in sample.select(["text"]).to_batches() for c in text_chunks(b, "text")])
    right = (np.sign(margins) == codes[truth]).mean(0).clip(0.5, 0.999)
    model.trust = np.log(right / (1 - right)) / np.log(999) + 1e-3
    losses = [np.logaddexp(0, -s * margins * codes[truth]).sum() for s in (1, 2, 4, 8, 16, 32)]
    model.scale = float((1, 2, 4, 8, 16, 32)[int(np.argmin(losses))])
    return model


def identify_languages(docs: DataFrame, model: LanguageCodes, ambiguous_from: float = 0.25) -> DataFrame:
    """Predict each whole text's language: doc_id, lang_pred, score (0 to 1), ambiguous.

    A text that is null or has no letter is ``und`` with score 0.  A text is ambiguous where the second language's
    chance reaches ``ambiguous_from``.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text", 1 << 19):
                if not model.languages:
                    best, score, second = np.full(chunk.num_rows, "und", object), np.zeros(chunk.num_rows), np.zeros(chunk.num_rows)
                else:
                    ids, score, second = model.decode(model.margins(chunk.column("text")))
                    best = np.array(model.languages, object)[ids]
                known = chunk.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id"), pa.array(np.where(known, best, "und"), pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(known & (second >= ambiguous_from))],
                    ["doc_id", "lang_pred", "score", "ambiguous"],
                )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), lettered).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, ambiguous boolean"
    )


def document_languages(spark: SparkSession, data_dir: str, rows_per_language: int = 1000) -> DataFrame:
    """Every document's predicted language; learns from at most ``rows_per_language`` documents of each."""
    docs = documents(spark, data_dir)
    sample = training_sample(docs.where(fold(F.col("doc_id")) != 0).select("doc_id", "text", "lang"), "lang", rows_per_language)
    found = identify_languages(docs, train(sample.select("text", "lang").toArrow()))
    return found.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")
