"""Toxic spans and document scores from a linear-chain conditional random field.

Labels are given per document, so tokens are labelled first: a word counts as toxic in a toxic document if, in
varied contexts, it stands almost only in such documents.  The field then learns how strongly each of those words and
its neighbours' labels speak for a toxic token.  Words outside the list are alike to the field, so a run of n of them is one
n-th power of a 2 x 2 matrix, and forward-backward visits only the listed words, however long the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.llm.tables import documents, fold
from carecohort.llm.words import NOT_LETTERS, char_lengths, char_offsets, split_words, text_chunks
from carecohort.sources.tables import read_table

WINDOW = 24
RESULT = "doc_id long, score double, spans array<struct<start:int,length:int>>"


@dataclass
class ToxicField:
    """A fitted field: listed words (sorted hashes), their weights, the bias, transitions, and the rate without any.

    ``level`` has the constant and the slope that turn the evidence of a document's words into its score.
    """

    words: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    rate: float
    level: tuple[float, float] = (-2.0, 4.0)

    def score(self, chance: np.ndarray) -> float:
        """Probability that a document whose listed words are toxic with these chances is toxic."""
        return float(1 / (1 + np.exp(-self.level[0] - self.level[1] * evidence(chance))))

    def marginals(self, places: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
        """Probability that each listed word, at its place among ``length`` words, is toxic."""
        step = np.exp(self.moves) * np.array([1.0, np.exp(self.bias)])
        values = np.linalg.eigvals(step).real
        large, small = values.max(), values.min()

        def run(n: int) -> np.ndarray:
            """The matrix of n unlisted words, up to a factor."""
            return (step - small * np.eye(2) - (small / large) ** n * (step - large * np.eye(2))) / (large - small)

        own = np.exp(self.weights[ids])
        gaps = np.diff(places, prepend=-1, append=length) - 1
        ahead, state = np.empty((len(ids), 2)), np.array([1.0, 0.0])
        for i, gap in enumerate(gaps[:-1]):
            state = (state @ run(gap)) @ step * np.array([1.0, own[i]])
            state /= state.sum()
            ahead[i] = state
        behind = np.ones(2)
        found = np.empty(len(ids))
        for i in range(len(ids) - 1, -1, -1):
            behind = run(gaps[i + 1]) @ behind
            both = ahead[i] * behind
            found[i] = both[1] / both.sum()
            behind = step @ (np.array([1.0, own[i]]) * behind)
            behind /= behind.sum()
        return found


def evidence(chance: np.ndarray) -> float:
    """How strongly a document's listed words, toxic with these chances, speak together for a toxic document."""
    return float(np.log1p(-np.log(np.maximum(1 - chance, 1e-9)).sum()))


def fit_level(found: np.ndarray, toxic: np.ndarray, decay: float = 0.01, steps: int = 50) -> tuple[float, float]:
    """Constant and slope of the logistic curve from documents' evidence to their labels, by Newton steps."""
    inputs, level = np.stack([np.ones(len(found)), found], 1), np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-inputs @ level))
        slope = inputs.T @ (toxic - chance) - decay * level
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + decay * np.eye(2)
        level += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(level[0]), float(level[1])


def _listed(hashes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where listed words stand, and which they are."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ids = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    at = np.flatnonzero(words[ids] == hashes)
    return at, ids[at]


def toxic_words(hashes: np.ndarray, owner: np.ndarray, toxic_docs: np.ndarray, least: float = 0.8, wrong: float = 0.05) -> np.ndarray:
    """Words that stand almost only in toxic documents.

    A document counts for a word if, within its class, it is the first with some word after it and with some word before
    it; so neither passages that many documents share nor repeats in one document make words look toxic.  A word is listed if at
    least that share of its documents is toxic and this is no chance: of the words listed, about ``wrong`` at most are
    expected to be as common in clean documents.  So a few toxic documents suffice.
    """
    order = np.lexsort((owner, hashes))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(owner[order]) != 0)
    held = np.empty(len(order), np.int64)
    held[order] = np.cumsum(new) - 1
    word, doc = hashes[order[new]], owner[order[new]]
    counted = np.ones(len(word), bool)
    for beside in (np.roll(hashes, -1), np.roll(hashes, 1)):
        order = np.lexsort((owner, toxic_docs[owner], beside, hashes))
        first = np.ones(len(order), bool)
        first[1:] = (np.diff(hashes[order]) != 0) | (np.diff(beside[order]) != 0) | np.diff(toxic_docs[owner[order]])
        varied = np.zeros(len(word), bool)
        varied[held[order[first]]] = True
        counted &= varied
    words, which = np.unique(word[counted], return_inverse=True)
    n = np.bincount(which)
    n1 = np.bincount(which, toxic_docs[doc[counted]])
    base = toxic_docs.mean()
    if base in (0, 1):
        return words[:0]
    words, n, n1 = words[n > 1], n[n > 1], n1[n > 1]
    share = n1 / n
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(n1 > 0, n1 * np.log(share / base), 0) + np.where(n1 < n, (n - n1) * np.log((1 - share) / (1 - base)), 0)
    chance = np.where(share > base, np.exp(-gain), 1.0)  # at least that of so many toxic documents among n
    ranked = np.sort(chance)
    passed = np.flatnonzero(ranked <= wrong * np.arange(1, len(ranked) + 1) / max(1, len(ranked)))
    if not len(passed):
        return words[:0]
    return words[(chance <= ranked[passed[-1]]) & (share >= least)]


def fit_field(ids: np.ndarray, labels: np.ndarray, n_words: int, steps: int = 120, decay: float = 1e-3) -> tuple[np.ndarray, float, np.ndarray]:
    """Maximise the likelihood of labelled windows by gradient steps.

    ``ids`` (windows x words) has the listed word or n_words for any other; ``labels`` has 0 or 1.
    """
    count, length = ids.shape
    weights, moves = np.zeros(n_words + 1), np.zeros((2, 2))
    weights[-1] = -2.0
    mean, square = [np.zeros(n_words + 5) for _ in range(2)]
    seen = np.bincount(ids.ravel(), labels.ravel(), n_words + 1)
    pairs = np.bincount((2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4).reshape(2, 2)
    for k in range(1, steps + 1):
        jump = np.exp(moves)
        own = np.stack([np.ones(ids.shape), np.exp(weights[ids])], 2)
        ahead, behind = np.empty_like(own), np.ones_like(own)
        ahead[:, 0] = own[:, 0] / own[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            ahead[:, t] = (ahead[:, t - 1] @ jump) * own[:, t]
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(length - 2, -1, -1):
            after = own[:, t + 1] * behind[:, t + 1]
            joint = ahead[:, t, :, None] * jump * after[:, None, :]
            expected += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            behind[:, t] = after @ jump.T
            behind[:, t] /= behind[:, t].sum(1, keepdims=True)
        both = ahead * behind
        chance = both[..., 1] / both.sum(2)
        slope = np.concatenate([seen - np.bincount(ids.ravel(), chance.ravel(), n_words + 1), (pairs - expected).ravel()]) / count
        slope -= decay * np.concatenate([weights, moves.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.15 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
        weights += move[:-4]
        moves += move[-4:].reshape(2, 2)
    return weights[:-1] - weights[-1], float(weights[-1]), moves


def train(sample: pa.Table, max_windows: int = 6000) -> ToxicField:
    """Label tokens of a bounded sample (text, toxic) and fit the field to windows around listed words and others."""
    toxic_docs = sample.column("toxic").to_numpy() == 1
    parts = [split_words(chunk.column("text"), lower=True, between=NOT_LETTERS) for b in sample.select(["text"]).to_batches() for chunk in text_chunks(b, "text")]
    none = np.zeros(0, np.uint64)
    hashes = np.concatenate([none, *(p.hashes for p in parts)])
    counts = np.concatenate([np.zeros(0, np.int64), *(p.counts for p in parts)])
    owner = np.repeat(np.arange(len(counts)), counts)
    toxic = toxic_docs[owner]
    words = toxic_words(hashes, owner, toxic_docs) if toxic_docs.any() and len(hashes) else none
    at, ids = _listed(hashes, words)
    marked = np.zeros(len(counts), bool)
    marked[owner[at]] = True
    rate = float((toxic_docs & ~marked).sum() / max(1, (~marked).sum()))
    if not len(at) or len(hashes) < WINDOW:
        return ToxicField(none, np.zeros(0), -5.0, np.zeros((2, 2)), rate)
    all_ids, labels = np.full(len(hashes), len(words)), np.zeros(len(hashes), np.int64)
    all_ids[at] = ids
    labels[at] = toxic[at]
    rng = np.random.default_rng(5)
    centres = np.concatenate([rng.permutation(at)[: max_windows // 2], rng.integers(0, len(hashes), max_windows // 2)])
    starts = np.clip(centres - rng.integers(0, WINDOW, len(centres)), 0, len(hashes) - WINDOW)
    places = starts[:, None] + np.arange(WINDOW)
    weights, bias, moves = fit_field(all_ids[places], labels[places], len(words))
    field = ToxicField(words, weights, bias, moves, rate)
    found, first, holder = np.zeros(len(counts)), np.cumsum(counts) - counts, owner[at]
    for doc in np.flatnonzero(marked):
        own = slice(*np.searchsorted(holder, [doc, doc + 1]))
        found[doc] = evidence(field.marginals(at[own] - first[doc], ids[own], int(counts[doc])))
    field.level = fit_level(found, toxic_docs)
    return field


def score_texts(docs: DataFrame, field: ToxicField) -> DataFrame:
    """Score every whole text: doc_id, score, and the character offsets of toxic words as spans.

    The score is the chance that the document is toxic, given how many of its words are likely to be; a single word that
    clean documents also hold now and then is not enough.  Texts without a listed word get the rate of toxic ones among such.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                words = split_words(chunk.column("text"), lower=True, between=NOT_LETTERS)
                scores = np.full(chunk.num_rows, field.rate)
                spans: list[list[dict]] = [[] for _ in range(chunk.num_rows)]
                at, ids = _listed(words.hashes, field.words)
                owner, first = words.owner[at], words.first
                starts, lengths = char_offsets(words, words.starts[at]), char_lengths(words, at)
                for doc in np.unique(owner):
                    own = slice(*np.searchsorted(owner, [doc, doc + 1]))
                    chance = field.marginals(at[own] - first[doc], ids[own], int(words.counts[doc]))
                    scores[doc] = field.score(chance)
                    spans[doc] = [{"start": int(s), "length": int(n)} for s, n, p in zip(starts[own], lengths[own], chance) if p >= 0.5]
                yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(scores), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, RESULT)


def toxicity_model(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2500) -> ToxicField:
    """Fit on at most ``rows_per_class`` documents a class, from folds other than the held-out one."""
    marks = labels.where(fold(F.col("doc_id")) != 0).select("doc_id", "toxic").where("toxic is not null").dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    chosen = marks.where("toxic = 1").orderBy(order).limit(rows_per_class).union(marks.where("toxic = 0").orderBy(order).limit(rows_per_class))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return train(rows.select("text", F.col("toxic").cast("int").alias("toxic")).toArrow())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, the label it implies, and where the offending words stand."""
    docs = documents(spark, data_dir)
    scored = score_texts(docs, toxicity_model(docs, read_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )
