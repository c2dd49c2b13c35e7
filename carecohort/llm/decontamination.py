"""Find passages of test items in training texts, also where they were edited.

A passage that aligns well enough with an item shares a known number of its runs of three words.  An item's rarest
runs are its seeds, so many that a few of them are sure to be among those shared.  Where a text has these few close together, the
words around them are aligned with the item by Smith-Waterman, and the score decides.  Which runs are rare changes
with the corpus, but only the work depends on that, never what is found.  Items come in blocks of bounded size, each set
against all texts, so neither texts nor matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.llm.tables import documents
from carecohort.llm.words import PUNCTUATION, Words, ngram_hashes, split_words, text_chunks
from carecohort.sources.tables import read_table

SEED_WORDS = 3
RESULT = "doc_id long, item long, score double, last_word int"


@dataclass
class Seeds:
    """Seed hashes in order, with the item and the place in it that each stands for.

    For each item, ``needed`` is how many of its seeds every match has, and ``drift`` how many words an alignment can
    gain or lose on the way.
    """

    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    needed: np.ndarray
    drift: np.ndarray


def align_score(texts: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``texts`` with the same row of ``items``, and the column where it ends.

    A match counts 1, a changed, added or missing word -1.  Hash 0 pads ``items`` and 1 pads ``texts``.
    """
    count, width = texts.shape
    along = np.arange(width + 1)
    row = np.zeros((count, width + 1), np.int32)
    best, end = np.zeros(count, np.int32), np.zeros(count, np.int64)
    for word in items.T:
        new = np.maximum(row - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(texts == word[:, None], 1, -1))
        row = (np.maximum.accumulate(new + along, axis=1) - along).astype(np.int32)
        top = row.argmax(1)
        high = row[np.arange(count), top]
        end = np.where(high > best, top - 1, end)
        best = np.maximum(best, high)
    return best, end


def choose_seeds(items: Words, chance: np.ndarray, least: float) -> Seeds:
    """The rarest runs of each item, as many as it takes for every match to have ``needed`` of them.

    ``chance`` is each word's share of the corpus.  With E errors in an item of n words, the score is at most n - E, so
    E is at most (1 - least) * n, and the words that match stand in at most E + 1 stretches.
    """
    hashes, at = ngram_hashes(items, SEED_WORDS)
    rarity = np.sum([np.log(chance[at + i]) for i in range(SEED_WORDS)], axis=0) if len(at) else np.zeros(0)
    owner = items.owner[at]
    runs = np.bincount(owner, minlength=len(items.counts))
    errors = np.floor((1 - least) * items.counts + 1e-9).astype(np.int64)
    shared = np.maximum(1, np.ceil(least * items.counts - 1e-9).astype(np.int64) - (SEED_WORDS - 2) * errors - (SEED_WORDS - 1))
    needed = np.minimum(shared, shared // 2 + 1)
    order = np.lexsort((at, rarity, owner))
    rank = np.arange(len(order)) - (np.cumsum(runs) - runs)[owner[order]]
    kept = order[rank < (runs - shared + needed)[owner[order]]]
    kept = kept[np.argsort(hashes[kept], kind="stable")]
    return Seeds(hashes[kept], owner[kept], (at - items.first[owner])[kept], needed, errors + 1)


def _spots(doc: np.ndarray, item: np.ndarray, begin: np.ndarray, place: np.ndarray, seeds: Seeds) -> np.ndarray:
    """Stretches of texts that hold enough different seeds of an item: text, item, and number of the stretch.

    ``begin`` is where in the text the item would begin.  Stretch k has those from k to k + 2 drifts, so all
    seeds of one alignment are together in at least one stretch.
    """
    pair = doc * len(seeds.needed) + item
    _, which, times = np.unique(pair, return_inverse=True, return_counts=True)
    some = times[which] >= seeds.needed[item]
    doc, item, place = (np.tile(x[some], 2) for x in (doc, item, place))
    stretch = begin[some] // seeds.drift[item[: some.sum()]]
    stretch = np.concatenate([stretch, stretch - 1])
    order = np.lexsort((place, stretch, item, doc))
    rows = np.stack([doc, item, stretch, place], 1)[order]
    if not len(rows):
        return rows[:, :3]
    fresh = np.append(True, (rows[1:] != rows[:-1]).any(1))
    rows = rows[fresh]
    first = np.flatnonzero(np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(1)))
    found = np.diff(np.append(first, len(rows)))
    return rows[first[found >= seeds.needed[rows[first, 1]]], :3]


def _word_chances(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """Each word's share of all words of the corpus; a word that never occurs counts as seen once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                hashes = split_words(chunk.column("text"), lower=True, between=PUNCTUATION).hashes
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                seen += np.bincount(np.where(words[at] == hashes, at, len(words)), minlength=len(seen))
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["word", "n"])

    total = np.zeros(len(words) + 1)
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        total[row["word"]] = row["n"]
    return np.maximum(total[:-1], 1) / max(1.0, total.sum())


def _match_block(docs: DataFrame, block: pa.Table, least: float) -> DataFrame:
    numbers = block.column("item").to_numpy()
    items = split_words(block.column("text").combine_chunks(), lower=True, between=PUNCTUATION)
    words, which = np.unique(items.hashes, return_inverse=True)
    seeds = None
    if len(words):
        seeds = choose_seeds(items, _word_chances(docs, words)[which], least)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                if seeds is None or not len(seeds.hashes):
                    continue
                text = split_words(chunk.column("text"), lower=True, between=PUNCTUATION)
                hashes, at = ngram_hashes(text, SEED_WORDS)
                low, high = np.searchsorted(seeds.hashes, hashes, "left"), np.searchsorted(seeds.hashes, hashes, "right")
                times = high - low
                hit = np.repeat(np.arange(len(at)), times)
                seed = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
                doc, item = text.owner[at[hit]], seeds.item[seed]
                begin = at[hit] - text.first[doc] - seeds.place[seed]
                spots = _spots(doc, item, begin, seeds.place[seed], seeds)
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for part in np.array_split(spots, max(1, len(spots) // 500)) if len(spots) else []:
                    size = items.counts[part[:, 1]]
                    drift = seeds.drift[part[:, 1]]
                    start = (part[:, 2] - 1) * drift
                    place = start[:, None] + np.arange(int((size + 4 * drift).max()))
                    inside = (place >= 0) & (place < np.minimum(start + size + 4 * drift, text.counts[part[:, 0]])[:, None])
                    around = np.where(inside, text.hashes[np.where(inside, place + text.first[part[:, 0]][:, None], 0)], np.uint64(1))
                    order = np.arange(int(size.max()))
                    own = order < size[:, None]
                    wanted = np.where(own, items.hashes[np.where(own, items.first[part[:, 1]][:, None] + order, 0)], np.uint64(0))
                    score, end = align_score(around, wanted)
                    for d, i, s, e in zip(part[:, 0].tolist(), part[:, 1].tolist(), (score / size).tolist(), (start + end).tolist()):
                        if s >= least:
                            best[d, i] = max(best.get((d, i), (0.0, 0)), (s, e))
                keys = sorted(best)
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id").take(pa.array([d for d, _ in keys], pa.int64())), pa.array(numbers[[i for _, i in keys]] if keys else [], pa.int64()), pa.array([best[k][0] for k in keys], pa.float64()), pa.array([best[k][1] for k in keys], pa.int32())],
                    ["doc_id", "item", "score", "last_word"],
                )

    return docs.mapInArrow(match, RESULT)


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.6, block_items: int = 20_000) -> DataFrame:
    """Every (document, test item) pair whose alignment reaches ``least`` of the item's length.

    Columns: doc_id, item (its item_id), score, last_word (number of the text's word where the match ends).  Case and
    punctuation don't matter.  Where the threshold lets a match share no run of three words with the item (at 0.6, in items of up
    to 10 words), one shared run is asked for.  Null and empty texts or items, and items of fewer than three words, match
    nothing; repeated items count once each id, repeated documents once each row.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    asked = items.select(F.col("item_id").cast("long").alias("item"), F.col("text").cast("string")).dropna().distinct()
    blocks = max(1, -(-asked.count() // block_items))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        more = _match_block(docs, part, least)
        found = more if found is None else found.union(more)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the alignment's score."""
    return find_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
