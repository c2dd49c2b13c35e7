"""Draw the documents that look most like a target collection, by importance resampling.

Runs of words are hashed into buckets.  A bucket's gain says how much commoner it is in the target than in the corpus; a
document's weight is its mean gain.  Adding Gumbel noise to the weights and keeping the highest scores draws documents
without replacement, in proportion to their importance.  The noise follows from the seed and the document's id alone.

The cutoff is found by counting: every pass over the stored scores counts the rows beyond sixteen thresholds at once, so
neither a sort of all scores nor their collection is needed.

Odd input: a null or empty text has no features, weight 0 and is never drawn; neither is a row without doc_id.  Equal
rows take places of their own.  An empty table gives an empty result, and an empty target makes rare words count most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecohort.llm.tables import documents, store
from carecohort.llm.words import PUNCTUATION, ngram_hashes, split_words, text_chunks
from carecohort.sources.tables import read_table

CUTS = 16


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every run of 1 to ``longest`` lower-cased words, the text it is from, and each text's number of words."""
    words = split_words(texts, lower=True, between=PUNCTUATION)
    data = words.data.tobytes().lower()
    found, owners = [], []
    for n in range(1, longest + 1):
        hashes, at = ngram_hashes(words, n)
        _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        # Each different run is spelt out once a chunk.
        codes = [
            crc32(b" ".join(data[words.starts[w] : words.ends[w]] for w in range(k, k + n))) % buckets for k in at[first].tolist()
        ]
        found.append(np.array(codes, np.int64)[same])
        owners.append(words.owner[at])
    return np.concatenate(found), np.concatenate(owners), words.counts


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of the whole table fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_chunks(batch, "text"):
                total += np.bincount(feature_buckets(part.column("text"), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in sums.collect():  # one row a bucket at most
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target and in the corpus, in thousandths, rounded down."""
    size = len(corpus)
    of_corpus, of_target = float(corpus.sum() + size), float(target.sum() + size)
    ratios = [(t + 1.0) * of_corpus / ((s + 1.0) * of_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight: the mean gain of the document's features, rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                found, owners, n_words = feature_buckets(part.column("text"), longest, len(gains))
                features = np.bincount(owners, minlength=part.num_rows)
                sums = np.zeros(part.num_rows, np.int64)
                np.add.at(sums, owners, gains[found])
                columns = {"n_words": n_words, "n_features": features, "weight": sums // np.maximum(features, 1)}
                yield pa.record_batch({"doc_id": part.column("doc_id"), **columns})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def with_noise(weighted: DataFrame, seed: int = 2024) -> DataFrame:
    """Add ``score``: the weight plus Gumbel noise in thousandths, drawn from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def smallest_reaching(rows: DataFrame, column: str, wanted: int) -> int:
    """The smallest whole number v such that at least ``wanted`` rows have ``column`` <= v, found by counting alone."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        cuts = range(low, high, max(1, (high - low) // CUTS))
        counts = rows.agg(*[F.count_if(F.col(column) <= c) for c in cuts]).first()
        missed = [c for c, n in zip(cuts, counts) if n < wanted]
        high = min((c for c, n in zip(cuts, counts) if n >= wanted), default=high)
        low = max(missed) + 1 if missed else low
    return low


def draw_highest(scored: DataFrame, eligible, percent: int = 10) -> DataFrame:
    """Add ``rank`` (1 is the highest score, ties by doc_id) to ``percent`` of the eligible rows; it is null in the others.

    ``scored`` is a stored table with doc_id and score, since it is read once a counting pass.
    """
    rows = scored.withColumn("_down", -F.col("score")).withColumn("_may", eligible & F.col("doc_id").isNotNull())
    able = rows.where("_may")
    wanted = able.count() * percent // 100
    nobody = rows.withColumn("rank", F.lit(None).cast("long")).drop("_down", "_may")
    if not wanted:
        return nobody
    cutoff = smallest_reaching(able, "_down", wanted)
    tied = able.where(F.col("_down") == cutoff)
    last = smallest_reaching(tied, "doc_id", wanted - able.where(F.col("_down") < cutoff).count())
    drawn = F.col("_may") & ((F.col("_down") < cutoff) | ((F.col("_down") == cutoff) & (F.col("doc_id") <= last)))
    # Ranks: ranges of the drawn rows in order, each range's rows numbered from where the ranges before it end.
    ranges = rows.where(drawn).repartitionByRange("_down", "doc_id").withColumn("_range", F.spark_partition_id())
    ranges = store(ranges, "drawn-documents")
    before, starts = 0, []
    for number, size in sorted(map(tuple, ranges.groupBy("_range").count().collect())):
        starts.append((number, before))
        before += size
    starts = scored.sparkSession.createDataFrame(starts, "_range int, _start long")
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_down", "doc_id"))
    ranked = ranges.join(F.broadcast(starts), "_range").withColumn("rank", F.col("_start") + place)
    # Equal rows at the cutoff may be more than there are places left.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).select(nobody.columns)
    return ranked.unionByName(rows.where(~drawn).select(*scored.columns, F.lit(None).cast("long").alias("rank")))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Weigh all documents by their likeness to the target's texts and draw ``percent`` of those with ``min_words`` or more.

    Returns every document's doc_id, n_words, n_features, weight, score and rank (null if not drawn).
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = store(with_noise(importance_weights(docs, gains, longest), seed), "importance-scores")
    return draw_highest(scored, F.col("n_words") >= min_words, percent)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents drawn for likeness to the benchmark's texts, ranked, beside all the others."""
    drawn = resample(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
