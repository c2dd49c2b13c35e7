"""Exact deduplication through an extendible-hash index kept as files in the shared folder.

Each text has a 64-bit key.  A directory over the key's leading bits points to buckets; while a bucket holds more
distinct keys than it may, it is split in two and, where needed, the directory doubles.  A bucket's owner task
chains the different texts that share a key.  Texts are told apart by their bytes, never by the key alone: copies
are folded by grouping on the text itself, which combines them before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecohort.llm.tables import documents, store

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MAX_DEPTH = 16


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _prefix(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def build_directory(counts: dict[int, int], bucket_keys: int, max_depth: int = MAX_DEPTH) -> tuple[int, list[int]]:
    """Split overfull buckets, doubling the directory as needed.

    ``counts`` has the number of keys under each prefix of ``max_depth`` bits.  Returns the directory's depth in
    bits and, for each prefix of that many bits, the number of its bucket.
    """
    depth, level = max_depth, [counts.get(p, 0) for p in range(1 << max_depth)]
    levels = {depth: level}
    while depth > 1:
        level = [level[i] + level[i + 1] for i in range(0, len(level), 2)]
        depth -= 1
        levels[depth] = level
    buckets, waiting = [], [(1, 1), (1, 0)]
    while waiting:
        bits, prefix = waiting.pop()
        if levels[bits][prefix] > bucket_keys and bits < max_depth:
            waiting += [(bits + 1, 2 * prefix + 1), (bits + 1, 2 * prefix)]
        else:
            buckets.append((bits, prefix))
    depth = max(bits for bits, _ in buckets)
    directory = [b for b, (bits, _) in enumerate(buckets) for _ in range(1 << (depth - bits))]
    return depth, directory


def exact_duplicates(
    docs: DataFrame,
    key: Callable[[Column], Column] = F.xxhash64,
    bucket_keys: int = 20_000,
) -> DataFrame:
    """For every document, the copy that stays and the size of its group.

    Columns: doc_id, keep_id (smallest doc_id of the equal texts), group_size, kept, text_sha256.  Null and empty
    texts are equal.  Rows that repeat a doc_id are one document and are kept or dropped together; a null doc_id
    stays only where its whole group has none.  An empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text")).withColumn("key", key(F.col("text")).cast("long"))
    entries = store(texts.select("doc_id", "key"), "dedup-entries")

    counts = entries.select("key").distinct().groupBy(_prefix(F.col("key"), MAX_DEPTH).alias("p")).count().collect()
    depth, buckets = build_directory({r["p"]: r["count"] for r in counts}, bucket_keys)
    directory = spark.createDataFrame(list(enumerate(buckets)), "prefix long, bucket long")

    groups = (
        texts.groupBy("key", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256"))
    )
    index = store(
        groups.withColumn("prefix", _prefix(F.col("key"), depth))
        .join(F.broadcast(directory), "prefix")  # at most 2**MAX_DEPTH rows
        .repartition("bucket")
        .withColumn("chain", F.count(F.lit(1)).over(Window.partitionBy("bucket", "key")))
        .drop("prefix"),
        "dedup-index",
    )
    found = entries.join(index.where("chain = 1"), "key")
    chained = index.where("chain > 1").select("key", "text_sha256", "keep_id", "group_size")
    if not chained.isEmpty():
        again = texts.join(chained.select("key").distinct(), "key", "left_semi")
        heads = again.groupBy("key", "text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        heads = heads.withColumn("text_sha256", F.sha2("text", 256))
        found = found.select("doc_id", "keep_id", "group_size", "text_sha256").unionByName(
            again.join(heads, ["key", "text"]).select("doc_id", "keep_id", "group_size", "text_sha256")
        )
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(documents(spark, data_dir))
