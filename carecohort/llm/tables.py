"""The text tables these jobs read, and tables they keep in the shared folder between steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecohort.session import new_output_dir
from carecohort.sources.tables import read_table, write_and_reload


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def store(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write a step's result to the shared folder and read it back, so a lost executor repeats only later work."""
    spark = df.sparkSession
    return write_and_reload(spark, df, new_output_dir(spark, name), compression)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove each query's shuffle files when the query ends, for steps whose results are stored."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A document's fold for held-out checks: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_sample(docs: DataFrame, target: str, rows_per_class: int) -> DataFrame:
    """At most ``rows_per_class`` documents of each value of ``target``, chosen by a hash of their ids.

    ``docs`` has doc_id, text and the target; rows without a target or text are left out.  Ids are ranked apart from
    the texts, so only chosen texts move.
    """
    order = Window.partitionBy(target).orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where(F.col(target).isNotNull() & F.col("text").isNotNull())
    chosen = known.select("doc_id", target).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows_per_class)
    return known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select("doc_id", "text", target)
