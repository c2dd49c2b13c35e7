"""Remove passages that repeat across documents, found through difference-cover anchors.

A window is 50 consecutive words.  Hashing every window of a corpus would multiply it, so a first pass hashes shorter
runs only at places whose number modulo 31 lies in a difference cover.  Whatever the places at which two documents
hold the same window, the cover gives both an anchor at the same distance into it.  Anchors that more than one
document has are then extended: only full windows that hold such an anchor are hashed and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecohort.llm.tables import documents, store
from carecohort.llm.words import Words, ngram_hashes, split_words, text_chunks

WINDOW = 50
# Every distance modulo PERIOD is a difference of two of these.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)


def _anchor_places(words: Words, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place of each anchor: a run of words that begins at a place in the cover."""
    hashes, at = ngram_hashes(words, run)
    owner = words.owner[at]
    place = at - words.first[owner]
    kept = np.isin(place % PERIOD, COVER)
    return hashes[kept], owner[kept], place[kept]


def _digest(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    """SHA-256 of the words joined by one space."""
    if not len(starts):
        return hashlib.sha256(b"").hexdigest()
    data, starts, ends = data[starts[0] : ends[-1]], starts - starts[0], ends - starts[0]
    if (starts[1:] - ends[:-1] == 1).all() and (data[ends[:-1]] == 32).all():
        return hashlib.sha256(data.tobytes()).hexdigest()
    # Keep every word and the byte after it, which becomes the space.
    marks = np.zeros(len(data) + 2, np.int8)
    np.add.at(marks, starts, 1)
    np.add.at(marks, ends + 1, -1)
    kept = np.cumsum(marks)[: len(data) + 1] > 0
    spaced = np.append(data, 32).astype(np.uint8)
    spaced[ends] = 32
    return hashlib.sha256(spaced[kept][:-1].tobytes()).hexdigest()


def _first_seen(rows: DataFrame, key: str) -> DataFrame:
    """Add the smallest and largest doc_id that share each row's key."""
    same = Window.partitionBy(key)
    return rows.withColumn("first_doc", F.min("doc_id").over(same)).withColumn("last_doc", F.max("doc_id").over(same))


def mark_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Texts with the starts of their windows that a document with a smaller doc_id also has.

    Columns: doc_id, text, starts (word numbers); texts without such a window are absent.
    """
    run = window - PERIOD + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                hashes, owner, place = _anchor_places(split_words(chunk.column("text")), run)
                ids = chunk.column("doc_id").take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), ids, pa.array(place.astype(np.int32))], ["anchor", "doc_id", "place"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                words = split_words(chunk.column("text"))
                hashes, at = ngram_hashes(words, window)
                shared = np.zeros(len(words.hashes) + 1, np.int64)
                places = chunk.column("places")
                shared[places.flatten().to_numpy() + np.repeat(words.first, pc.list_value_length(places).to_numpy())] = 1
                before = np.cumsum(shared) - shared
                kept = before[at + window - run + 1] > before[at]
                owner = words.owner[at[kept]]
                ids, place = chunk.column("doc_id").take(pa.array(owner)), (at[kept] - words.first[owner]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[kept].view(np.int64)), ids, pa.array(place)], ["window", "doc_id", "place"])

    rows = docs.mapInArrow(anchors, "anchor long, doc_id long, place int")
    shared = _first_seen(rows, "anchor").where("first_doc < last_doc").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    suspects = store(docs.join(store(shared, "repeat-anchors"), "doc_id"), "repeat-texts")
    repeated = _first_seen(suspects.mapInArrow(windows, "window long, doc_id long, place int"), "window").where("first_doc < doc_id")
    starts = repeated.groupBy("doc_id").agg(F.collect_set("place").alias("starts"))
    return suspects.select("doc_id", "text").join(starts, "doc_id")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word that lies in a window also found in a document with a smaller doc_id.

    Columns: doc_id, n_words, n_removed, kept_sha256, kept_text (null where nothing was cut).  Windows are judged on
    the texts as given.  Null and empty texts have no words.  Rows that repeat a doc_id don't count as copies of each
    other; rows with a null doc_id are left as they are.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                words = split_words(chunk.column("text"))
                marks = chunk.column("starts") if "starts" in chunk.schema.names else None
                removed, digests, texts = [], [], []
                for doc, (first, count) in enumerate(zip(words.first.tolist(), words.counts.tolist())):
                    kept = np.ones(count, bool)
                    if marks is not None:
                        edges = np.zeros(count + 1, np.int64)
                        places = np.array(marks[doc].as_py(), np.int64)
                        edges[places] += 1
                        edges[places + window] -= 1
                        kept = np.cumsum(edges)[:count] == 0
                    starts, ends = words.starts[first : first + count][kept], words.ends[first : first + count][kept]
                    removed.append(count - len(starts))
                    digests.append(_digest(words.data, starts, ends))
                    texts.append(" ".join(words.data[a:b].tobytes().decode() for a, b in zip(starts, ends)) if marks is not None else None)
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id"), pa.array(words.counts), pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
                )

    result = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    changed = store(mark_repeats(docs, window).mapInArrow(cut, result), "repeats-cut")
    whole = docs.mapInArrow(cut, result).join(changed.select("doc_id"), "doc_id", "left_anti")
    return whole.unionByName(changed)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and digest after passages seen in earlier documents are cut."""
    return remove_repeats(documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", "kept_sha256")
