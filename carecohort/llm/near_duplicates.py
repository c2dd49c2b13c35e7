"""Near duplicates: an exact set-similarity join over word shingles by partitioning the universe of shingles.

Two sets whose Jaccard similarity is high enough differ in at most H shingles.  If a hash deals all shingles into
H + 1 segments, then at least one segment holds the same shingles in both sets, so only sets that share a segment's
subset need comparing.  Sizes come in bands, each with its own H.

An empty subset would bring together sets that share nothing.  It costs most and says least, so it is not indexed;
instead the next segment also gets its one-deletion neighbourhood (its subset, and its subset less each shingle),
which allows one difference there.  With k empty segments in common, at most k - 1 of the k segments that follow them
can hold two differences or more, so one of them still matches.  Where that match would be of nothing with nothing, it says
nothing either; sets that may match so are indexed by some single shingles instead, of which similar sets share one.

Sets that share a subset are each compared with one of them, the hub, and not with each other.  That finds most
groups.  For links that a hub misses, the sets it is unlike and those beside them are compared with each other as well,
where they are still in different groups and share one of their rarest shingles, as similar sets must.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecohort.llm.components import connected_components
from carecohort.llm.tables import documents, store
from carecohort.llm.words import mix, ngram_hashes, split_words, text_chunks

BAND_RATIO = 1.5
PARITIES = [f"parity{i}" for i in range(16)]  # 64 bits each
COMPACT = "zstd"  # for the tables that hold texts or describe them, which are most of what is stored
PROFILED_ROWS = 4096  # at a time; each takes about 10 KB


@cache
def size_bands(least: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest set size of each band, and its number of segments, for a similarity of ``least`` per cent."""
    if not 67 <= least <= 100:
        raise ValueError("least must be from 67 to 100 per cent: partners then lie in the same or the next band")
    tops = np.unique([int(BAND_RATIO**k) for k in range(1, 60)])
    return tops, (tops + 100 * tops // least) * (100 - least) // (100 + least) + 1


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts and the text each belongs to, in the order of the texts.

    A text with fewer words than a shingle has its whole sequence as one; a text without words has none.
    """
    words = split_words(texts, lower=True)
    hashes, at = ngram_hashes(words, width)
    owner = words.owner[at]
    for short in range(1, width):
        docs = np.flatnonzero(words.counts == short)
        if len(docs):
            some, starts = ngram_hashes(words, short)
            kept = np.isin(starts, words.first[docs])
            hashes, owner = np.concatenate([hashes, some[kept]]), np.concatenate([owner, words.owner[starts[kept]]])
    _, first = np.unique(mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    first = first[np.argsort(owner[first], kind="stable")]
    return hashes[first], owner[first]


def set_hashes(hashes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """One hash for each set, whatever the order of its members."""
    out = np.zeros(count, np.uint64)
    np.add.at(out, owner, mix(hashes ^ np.uint64(0x51ED270B)))
    return mix(out)


def _segment_keys(hashes: np.ndarray, owner: np.ndarray, band: np.ndarray, segments: np.ndarray) -> tuple[np.ndarray, ...]:
    """Index keys of sets, each within one band, the set each key belongs to, and the sets that lack a key for want of content."""
    base = np.cumsum(segments) - segments
    part = ((mix(hashes) >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    place = base[owner] + part
    values = mix(hashes + np.uint64(0xA5A5))
    sums = np.zeros(int(segments.sum()), np.uint64)
    np.add.at(sums, place, values)
    sets = np.repeat(np.arange(len(segments)), segments)
    number = np.arange(len(sums)) - base[sets]
    tags = mix((band[sets] * (1 << 32) + number).astype(np.uint64))
    held = np.bincount(place, minlength=len(sums))
    empty = held == 0
    keys, sets_of, bare = [mix(sums + tags)[~empty]], [sets[~empty]], np.zeros(0, np.int64)
    gaps = np.flatnonzero(empty & (segments[sets] > 1))
    if len(gaps):
        follow = base[sets[gaps]] + (number[gaps] + 1) % segments[sets[gaps]]
        after = np.zeros(len(sums), bool)
        after[follow] = True
        near = tags ^ np.uint64(0xD1B54A32D192ED03)
        less = after[place] & (held[place] > 1)
        bare = np.unique(sets[follow[held[follow] < 2]])
        follow = follow[held[follow] > 0]
        keys += [mix(sums[follow] + near[follow]), mix(sums[place[less]] - values[less] + near[place[less]])]
        sets_of += [sets[follow], owner[less]]
    return np.concatenate(keys), np.concatenate(sets_of), bare


def index_keys(hashes: np.ndarray, owner: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that two sets similar enough share at least one."""
    tops, segments = size_bands(least)
    sizes = np.bincount(owner, minlength=count)
    own = np.searchsorted(tops, sizes)
    keys, sets, bare = _segment_keys(hashes, owner, own, np.where(sizes > 0, segments[own], 0))
    smallest = -(-sizes * least // 100)
    below = (sizes > 0) & (own > 0) & (smallest <= tops[np.maximum(own - 1, 0)])
    if below.any():
        renamed = np.cumsum(below) - 1
        some = below[owner]
        more, more_sets, more_bare = _segment_keys(hashes[some], renamed[owner[some]], own[below] - 1, segments[own[below] - 1])
        keys, sets = np.concatenate([keys, more]), np.concatenate([sets, np.flatnonzero(below)[more_sets]])
        bare = np.union1d(bare, np.flatnonzero(below)[more_bare])
    if len(bare):
        # In any one order of all shingles, similar sets share one of so many first ones.
        chosen = np.zeros(count, bool)
        chosen[bare] = True
        some, some_of = hashes[chosen[owner]], owner[chosen[owner]]
        order = np.lexsort((some, some_of))
        held = np.where(chosen, sizes, 0)
        rank = np.arange(len(order)) - (np.cumsum(held) - held)[some_of[order]]
        first = order[rank < (sizes + 1 - smallest)[some_of[order]]]
        keys = np.concatenate([keys, mix(some[first] ^ np.uint64(0x2545F4914F6CDD1D))])
        sets = np.concatenate([sets, some_of[first]])
    return keys, sets


def _common_shingles(texts: DataFrame, width: int, most: int = 100_000) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many texts hold and how many do, as far as each task's own texts show them.

    They only order shingles, commonest last, so any such list gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                found, times = np.unique(shingle_sets(chunk.column("text"), width)[0], return_counts=True)
                often = times >= 4 + chunk.num_rows // 200
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])], ["shingle", "n"])

    rows = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = rows.orderBy(F.desc("n"), "shingle").limit(most).toArrow()
    shingles = found.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found.column("n").to_numpy()[order]


def _times(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many texts hold each shingle; 0 for those that are not common."""
    known, times = common
    if not len(known):
        return np.zeros(len(shingles), np.int64)
    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    return np.where(known[at] == shingles, times[at], 0)


def _profiles(texts: DataFrame, width: int, least: int, common: tuple[np.ndarray, np.ndarray], parts: int = 256) -> DataFrame:
    """What tells most unlike sets apart without their texts.

    ``profile`` counts a set's shingles in each of some parts of the universe, and the parities say which finer parts
    hold an odd number.  Two sets differ in at least as many shingles as their counts, or their parities, differ by.
    ``rare`` has the rarest shingles, as many as it takes for every similar set to share one; a set that is no smaller
    shares more, so for those the first ``few`` are enough.
    """
    bits = 64 * len(PARITIES)

    def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                for at in range(0, chunk.num_rows, PROFILED_ROWS):
                    some = chunk.slice(at, PROFILED_ROWS)
                    rows = some.num_rows
                    hashes, owner = shingle_sets(some.column("text"), width)
                    sizes = np.bincount(owner, minlength=rows)
                    counts = np.bincount(owner * parts + (mix(hashes) % np.uint64(parts)).astype(np.int64), minlength=rows * parts)
                    fine = owner * bits + ((mix(hashes) >> np.uint64(32)) % np.uint64(bits)).astype(np.int64)
                    odd = np.bincount(fine, minlength=rows * bits).astype(np.uint8) & 1
                    parities = np.packbits(odd).view(np.int64).reshape(-1, len(PARITIES)).T.copy()
                    order = np.lexsort((hashes, _times(hashes, common), owner))
                    kept = sizes + 1 - -(-least * sizes // 100)
                    few = sizes + 1 - -(-2 * least * sizes // (100 + least))
                    rare = order[np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < kept[owner]]
                    columns = [some.column("node"), pa.array(sizes), lists(np.minimum(counts, 32767).astype(np.int16), np.full(rows, parts))]
                    columns += [*map(pa.array, parities), pa.array(few), lists(hashes[rare].view(np.int64), np.minimum(kept, sizes))]
                    yield pa.RecordBatch.from_arrays(columns, ["node", "size", "profile", *PARITIES, "few", "rare"])

    parities = ", ".join(f"{p} long" for p in PARITIES)
    return texts.mapInArrow(describe, f"node long, size long, profile array<smallint>, {parities}, few long, rare array<long>")


def _apart(least: int) -> str:
    """SQL condition that the parities of sets a and b leave them a chance to be similar."""
    differ = " + ".join(f"bit_count(a.{p} ^ b.{p})" for p in PARITIES)
    return f"100 * least(a.size, b.size) >= {least} * greatest(a.size, b.size) and ({differ}) * {100 + least} <= (a.size + b.size) * {100 - least}"


def _similar(pairs: DataFrame, profiles: DataFrame, texts: DataFrame, width: int, least: int) -> DataFrame:
    """The pairs (hub, node) that are similar, decided on whole sets where profiles leave it open."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "hub_text"):
                for part in text_chunks(chunk, "text"):
                    rows = part.num_rows
                    hub, hub_of = shingle_sets(part.column("hub_text"), width)
                    own, own_of = shingle_sets(part.column("text"), width)
                    both, of = np.concatenate([hub, own]), np.concatenate([hub_of, own_of])
                    tagged = mix(both + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                    _, first, times = np.unique(tagged, return_index=True, return_counts=True)
                    shared, union = np.bincount(of[first[times == 2]], minlength=rows), np.bincount(of[first], minlength=rows)
                    yield part.select(["hub", "node"]).filter(pa.array(100 * shared >= least * union))

    short = profiles.select("node", "size", "profile", *PARITIES)
    found = pairs.join(short.alias("b"), "node").join(short.withColumnRenamed("node", "hub").alias("a"), "hub")
    differ = F.expr("aggregate(zip_with(a.profile, b.profile, (x, y) -> abs(x - y)), 0, (n, d) -> n + d)")
    close = found.where(_apart(least)).where(differ * (100 + least) <= F.expr("a.size + b.size") * (100 - least)).select("hub", "node")
    hubs = texts.select(F.col("node").alias("hub"), F.col("text").alias("hub_text"))
    return close.join(texts, "node").join(hubs, "hub").select("hub", "node", "text", "hub_text").mapInArrow(decide, "hub long, node long")


def _hub_pairs(rows: DataFrame) -> DataFrame:
    """Pair every node with the first node, in the order of their hashes, that shares one of its keys."""
    return rows.withColumn("hub", F.min("node").over(Window.partitionBy("key"))).where("hub != node").select("hub", "node").distinct()


def _open_pairs(pairs: DataFrame, linked: DataFrame, profiles: DataFrame, least: int) -> DataFrame:
    """Pairs that hubs may have missed: beside a node unlike its hub, in different groups, with a rare shingle in common."""
    decided = pairs.join(linked.withColumn("linked", F.lit(1)), ["hub", "node"], "left")
    mixed = decided.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.count("linked").alias("k")).where("n > 1 and k < n")
    nodes = pairs.join(mixed, "hub", "left_semi").select("node").distinct()
    rare = profiles.join(nodes, "node", "left_semi").select("node", "few", F.posexplode("rare").alias("rank", "key"))
    same = Window.partitionBy("key")
    keyed = rare.select("key", "node", (F.col("rank") < F.col("few")).alias("early"))
    shared = keyed.withColumn("n", F.count(F.lit(1)).over(same)).withColumn("any", F.max("early").over(same))
    met = store(shared.where("n > 1 and any").select("key", "node", "early"), "near-rare")
    roots = connected_components(linked.select(F.col("hub").alias("a"), F.col("node").alias("b")))
    known = profiles.select("node", "size", *PARITIES).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    met = met.join(known, "node")
    near = F.expr(f"a.key = b.key and a.root != b.root and struct(a.size, a.node) < struct(b.size, b.node) and {_apart(least)}")
    return met.where("early").alias("a").join(met.alias("b"), near).select(F.col("a.node").alias("hub"), "b.node").distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 5, least: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``least`` per cent over ``width``-word shingles.

    Columns: doc_id, n_shingles, component_id (smallest doc_id reachable by links).  Words are split at ASCII white
    space, with A-Z in lower case.  Null, empty and blank texts have no shingles and stand alone.  Rows that repeat a
    doc_id are copies of each other.  Sets are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                hashes, owner = shingle_sets(chunk.column("text"), width)
                nodes, sizes = set_hashes(hashes, owner, chunk.num_rows), np.bincount(owner, minlength=chunk.num_rows)
                yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(sizes), pa.array(nodes.view(np.int64))], ["doc_id", "n_shingles", "node"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task have the same rows, so one of them is enough
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                hashes, owner = shingle_sets(chunk.column("text"), width)
                nodes = set_hashes(hashes, owner, chunk.num_rows)
                fresh = np.zeros(chunk.num_rows, bool)
                for i, node in enumerate(nodes.tolist()):
                    if node not in seen:
                        seen.add(node)
                        fresh[i] = True
                kept = fresh[owner]
                found, of = index_keys(hashes[kept], owner[kept], chunk.num_rows, least)
                # Keys only propose pairs, so 48 bits will do; these rows are most of what is shuffled.
                yield pa.RecordBatch.from_arrays([pa.array(nodes[of].view(np.int64)), pa.array((found >> np.uint64(16)).view(np.int64))], ["node", "key"])

    members = store(docs.mapInArrow(sets, "doc_id long, n_shingles long, node long"), "near-sets")
    classes = store(members.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "near-classes")
    pairs = store(_hub_pairs(docs.mapInArrow(keys, "node long, key long")), "near-pairs")
    suspects = classes.join(pairs.select("node").union(pairs.select("hub")).distinct(), "node", "left_semi")
    texts = store(docs.join(suspects, "doc_id").select("node", "text").dropDuplicates(["node"]), "near-texts", COMPACT)
    profiles = store(_profiles(texts, width, least, _common_shingles(texts, width)), "near-profiles", COMPACT)
    linked = store(_similar(pairs, profiles, texts, width, least), "near-linked")
    missed = store(_similar(_open_pairs(pairs, linked, profiles, least), profiles, texts, width, least), "near-missed")
    links = linked.union(missed).select(F.col("hub").alias("a"), F.col("node").alias("b"))
    roots = classes.select("node").join(connected_components(links), "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    grouped = classes.join(roots, "node")
    least_doc = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_class = store(grouped.join(least_doc, "root").select("node", "component_id"), "near-components")
    alone = members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return members.where("n_shingles > 0").join(of_class, "node").select("doc_id", "n_shingles", "component_id").union(alone)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: three-word shingles, similarity of 90 per cent."""
    return near_duplicate_groups(documents(spark, data_dir), width=3, least=90)
