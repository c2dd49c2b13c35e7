"""Pack tokenised documents into fixed-length sequences with a grouping genetic algorithm.

Pieces are dealt to islands of bounded size.  On each island a small population of packings evolves: a child takes
whole well-filled sequences from one parent, loses the other parent's sequences that hold the same pieces, and gets
the displaced pieces back by best fit.  Between epochs every island sends its best sequences to the next one as lists of
lengths; there they are injected where pieces of those lengths exist.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecohort.llm.tables import documents, store
from carecohort.llm.words import hash_ranges, text_chunks

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
CACHED_WORDS = 750_000  # about 150 bytes each
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_STOP = np.isin(np.arange(256), [ord(c) for c in ".,!?"])
# First bytes of characters that may be white space beyond ASCII; a text is never cut before a space followed by one.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        lengths[i] = len(token)  # a byte-level vocabulary writes every byte as one character
    return tokenizer, {}, lengths


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, and how many each has.

    A byte-level vocabulary joins neither a space and the character after it, nor a full stop or comma after a
    letter, to what stands before.  So texts are cut there, and every different part is encoded once.  Parts that begin
    with such a space are encoded in one go, and the bytes of each token tell where a part ends.
    """
    tokenizer, known, token_bytes = _tokenizer(path)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
    begins = np.zeros(len(data) + 1, bool)
    begins[bounds] = True
    begins[:-2] |= (data[:-1] == 0x20) & ~_MAYBE_SPACE[data[1:]]
    begins[1:-1] |= _LETTER[data[:-1]] & _STOP[data[1:]]
    starts = np.flatnonzero(begins[:-1])
    ends = np.append(starts[1:], len(data))
    hashes, first, which = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
    if len(known) > CACHED_WORDS:
        known.clear()
    new = np.flatnonzero(np.fromiter((h not in known for h in hashes.tolist()), bool, len(hashes)))
    begin, end = starts[first[new]], ends[first[new]]
    together = (data[begin] == 0x20) & (end - begin > 1) & ~_MAYBE_SPACE[data[np.minimum(begin + 1, len(data) - 1)]]
    text = data.tobytes()
    alone = [text[i:j].decode() for i, j in zip(begin[~together].tolist(), end[~together].tolist())]
    for h, found in zip(hashes[new[~together]].tolist(), tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
        known[h] = np.array(found.ids, np.uint32).tobytes()
    joined = b"".join([text[i:j] for i, j in zip(begin[together].tolist(), end[together].tolist())]).decode()
    found = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
    edges = 4 * (np.searchsorted(np.cumsum(token_bytes[found]), np.cumsum((end - begin)[together])) + 1)
    pool, at = found.tobytes(), 0
    for h, to in zip(hashes[new[together]].tolist(), edges.tolist()):
        known[h] = pool[at:to]
        at = to
    each = [known[h] for h in hashes.tolist()]
    sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
    pool, at = np.frombuffer(b"".join(each), np.uint32), np.cumsum(sizes) - sizes
    lengths = sizes[which]
    total = np.cumsum(lengths)
    ids = pool[np.repeat(at[which] - (total - lengths), lengths) + np.arange(total[-1])]
    upto = np.concatenate([[0], total])[np.searchsorted(starts, bounds)]
    return ids, np.diff(upto)


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with a separator, and cut those that are too long for a sequence.

    Columns: doc_id, piece, start, length, ids_crc32, and with ``with_ids`` the ids.  All pieces but a document's
    first are full.  A null or empty text is a separator alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                ids, counts = token_ids(chunk.column("text"), tokenizer_path)
                rows, held, at = [], [], 0
                for doc, count in zip(chunk.column("doc_id").to_pylist(), counts.tolist()):
                    own = np.append(ids[at : at + count], np.uint32(SEPARATOR_ID)).astype("<u4")
                    at += count
                    edges = [0, *range((len(own) - 1) % size + 1, len(own) + 1, size)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append((doc, piece, a, b - a, zlib.crc32(own[a:b].tobytes())))
                        if with_ids:
                            held.append(own[a:b])
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                arrays = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    arrays, names = [*arrays, pa.array(held, pa.list_(pa.int64()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES + ", ids array<long>" * with_ids)


Packing = list[list[int]]


def best_fit(bins: Packing, items: list[int], lengths: list[int], size: int) -> Packing:
    """Put items, in the given order, where they leave least room; open a new bin where none has room."""
    room = sorted((size - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for item in items:
        at = bisect_left(room, (lengths[item], -1))
        free, k = room.pop(at) if at < len(room) else (size, len(bins))
        if k == len(bins):
            bins.append([])
        bins[k].append(item)
        insort(room, (free - lengths[item], k))
    return bins


def crossover(one: Packing, other: Packing, lengths: list[int], size: int, rng: np.random.Generator) -> Packing:
    """Inject well-filled bins of ``other`` into ``one``, drop bins they clash with, and refit what was displaced."""
    full = [b for b in other if size - sum(lengths[i] for i in b) <= size // 256]
    chosen = [full[i] for i in rng.permutation(len(full))[: max(1, len(full) // 3)]] if full else []
    taken = {i for b in chosen for i in b}
    child, displaced = [list(b) for b in chosen], []
    for b in one:
        if taken.isdisjoint(b):
            child.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    # The emptiest bins are broken up too, so that their pieces can fill others.
    child.sort(key=lambda b: -sum(lengths[i] for i in b))
    for b in child[len(child) - len(child) // 50 - 1 :]:
        displaced += b
    del child[len(child) - len(child) // 50 - 1 :]
    return best_fit(child, sorted(displaced, key=lambda i: -lengths[i]), lengths, size)


def _fitness(bins: Packing, lengths: list[int], size: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones."""
    return -len(bins), sum((sum(lengths[i] for i in b) / size) ** 2 for b in bins)


def evolve(lengths: list[int], size: int, start: Packing | None, guests: list[list[int]], seed: int, generations: int) -> Packing:
    """Improve a packing of all items; ``guests`` are bins of another island, as lists of lengths."""
    rng = np.random.default_rng(seed)
    falling = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    people = [start or best_fit([], falling, lengths, size)]
    of_length: dict[int, list[int]] = defaultdict(list)
    for i in falling:
        of_length[lengths[i]].append(i)
    injected: Packing = []
    for guest in guests:
        wanted = {n: guest.count(n) for n in guest}
        if all(len(of_length[n]) >= k for n, k in wanted.items()):
            injected.append([of_length[n].pop() for n in guest])
    taken = {i for b in injected for i in b}
    people.append(best_fit(injected, [i for i in falling if i not in taken], lengths, size))
    people.append(best_fit([], rng.permutation(len(lengths)).tolist(), lengths, size))
    bound = -(-sum(lengths) // size)
    for _ in range(generations):
        people.sort(key=lambda p: _fitness(p, lengths, size), reverse=True)
        if len(people[0]) == bound:
            break
        a, b = rng.permutation(len(people))[:2]
        people[-1] = crossover(people[a], people[b], lengths, size, rng)
    return max(people, key=lambda p: _fitness(p, lengths, size))


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, island_pieces: int = 4000, epochs: int = 2, generations: int = 8) -> DataFrame:
    """Place every piece in a sequence: adds sequence_id and offset, gapless from 0.

    Islands hold about ``island_pieces`` pieces whatever the table's size, so work and memory in a task stay bounded.
    Rows that repeat are packed as pieces of their own; an empty table gives no rows.
    """
    islands = max(1, -(-pieces.count() // island_pieces))
    columns = pieces.columns
    rows = pieces.withColumn("island", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(islands))).withColumn("bin", F.lit(None).cast("long"))
    schema = rows.withColumn("offset", F.lit(0).cast("long")).schema
    guests = rows.sparkSession.createDataFrame([], "island long, lengths array<long>")

    for epoch in range(epochs):

        def settle(own: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
            if not len(own):
                return own.assign(offset=0)
            own = own.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
            lengths = own["length"].tolist()
            now = [list(v) for v in own.groupby("bin").indices.values()] if own["bin"].notna().all() else None
            best = evolve(lengths, size, now, [list(map(int, x)) for x in sent["lengths"]], int(own["island"][0]), generations)
            order = np.concatenate(best)
            bins = np.repeat(np.arange(len(best)), [len(b) for b in best])
            out = own.iloc[order].assign(bin=bins)
            return out.assign(offset=out.groupby("bin")["length"].cumsum() - out["length"])

        packed = rows.groupBy("island").cogroup(guests.groupBy("island")).applyInPandas(settle, schema)
        if epoch < epochs - 1:
            packed = store(packed, "packing-epoch")
            filled = packed.groupBy("island", "bin").agg(F.sum("length").alias("n"), F.collect_list("length").alias("lengths")).where(F.size("lengths") > 1)
            best = Window.partitionBy("island").orderBy(F.desc("n"), "bin")
            elite = filled.withColumn("rank", F.row_number().over(best)).where("rank <= 50")
            guests = elite.select(((F.col("island") + 1) % islands).alias("island"), "lengths")
            rows = packed.drop("offset")
    return packed.select(*columns, (F.col("island") * (1 << 32) + F.col("bin")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(store(token_pieces(documents(spark, data_dir), path), "token-pieces"))
