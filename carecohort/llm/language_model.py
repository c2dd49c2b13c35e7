"""Score texts with a hierarchical Pitman-Yor language model over the whole corpus.

Every word is a context with a restaurant, whose customers are the words that follow it; all contexts share a parent
restaurant, whose base is uniform over all words and one unseen word.  Counts of all pairs of adjacent words stay in a table.
Who sits at how many tables is sampled in sweeps over that table: each pair is seated given the totals of its context
and its word from the sweep before, so no context has to fit into one task.

Pairs outnumber all else, so they are kept and moved as packed arrays, in parts of bounded size.  Words with a fixed least
share of all tokens are common: every task knows them, and arrays hold their rank instead of their hash.  What is known of
other words is sent to the parts that hold their pairs.

A text's score is a sum over its words, of what each gives as a word and as a context, and over its known pairs, of what each
gains over an unknown one.  Texts add up common words and pairs at once, and ask the parts for the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.llm.tables import documents, fold, shuffles_removed, store
from carecohort.llm.words import mix, split_words, text_chunks
from carecohort.session import new_output_dir
from carecohort.sources.tables import write_and_reload

COMMON_SHARE = 1e-6  # words and pairs above it are known to every task: at most 1,000,000 each
END = np.uint64(0x5EED)  # the token that ends every text
FLUSH_PAIRS = 1_000_000
PART_TOKENS = 1_000_000  # tokens of the training texts for each part of the table of pairs
DISCOUNT = 0.5
SWEEPS = (1, 1, 8)  # seatings drawn from the same totals; those of the last entry are averaged
STRENGTHS = 10.0 ** np.arange(0, 7)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every token, the text it belongs to, and the token before it; a text's first follows an end."""
    words = split_words(texts, lower=True)
    counts = words.counts + 1
    ends = np.cumsum(counts) - 1
    out = np.full(int(counts.sum()), END, np.uint64)
    inner = np.ones(len(out), bool)
    inner[ends] = False
    out[inner] = words.hashes
    before = np.roll(out, 1)
    before[ends - words.counts] = END
    return out, np.repeat(np.arange(len(counts)), counts), before


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One key for each pair of adjacent words."""
    return ((before << np.uint64(1)) | (before >> np.uint64(63))) ^ word


def pack(*columns: np.ndarray) -> bytes:
    """Compress whole numbers of equal count, all lowest bytes first, so that small ones take little space."""
    planes = np.stack(columns).astype(np.uint64, copy=False).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return len(columns[0]).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, width: int) -> np.ndarray:
    """The columns given to :func:`pack`, as rows of one array."""
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * size * width, "zstd"), np.uint8).reshape(width, 8, size)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64).reshape(width, size)


def _unpacked(table: pa.Table, column: str, width: int) -> np.ndarray:
    """All packed arrays in a column, one after the other."""
    found = [unpack(packed, width) for packed in table.column(column).to_pylist() if packed is not None]
    return np.concatenate(found, axis=1) if found else np.zeros((width, 0), np.uint64)


def _packed_by(group: np.ndarray, columns: np.ndarray, shift: int = 0) -> Iterator[tuple[int, bytes]]:
    """Pack the columns apart for each group number, in order of the bits that ``shift`` leaves out of it."""
    order = np.argsort(group.astype(np.min_scalar_type(int(group.max(initial=0)))), kind="stable")  # short numbers sort faster
    numbers, first = np.unique(group[order] >> shift, return_index=True)
    for number, rows in zip(numbers.tolist(), np.split(order, first[1:])):
        yield number, pack(*columns[:, rows])


class Codes:
    """Short codes for words: common ones go by their rank, others by their hash."""

    def __init__(self, common: np.ndarray, parts: int) -> None:
        self.common, self.parts = common, parts
        self.ranks = np.argsort(common).astype(np.uint64)
        self.ordered = np.sort(common)

    def of(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.ordered, words), len(self.ordered) - 1)
        return np.where(self.ordered[at] == words, self.ranks[at], words)

    def rare(self, codes: np.ndarray) -> np.ndarray:
        return codes >= len(self.common)

    def words(self, codes: np.ndarray) -> np.ndarray:
        return np.where(self.rare(codes), codes, self.common[np.where(self.rare(codes), 0, codes).astype(np.int64)])

    def home(self, rare: np.ndarray) -> np.ndarray:
        """The part that has a rare word's pairs with common words, and with all words that follow it."""
        return (mix(rare) % np.uint64(self.parts)).astype(np.int64)

    def _kinds(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """0 for two common words, 1 and 2 where only the word or only its context is rare, else 3."""
        return self.rare(before) * np.uint64(2) + self.rare(word)

    def keys(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """A key that tells apart the pairs of one part; pairs of like kind are neighbours, which packs well."""
        kinds = self._kinds(before, word)
        return np.where(kinds == 0, (before << np.uint64(32)) | word, (kinds << np.uint64(62)) | ((mix(before) ^ word) & np.uint64(2**62 - 1)))

    def by_part(self, pairs: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Pack pairs (context, word and further columns) by part: the home of the context, or else of the word, if it is rare."""
        before, word = pairs[:2]
        kinds = self._kinds(before, word)
        part = self.home(np.where(kinds >= 2, before, np.where(kinds == 1, word, mix(self.keys(before, word)))))
        return _packed_by(part * 4 + kinds.astype(np.int64), pairs, 2)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, and where each key starts in it."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), ordered[1:] != ordered[:-1]]))


def _distinct(keys: np.ndarray, columns: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The columns of each distinct key in order, and below them how often it occurs."""
    order, first = _runs(keys)
    return np.vstack([columns[:, order[first]], np.add.reduceat(times[order], first) if len(first) else times])


def _counted(chunks: Iterator[np.ndarray], key: Callable[..., np.ndarray]) -> Iterator[np.ndarray]:
    """:func:`_distinct` over many chunks, a bounded number of columns at a time."""
    held: list[np.ndarray] = []

    def merged() -> np.ndarray:
        rows = np.concatenate(held, axis=1)
        return _distinct(key(*rows[:-1]), rows[:-1], rows[-1])

    for chunk in chunks:
        held.append(np.vstack([chunk, np.ones(chunk.shape[1], np.uint64)]))
        if sum(rows.shape[1] for rows in held) > FLUSH_PAIRS:
            held[:] = [merged()]
            if held[0].shape[1] > FLUSH_PAIRS // 2:
                yield held.pop()
    if held:
        yield merged()


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every token: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (tokens(chunk.column("text"))[0][None] for batch in batches for chunk in text_chunks(batch, "text"))
        for rows in _counted(chunks, lambda word: word):
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in rows], ["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, codes: Codes) -> DataFrame:
    """All pairs of adjacent tokens, a row for each part: once packs context and word of single ones, again also the others' counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunks() -> Iterator[np.ndarray]:
            for batch in batches:
                for chunk in text_chunks(batch, "text"):
                    now, _, before = tokens(chunk.column("text"))
                    yield np.stack(_coded(codes, now, before))

        for rows in _counted(chunks(), codes.keys):
            yield pa.RecordBatch.from_pylist([{"part": part, "pairs": packed} for part, packed in codes.by_part(rows)], PAIRS)

    def merge(table: pa.Table) -> pa.Table:
        rows = _unpacked(table, "pairs", 3)
        before, word, n = _distinct(codes.keys(*rows[:2]), rows[:2], rows[2])
        once = n == 1
        again = pack(before[~once], word[~once], n[~once])
        return pa.table({"part": table.column("part")[:1], "once": [pack(before[once], word[once])], "again": [again]})

    PAIRS = pa.schema([("part", pa.int32()), ("pairs", pa.binary())])
    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "part int, pairs binary")
    return found.groupBy("part").applyInArrow(merge, "part int, once binary, again binary")


def _coded(codes: Codes, now: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the tokens before and of the tokens themselves."""
    word = codes.of(now)
    return np.where(before == END, codes.of(np.array([END])), np.roll(word, 1)), word


def _word_totals(pairs: DataFrame, codes: Codes) -> DataFrame:
    """For every part and word there: its count n, its distinct followers and contexts (guests), and whether it is a rare word away from home."""
    names = ["part", "word", "n", "followers", "guests", "away"]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, once, again in zip(*(batch.column(c).to_pylist() for c in ("part", "once", "again"))):
                one, more = unpack(once, 2), unpack(again, 3)
                before, word = np.concatenate([one, more[:2]], axis=1)
                n = np.concatenate([np.ones(one.shape[1]), more[2]])
                found, which = np.unique(np.concatenate([before, word]), return_inverse=True)
                of_before, of_word = which[: len(before)], which[len(before) :]
                sums = (np.bincount(w, x, len(found)).astype(np.int64) for w, x in ((of_word, n), (of_before, None), (of_word, None)))
                columns = [np.full(len(found), part, np.int32), codes.words(found).view(np.int64), *sums, codes.rare(found) & (codes.home(found) != part)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return pairs.mapInArrow(total, "part int, word long, n long, followers long, guests long, away boolean")


def seat(keys: np.ndarray, customers: np.ndarray, room: np.ndarray, sweep: int) -> np.ndarray:
    """Number of tables that the customers of each key take, where ``room`` is the weight of a new table.

    The first customer opens a table.  Each later one does so with the chance that the restaurant process gives;
    beyond the first 32, customers are seated in groups of a thirty-second of those already there, whose new tables are their
    expected number, rounded up or down by chance.  Chances follow from the key, so they don't depend on how rows are split.
    """
    order = np.argsort(-customers, kind="stable")
    waiting, room, keys = customers[order], room[order], keys[order]
    tables, seated = np.ones(len(waiting)), 1
    while len(waiting) and seated < waiting[0]:
        live = int(np.searchsorted(-waiting, -seated))
        group = max(1, seated // 32)
        arriving = np.minimum(waiting[:live] - seated, group)
        chance = (mix(keys[:live] + np.uint64((sweep << 40) + seated)) >> np.uint64(11)) * 2.0**-53
        new = room[:live] / (room[:live] + np.maximum(seated - DISCOUNT * tables[:live], 1e-9))
        tables[:live] += np.floor(arriving * new + chance)
        seated += group
    out = np.empty(len(tables), np.int64)
    out[order] = tables
    return out


def _seated(df: DataFrame, sweep: int, draws: int) -> DataFrame:
    """Replace key, customers and room by ``tables``, summed over the draws; other columns stay."""
    kept = [c for c in df.columns if c not in ("key", "customers", "room")]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, customers, room = (batch.column(c).to_numpy() for c in ("key", "customers", "room"))
            tables = sum((seat(keys.view(np.uint64), customers, room, sweep + k) for k in range(draws)), np.zeros(len(keys), np.int64))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(tables)], [*kept, "tables"])

    return df.mapInArrow(draw, ", ".join([*(f"{c} {df.schema[c].dataType.simpleString()}" for c in kept), "tables long"]))


def _fits(customers: int, tables: int) -> np.ndarray:
    """Log likelihood of a restaurant's number of tables under each strength."""
    return np.array([tables * log(DISCOUNT) + lgamma(s / DISCOUNT + tables) - lgamma(s / DISCOUNT) - lgamma(s + customers) + lgamma(s) for s in STRENGTHS])


def _context_fits(words: DataFrame) -> np.ndarray:
    """:func:`_fits` added up over all contexts."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(STRENGTHS))
        for batch in batches:
            for customers, tables, times in zip(*(c.to_pylist() for c in batch.columns)):
                total += times * _fits(customers, tables)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total)], ["strength", "fit"])

    alike = words.groupBy("n", F.round("followers").cast("long").alias("tables")).agg(F.count(F.lit(1)).alias("times"))
    found = alike.mapInArrow(fit, "strength long, fit double").groupBy("strength").agg(F.sum("fit")).collect()
    return np.array([fit for _, fit in sorted(found)]) if found else np.zeros(len(STRENGTHS))


def _draw_strength(fits: np.ndarray, rng: np.random.Generator) -> float:
    """Draw the strength from a grid by how likely it makes the numbers of tables."""
    chance = np.exp(fits - fits.max())
    return float(rng.choice(STRENGTHS, p=chance / chance.sum()))


def _add_up(sides: DataFrame) -> DataFrame:
    return sides.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", "followers", "guests")))


def _by_part(function: Callable[[pa.Table], pa.Table], schema: str, *tables: DataFrame) -> DataFrame:
    """Apply a function to each part's rows of all tables together; columns that a table lacks are null."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return rows.groupBy("part").applyInArrow(function, schema)


class Values:
    """What is known of words, by their codes: count, weight as a context, and chance in the parent."""

    def __init__(self, words: DataFrame, codes: Codes) -> None:
        common = words.sparkSession.createDataFrame(pa.table({"word": codes.common.view(np.int64)}))
        table = words.join(F.broadcast(common), "word").select("word", "n", "weight", "chance").toArrow()
        self.common = np.zeros((3, len(codes.common)))
        self.common[:, codes.of(table.column("word").to_numpy().view(np.uint64)).astype(np.int64)] = [table.column(c).to_numpy() for c in ("n", "weight", "chance")]

    def find(self, codes: np.ndarray, rare: np.ndarray | None = None) -> np.ndarray:
        """Count, weight and chance of each code; those of rare words come from :func:`_rare_values`, and are 0 if it has none."""
        among = codes < self.common.shape[1]
        out = self.common[:, np.where(among, codes, 0).astype(np.int64)]
        out[:, ~among] = 0
        if rare is not None and rare.shape[1] and not among.all():
            order = np.argsort(rare[0])
            at = order[np.minimum(np.searchsorted(rare[0], codes[~among], sorter=order), len(order) - 1)]
            out[:, ~among] = np.where(rare[0, at] == codes[~among], rare[1:, at].view(np.float64), 0)
        return out


def _rare_values(words: DataFrame, away: DataFrame, codes: Codes) -> DataFrame:
    """Hash, count, weight and chance of the rare words in each part's pairs, packed."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            part, *columns = np.concatenate(held, axis=1)
            held.clear()
            found = [{"part": part, "rare": values} for part, values in _packed_by(part.astype(np.int64), np.stack(columns))]
            return pa.RecordBatch.from_pylist(found, pa.schema([("part", pa.int32()), ("rare", pa.binary())]))

        for batch in batches:
            word = batch.column("word").to_numpy().view(np.uint64)
            part = batch.column("part").fill_null(-1).to_numpy()
            part = np.where(part < 0, codes.home(word), part).astype(np.uint64)
            values = (batch.column(c).to_numpy().astype(np.float64).view(np.uint64) for c in ("n", "weight", "chance"))
            held.append(np.stack([part, word, *values])[:, codes.rare(codes.of(word))])
            if sum(rows.shape[1] for rows in held) > FLUSH_PAIRS:
                yield rows()
        if held:
            yield rows()

    columns = "part", "word", "n", "weight", "chance"
    both = words.withColumn("part", F.lit(None).cast("int")).select(*columns).union(away.join(words, "word").select(*columns))
    return both.mapInArrow(packed, "part int, rare binary")


def _seat_pairs(pairs: DataFrame, rare: DataFrame, values: Values, codes: Codes, sweep: int, draws: int) -> DataFrame:
    """Seat all repeated pairs: a packed row of tables for each part, and rows of the tables beyond one that each word gets."""
    names = ["part", "tables", "word", "followers", "guests"]

    def seated(table: pa.Table) -> pa.Table:
        before, word, n = _unpacked(table, "again", 3)
        words = _unpacked(table, "rare", 4)
        room = values.find(before, words)[1] * values.find(word, words)[2]
        keys = pair_keys(codes.words(before), codes.words(word))
        tables = sum((seat(keys, n.astype(np.int64), room, sweep + k) for k in range(draws)), np.zeros(len(n), np.int64))
        more = tables > draws
        found, which = np.unique(np.concatenate([before[more], word[more]]), return_inverse=True)
        followers, guests = (np.bincount(w, tables[more] - draws, len(found)).astype(np.int64) for w in np.split(which, 2))
        none = pa.nulls(len(found), pa.binary())
        columns = [np.full(len(found) + 1, table.column("part")[0].as_py(), np.int32), pa.concat_arrays([pa.array([pack(tables)]), none])]
        columns += [pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(c)]) for c in (codes.words(found).view(np.int64), followers, guests)]
        return pa.table(columns, names)

    return _by_part(seated, "part int, tables binary, word long, followers long, guests long", pairs.select("part", "again"), rare)


def _pair_gains(table: pa.Table, values: Values, draws: int, least: float = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of context and word of one part's pairs that occur often enough, and the log10 of what each gains over an unknown pair."""
    again, tables = _unpacked(table, "again", 3), _unpacked(table, "tables", 1)[0]
    once = _unpacked(table, "once", 2) if least <= 1 else np.zeros((2, 0), np.uint64)
    before, word = np.concatenate([once, again[:2]], axis=1)
    customers = np.concatenate([np.full(once.shape[1], 1 - DISCOUNT), again[2] - DISCOUNT * tables / draws])
    enough = np.concatenate([np.ones(once.shape[1], bool), again[2] >= least])
    before, word, customers = before[enough], word[enough], customers[enough]
    words = _unpacked(table, "rare", 4) if "rare" in table.column_names else None
    room = values.find(before, words)[1] * values.find(word, words)[2]
    return before, word, np.log1p(customers / room) / log(10)


@dataclass
class LanguageModel:
    """What words and pairs add to a text's score, and the counts behind it.

    ``words`` has every word's count n, its chance in the parent, and the parent's weight where the word is the context.
    ``gains`` has the log10 of chance times weight for every word, and for every pair (n null) what it gains over an unknown one.
    ``parts`` has the packed pairs and the rare words among them; ``common_pairs`` and ``common_gains`` are known to every task.
    """

    words: DataFrame
    gains: DataFrame
    parts: tuple[DataFrame, ...]
    codes: Codes
    values: Values
    common_pairs: np.ndarray
    common_gains: np.ndarray
    strength: float
    unseen: float
    train_tokens: int
    distinct: int


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count the training texts' pairs of words and sample the restaurants."""
    with shuffles_removed(docs.sparkSession):
        return _fit(docs)


def _fit(docs: DataFrame) -> LanguageModel:
    rng = np.random.default_rng(11)
    spark = docs.sparkSession
    words_dir, tables_dir = new_output_dir(spark, "lm-words"), new_output_dir(spark, "lm-tables")  # each sweep replaces the one before
    counts = write_and_reload(spark, count_words(docs), words_dir)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    share = max(1.0, total * COMMON_SHARE)
    often = counts.where((F.col("n") >= share) & (F.col("word") != int(END))).toArrow()
    common = often.column("word").to_numpy().view(np.uint64)[np.argsort(-often.column("n").to_numpy(), kind="stable")]
    codes = Codes(np.concatenate([np.array([END]), common]), max(1, ceil(total / PART_TOKENS)))
    pairs = store(count_pairs(docs, codes), "lm-pairs")
    sides = write_and_reload(spark, _word_totals(pairs, codes), tables_dir)
    first, away = store(_add_up(sides), "lm-totals"), store(sides.where("away").select("part", "word"), "lm-away")
    seated, top_room = None, DISCOUNT
    draws = 1
    for sweep, next_draws in enumerate((*SWEEPS, 0)):
        # Every pair has one table at least; only pairs that occur again can have more.
        words = first.select("word", "n", *(F.col(c) * draws for c in ("followers", "guests"))).toDF("word", "n", "followers", "guests")
        if seated is not None:
            words = _add_up(words.union(seated.where("word is not null").select("word", F.lit(0).cast("long"), "followers", "guests")))
        words = words.select("word", "n", *((F.col(c) / draws).alias(c) for c in ("followers", "guests")))
        guests = F.round("guests").cast("long")
        waiting = words.select("*", F.col("word").alias("key"), guests.alias("customers"), F.lit(top_room).alias("room"))
        words = write_and_reload(spark, _seated(waiting, 100 * sweep, 1), words_dir)
        all_guests, top = words.agg(F.coalesce(F.sum("guests"), F.lit(0.0)), F.coalesce(F.sum("tables"), F.lit(0))).first()
        strength = _draw_strength(_context_fits(words), rng)
        top_strength = _draw_strength(_fits(round(all_guests), top), rng)
        top_room = (top_strength + DISCOUNT * top) / (distinct + 1)
        chance = (F.col("guests") - DISCOUNT * F.col("tables") + top_room) / (all_guests + top_strength)
        words = words.select("word", "n", (strength + DISCOUNT * F.col("followers")).alias("weight"), chance.alias("chance"))
        values = Values(words, codes)
        if next_draws:
            draws = next_draws
            seated = write_and_reload(spark, _seat_pairs(pairs, _rare_values(words, away, codes), values, codes, 100 * sweep + 1, draws), tables_dir)
    tables = seated.where("tables is not null").select("part", "tables")
    parts = pairs, tables, store(_rare_values(words, away, codes), "lm-rare")

    def gains(least: float) -> Callable[[pa.Table], pa.Table]:
        def gain(table: pa.Table) -> pa.Table:
            before, word, gained = _pair_gains(table, values, draws, least)
            return pa.table({"key": pair_keys(codes.words(before), codes.words(word)).view(np.int64), "gain": gained})

        return gain

    # Both words of a common pair are common.
    often = _by_part(gains(share), "key long, gain double", pairs, tables).toArrow()
    keys = often.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    weight = F.col("weight") / (F.col("n") + strength)
    of_words = words.select(F.col("word").alias("key"), "n", F.log10(F.col("chance") * weight).alias("gain"))
    of_pairs = _by_part(gains(0), "key long, gain double", *parts).select("key", F.lit(None).cast("long").alias("n"), "gain")
    unseen = float(np.log10(top_room / (all_guests + top_strength)))
    return LanguageModel(
        words.withColumn("weight", weight), of_words.union(of_pairs), parts, codes, values, keys[order], often.column("gain").to_numpy()[order], strength, unseen, total, distinct
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score whole texts: doc_id, n_tokens, n_known, base_score and score (log10), and perplexity.

    ``base_score`` takes every token by its smoothed count alone.  All words never seen in training count as one
    kind of token.  A null or empty text is its end token.  Rows that repeat a doc_id are scored as one text.
    """
    codes, values, strength, unseen = model.codes, model.values, model.strength, model.unseen
    common_pairs, common_gains = model.common_pairs, model.common_gains
    smooth = model.train_tokens + 0.5 * (model.distinct + 1)
    draws = SWEEPS[-1]
    names = ["n_tokens", "n_known", "base_score", "score"]
    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]

    def of_words(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether words are known, and what they add to both scores, from their count, weight and chance."""
        n, weight, chance = found
        gain = np.full(len(n), unseen)
        gain[n > 0] = np.log10(chance[n > 0] * (weight[n > 0] / (n[n > 0] + strength)))
        return n > 0, np.log10((n + 0.5) / smooth), gain

    def with_sums(texts: np.ndarray, sums: list[np.ndarray]) -> np.ndarray:
        return np.vstack([texts, np.stack(sums).astype(np.float64).view(np.uint64)])

    def packed_sums(rows: np.ndarray) -> list[dict]:
        """Texts' ids and sums, packed in slots by id, so that all sums of one text meet again."""
        return [{"slot": slot, "sums": packed} for slot, packed in _packed_by(codes.home(rows[0] + rows[1]), rows)]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of what texts add up at once, and packed pairs, with their texts, that the parts are asked for."""
        held: list[np.ndarray] = []
        done: list[np.ndarray] = []

        def asked() -> pa.RecordBatch:
            rows = [{"part": part, "asked": pairs} for part, pairs in codes.by_part(np.concatenate(held, axis=1))]
            rows += [row | {"part": row["slot"]} for row in packed_sums(np.concatenate(done, axis=1))]
            held.clear()
            done.clear()
            return pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("asked", pa.binary()), *slots]))

        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                now, owner, before = tokens(chunk.column("text"))
                context, word = _coded(codes, now, before)
                size, here, ids = chunk.num_rows, ~codes.rare(word), chunk.column("doc_id")
                known, base, gain = of_words(values.find(word[here]))
                common = ~codes.rare(np.maximum(context, word)) & (len(common_pairs) > 0)
                keys = pair_keys(before[common], now[common])
                at = np.minimum(np.searchsorted(common_pairs, keys), max(len(common_pairs) - 1, 0))
                found = common_pairs[at] == keys if len(keys) else np.zeros(0, bool)
                common[common] = found
                sums = [np.bincount(owner, minlength=size), *(np.bincount(owner[here], x, size) for x in (known, base, gain))]
                sums[3] += np.bincount(owner[common], common_gains[at[found]], size) if common.any() else 0
                texts = np.stack([ids.fill_null(0).to_numpy().view(np.uint64), ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint64)])
                done.append(with_sums(texts, sums))
                held.append(np.vstack([context[~common], word[~common], texts[:, owner[~common]]]))
                if sum(rows.shape[1] for rows in held) > FLUSH_PAIRS:
                    yield asked()
        if held:
            yield asked()

    def answer(table: pa.Table) -> pa.Table:
        """Add up what one part's pairs give to each text.  A rare word is scored where it is the context; an end is never rare."""
        done = table.filter(table.column("sums").is_valid()).select(["slot", "sums"])
        context, word, ids, no_id = _unpacked(table, "asked", 4)
        if not len(ids):
            return done
        before, after, gains = _pair_gains(table, values, draws)
        keys, wanted = codes.keys(before, after), codes.keys(context, word)
        order = np.argsort(keys)
        score = np.zeros(len(ids))
        if len(keys):
            at = order[np.minimum(np.searchsorted(keys, wanted, sorter=order), len(order) - 1)]
            score = np.where(keys[at] == wanted, gains[at], 0.0)
        rare = codes.rare(context)
        known, base, gain = of_words(values.find(context[rare], _unpacked(table, "rare", 4)))
        score[rare] += gain
        rare_sums = np.zeros((2, len(ids)))
        rare_sums[:, rare] = known, base
        order, first = _runs(mix(ids) + no_id)
        sums = [np.zeros(len(first)), *(np.add.reduceat(x[order], first) for x in (*rare_sums, score))]
        texts = np.stack([ids, no_id])[:, order[first]]
        return pa.concat_tables([done, pa.Table.from_pylist(packed_sums(with_sums(texts, sums)), pa.schema(slots))])

    def add_up(table: pa.Table) -> pa.Table:
        ids, no_id, *sums = _unpacked(table, "sums", 2 + len(names))
        order, first = _runs(mix(ids) + no_id)
        texts = pa.array(ids[order[first]].view(np.int64), mask=no_id[order[first]] > 0)
        return pa.table([texts, *(pa.array(np.add.reduceat(x.view(np.float64)[order], first)).cast(t) for x, t in zip(sums, types))], ["doc_id", *names])

    slots = [("slot", pa.int32()), ("sums", pa.binary())]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(ask, "part int, asked binary, slot int, sums binary")
    answers = _by_part(answer, "slot int, sums binary", *model.parts, rows)
    scored = answers.groupBy("slot").applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a model of the documents outside the held-out fold."""
    docs = documents(spark, data_dir)
    held_out = fold(F.col("doc_id")) == 1
    model = fit_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity"
    )
