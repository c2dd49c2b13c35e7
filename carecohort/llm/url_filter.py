"""URL filtering by host and path rules through a cascade of Bloom filters.

The first filter holds the listed keys.  Keys of the corpus that pass it by mistake go into a second filter, listed
keys that pass the second by mistake go into a third, and so on until nothing passes by mistake.  For every key of
the corpus the cascade then answers membership exactly, without a join.  Its size follows the list: about two bytes
a listed key at each of the few large levels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.llm.words import mix
from carecohort.sources.tables import read_table

# (host, path prefix, verdict); a rule covers its host and every subdomain.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Hosts, with their subdomains, that are blocked where no rule fits.
BLOCKED_HOSTS = ("spam-farm.example.org", "spam-farm.example.com", "spam-farm.example.net")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEEDS = (17, 71)
MAX_FILTER_BYTES = 64 << 20


class BloomCascade:
    """Exact membership of the listed keys among a known universe of keys; keys are pairs of 64-bit hashes."""

    def __init__(self, levels: list[np.ndarray] | None = None, probes: int = 6):
        self.levels = levels or []
        self.probes = probes

    def _slots(self, keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
        first = mix(keys[:, 0] + np.uint64(level * 0x9E37 + 1))
        step = mix(keys[:, 1] + np.uint64(level * 0x79B9 + 1)) | np.uint64(1)
        for i in range(self.probes):
            yield (first + np.uint64(i) * step) % np.uint64(size * 8)

    def add_level(self, keys: np.ndarray) -> None:
        """Put keys in a new last level, at twelve bits a key."""
        level, size = len(self.levels), max(8, math.ceil(len(keys) * 1.5))
        bits = np.zeros(size * 8, bool)
        for slots in self._slots(keys, level, size):
            bits[slots] = True
        self.levels.append(np.packbits(bits, bitorder="little"))

    def passes(self, keys: np.ndarray, level: int) -> np.ndarray:
        bits = self.levels[level]
        found = np.ones(len(keys), bool)
        for slots in self._slots(keys, level, len(bits)):
            found &= (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """A key that fails first at an even level (from 0) is not listed; at an odd level, it is."""
        listed = np.full(len(keys), len(self.levels) % 2 == 1)
        left = np.arange(len(keys))
        for level in range(len(self.levels)):
            passed = self.passes(keys[left], level)
            listed[left[~passed]] = level % 2 == 1
            left = left[passed]
        return listed


def _pair(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key, F.lit(SEEDS[0])), F.xxhash64(key, F.lit(SEEDS[1]))


def _as_keys(frame: pd.DataFrame) -> np.ndarray:
    return np.stack([frame["a"].to_numpy(np.int64), frame["b"].to_numpy(np.int64)], 1).view(np.uint64)


def fit_cascade(universe: DataFrame, listed: Sequence[str]) -> BloomCascade:
    """Build the cascade for the listed keys over every distinct key in ``universe`` (column ``key``).

    The corpus stays on the executors: only keys that pass a level by mistake, a small part of the list's length,
    come back.  A list whose first level would exceed MAX_FILTER_BYTES is refused, since every task holds the filter.
    """
    spark = universe.sparkSession
    if len(listed) * 1.5 > MAX_FILTER_BYTES:
        raise ValueError(f"{len(listed)} listed keys need more than {MAX_FILTER_BYTES} bytes; split the list")
    rows = [(k,) for k in sorted(set(listed))]
    inside = _as_keys(spark.createDataFrame(rows, "key string").select(*_named(F.col("key"))).toPandas())
    cascade = BloomCascade()
    cascade.add_level(inside)

    def mistaken(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield frame[cascade.passes(_as_keys(frame), 0)]

    passed = universe.select(*_named(F.col("key"))).distinct().mapInPandas(mistaken, "a long, b long").toPandas()
    keys = _as_keys(passed)
    known = {tuple(k) for k in inside.tolist()}
    outside = keys[[tuple(k) not in known for k in keys.tolist()]] if len(keys) else keys
    now, other = outside, inside
    while len(now):
        cascade.add_level(now)
        now, other = other[cascade.passes(other, len(cascade.levels) - 1)], now
    return cascade


def _named(key: Column) -> list[Column]:
    a, b = _pair(key)
    return [a.alias("a"), b.alias("b")]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every string a rule that fits the URL could have: a parent domain followed by the start of the path."""
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(set(path_lengths))])
    starts = F.filter(starts, lambda s: s.isNotNull())
    return F.flatten(F.transform(parents, lambda p: F.transform(starts, lambda s: F.concat(p, s))))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    blocked_hosts: Sequence[str] = BLOCKED_HOSTS,
) -> DataFrame:
    """Allow or block each page by its URL.

    Columns: page_id, host, path, rule, verdict.  The longest fitting rule decides; without one, the page is blocked
    if its host or a parent domain is on the blocked list and allowed otherwise.  A null URL, or one without
    ``://``, has an empty host and path, fits no rule and is allowed.  Repeated rows are judged alike.
    """
    lengths = [0, *(len(path) for _, path, _ in rules)]
    verdicts = {host + path: verdict for host, path, verdict in rules}
    blocked = set(blocked_hosts)
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    keyed = parts.withColumn("keys", rule_keys(F.col("host"), F.col("path"), lengths))
    cascade = fit_cascade(keyed.select(F.explode("keys").alias("key")), [*verdicts, *blocked])
    hashes = [F.transform("keys", lambda k: _pair(k)[i]) for i in range(len(SEEDS))]

    @F.pandas_udf("array<boolean>")
    def listed(a: pd.Series, b: pd.Series) -> pd.Series:
        sizes = a.map(len).to_numpy()
        if not sizes.sum():
            return pd.Series([[] for _ in sizes])
        found = cascade.contains(np.stack([np.concatenate(a.to_list()), np.concatenate(b.to_list())], 1).astype(np.int64).view(np.uint64))
        return pd.Series(np.split(found, np.cumsum(sizes)[:-1]))

    # An empty path makes a blocked host's key equal the host itself, so a key without a path is never a rule's.
    hits = F.filter(F.arrays_zip(F.col("keys").alias("key"), listed(*hashes).alias("hit")), lambda x: x["hit"])
    found = keyed.withColumn("hits", F.transform(hits, lambda x: x["key"]))
    fitting = F.filter("hits", lambda k: k.contains("/"))
    rule = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"))))["rule"]
    named = F.create_map(*[F.lit(x) for pair in verdicts.items() for x in pair]) if verdicts else F.lit(None)
    out = found.select("page_id", "host", "path", "hits", rule.alias("rule"))
    other = F.when(F.exists("hits", lambda k: ~k.contains("/")), "block").otherwise("allow")
    return out.select("page_id", "host", "path", "rule", F.coalesce(named[F.col("rule")] if verdicts else F.lit(None), other).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page with the rule that fits its URL and whether to keep it."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
