"""Vectorised word hashing over Arrow text columns, shared by the text operators.

A word is a run of bytes other than space and ``\\x09-\\x0D``.  Texts are handled in chunks of bounded size, so
memory follows the longest single text and not the batch that Spark sends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Bytes that end a word where only letters count: ASCII other than A-Z and a-z.
NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[[*range(65, 91), *range(97, 123)]] = False
# ASCII other than letters and digits.
PUNCTUATION = NOT_LETTERS.copy()
PUNCTUATION[48:58] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range of ``data``; equal bytes have equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts])


@dataclass
class Words:
    """Words of several texts in order: their hashes, byte ranges in ``data``, and how many each text has."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    @property
    def owner(self) -> np.ndarray:
        """Which text each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def text_chunks(batch: pa.RecordBatch, column: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts take about ``max_bytes`` together; a longer text comes alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths)
    at = 0
    while at < len(lengths):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + max_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """Find and hash the words of each text; a null text has none.  ``between`` marks the bytes that part words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and len(texts) else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(texts), np.int64), data, bounds[:-1])
    inside = ~between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    hashes = hash_ranges(_LOWER[data] if lower else data, starts, ends)
    counts = np.diff(np.searchsorted(starts, bounds))
    return Words(hashes, starts, ends, counts, data, bounds[:-1])


def char_offsets(words: Words, at: np.ndarray) -> np.ndarray:
    """Character offsets, within their texts, of the given byte positions in ``data``."""
    chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    text = np.searchsorted(words.text_starts, at, side="right") - 1
    return chars[at] - chars[words.text_starts[text]]


def char_lengths(words: Words, which: np.ndarray) -> np.ndarray:
    """Number of characters of the given words."""
    chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    return chars[words.ends[which]] - chars[words.starts[which]]


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of n words within one text, and the index of each run's first word."""
    total = len(words.hashes)
    if total < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = np.zeros(total - n + 1, np.uint64)
    for i in range(n):
        runs *= np.uint64(_BASE)
        runs += words.hashes[i : total - n + 1 + i]
    left = np.repeat(words.first + words.counts, words.counts)[: total - n + 1] - np.arange(total - n + 1)
    at = np.flatnonzero(left >= n)
    return mix(runs[at]), at
