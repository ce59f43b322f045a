"""Hashes of words and word n-grams, computed for whole Arrow batches at once.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Prefix sums of a polynomial hash give the key of any byte span or word span in
constant time, so windows and n-grams of every length cost one array operation
each.  Keys are 64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_NO_WORD = _WHITE.copy()  # white space, control signs and ASCII punctuation
_NO_WORD[[c for c in range(128) if not chr(c).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, at least ``n`` of each."""
    known = _powers.get(int(base))
    if known is None or len(known[0]) < n:
        size = max(n, 1 << 16)
        tables = []
        for factor in (int(base), pow(int(base), -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        known = _powers[int(base)] = (tables[0], tables[1])
    return known


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys, so that any of them can serve as a hash."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return keys ^ (keys >> np.uint64(33))


class Words(NamedTuple):
    """The words of a batch of texts, in order."""

    data: np.ndarray  # bytes of all texts, one after the other
    sums: np.ndarray  # prefix sums of the byte hash
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    row: np.ndarray  # text that holds each word
    first: np.ndarray  # word at which each text begins, and the number of words
    key: np.ndarray  # hash of each word


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each text; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return (_LOWER[raw] if lower else raw), at - at[0]


def split_words(texts: pa.Array, lower: bool = False, plain: bool = False) -> Words:
    """Find and hash the words of each text.

    ``lower`` folds A-Z first; with ``plain``, ASCII punctuation separates words too.
    """
    data, at = text_bytes(texts, lower)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~(_NO_WORD if plain else _WHITE)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_tables(_BYTE_BASE, len(data) + 1)[0][: len(data)], out=sums[1:])
    first = np.searchsorted(start, at)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, sums, start, end, row, first, span_keys(sums, start, end))


def span_keys(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal bytes give equal keys wherever they stand."""
    return mix((sums[end] - sums[start]) * _power_tables(_BYTE_BASE, len(sums))[1][start])


def ngram_keys(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``n`` words from each word on, and whether they lie in one text."""
    count = len(words.key) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    powers, inverse = _power_tables(_WORD_BASE, len(words.key) + 1)
    sums = np.zeros(len(words.key) + 1, np.uint64)
    np.cumsum(words.key * powers[: len(words.key)], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * inverse[:count]), words.row[:count] == words.row[n - 1 :]


def first_seen(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key is the first of its kind in its row."""
    _, index = np.unique(keys + mix(rows.astype(np.uint64) + np.uint64(1)), return_index=True)
    out = np.zeros(len(keys), bool)
    out[index] = True
    return out


def slices(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        _, at = text_bytes(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            stop = max(begin + 1, int(np.searchsorted(at, at[begin] + max_bytes, "right")) - 1)
            yield batch.slice(begin, stop - begin)
            begin = stop


def as_long(keys: np.ndarray) -> pa.Array:
    """64-bit keys as a Spark ``bigint`` column."""
    return pa.array(keys.view(np.int64))
