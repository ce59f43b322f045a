"""Removal of passages that repeat, within a document or across documents.

A passage is a run of at least ``length`` words that also starts earlier: in a
document with a smaller id, or earlier in the same document.  All its words go.

Seeds: in every window of ``length`` words the smallest hash of its
``seed``-word runs is an anchor, so equal windows share one.  Anchors are
joined across documents by one aggregation.  Extension: around each shared
anchor, all windows that hold it are compared on their full ``length`` words,
and overlapping repeated windows join into maximal repeats.  Only windows at
shared anchors are shuffled, as keys, and each is reduced to its first
document, so a passage in a third of all documents costs no more than others.

Defined results: a null text has no words; a null id counts as the largest id;
rows with the same id count as one owner, and keep what no smaller id holds.
What is left keeps its white space; one space takes
the place of a cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.keyfilter import DEFAULT_BITS, key_filter, may_contain
from riskflow.llm.wordhash import Words, as_long, first_seen, ngram_keys, slices, split_words

LAST_ID = (1 << 63) - 1


def _anchors(words: Words, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window keys, their anchors (smallest seed hash inside) and whether they lie in one text."""
    windows, valid = ngram_keys(words, length)
    if not len(windows):
        return windows, windows, valid
    least, span = ngram_keys(words, seed)[0], 1
    need = length - seed + 1
    while span < need:
        step = min(span, need - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    return windows, least[: len(windows)], valid


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 20,
    seed: int = 6,
    filter_bits: int = DEFAULT_BITS,
) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and two counts.

    Adds ``n_words`` (words before) and ``n_removed``; columns of these names in
    ``docs`` are replaced.  ``filter_bits`` sizes the broadcast table of shared
    anchors (``2**filter_bits`` bits); about eight bits an anchor keep the
    shuffle small.
    """
    if not 1 <= seed <= length:
        raise ValueError("seed must be between 1 and length")
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST_ID)).alias("id"), F.col(text_col).alias("text"))

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            _, anchor, valid = _anchors(words, length, seed)
            row = words.row[: len(anchor)]
            new = valid.copy()
            new[1:] &= (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | ~valid[:-1]
            yield pa.record_batch([as_long(anchor[new]), batch.column("id").take(pa.array(row[new]))], ["key", "id"])

    shared = (
        texts.mapInArrow(anchors, "key bigint, id bigint")
        .groupBy("key")
        .agg(F.min("id").alias("a"), F.max("id").alias("b"))
        .where("a < b")
    )
    known = key_filter(shared, "key", filter_bits)

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            window, anchor, valid = _anchors(words, length, seed)
            at = np.flatnonzero(valid & may_contain(known.value, anchor))
            at = at[first_seen(words.row[at], window[at])]
            yield pa.record_batch([as_long(window[at]), batch.column("id").take(pa.array(words.row[at]))], ["key", "id"])

    owned = (
        texts.mapInArrow(windows, "key bigint, id bigint")
        .groupBy("key")
        .agg(F.min("id").alias("__id"))
        .groupBy("__id")
        .agg(F.collect_list("key").alias("__owned"))
    )
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    rows = docs.select(*kept).join(owned, F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST_ID)) == F.col("__id"), "left")
    schema = docs.select(*kept, F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_removed")).schema

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            words = split_words(batch.column(text_col))
            window, anchor, valid = _anchors(words, length, seed)
            at = np.flatnonzero(valid)
            row, window, anchor = words.row[at], window[at], anchor[at]
            repeated = ~first_seen(row, window)
            lists = batch.column("__owned")
            owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0))
            mine = _pairs(owner, lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            repeated |= may_contain(known.value, anchor) & ~np.isin(_pairs(row, window), mine)
            change = np.zeros(len(words.key) + 1, np.int64)
            np.add.at(change, at[repeated], 1)
            np.add.at(change, at[repeated] + length, -1)
            keep = np.cumsum(change[:-1]) == 0
            removed = np.diff(np.concatenate([[0], np.cumsum(~keep)])[words.first])
            out = []
            for i, text in enumerate(batch.column(text_col)):
                if removed[i]:
                    runs = np.diff(np.concatenate([[0], keep[words.first[i] : words.first[i + 1]].view(np.int8), [0]]))
                    begin, end = words.start[words.first[i] + np.flatnonzero(runs == 1)], words.end[words.first[i] + np.flatnonzero(runs == -1) - 1]
                    out.append(b" ".join(words.data[a:b].tobytes() for a, b in zip(begin, end)).decode())
                else:
                    out.append(text.as_py())
            columns = [pa.array(out, pa.string()) if c == text_col else batch.column(c) for c in kept]
            yield pa.record_batch([*columns, pa.array(np.diff(words.first)), pa.array(removed)], [*kept, "n_words", "n_removed"])

    return rows.select(*kept, "__owned").mapInArrow(cut, schema)


def _pairs(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """One key for each (row, key)."""
    return keys + (rows.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
