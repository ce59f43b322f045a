"""Benchmark items that stand in documents, also edited or paraphrased.

Seeds: the rare n-grams of an item's words, so that an edited copy is met through
whichever of them it still holds.  An n-gram is common if it stands in many different
surroundings, more than 100 and more than 8 times as many as half of the item's
n-grams.  Copies of a text share their surroundings, so they do not make its n-grams
common, but a phrase of many documents, such as "which of the following", is.
Where seeds occur, the words around them form
a region, and regions meet items through the seeds they share.  Items are sorted
into classes by length, and a region reaches as far as the longest copy of its
class, so items of every length fit.  Alignment: a
Smith-Waterman alignment of item and region, word by word, gives the share of
the item that the region holds, less what was changed, added or left out.

Words are compared without case (A-Z) and ASCII punctuation.  Defined results:
null and empty texts hold nothing; an item shorter than an n-gram is never
found, nor is a copy without one unbroken rare n-gram; items with equal texts are all reported; rows with the same document id
count as one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.keyfilter import key_filter, may_contain
from riskflow.llm.stored import stored
from riskflow.llm.wordhash import as_long, first_seen, mix, ngram_keys, slices, split_words

CELLS = 1 << 20  # words of regions aligned at once
AROUND = 8  # words on each side that make up an n-gram's surroundings
OFTEN, TIMES_AS_OFTEN = 100, 8


def align(items: list[np.ndarray], regions: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each pair of word lists, as a share of the item's own.

    A match counts 2; a changed, added or missing word costs 1.
    """
    size = np.array([len(i) for i in items])
    own = np.zeros((len(items), max(size, default=0)), np.uint64)
    there = np.full((len(items), max(map(len, regions), default=0)), np.uint64(1))
    for k, (item, region) in enumerate(zip(items, regions)):
        own[k, : len(item)], there[k, : len(region)] = item, region
    steps = np.arange(there.shape[1] + 1)
    row, best = np.zeros((len(items), there.shape[1] + 1), np.int32), np.zeros(len(items), np.int32)
    for word in own.T:
        step = np.maximum(row - 1, 0)
        np.maximum(step[:, 1:], row[:, :-1] + np.where(there == word[:, None], 2, -1), out=step[:, 1:])
        # A run of added words costs one each: a running maximum finds the best start.
        row = np.maximum.accumulate(step + steps, axis=1) - steps
        best = np.maximum(best, row.max(axis=1))
    return best / np.maximum(2.0 * size, 1)


def _of_class(keys: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Keys that are equal only for items of the same length class."""
    return keys ^ mix(np.atleast_1d(size).astype(np.uint64))


def _rare(grams: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """The rows of ``grams`` (``gram`` and ``item``) whose n-gram is not common in ``texts``."""
    wanted = key_filter(grams, "gram")

    def surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True, plain=True)
            keys, valid = ngram_keys(words, n)
            at = np.flatnonzero(valid & may_contain(wanted.value, keys))
            sums = np.append(np.uint64(0), np.cumsum(mix(words.key)))
            text = words.row[at]
            begin, end = np.maximum(at - AROUND, words.first[text]), np.minimum(at + n + AROUND, words.first[text + 1])
            around = mix(sums[end] - sums[begin] + (end - begin).astype(np.uint64))
            different = np.unique(np.stack([keys[at], around]), axis=1)
            yield pa.record_batch([as_long(different[0].copy()), as_long(different[1].copy())], ["gram", "around"])

    places = texts.mapInArrow(surroundings, "gram bigint, around bigint").groupBy("gram")
    # A sketch of fixed size for each n-gram, merged from all tasks.
    places = places.agg(F.approx_count_distinct("around", 0.1).alias("places"))
    counted = stored(grams.join(places, "gram", "left").fillna(0, ["places"]), "counted-grams")
    usual = counted.groupBy("item").agg(F.percentile_approx("places", 0.5).alias("usual"))
    return counted.join(usual, "item").where(F.col("places") <= F.greatest(F.lit(OFTEN), F.col("usual") * TIMES_AS_OFTEN)).select(*grams.columns)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    n: int = 3,
    least: float = 0.5,
) -> DataFrame:
    """``id_col``, ``item_col`` and ``similarity`` (at least ``least``, at most 1) of every leak.

    Time grows with the number of item and region pairs that share ``n`` words, common ones aside.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    tests = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")

    def item_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True, plain=True)
            keys, valid = ngram_keys(words, n)
            at = np.flatnonzero(valid)
            at = at[first_seen(words.row[at], keys[at])]
            # Each class is longer than the one before by half a power of two.
            length = np.diff(words.first)[words.row[at]]
            size = np.ceil(2 ** (np.ceil(2 * np.log2(length)) / 2)).astype(np.int64)
            item = batch.column("item").take(pa.array(words.row[at]))
            yield pa.record_batch([as_long(keys[at]), as_long(_of_class(keys[at], size)), item, pa.array(size)], ["gram", "key", "item", "size"])

    kind = tests.schema["item"].dataType.simpleString()
    grams = stored(tests.mapInArrow(item_grams, f"gram bigint, key bigint, item {kind}, size bigint"), "item-grams")
    grams = stored(_rare(grams, texts, n), "rare-grams")
    sizes = sorted(r["size"] for r in grams.select("size").distinct().collect())
    wanted = key_filter(grams, "key")

    def regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True, plain=True)
            keys, valid = ngram_keys(words, n)
            for size in sizes:
                # A copy that scores ``least`` spans no more words than this.
                reach = int(np.ceil(size * (3 - 2 * least)))
                own = _of_class(keys, size)
                at = np.flatnonzero(valid & may_contain(wanted.value, own))
                row = words.row[at]
                cell = (at - words.first[row]) // reach
                first = np.flatnonzero((np.diff(cell, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
                last = np.append(first[1:], len(at))[: len(first)] - 1
                begin = np.maximum(at[first] - reach, words.first[row[first]])
                end = np.minimum(at[last] + reach, words.first[row[first] + 1])
                lists = lambda starts, values: pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), as_long(values))
                starts = np.append(0, np.cumsum(end - begin))
                inside = np.arange(starts[-1]) + np.repeat(begin - starts[:-1], end - begin)
                yield pa.record_batch(
                    [batch.column("id").take(pa.array(row[first])), lists(np.append(first, len(at)), own[at]), lists(starts, words.key[inside])],
                    ["id", "keys", "words"],
                )

    of = texts.schema["id"].dataType.simpleString()
    found = stored(
        texts.mapInArrow(regions, f"id {of}, keys array<bigint>, words array<bigint>").withColumn("region", F.monotonically_increasing_id()),
        "seed-regions",
    )
    pairs = found.select("region", F.explode("keys").alias("key")).join(grams, "key").select("region", "item").distinct()

    def item_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True, plain=True)
            lists = pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)), as_long(words.key))
            yield pa.record_batch([batch.column("item"), lists], ["item", "own"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, places = batch.column("own"), batch.column("words")
            size = places.value_lengths().to_numpy()
            order, at, shares = np.argsort(size, kind="stable"), 0, np.zeros(len(size))
            while at < len(order):
                stop = at + 1
                while stop < len(order) and (stop + 1 - at) * size[order[stop]] <= CELLS:
                    stop += 1
                part = pa.array(order[at:stop])
                lists = [[np.asarray(x.values).view(np.uint64) for x in c.take(part)] for c in (items, places)]
                shares[order[at:stop]], at = align(*lists), stop
            yield pa.record_batch([batch.column("id"), batch.column("item"), pa.array(shares)], ["id", "item", "similarity"])

    both = pairs.join(found.select("region", "id", "words"), "region").join(
        tests.mapInArrow(item_words, f"item {kind}, own array<bigint>"), "item"
    )
    scored = both.select("id", "item", "own", "words").mapInArrow(compare, f"id {of}, item {kind}, similarity double")
    return (
        scored.where(F.col("similarity") >= least)
        .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
        .agg(F.max("similarity").alias("similarity"))
    )
