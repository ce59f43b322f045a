"""The best documents for each of many text queries, by Block-Max MaxScore.

A document's score for a query adds up, over the query's terms, the term's weight
times its saturated frequency in the document, as in BM25 but in whole numbers.

1. One pass over the documents builds an inverted index in shards of up to 8,192
   documents.  A list of postings is packed in compressed blocks of 128, and each
   block keeps its highest frequency and the length of its shortest document, which
   bound every score in it.  Only terms of queries are indexed.
2. Each task searches its shards one after the other and keeps the best documents of
   each query so far.  The worst of them sets the bar.  Lists whose global bounds
   together stay below the bar are not essential: a document in none of the others
   cannot get in.  Documents in essential lists are looked up in the rest, highest
   bound first, and only in blocks whose maximum can still lift them over the bar;
   other blocks are never unpacked.
3. The tasks' best documents are merged for each query.

Queries are searched in groups of bounded size, so what is sent to every task does
not grow with their number.

Defined results: a term is a run of ASCII letters, ASCII digits and other signs
beyond ASCII, with A-Z folded.  Null and empty texts hold no terms.  Rows with a null
id are left out.  Query rows with equal ids are one query with the terms of all.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm.keyfilter import key_filter, may_contain
from riskflow.llm.stored import stored
from riskflow.llm.wordhash import as_long, slices, split_words

QUERY_TERMS = 200_000  # distinct query and term pairs searched at once
SHARD_ROW = (
    "ids array<bigint>, lengths array<bigint>, terms array<bigint>, sizes array<bigint>, list_ends array<int>, block_first array<int>, "
    "block_tf array<int>, block_length array<bigint>, block_ends array<int>, packed binary"
)
_POSTING = np.dtype([("doc", "<u2"), ("tf", "<u4")])


def _index_shard(held: tuple[list[np.ndarray], ...], block: int) -> list[pa.Array]:
    """One shard from its documents' ids and lengths, and their wanted terms with repeats."""
    ids, lengths, docs, keys = map(np.concatenate, held)
    order = np.lexsort((docs, keys))
    docs, keys = docs[order], keys[order]
    first = np.flatnonzero((np.diff(keys, prepend=~keys[:1]) != 0) | (np.diff(docs, prepend=-1) != 0))
    postings = np.zeros(len(first), _POSTING)
    postings["doc"], postings["tf"] = docs[first], np.diff(np.append(first, len(docs)))
    terms, begins = np.unique(keys[first], return_index=True)
    ends = np.append(begins[1:], len(first))[: len(begins)]
    blocks = np.concatenate([np.arange(a, b, block) for a, b in zip(begins, ends)] or [np.zeros(0, int)]).astype(np.int64)
    stops = np.append(blocks[1:], len(first))[: len(blocks)]
    packed = [zlib.compress(postings[a:b].tobytes(), 1) for a, b in zip(blocks, stops)]
    none = np.zeros(0, np.int64)
    highest = np.maximum.reduceat(postings["tf"], blocks) if len(blocks) else none
    shortest = np.minimum.reduceat(lengths[postings["doc"]], blocks) if len(blocks) else none
    columns = [ids, lengths, terms.view(np.int64), ends - begins, np.searchsorted(blocks, ends), postings["doc"][blocks], highest, shortest, np.cumsum([len(p) for p in packed])]
    kinds = [*[pa.int64()] * 4, pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
    return [pa.array([c.astype(k.to_pandas_dtype())], pa.list_(k)) for c, k in zip(columns, kinds)] + [pa.array([b"".join(packed)], pa.binary())]


def build_index(
    docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard: int = 8192, block: int = 128
) -> DataFrame:
    """Shards of an inverted index of ``docs`` for the keys in ``terms`` (column ``term``).

    ``shard`` is in documents, at most 65,536, and ``block`` in postings.
    """
    wanted = key_filter(terms, "term")
    names = [c.split()[0] for c in SHARD_ROW.split(", ")]

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list, list] = ([], [], [], [])
        count = size = 0
        for batch in slices(batches, "text"):
            for at in range(0, batch.num_rows, shard):
                part = batch.slice(at, shard)
                if count and (count + part.num_rows > shard or size > 1 << 24):
                    yield pa.record_batch(_index_shard(held, block), names)
                    held, count, size = ([], [], [], []), 0, 0
                words = split_words(part.column("text"), lower=True, plain=True)
                keep = np.flatnonzero(may_contain(wanted.value, words.key))
                for column, values in zip(held, (part.column("id").to_numpy(), np.diff(words.first), words.row[keep] + count, words.key[keep])):
                    column.append(values)
                count, size = count + part.num_rows, size + len(keep)
        if count:
            yield pa.record_batch(_index_shard(held, block), names)

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(index, SHARD_ROW)


class Shard:
    """An index shard whose blocks are unpacked when they are first needed."""

    def __init__(self, row: dict, documents: int, words: int):
        arrays = {k: np.asarray(v) for k, v in row.items() if k != "packed"}
        self.ids, self.terms = arrays["ids"], arrays["terms"].view(np.uint64)
        self.damping = 25 + (75 * arrays["lengths"] * documents) // max(words, 1)
        self.first, self.ends = arrays["block_first"], arrays["block_ends"]
        self.list_ends, self.packed = arrays["list_ends"], row["packed"]
        damping = 25 + (75 * arrays["block_length"] * documents) // max(words, 1)
        self.highest = saturated(arrays["block_tf"].astype(np.int64), damping)
        begins = np.append(0, self.list_ends[:-1])
        self.list_highest = np.maximum.reduceat(self.highest, begins) if len(begins) and len(self.highest) else self.highest
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and their saturated frequencies."""
        if number not in self.blocks:
            begin = self.ends[number - 1] if number else 0
            postings = np.frombuffer(zlib.decompress(self.packed[begin : self.ends[number]]), _POSTING)
            self.blocks[number] = postings["doc"], saturated(postings["tf"].astype(np.int64), self.damping[postings["doc"]])
        return self.blocks[number]


def saturated(tf: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """A term's frequency in a document, scaled to at most a million."""
    return (1_000_000_000 * tf) // (1000 * tf + 8 * damping)


def search_shard(shard: Shard, terms: np.ndarray, weights: np.ndarray, bar: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the shard's best documents for one query.

    Holds all of its ``k`` best that score at least ``bar``.
    """
    at = np.searchsorted(shard.terms, terms)
    known = at < len(shard.terms)
    known[known] = shard.terms[at[known]] == terms[known]
    lists, weights = at[known], weights[known]
    order = np.argsort(weights * shard.list_highest[lists], kind="stable")
    lists, weights = lists[order], weights[order]
    below = np.cumsum(weights * shard.list_highest[lists])  # bound of each list and all lesser ones
    essential = int(np.searchsorted(below, max(bar, 1), "left"))
    scores = np.zeros(len(shard.ids), np.int64)
    blocks_of = lambda i: range(shard.list_ends[i - 1] if i else 0, shard.list_ends[i])
    for i, weight in zip(lists[essential:], weights[essential:]):
        for block in blocks_of(i):
            docs, values = shard.block(block)
            scores[docs] += weight * values
    found = np.flatnonzero(scores)
    for place in range(essential - 1, -1, -1):
        found = found[scores[found] + below[place] >= bar]
        if not len(found):
            break
        blocks, weight = blocks_of(lists[place]), weights[place]
        # The block that can hold each document, and what the document can reach with it.
        own = np.searchsorted(shard.first[blocks.start : blocks.stop], found, "right") - 1 + blocks.start
        inside = own >= blocks.start
        most = np.where(inside, weight * shard.highest[np.maximum(own, blocks.start)], 0) + (below[place - 1] if place else 0)
        keep = scores[found] + most >= bar
        found, own, inside = found[keep], own[keep], inside[keep]
        for block in np.unique(own[inside]):
            docs, values = shard.block(block)
            scores[docs] += weight * values
    found = found[scores[found] >= max(bar, 1)]
    best = np.lexsort((shard.ids[found], -scores[found]))[:k]
    return found[best], scores[found[best]]


class Queries(NamedTuple):
    """A group of queries, as lists of terms with their weights."""

    names: pa.Array
    first: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    documents: int
    words: int


def _best(index: DataFrame, queries: Queries, query_type: str, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, first, terms, weights, documents, words = shared.value
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                cells = {name: column[row] for name, column in zip(batch.schema.names, batch.columns)}
                shard = Shard({n: c.as_py() if n == "packed" else c.values.to_numpy() for n, c in cells.items()}, documents, words)
                for q in range(len(names)):
                    part = slice(first[q], first[q + 1])
                    ids, scores = best.get(q, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                    found, new = search_shard(shard, terms[part], weights[part], scores[-1] if len(scores) == k else 1, k)
                    if len(found):
                        ids, scores = np.append(ids, shard.ids[found]), np.append(scores, new)
                        order = np.lexsort((ids, -scores))[:k]
                        best[q] = ids[order], scores[order]
        which = np.repeat(list(best), [len(ids) for ids, _ in best.values()]).astype(np.int64)
        empty = [np.zeros(0, np.int64)]
        ids, scores = (np.concatenate(empty + [pair[i] for pair in best.values()]) for i in (0, 1))
        yield pa.record_batch([names.take(pa.array(which)), pa.array(ids), pa.array(scores)], ["query", "id", "score"])

    return index.mapInArrow(search, f"query {query_type}, id bigint, score bigint")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
    k: int = 10,
    shard: int = 8192,
    block: int = 128,
) -> DataFrame:
    """``query_col``, ``rank`` (from 1), ``id_col`` and ``score`` of the ``k`` best
    documents with a score above 0 for each query, ties to the smaller id."""
    texts = queries.where(F.col(query_col).isNotNull()).select(F.col(query_col).alias("query"), F.col(query_text_col).alias("text"))
    query_type = texts.schema["query"].dataType.simpleString()

    def query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True, plain=True)
            yield pa.record_batch([batch.column("query").take(pa.array(words.row)), as_long(words.key)], ["query", "term"])

    asked = texts.mapInArrow(query_terms, f"query {query_type}, term bigint").groupBy("query", "term").agg(F.count("*").alias("times"))
    asked = stored(asked, "query-terms")
    index = stored(build_index(docs, asked, id_col, text_col, shard, block), "ranking-index")
    totals = index.select(
        F.aggregate("lengths", F.lit(0).cast("bigint"), lambda n, x: n + (x > 0).cast("bigint")).alias("documents"),
        F.aggregate("lengths", F.lit(0).cast("bigint"), lambda n, x: n + x).alias("words"),
    ).agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()

    # How many documents hold each term: the lengths of its lists.
    lists = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("list"))
    frequency = stored(lists.groupBy(F.col("list.terms").alias("term")).agg(F.sum("list.sizes").alias("n")), "document-counts")
    groups = max(1, math.ceil(asked.count() / QUERY_TERMS))
    found = None
    for group in range(groups):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).join(frequency, "term")
        table = part.orderBy("query").toArrow()
        if not table.num_rows:
            continue
        names = table["query"].combine_chunks()
        first = [0, *(np.flatnonzero(pc.not_equal(names[1:], names[:-1])) + 1)]
        weight = [math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * n + 1))) for n in table["n"].to_pylist()]
        weights = np.array(weight, np.int64) * table["times"].to_numpy()
        terms = table["term"].to_numpy().view(np.uint64)
        packed = Queries(names.take(pa.array(first)), np.array([*first, len(names)]), terms, weights, totals.documents, totals.words)
        best = _best(index, packed, query_type, k)
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"query {query_type}, id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")

