"""Near-duplicate documents: a similarity join on sets of word n-grams.

Two documents are linked if the Jaccard similarity of their sets of ``n``-word
runs is at least ``threshold``.

1. Documents with equal sets form one text.  Each text gets 64 or more sampled
   tokens, the smallest hash in each of as many ranges; similar sets share most of them.
2. Chosen paths: in each run, texts fall into buckets by a sampled token, and
   large buckets are split again by further tokens, up to four.  There are as many
   runs as it takes for two texts at the threshold to stay together in at least one
   of them with the chance ``recall``: 16 at 0.8, 128 at 0.5.
3. Small buckets are compared all against all by sampled tokens.  What remains
   large after four tokens is compared in blocks.  Texts that look similar form
   groups.
4. Within each group, again in blocks, whole sets are compared exactly.

Only group members and counts are returned by the comparisons, never pairs, so a
large group of near copies costs no more rows than it has members.

Defined results: a text with fewer than ``n`` words is one run of all its words.
A document without words, null texts included, is linked to none.  Rows with a
null id are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.blocks import compared, in_blocks, local_roots, whole_groups
from riskflow.llm.components import components
from riskflow.llm.keyfilter import key_filter, may_contain
from riskflow.llm.stored import stored
from riskflow.llm.wordhash import Words, mix, ngram_keys, slices, split_words

DEPTH = 4  # tokens of a path
SMALL = 64  # texts in a bucket that is not split further
BLOCK = 512  # texts compared with as many others at once
LOOKS_SIMILAR = 0.75  # of the threshold, by sampled tokens
_KEY_BITS = np.uint64(52)
_KEY_MASK = np.uint64((1 << 52) - 1)


def sampled_ranges(threshold: float, recall: float) -> int:
    """Sampled tokens of each text, a power of two: four for each run.

    Texts at the threshold agree in a sampled token with that chance.
    """
    together = min(max(threshold, 0.1), 0.99) ** DEPTH
    runs = np.log1p(-recall) / np.log1p(-together)
    return max(64, 1 << int(np.ceil(np.log2(runs * DEPTH))))


def ngram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, ascending, with the texts that hold them."""
    keys, valid = ngram_keys(words, n)
    rows, keys = words.row[: len(keys)][valid], keys[valid]
    size = np.diff(words.first)
    short = np.flatnonzero((size > 0) & (size < n))
    if len(short):
        whole = [mix((words.key[words.first[i] : words.first[i + 1]] * np.arange(1, 2 * size[i], 2).astype(np.uint64)).sum(keepdims=True))[0] for i in short]
        rows, keys = np.concatenate([rows, short]), np.concatenate([keys, np.array(whole, np.uint64)])
    both = np.sort(rows.astype(np.uint64) << _KEY_BITS | keys >> np.uint64(12))
    both = both[np.diff(both, prepend=np.uint64(2**64 - 1)) != 0]
    return (both >> _KEY_BITS).astype(np.int64), both & _KEY_MASK


def _few_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices whose row numbers fit beside the keys."""
    for batch in slices(batches, "text"):
        for at in range(0, batch.num_rows, 4096):
            yield batch.slice(at, 4096)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def sketches(texts: DataFrame, n: int, ranges: int = 64) -> DataFrame:
    """For each text with words: two sums that tell its set from others, and its sampled tokens."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            rows, keys = ngram_sets(split_words(batch.column("text")), n)
            found, first = np.unique(rows, return_index=True)
            if not len(found):
                continue
            tokens = np.zeros((batch.num_rows, ranges), np.uint64)
            place = keys >> np.uint64(53 - ranges.bit_length())
            least = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(place.astype(np.int64), prepend=-1) != 0))
            tokens[rows[least], place[least].astype(np.int64)] = keys[least] + np.uint64(1)
            sums = [np.add.reduceat(mix(keys + np.uint64(salt)), first).view(np.int64) for salt in (11, 12)]
            yield pa.record_batch(
                [batch.column("id").take(pa.array(found)), *map(pa.array, sums), _binary(tokens[found])], ["id", "set_a", "set_b", "tokens"]
            )

    return texts.mapInArrow(sketch, "id bigint, set_a bigint, set_b bigint, tokens binary")


def _paths(tokens: np.ndarray) -> list[np.ndarray]:
    """Bucket keys of each text in each run, for paths of one to four tokens."""
    full = tokens.copy()
    shift = 1
    while shift < full.shape[1]:  # an empty range borrows the token of the next full one
        full = np.where(full == 0, np.roll(full, -shift, axis=1), full)
        shift *= 2
    steps = full.reshape(len(full), -1, DEPTH)
    out, path = [], np.broadcast_to(np.arange(steps.shape[1], dtype=np.uint64), steps.shape[:2])
    for depth in range(DEPTH):
        path = mix(path * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, depth])
        out.append(path)
    return out


def _look_alike(rows: DataFrame, threshold: float) -> DataFrame:
    """Links between texts of a bucket that share enough sampled tokens."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["bucket", "cell"]):
            ids, sides, marks = table["id"].to_numpy(), table["side"].to_numpy(), _matrix(table["marks"], np.uint8)
            a, b = [], []
            for begin, end in zip(starts[:-1], starts[1:]):
                if end - begin < 2:
                    continue
                own = marks[begin:end]
                full, same = own > 0, np.zeros((end - begin, end - begin), np.int64)
                for at in range(0, end - begin, 16):
                    same[at : at + 16] = ((own[at : at + 16, None] == own[None]) & full[None]).sum(axis=2)
                either = own.shape[1] - (~full).astype(np.float32) @ (~full).astype(np.float32).T
                linked = compared(same >= threshold * LOOKS_SIMILAR * either, sides[begin:end])
                root = local_roots(linked)
                moved = np.flatnonzero(root != np.arange(len(root)))
                a.append(ids[begin:end][moved])
                b.append(ids[begin:end][root[moved]])
            if a:
                yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return in_blocks(rows, "bucket", BLOCK).mapInArrow(compare, "a bigint, b bigint")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = times[token] > 1
    owner, token = owner[often], token[often]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    column = np.cumsum(np.diff(token, prepend=-1) != 0) - 1
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [begin, begin + width]))
        held = np.zeros((len(sets), min(width, int(column[-1]) + 1 - begin)), np.float32)
        held[owner[part], column[part] - begin] = 1
        shared += held @ held.T
    return shared


def _exact(rows: DataFrame, threshold: float) -> DataFrame:
    """Number of linked documents of each text, and its links, by whole sets."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["root", "cell"]):
            ids, sides, copies = (table[c].to_numpy() for c in ("id", "side", "copies"))
            roots, links = ids.copy(), np.zeros(len(ids), np.int64)
            for begin, end in zip(starts[:-1], starts[1:]):
                sets = [np.frombuffer(s, np.uint64) for s in table["set"].slice(begin, end - begin).to_pylist()]
                shared, size = shared_counts(sets), np.array([len(s) for s in sets], np.float64)
                linked = shared >= threshold * (size[:, None] + size[None, :] - shared) - 1e-9
                linked = compared(linked, sides[begin:end])
                roots[begin:end] = ids[begin:end][local_roots(linked)]
                links[begin:end] = linked @ copies[begin:end]
            yield pa.record_batch([pa.array(ids), pa.array(roots), pa.array(links)], ["a", "b", "links"])

    return in_blocks(rows, "root", BLOCK // 2).mapInArrow(compare, "a bigint, b bigint, links bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: float = 0.8, recall: float = 0.999
) -> DataFrame:
    """``id_col``, ``class_id`` and ``n_links`` of each document.

    ``n_links`` counts the documents linked to it.  Documents connected by links
    share a class, named by its smallest id; a document without links is its own.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    every = stored(sketches(texts, n, sampled_ranges(threshold, recall)), "sketches")
    distinct = every.groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-texts")
    tokens = every.join(distinct.select(F.col("first").alias("id"), "set_a", "set_b"), ["id", "set_a", "set_b"]).select("id", "tokens")
    tokens = stored(tokens.dropDuplicates(["id"]), "tokens")

    # Which buckets hold more than one text, and which are to be split.
    meet, split = [], []
    for depth in range(DEPTH):

        def paths(batches: Iterable[pa.RecordBatch], depth: int = depth) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                path = _paths(_matrix(batch.column("tokens"), np.uint64))
                keep = np.ones(path[0].shape, bool)
                for before in range(depth):
                    keep &= may_contain(split[before].value, path[before])
                yield pa.record_batch([pa.array(path[depth][keep].view(np.int64))], ["key"])

        sizes = stored(tokens.select("tokens").mapInArrow(paths, "key bigint").groupBy("key").count().where("count > 1"), "buckets")
        large = sizes.where(F.col("count") > SMALL)
        meet.append(key_filter(sizes if depth == DEPTH - 1 else sizes.where(F.col("count") <= SMALL), "key"))
        split.append(key_filter(large, "key"))
        if large.isEmpty():
            break

    def buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _matrix(batch.column("tokens"), np.uint64)
            marks = np.where(tokens > 0, mix(tokens) % np.uint64(255) + np.uint64(1), 0).astype(np.uint8)
            marks, keep = _binary(marks), np.ones((len(tokens), tokens.shape[1] // DEPTH), bool)
            for path, small, large in zip(_paths(tokens), meet, split):
                row, run = np.nonzero(keep & may_contain(small.value, path))
                at = pa.array(row)
                yield pa.record_batch([pa.array(path[row, run].view(np.int64)), batch.column("id").take(at), marks.take(at)], ["bucket", "id", "marks"])
                keep &= may_contain(large.value, path)

    together = tokens.mapInArrow(buckets, "bucket bigint, id bigint, marks binary")
    groups = components(_look_alike(together, threshold))
    groups = groups.union(groups.select("root", "root").distinct()).toDF("id", "root")
    groups = stored(groups.join(distinct.select(F.col("first").alias("id"), "copies"), "id").dropDuplicates(["id"]), "groups")
    members = key_filter(groups, "id")

    def member_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(members.value, batch.column("id").to_numpy().view(np.uint64))))
            for part in _few_rows([batch]):
                rows, keys = ngram_sets(split_words(part.column("text")), n)
                first = np.searchsorted(rows, np.arange(part.num_rows + 1))
                sets = [keys[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.record_batch([part.column("id"), pa.array(sets, pa.binary())], ["id", "set"])

    sets = texts.mapInArrow(member_sets, "id bigint, set binary").join(groups, "id")
    found = stored(_exact(sets, threshold), "exact-links")
    classes = components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    summary = (
        distinct.join(links, "first", "left")
        .join(classes.select(F.col("node").alias("first"), "root"), "first", "left")
        .select("set_a", "set_b", F.coalesce("root", "first").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    named = every.select("id", "set_a", "set_b").join(summary, ["set_a", "set_b"]).select("id", "class_id", "n_links")
    return (
        texts.select("id")
        .join(named, "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
