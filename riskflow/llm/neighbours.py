"""Nearest neighbours by cross-polytope hashing, reranked by exact distance.

A pseudo-rotation (random signs and a fast Hadamard transform, three times)
turns each unit vector, and the signed axis nearest to the result is its place.
Each table uses two rotations of its own, so a bucket is a pair of axes, one of
thousands.  A query probes the buckets whose axes it is nearest to in every
table.  Vectors travel there as codes of one byte a component; the ``reranked``
nearest by code are then compared with the query by Euclidean distance in double
precision on the original vectors.  From 50,000 vectors on, a query meets about a
tenth of them in 64 dimensions.  In smaller tables neighbours lie farther apart, and it probes more.

The vectors of neighbouring buckets and the queries that look there are both cut into
blocks.  Every pair of blocks is compared by itself, so no task holds more than
two blocks, and each returns only its nearest few.  Of equal vectors, only the few
with the smallest ids can be among the nearest; the others are left out before
anything is shuffled.  A query whose buckets hold too few vectors is compared
with all of them, block by block.

Vectors that are null, zero, or hold a null or non-finite component take no
part.  Vectors of different length never meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm.stored import stored

SHORT = 256  # components up to which a rotation is one matrix product
ENOUGH = 50_000  # vectors from which on the share of probed buckets stays the same
FOUND = "query_id bigint, vec_id bigint, score double"


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation of each row, padded to a power of two."""
    size = axes_of(vectors.shape[1]) // 2
    if size <= SHORT:
        return vectors @ _rotation(size, table)[: vectors.shape[1]]
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    return _transform(out, table)


@lru_cache(256)
def _rotation(size: int, table: int) -> np.ndarray:
    """A rotation as a matrix: for short vectors one product is faster than the transform."""
    return _transform(np.eye(size), table)


def _transform(out: np.ndarray, table: int) -> np.ndarray:
    size = out.shape[1]
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        out = out * sign
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
    return out / size**1.5


def axis_distances(vectors: np.ndarray, rotation: int) -> np.ndarray:
    """How much farther each signed axis is than the nearest one, by inner product of the unit vector."""
    turned = rotate(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), rotation)
    both = np.concatenate([turned, -turned], axis=1)
    return both.max(axis=1, keepdims=True) - both


def axes_of(size: int) -> int:
    """Signed axes after the rotation of a vector with ``size`` components."""
    return 2 << max(1, (size - 1).bit_length())


def own_pairs(vectors: np.ndarray, table: int) -> np.ndarray:
    """The bucket of each vector: its nearest axes after the table's two rotations, as one number."""
    axes = []
    for rotation in (2 * table, 2 * table + 1):
        turned = rotate(vectors, rotation)
        axis = np.abs(turned).argmax(axis=1)
        axes.append(axis + np.where(turned[np.arange(len(turned)), axis] < 0, turned.shape[1], 0))
    return axes[0] * axes_of(vectors.shape[1]) + axes[1]


def probed(vectors: np.ndarray, table: int, probes: int) -> Iterator[np.ndarray]:
    """The buckets that each vector probes, in ascending order."""
    axes = axes_of(vectors.shape[1])
    width = min(axes, 4 * int(np.ceil(np.sqrt(probes))))
    both = [axis_distances(vectors, rotation) for rotation in (2 * table, 2 * table + 1)]
    for distances in zip(*both):
        near = [np.argsort(distance, kind="stable")[:width] for distance in distances]
        cost = (distances[0][near[0]][:, None] + distances[1][near[1]][None, :]).ravel()
        best = np.argpartition(cost, probes - 1)[:probes] if probes < len(cost) else np.arange(len(cost))
        yield np.sort(near[0][best // width] * axes + near[1][best % width])


def codes(vectors: np.ndarray) -> list[bytes]:
    """Each vector as a scale and one signed byte for each component."""
    scale = (np.abs(vectors).max(axis=1) / 127).astype(np.float32)
    scale = np.maximum(scale, np.finfo(np.float32).tiny)
    small = np.rint(vectors / scale[:, None]).clip(-127, 127).astype(np.int8)
    return [s.tobytes() + v.tobytes() for s, v in zip(scale, small)]


def _decoded(column: pa.ChunkedArray) -> np.ndarray:
    raw = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    return raw[:, 4:].copy().view(np.int8) * raw[:, :4].copy().view(np.float32)


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of equal length, as a matrix."""
    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy()
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            yield part.column("id"), part.column("vector").flatten().to_numpy().reshape(-1, size)


def _groups(pairs: np.ndarray, size: int, table: int, groups: int) -> np.ndarray:
    """A number for the length, the table and the stretch of first axes that buckets belong to."""
    stretch = pairs // axes_of(size) * min(groups, axes_of(size)) // axes_of(size)
    return (stretch * (1 << 10) + table) * (1 << 20) + size


def _indexed(rows: DataFrame, tables: int, groups: int) -> DataFrame:
    """One row for each vector and table."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in _by_length(batches):
            code = pa.array(codes(vectors), pa.binary())
            for table in range(tables):
                pairs = own_pairs(vectors, table)
                yield pa.record_batch([ids, code, pa.array(_groups(pairs, vectors.shape[1], table, groups)), pa.array(pairs)], ["id", "code", "bucket", "pair"])

    return rows.mapInArrow(index, "id bigint, code binary, bucket bigint, pair bigint")


def _asked(queries: DataFrame, tables: int, groups: int, share: float) -> DataFrame:
    """One row for each query, table and stretch of first axes, with the buckets it probes there."""

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in _by_length(batches):
            code, size = pa.array(codes(vectors), pa.binary()), vectors.shape[1]
            for table in range(tables):
                at, bucket, wanted = [], [], []
                for row, pairs in enumerate(probed(vectors, table, max(1, int(share * axes_of(size) ** 2)))):
                    group, first = np.unique(_groups(pairs, size, table, groups), return_index=True)
                    at += [row] * len(group)
                    bucket.append(group)
                    wanted += np.split(pairs, first[1:])
                rows = pa.array(at, pa.int64())
                columns = [ids.take(rows), code.take(rows), pa.array(np.concatenate(bucket)), pa.array(wanted, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, ["id", "code", "bucket", "pairs"])

    return queries.mapInArrow(ask, "id bigint, code binary, bucket bigint, pairs array<bigint>")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    tables: int = 20,
    share: float = 1 / 256,
    reranked: int = 40,
    block_rows: int = 20_000,
) -> DataFrame:
    """``k`` near vectors for each query row, other than itself.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    distance), ties to the smaller id; fewer than ``k`` rows only if there are no more
    vectors.  ``share`` is the part of each table's buckets that a query probes.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.where(_usable(vector) & F.col(id_col).isNotNull())
    queries = stored(rows.where(is_query).select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector")), "queries")
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"))
    same = Window.partitionBy("vector").orderBy("id")
    rows = stored(rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n"), "vectors")
    count = rows.count()
    share, groups = min(1.0, share * max(1.0, ENOUGH / max(count, 1))), 1 + count // (block_rows // 4)
    found = _in_block_pairs(_indexed(rows, tables, groups), _asked(queries, tables, groups, share), block_rows, _compare_codes(reranked))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.dropDuplicates(["query_id", "vec_id"]).withColumn("n", F.row_number().over(order)).where(F.col("n") <= reranked)
    pairs = found.select("query_id", "vec_id").join(rows.select(F.col("id").alias("vec_id"), "vector"), "vec_id")
    pairs = pairs.join(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("asked")), "query_id")
    squares = F.zip_with("vector", "asked", lambda x, y: (x - y) * (x - y))
    exact = pairs.select("query_id", "vec_id", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("score"))
    near = stored(_ranked(exact, k), "neighbours")

    few = stored(queries.join(near.where(F.col("rank") == k).select(F.col("query_id").alias("id")), "id", "left_anti"), "queries-with-few")
    if few.isEmpty():
        return near
    length = F.size("vector").cast("bigint")
    rest = _in_block_pairs(rows.withColumn("bucket", length), few.withColumn("bucket", length), block_rows, _compare_vectors(k))
    return near.join(few.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(_ranked(rest, k))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


Compare = Callable[[pa.Table, pa.Table], pa.Table]


def _in_block_pairs(index: DataFrame, asked: DataFrame, block_rows: int, compare: Compare) -> DataFrame:
    """What ``compare`` finds for each pair of a block of queries and a block of vectors in one bucket."""
    # One row for each group of buckets: at most tables x 2 x dimensions for each vector length.
    needed = lambda side, name: side.groupBy("bucket").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))
    blocks = needed(index, "row_blocks").join(needed(asked, "query_blocks"), "bucket")
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    keys = ["bucket", "row_block", "query_block"]
    rows = index.join(blocks, "bucket").withColumn("row_block", own("row_blocks")).withColumn("query_block", every("query_blocks"))
    queries = asked.join(blocks, "bucket").withColumn("query_block", own("query_blocks")).withColumn("row_block", every("row_blocks"))
    rows, queries = (side.drop("row_blocks", "query_blocks") for side in (rows, queries))
    return queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(compare, FOUND)


def _table(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    none = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return pa.table([np.concatenate(c) for c in zip(none, *found)], ["query_id", "vec_id", "score"])


def _few_nearest(query: int, ids: np.ndarray, distance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of ``ids`` but the query itself, ties to the smaller id."""
    other = ids != query
    ids, distance = ids[other], distance[other]
    reach = np.partition(distance, k - 1)[k - 1] if len(ids) > k else np.inf
    near = np.flatnonzero(distance <= reach)
    near = near[np.lexsort((ids[near], distance[near]))[:k]]
    return np.full(len(near), query), ids[near], distance[near]


def _compare_codes(k: int) -> Compare:
    """Distances by code, only to vectors in the buckets that a query probes."""

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return _table([])
        rows = rows.sort_by("pair")
        ids, own, vectors = rows["id"].to_numpy(), rows["pair"].to_numpy(), _decoded(rows["code"])
        lengths, found = (vectors**2).sum(axis=1), []
        for query, asked, wanted in zip(queries["id"].to_pylist(), _decoded(queries["code"]), queries["pairs"].to_pylist()):
            begin, end = (np.searchsorted(own, wanted, side) for side in ("left", "right"))
            many = end - begin
            at = np.repeat(begin - np.cumsum(many) + many, many) + np.arange(many.sum())
            if len(at):
                distance = lengths[at] - 2 * (vectors[at] @ asked) + (asked**2).sum()
                found.append(_few_nearest(query, ids[at], distance.astype(float), k))
        return _table(found)

    return compare


def _compare_vectors(k: int) -> Compare:
    """Exact distances to all vectors."""

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return _table([])
        ids, own = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy())
        pairs = zip(queries["id"].to_pylist(), queries["vector"].to_numpy())
        return _table([_few_nearest(query, ids, np.sqrt(((own - vector) ** 2).sum(axis=1)), k) for query, vector in pairs])

    return compare
