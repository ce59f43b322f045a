"""Global order: gap-free sequence numbers and seeded permutations.

A window ``row_number()`` without ``partitionBy`` sends every row to one
task.  :func:`global_sequence` numbers rows in parallel instead: it range-
partitions on the sort key (Spark samples the key, so partitions stay
balanced even when values cluster), sorts inside each partition, takes each
row's position in its partition from ``monotonically_increasing_id`` and adds
the number of rows in all earlier partitions.  The partition counts are one
row per partition, so the offset table is tiny and broadcast.

The ordered rows, with their positions, are written once as a Parquet
table in a new folder under the shared checkpoint folder before anything
reads the positions.  That cuts the lineage: a lost executor re-reads the
table instead of re-sorting, so rows cannot be renumbered, and the sort runs
once however many times the result is used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.random import DEFAULT_SEED, uniform
from riskflow.session import remove_folder, run_folder, scratch_folder

_ROW_BITS = 33  # monotonically_increasing_id: partition id << 33 | row in partition


def _sort_columns(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def global_sequence(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "seq",
    start: int = 1,
    num_partitions: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Add ``name``: consecutive integers from ``start`` in ``order_by`` order.

    ``order_by`` lists plain expressions, sorted ascending with nulls first.
    It should be a total order (end it with a unique key); rows that tie get
    distinct but arbitrary numbers.  Without ``num_partitions`` the range
    sort starts from the session's shuffle partition count and adaptive
    execution may merge adjacent ranges, which keeps the order.  The ordered
    rows go to ``folder`` (replacing what an earlier run left there), by default
    a scratch folder that ``riskflow.session.clear_scratch`` removes.
    """
    spark = df.sparkSession
    keys = _sort_columns(order_by)
    # Sort-key columns may be expressions; materialise them so the range
    # partitioner and the in-partition sort see the same values.
    key_names = [f"__k{i}" for i in range(len(keys))]
    keyed = df.select("*", *[k.alias(n_) for k, n_ in zip(keys, key_names)])
    sort = [F.col(k).asc_nulls_first() for k in key_names]
    folder = folder or scratch_folder(spark, "ordered")
    ranged = keyed.repartitionByRange(num_partitions, *sort) if num_partitions else keyed.repartitionByRange(*sort)
    (
        ranged.sortWithinPartitions(*sort)
        .withColumn("__mid", F.monotonically_increasing_id())
        .drop(*key_names)
        .write.mode("overwrite")
        .parquet(folder)
    )
    ordered = spark.read.parquet(folder)
    part = F.shiftright(F.col("__mid"), _ROW_BITS)
    local = F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = ordered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    # One row per partition: an unpartitioned window over it is cheap.
    offsets = counts.select(
        "__part",
        (
            F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("__before"),
    ).fillna(0, subset=["__before"])
    out = ordered.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    return out.select(
        *df.columns,
        (F.col("__before") + local + F.lit(start)).cast("bigint").alias(name),
    )


@contextmanager
def sequenced(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "seq",
    start: int = 1,
    num_partitions: int | None = None,
) -> Iterator[DataFrame]:
    """:func:`global_sequence` for use inside a ``with`` block.

    The intermediate table is removed when the block ends, so consume the
    numbered rows (write them, collect them) inside the block.  Streams use
    this so that each micro-batch leaves nothing behind.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "ordered")
    try:
        yield global_sequence(df, order_by, name, start, num_partitions, folder)
    finally:
        remove_folder(spark, folder)


def seeded_shuffle(
    df: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    name: str = "position",
    salt: str = "shuffle",
) -> DataFrame:
    """A reproducible permutation: ``name`` runs 1..n in an order drawn from the key.

    The order depends only on each row's key, the salt and the seed, never on
    how the rows are partitioned.
    """
    return global_sequence(df, [uniform(key, salt, seed), F.col(key)], name=name)


def newest_first(ts: str, tie: str) -> list[Column]:
    """Sort order for "newest": larger timestamp first, ties by larger id."""
    return [F.col(ts).desc_nulls_last(), F.col(tie).desc_nulls_last()]
