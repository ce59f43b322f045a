"""Comparing the members of groups of any size, a pair of blocks at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches joined so that no group is cut, with the groups' first rows and the end."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        starts = _starts(held, keys)
        if len(starts) > 1:
            yield held.slice(0, starts[-1]), starts
            held = held.slice(starts[-1])
    if held is not None and held.num_rows:
        yield held, np.append(_starts(held, keys), held.num_rows)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def in_blocks(rows: DataFrame, group: str, block: int) -> DataFrame:
    """Deal each group into blocks and send every pair of blocks to one task.

    Adds ``cell``, the pair, and ``side``: 0 or 1 for its two blocks, 2 if it is
    one block with itself.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            (F.least(F.col("own"), other).cast("bigint") * F.col("blocks") + F.greatest(F.col("own"), other)).alias("cell"),
            F.when(other == F.col("own"), 2).when(other > F.col("own"), 0).otherwise(1).alias("side"),
        ),
    )
    dealt = rows.join(sizes, group).withColumn("own", own).withColumn("to", F.explode(cells))
    return dealt.select(*rows.columns, "to.cell", "to.side").repartition(group, "cell").sortWithinPartitions(group, "cell")


def local_roots(linked: np.ndarray) -> np.ndarray:
    """Smallest connected place of each row of a symmetric matrix."""
    root = np.arange(len(linked))
    while True:
        new = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compared(linked: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Keep links between the two sides of a cell, or all within a single block."""
    return linked & ((side[:, None] != side[None, :]) | (side[:, None] == 2)) & ~np.eye(len(side), dtype=bool)
