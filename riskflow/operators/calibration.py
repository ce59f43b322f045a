"""Calibration of model scores by isotonic regression.

The calibrated value never falls as the score rises, and no other such function is
closer to the labels in the least-squares sense.  It is found by pooling neighbouring
scores whose shares of positives do not rise.  Pools of pools give the same result as
pools of scores, so each task first pools stretches of its own sorted scores; what is
left of a group is pooled once more.  The shares of pools rise strictly, so a group of
``n`` rows keeps fewer than ``2 * n ** (2 / 3)`` of them in the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.operators.groups import join_to_groups
from riskflow.operators.metrics import per_score
from riskflow.session import scratch_folder


def pools(positives: Sequence[int], rows: Sequence[int]) -> list[int]:
    """The first place of each pool, for scores in ascending order."""
    held: list[tuple[int, int, int]] = []
    for place, (positive, n) in enumerate(zip(positives, rows)):
        first = place
        while held and held[-1][0] * n >= positive * held[-1][1]:
            before = held.pop()
            positive, n, first = positive + before[0], n + before[1], before[2]
        held.append((positive, n, first))
    return [first for _, _, first in held]


def _pool_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pools of each group in each batch of sorted scores."""
    task, made = TaskContext.get().partitionId(), 0
    for batch in batches:
        group, positives, rows = (batch.column(c).to_numpy() for c in ("group", "positives", "rows"))
        starts = np.append(np.flatnonzero(np.diff(group, prepend=~group[:1])), len(group))
        new = np.zeros(len(group), np.int64)
        for begin, end in zip(starts[:-1], starts[1:]):
            new[np.array(pools(positives[begin:end].tolist(), rows[begin:end].tolist())) + begin] = 1
        pool = np.cumsum(new) + (task << 40 | made)
        made += int(new.sum())
        yield pa.record_batch([*batch.columns, pa.array(pool)], [*batch.schema.names, "pool"])


def _pool_group(stretches: pa.Table) -> pa.Table:
    """The calibrated value of each pool of one group."""
    stretches = stretches.sort_by("least")
    positives, rows = (stretches[c].to_numpy() for c in ("positives", "rows"))
    first = pools(positives.tolist(), rows.tolist())
    share = np.add.reduceat(positives, first) / np.add.reduceat(rows, first)
    return pa.table([stretches["pool"], pa.array(np.repeat(share, np.diff([*first, len(rows)])))], ["pool", "calibrated"])


def calibrate(df: DataFrame, group_by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """``rows``, ``positives`` and ``calibrated`` of each distinct ``score`` in each group.

    Rows without a label of 0 or 1 or without a score are left out.
    """
    spark, keys = df.sparkSession, list(group_by)
    scores = per_score(df, keys, label, score).select(
        *keys, F.col("__score").alias(score), (F.col("pos") + F.col("neg")).alias("rows"), F.col("pos").alias("positives")
    )
    scores = scores.withColumn("group", F.xxhash64(*keys))
    ranged = scores.repartitionByRange("group", score).sortWithinPartitions("group", score)
    folder = scratch_folder(spark, "pools")
    schema = scores.withColumn("pool", F.lit(0).cast("bigint")).schema
    ranged.mapInArrow(_pool_stretches, schema).write.parquet(folder)
    pooled = spark.read.schema(schema).parquet(folder)
    stretches = pooled.groupBy("group", "pool").agg(
        F.min(score).alias("least"), F.sum("rows").alias("rows"), F.sum("positives").alias("positives"), F.count("*").alias("scores")
    )
    values = stretches.groupBy("group").applyInArrow(_pool_group, "pool bigint, calibrated double")
    sized = values.join(stretches.select("pool", "scores"), "pool")
    return join_to_groups(pooled, sized, ["pool"], "scores", [score]).select(*keys, score, "rows", "positives", "calibrated")
