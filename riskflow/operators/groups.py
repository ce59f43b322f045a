"""Joining rows back to a per-group summary without a hot task.

Finding copies (retried messages, re-appended alerts) means aggregating
each group once (map-side partial aggregation keeps a huge group cheap) and
then joining every row back to its group's summary.  That join is where one
group holding a large share of all rows would land in a single task.
:func:`join_to_groups` divides every group in proportion to its size: a group's
summary row is copied once for each ``rows_per_task`` of its rows, and its rows
are dealt across the copies by a hash of their id.  Groups with more than one
copy are broadcast with their number of copies; there are at most
``total rows / rows_per_task`` of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"


def join_to_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    row_id: Sequence[str],
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Inner join of ``rows`` with ``groups`` (one row per key) on ``keys``.

    ``size`` is the group's row count in ``groups``; ``row_id`` columns tell
    rows apart and choose their salt.  Keys compare null-safely.  A group
    of any size is spread so that a task gets about ``rows_per_task`` of its rows.
    """
    group_keys = [f"__g_{k}" for k in keys]
    renamed = groups.select(*[F.col(k).alias(g) for k, g in zip(keys, group_keys)], *[c for c in groups.columns if c not in keys])
    copies = F.greatest(F.ceil(F.col(size) / F.lit(rows_per_task)), F.lit(1))
    hot = renamed.withColumn("__copies_of", copies).where("__copies_of > 1").select(*group_keys, "__copies_of")
    hot_cond = None
    for k, g in zip(keys, group_keys):
        c = F.col(k).eqNullSafe(F.col(g))
        hot_cond = c if hot_cond is None else hot_cond & c
    marked = rows.join(F.broadcast(hot), hot_cond, "left").drop(*group_keys)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in row_id]), F.coalesce("__copies_of", F.lit(1)))
    salted_rows = marked.withColumn(_SALT, salt).drop("__copies_of")
    salted_groups = renamed.withColumn(_SALT, F.explode(F.sequence(F.lit(0).cast("bigint"), copies - 1)))
    cond = F.col(_SALT) == F.col(f"{_SALT}_g")
    for k, g in zip(keys, group_keys):
        cond = cond & F.col(k).eqNullSafe(F.col(g))
    joined = salted_rows.join(salted_groups.withColumnRenamed(_SALT, f"{_SALT}_g"), cond)
    return joined.drop(_SALT, f"{_SALT}_g", *group_keys)
