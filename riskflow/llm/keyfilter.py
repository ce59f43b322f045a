"""A fixed-size bit table of 64-bit keys, small enough to send to every executor.

It says "no" only for keys that are not in the set.  A "yes" may be wrong, so
callers use it to decide which rows are worth a shuffle, never to decide a
result.  Its size does not depend on the data: with many more keys than bits it
lets more rows through, and results stay the same.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BITS = 26


def key_filter(keys: DataFrame, key: str, bits: int = DEFAULT_BITS) -> Broadcast:
    """Broadcast a table of ``2**bits`` bits with one bit set for each key."""
    slot = F.col(key).bitwiseAND(F.lit((1 << bits) - 1))
    cells = (
        keys.select(F.shiftright(slot, 6).alias("cell"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        .groupBy("cell")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("set"))
        .toArrow()
    )
    table = np.zeros(max(1, (1 << bits) >> 6), np.uint64)
    table[cells["cell"].to_numpy()] = cells["set"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(table)


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    slot = keys & np.uint64(64 * len(table) - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
