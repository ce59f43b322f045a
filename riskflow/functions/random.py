"""Reproducible per-row random numbers.

``DataFrame.sample`` and ``randomSplit`` keep different rows when the same
data arrives in a different number of partitions.  Drawing each row's number
from a hash of its key instead makes every sampling, split and shuffle
depend only on the key, the salt and the seed.  The hash is the first 52 bits
of an MD5 digest, as many as a double holds, which
any SQL engine with ``md5`` can reproduce exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def salt_for(salt: str, seed: int = DEFAULT_SEED) -> str:
    """Salt text for a seed: the bare salt for the default seed, else salt + seed."""
    return salt if seed == DEFAULT_SEED else f"{salt}{seed}"


def uniform(key: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """A number in (0, 1) that depends only on ``key``, ``salt`` and ``seed``."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(key_col.cast("string"), F.lit(":" + salt_for(salt, seed))))
    top = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")
    return (top.cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def uniform_sql(key_sql: str, salt: str, seed: int = DEFAULT_SEED) -> str:
    """The same number as :func:`uniform`, as DuckDB SQL text."""
    s = salt_for(salt, seed)
    return (
        f"((('0x' || substr(md5(CAST({key_sql} AS VARCHAR) || ':{s}'), 1, 13))::BIGINT::DOUBLE"
        f" + 0.5::DOUBLE) / {1 << 52}::DOUBLE)"
    )
