"""A labelled synthetic transaction table of any size, generated by Spark.

Rows come from ``spark.range``, so every executor generates its own slice
and nothing is collected.  Per row and column, random numbers are keyed
hashes of the row id, so the table depends only on ``n``, the fraud ratio
and the seed, never on the partitioning.

* ``time_s``: whole seconds, uniform in [0, 172800), unsorted;
* ``v1``..``v28``: standard normal (Box-Muller);
* ``amount``: log-normal with mu = 2 and sigma = 1.5;
* exactly ``frauds`` rows, by default ``int(n * fraud_ratio)``, have label 1: those
  with the smallest hashes.  One count of rows for each of a million hash ranges
  finds the range that holds the largest of them;
* fraud rows are shifted: v1 - 5, v2 + 4, v3 - 6, amount + U(100, 1000).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.columns import V_COLUMNS
from riskflow.functions.random import DEFAULT_SEED

SECONDS_IN_WINDOW = 172800
# Shifts that make fraud rows separable: (column, added value).
FRAUD_SHIFTS = [("v1", -5.0), ("v2", 4.0), ("v3", -6.0)]
FRAUD_EXTRA_AMOUNT = (100.0, 1000.0)
AMOUNT_MU, AMOUNT_SIGMA = 2.0, 1.5


def _uniform(row: Column, salt: str, seed: int) -> Column:
    """A number in (0, 1) from 53 bits of a 64-bit hash of (row, salt, seed)."""
    h = F.xxhash64(row, F.lit(salt), F.lit(seed))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2**53))


def _normal(row: Column, salt: str, seed: int) -> Column:
    u1, u2 = _uniform(row, salt + "/a", seed), _uniform(row, salt + "/b", seed)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


_RANGE_BITS = 20


def _fraud(rows: DataFrame, k: int, seed: int) -> Column:
    """Whether a row is one of the ``k`` with the smallest hashes."""
    draw = F.xxhash64("id", F.lit("fraud"), F.lit(seed))
    part = F.shiftrightunsigned(draw, 64 - _RANGE_BITS)
    if k == 0:
        return F.lit(False)
    sizes = rows.groupBy(part.alias("part")).count()
    upto = sizes.select("part", "count", F.sum("count").over(Window.orderBy("part")).alias("upto"))
    last = upto.where(F.col("upto") >= k).orderBy("part").first()
    inside = rows.where(part == last.part).select("id", draw.alias("draw")).orderBy("draw", "id")
    edge = inside.limit(k - last.upto + last["count"]).orderBy(F.desc("draw"), F.desc("id")).first()
    upto_edge = (draw < edge.draw) | ((draw == edge.draw) & (F.col("id") <= edge.id))
    return (part < last.part) | ((part == last.part) & upto_edge)


def generate_transactions(
    spark: SparkSession,
    n: int = 5000,
    fraud_ratio: float = 0.02,
    seed: int = DEFAULT_SEED,
    num_partitions: int | None = None,
    frauds: int | None = None,
) -> DataFrame:
    """``n`` labelled transactions with the ``card_txns`` columns."""
    if n <= 0:
        raise ValueError("n must be positive")
    k = int(n * fraud_ratio) if frauds is None else frauds
    rows = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    i = F.col("id")
    fraud = _fraud(rows, k, seed)
    shift = dict(FRAUD_SHIFTS)
    features = {
        c: _normal(i, c, seed) + F.when(fraud, F.lit(shift.get(c, 0.0))).otherwise(F.lit(0.0))
        for c in V_COLUMNS
    }
    low, high = FRAUD_EXTRA_AMOUNT
    base_amount = F.abs(F.exp(F.lit(AMOUNT_MU) + F.lit(AMOUNT_SIGMA) * _normal(i, "amount", seed)))
    extra = F.lit(low) + F.lit(high - low) * _uniform(i, "extra", seed)
    return rows.select(
        i.alias("txn_id"),
        F.floor(_uniform(i, "time", seed) * F.lit(SECONDS_IN_WINDOW)).cast("double").alias("time_s"),
        *[features[c].alias(c) for c in V_COLUMNS],
        (base_amount + F.when(fraud, extra).otherwise(F.lit(0.0))).alias("amount"),
        fraud.cast("int").alias("label"),
    )
