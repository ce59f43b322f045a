"""Class counts, balancing, sampling and splitting.

Every random choice is a comparison of a keyed uniform (see
``riskflow.functions.random``) with a probability, so each operator is one
narrow filter or projection: no shuffle, and the same rows are chosen at any
partitioning.  The class counts that drive balancing are one global
aggregate (partial counts per task, one merge).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from riskflow.functions.random import DEFAULT_SEED, uniform

log = logging.getLogger(__name__)


def cast_label(df: DataFrame, label: str = "label") -> DataFrame:
    """Label as an integer, going through double so text such as '1.0' casts.

    An integer column stays as it is, so filters on it reach the scan.
    """
    if df.schema[label].dataType == IntegerType():
        return df
    return df.withColumn(label, F.col(label).cast("double").cast("int"))


def filter_class(df: DataFrame, value: int, label: str = "label") -> DataFrame:
    """Rows of one class; null and other labels belong to neither class."""
    return df.where(F.col(label) == F.lit(value))


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: ``fraud`` (label 1), ``valid`` (label 0), ``ratio`` = fraud / valid.

    The ratio is null when there are no valid rows.  Null and other labels
    count in neither class.
    """
    lab = F.col(label)
    return df.agg(
        F.count_if(lab == 1).alias("fraud"),
        F.count_if(lab == 0).alias("valid"),
    ).select(
        "fraud",
        "valid",
        F.try_divide(F.col("fraud").cast("double"), F.col("valid").cast("double")).alias("ratio"),
    )


@dataclass(frozen=True)
class ClassCounts:
    fraud: int
    valid: int


def collect_class_counts(df: DataFrame, label: str = "label") -> ClassCounts:
    """The two class counts as Python numbers (a one-row aggregate)."""
    row = class_counts(df, label).first()
    return ClassCounts(int(row["fraud"]), int(row["valid"]))


def bernoulli_sample(
    df: DataFrame, fraction: float, key: str | None = "txn_id", seed: int = DEFAULT_SEED, salt: str = "sample"
) -> DataFrame:
    """Keep each row independently with probability ``fraction``, at most once.

    With ``key=None`` (a table without a row key) Spark's own ``sample`` is
    used; its choice then depends on how the rows are partitioned.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    if key is None:
        return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    return df.where(uniform(key, salt, seed) < F.lit(float(fraction)))


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return a.unionByName(b)


def balancing_fraction(counts: ClassCounts) -> float:
    """Share of valid rows to keep so that both classes are about equal: min(1, fraud/valid)."""
    if counts.fraud == 0:
        raise ValueError("cannot balance classes: the table holds no fraud row (label 1)")
    if counts.valid == 0:
        return 1.0
    return min(1.0, counts.fraud / counts.valid)


def undersample(
    df: DataFrame,
    label: str = "label",
    key: str | None = "txn_id",
    seed: int = DEFAULT_SEED,
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Keep every fraud row and each valid row with probability min(1, fraud/valid).

    Only rows labelled 0 or 1 take part.  Raises when there is no fraud row.
    The counts before balancing are logged.  With ``key=None`` Spark's
    ``sampleBy`` draws the rows, which depends on partitioning.
    """
    if counts is None:
        counts = log_class_counts(df, "before balancing", label)
    fraction = balancing_fraction(counts)
    if key is None:
        return df.where(F.col(label).isin(0, 1)).sampleBy(label, {1: 1.0, 0: fraction}, seed)
    lab = F.col(label)
    keep = (lab == 1) | ((lab == 0) & (uniform(key, "sample", seed) < F.lit(fraction)))
    return df.where(keep)


def log_class_counts(df: DataFrame, what: str, label: str = "label") -> ClassCounts:
    counts = collect_class_counts(df, label)
    log.info("class counts %s: fraud=%d valid=%d", what, counts.fraud, counts.valid)
    return counts


def split_column(
    key: str = "txn_id", train_weight: float = 0.8, seed: int = DEFAULT_SEED, salt: str = "split"
):
    """Column naming each row's part: 'train' with probability ``train_weight``, else 'test'."""
    return F.when(uniform(key, salt, seed) < F.lit(float(train_weight)), F.lit("train")).otherwise(
        F.lit("test")
    )


def train_test_split(
    df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), key: str | None = "txn_id", seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Disjoint random parts, not stratified; weights are normalised.

    With ``key=None`` Spark's ``randomSplit`` splits, which depends on
    partitioning.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    total = float(sum(weights))
    train_weight = weights[0] / total
    tagged = df.withColumn("__split", split_column(key, train_weight, seed))
    train = tagged.where(F.col("__split") == "train").drop("__split")
    test = tagged.where(F.col("__split") == "test").drop("__split")
    return train, test
