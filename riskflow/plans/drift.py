"""How far live traffic has moved from the training history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.columns import FEATURES
from riskflow.operators.messages import decode_messages
from riskflow.operators.metrics import distribution_gap
from riskflow.sources.tables import read_table


def _feature_values(rows: DataFrame, side: int) -> DataFrame:
    """One row for each finite value of each feature."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURES])
    values = rows.select(F.inline(pairs)).where(F.abs("value") < float("inf"))
    return values.withColumn("side", F.lit(side))


def feature_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """``feature``, ``history_rows``, ``live_rows`` and ``drift`` (0 to 1) of each model feature.

    ``drift`` is the largest difference between the shares of history and of
    live values up to any number; null when a side has no finite value.
    """
    values = _feature_values(history, 1).unionByName(_feature_values(live, 0))
    gaps = distribution_gap(values, ["feature"], "side", "value")
    features = history.sparkSession.createDataFrame([(c,) for c in FEATURES], "feature string")
    return features.join(gaps, "feature", "left").select(
        "feature",
        F.coalesce("ones", F.lit(0)).alias("history_rows"),
        F.coalesce("zeros", F.lit(0)).alias("live_rows"),
        F.col("gap").alias("drift"),
    )


def feature_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of each feature between the history and the topic, to decide when to train again."""
    live = decode_messages(read_table(spark, tables_dir, "txn_messages"))
    return feature_drift(read_table(spark, tables_dir, "card_txns"), live)
