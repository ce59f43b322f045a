"""Views of the alert log for the live monitor.

"Newest" means the larger insert time first, ties broken by the larger
alert id.  Every view starts from the newest ``window`` rows.  The scan uses all
its tasks and each keeps its own newest rows; those of 16 tasks at a time are merged,
until one task holds the result.  No merge reads more than 16 windows, however large
the log grows.
Tier filters come after the window, so an old high-risk alert never shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.columns import HIGH_RISK, MEDIUM_RISK
from riskflow.operators.ordering import newest_first

ALERT_COLUMNS = [
    "alert_id",
    "txn_id",
    "time_s",
    "amount",
    "label",
    "prediction",
    "score",
    "risk_level",
    "alert_ts",
]


# Tasks whose newest rows are merged at once.
MERGED = 16


def newest_in_stages(alerts: DataFrame, n: int, tasks: int) -> DataFrame:
    """The ``n`` newest alerts of a table that is read by ``tasks`` tasks."""
    order = newest_first("alert_ts", "alert_id")
    while tasks > MERGED:
        # The row's place in its sorted partition is in the lower bits.
        place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        kept = alerts.sortWithinPartitions(*order).withColumn("__place", place).where(F.col("__place") < n).drop("__place")
        group = F.floor(F.spark_partition_id() / MERGED).cast("int")
        tasks = -(-tasks // MERGED)
        alerts = kept.repartitionById(tasks, group)
    return alerts.orderBy(*order).limit(n)


def latest_alerts(alerts: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` newest alerts with all their columns (fewer when the log is shorter)."""
    return newest_in_stages(alerts, n, alerts.rdd.getNumPartitions())


def filter_risk(alerts: DataFrame, level: str) -> DataFrame:
    """Rows of one tier, by exact match: case and spaces count."""
    return alerts.where(F.col("risk_level") == F.lit(level))


def risk_summary(alerts: DataFrame, window: int = 5000) -> DataFrame:
    """One row: ``total`` rows in the newest window, and its ``high`` and ``medium`` counts."""
    recent = latest_alerts(alerts.select("alert_id", "alert_ts", "risk_level"), window)
    level = F.col("risk_level")
    return recent.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(level == F.lit(HIGH_RISK)).alias("high"),
        F.count_if(level == F.lit(MEDIUM_RISK)).alias("medium"),
    )


def latest_high_risk(alerts: DataFrame, k: int = 10, window: int = 5000) -> DataFrame:
    """The ``k`` newest ``HIGH RISK`` rows inside the newest ``window`` rows."""
    cols = ["alert_id", "alert_ts", "amount", "score", "risk_level", "label"]
    recent = latest_alerts(alerts.select(*cols), window)
    return filter_risk(recent, HIGH_RISK).orderBy(*newest_first("alert_ts", "alert_id")).limit(k)


def score_series(alerts: DataFrame, n: int = 100) -> DataFrame:
    """Scores of the newest ``n`` alerts, numbered from 0 (oldest) in time order."""
    recent = latest_alerts(alerts.select("alert_id", "alert_ts", "score"), n)
    # The window runs over at most n rows that are already in one partition.
    order = Window.orderBy(F.col("alert_ts").asc_nulls_first(), F.col("alert_id").asc_nulls_first())
    return recent.select(
        (F.row_number().over(order) - 1).cast("int").alias("position"),
        "alert_id",
        "alert_ts",
        "score",
    )
