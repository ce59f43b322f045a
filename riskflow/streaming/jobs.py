"""Stream jobs over a folder of tables: each processes everything present and
returns the result so far.

``output_folder`` keeps a job's output and progress: called again with the same
folder, the job continues where it stopped.  Without one, each call starts anew
in a new folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskflow.columns import MESSAGE_ID
from riskflow.plans.messages import replay_transactions
from riskflow.plans.training import stored_forest_path, stored_or_trained_forest
from riskflow.plans.transactions import transactions
from riskflow.session import run_folder
from riskflow.sources.tables import TOPIC_ALERTS, path_exists, read_table, stream_path, table_path
from riskflow.sources.topic import Topic, read_stream
from riskflow.streaming import counts, monitor, scoring

SCORED_COLUMNS = ["time_s", "amount", "label", "prediction", "score", "risk_level"]
# These jobs process everything present and stop.
DRAIN = {"availableNow": True}
# Files per micro-batch when draining a topic folder.
FILES_PER_BATCH = 256


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def topic_of(tables_dir: str) -> Topic:
    """The offline transaction topic stored as ``txn_messages`` in ``tables_dir``."""
    return Topic(path=table_path(tables_dir, "txn_messages"), max_per_trigger=FILES_PER_BATCH)


def stream_rule_scoring_job(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Rule-score the topic as a stream into an alert table; return its alerts."""
    paths = scoring.StreamPaths.under(output_folder or run_folder(spark, "stream_rule_scoring"))
    _run(scoring.start_scoring_stream(spark, topic_of(tables_dir), paths, scoring.rule_scorer()))
    return scoring.read_stream_alerts(spark, paths).select(*MESSAGE_ID, *SCORED_COLUMNS)


def stream_model_scoring_job(
    spark: SparkSession, tables_dir: str, output_folder: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Score the topic with the newest forest saved at ``model_path``, by default where
    training on ``tables_dir`` stores it (trained first if absent)."""
    folder = output_folder or run_folder(spark, "stream_model_scoring")
    if model_path is None:
        stored_or_trained_forest(spark, tables_dir)
    paths = scoring.StreamPaths.under(folder)
    scorer = scoring.NewestModelScorer(model_path or stored_forest_path(spark, tables_dir))
    _run(scoring.start_scoring_stream(spark, topic_of(tables_dir), paths, scorer))
    return scoring.read_stream_alerts(spark, paths).select(*MESSAGE_ID, *SCORED_COLUMNS)


def stream_running_count_job(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Processed and rejected message totals, kept by a stream over the topic."""
    folder = output_folder or run_folder(spark, "stream_running_count")
    out = os.path.join(folder, "totals")
    _run(counts.start_running_count(spark, topic_of(tables_dir), out, os.path.join(folder, "checkpoint")))
    totals = counts.current_totals(spark, out, "processed bigint, rejected bigint")
    return totals.select("processed", "rejected")


def stream_tier_counts_job(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Alerts per risk tier, kept by a rule-scoring stream over the topic."""
    folder = output_folder or run_folder(spark, "stream_tier_counts")
    out = os.path.join(folder, "tiers")
    _run(counts.start_tier_counts(spark, topic_of(tables_dir), out, os.path.join(folder, "checkpoint")))
    tiers = counts.current_totals(spark, out, "risk_level string, alerts bigint", ["risk_level"])
    return tiers.select("risk_level", F.col("alerts").cast("bigint"))


def stream_gateway_hourly_risk_job(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Messages and risky messages by gateway and hour, kept by a stream over the topic."""
    folder = output_folder or run_folder(spark, "stream_gateway_hourly_risk")
    out = os.path.join(folder, "hours")
    hours = counts.gateway_hours(read_stream(spark, topic_of(tables_dir)))
    _run(counts.start_totals_stream(hours, out, os.path.join(folder, "checkpoint"), ["msg_key", "hour"]))
    schema = "msg_key string, hour timestamp, messages bigint, high bigint, medium bigint"
    return counts.current_totals(spark, out, schema, ["msg_key", "hour"]).select("msg_key", "hour", "messages", "high", "medium")


def stream_alert_latency_job(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Alerts and scorer lag of each micro-batch, kept by a stream over the scorer's alerts."""
    folder = output_folder or run_folder(spark, "stream_alert_latency")
    out = os.path.join(folder, "lag")
    alerts = spark.readStream.schema(TOPIC_ALERTS).option("maxFilesPerTrigger", str(FILES_PER_BATCH))
    alerts = alerts.parquet(stream_path(table_path(tables_dir, "topic_alerts")))
    _run(counts.start_alert_lag(alerts, read_table(spark, tables_dir, "txn_messages"), out, os.path.join(folder, "checkpoint")))
    return counts.current_lag(spark, out)


def stream_risk_monitor_job(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Stream the alert log through the live monitor; return its final summary."""
    paths = monitor.MonitorPaths(output_folder or run_folder(spark, "stream_risk_monitor"))
    _run(monitor.start_risk_monitor(spark, table_path(tables_dir, "alert_log"), paths, trigger=DRAIN))
    return monitor.current_summary(spark, paths)


def replay_then_stream_score_job(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Publish the history to a topic folder, rule-score it as a stream, return the alerts."""
    folder = output_folder or run_folder(spark, "replay_then_stream_score")
    topic = Topic(path=os.path.join(folder, "topic"), max_per_trigger=FILES_PER_BATCH)
    if not path_exists(spark, os.path.join(topic.path, "_SUCCESS")):
        replay_transactions(transactions(spark, tables_dir), topic)
    paths = scoring.StreamPaths.under(folder)
    _run(scoring.start_scoring_stream(spark, topic, paths, scoring.rule_scorer()))
    return scoring.read_stream_alerts(spark, paths).select(*SCORED_COLUMNS)
