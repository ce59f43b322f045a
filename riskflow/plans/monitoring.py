"""Monitor views over the alert log, and gap-free alert numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.columns import MESSAGE_ID
from riskflow.operators import monitor
from riskflow.operators.groups import join_to_groups
from riskflow.operators.ordering import global_sequence
from riskflow.sources.tables import read_table

RECENT_WINDOW = 5000


def alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert log; absent, it reads as an empty typed table."""
    return read_table(spark, tables_dir, "alert_log", missing_ok=True)


def latest_alerts_job(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The monitor's base view: the ``n`` newest alerts with all columns."""
    return monitor.latest_alerts(alerts(spark, tables_dir), n).select(*monitor.ALERT_COLUMNS)


def risk_summary_job(spark: SparkSession, tables_dir: str, window: int = RECENT_WINDOW) -> DataFrame:
    """Total, high-risk and medium-risk counts among the newest ``window`` alerts."""
    return monitor.risk_summary(alerts(spark, tables_dir), window)


def latest_high_risk_job(
    spark: SparkSession, tables_dir: str, k: int = 10, window: int = RECENT_WINDOW
) -> DataFrame:
    """The ``k`` newest high-risk alerts inside the newest ``window`` alerts."""
    return monitor.latest_high_risk(alerts(spark, tables_dir), k, window)


def score_series_job(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Scores of the newest ``n`` alerts in ascending time order, for the score chart."""
    return monitor.score_series(alerts(spark, tables_dir), n)


def number_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free sequence numbers 1..n in insert order (time, then alert id)."""
    log = alerts(spark, tables_dir).select("alert_id", "alert_ts")
    return global_sequence(log, ["alert_ts", "alert_id"], name="seq").select("alert_id", "seq")


ALERT_CONTENT = ["txn_id", "time_s", "amount", "label", "prediction", "score", "risk_level"]


def _content_digest(log: DataFrame) -> Column:
    """Digest of what an alert says, and of the message it came from where the log has it:
    a producer's retry is a message of its own, not a replay."""
    content = [c for c in (*MESSAGE_ID, *ALERT_CONTENT) if c in log.columns]
    return F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256)


def replayed_alerts(log: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Alerts whose content repeats an earlier alert: rows a restarted scorer
    appended again.

    Content is every scored field (transaction id, time, amount, label,
    prediction, score, tier) and the message's partition and offset where the
    log has them, nulls comparing equal.  The original is the
    oldest alert of the content (insert time, then alert id); each later one
    is listed with the original's id.  Originals come from a partial
    aggregation over a content digest; the join back divides large groups
    into ``rows_per_task`` (see ``operators.groups``).
    """
    keyed = log.select("alert_id", "alert_ts", _content_digest(log).alias("__digest"))
    first = (
        keyed.groupBy("__digest")
        .agg(F.min(F.struct("alert_ts", "alert_id")).alias("__first"), F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select("__digest", F.col("__first.alert_id").alias("original_alert_id"), "__n")
    )
    joined = join_to_groups(keyed, first, ["__digest"], "__n", ["alert_id"], rows_per_task)
    return joined.where(F.col("alert_id") != F.col("original_alert_id")).select("alert_id", "original_alert_id")


def replayed_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the log re-appended with identical content, with their originals."""
    return replayed_alerts(alerts(spark, tables_dir))


def deduplicated_risk_summary_job(spark: SparkSession, tables_dir: str, window: int = RECENT_WINDOW) -> DataFrame:
    """Risk counts among the newest ``window`` alerts once replayed copies are dropped.

    A scorer restart appends alerts again; counting them would inflate the
    monitor.  Of each content only the oldest alert is kept, then the
    newest-window counts are taken as :func:`risk_summary_job` does.
    """
    log = alerts(spark, tables_dir)
    first = F.min(F.struct("alert_ts", "alert_id", "risk_level")).alias("first")
    return monitor.risk_summary(log.groupBy(_content_digest(log)).agg(first).select("first.*"), window)


# DuckDB twins of the views, over a view named alert_log.
_NEWEST = "ORDER BY alert_ts DESC NULLS LAST, alert_id DESC NULLS LAST"

LATEST_ALERTS_SQL = f"""
SELECT alert_id, txn_id, time_s, amount, label, prediction, score, risk_level, alert_ts
FROM alert_log {_NEWEST} LIMIT 1000
"""

RISK_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE risk_level = 'HIGH RISK') AS BIGINT) AS high,
       CAST(count(*) FILTER (WHERE risk_level = 'MEDIUM RISK') AS BIGINT) AS medium
FROM (SELECT risk_level FROM alert_log {_NEWEST} LIMIT 5000)
"""

LATEST_HIGH_RISK_SQL = f"""
SELECT alert_id, alert_ts, amount, score, risk_level, label
FROM (SELECT * FROM alert_log {_NEWEST} LIMIT 5000)
WHERE risk_level = 'HIGH RISK'
{_NEWEST} LIMIT 10
"""

SCORE_SERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY alert_ts, alert_id) - 1 AS INTEGER) AS position,
       alert_id, alert_ts, score
FROM (SELECT * FROM alert_log {_NEWEST} LIMIT 100)
"""

NUMBER_ALERTS_SQL = """
SELECT alert_id, CAST(row_number() OVER (ORDER BY alert_ts NULLS FIRST, alert_id) AS BIGINT) AS seq
FROM alert_log
"""

REPLAYED_ALERTS_SQL = """
SELECT alert_id, original_alert_id FROM (
  SELECT alert_id,
         first_value(alert_id) OVER w AS original_alert_id,
         row_number() OVER w AS rn
  FROM alert_log
  WINDOW w AS (PARTITION BY txn_id, time_s, amount, label, prediction, score, risk_level
               ORDER BY alert_ts, alert_id))
WHERE rn > 1
"""

DEDUPLICATED_RISK_SUMMARY_SQL = f"""
WITH replays AS (""" + REPLAYED_ALERTS_SQL + f"""),
kept AS (SELECT * FROM alert_log WHERE alert_id NOT IN (SELECT alert_id FROM replays))
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE risk_level = 'HIGH RISK') AS BIGINT) AS high,
       CAST(count(*) FILTER (WHERE risk_level = 'MEDIUM RISK') AS BIGINT) AS medium
FROM (SELECT risk_level FROM kept {_NEWEST} LIMIT 5000)
"""
