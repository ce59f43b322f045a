"""Running figures over the topic and its alerts: messages processed and
rejected, alerts per tier, risk by gateway and hour, and the scorer's lag.

The totals are streaming aggregations whose state lives in the checkpoint, so a
restart resumes them without counting a message twice.  Each micro-batch appends
only the totals that it changed; :func:`current_totals` reads the newest of each
key.  Now and then the changes are merged (see ``riskflow.streaming.compaction``),
so a batch costs what it touches, and reading costs what there is to show.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskflow.columns import HIGH_RISK, MEDIUM_RISK, MESSAGE_ID
from riskflow.functions.codec import RULE_FIELDS
from riskflow.functions.rules import DEFAULT_RULE, RiskRule
from riskflow.operators.messages import REASON, accepted, with_decoded
from riskflow.operators.scoring import score_with_rule
from riskflow.sources.topic import Topic, read_stream
from riskflow.streaming.batches import BATCH, newest_batch, record_batch, write_batch
from riskflow.streaming.compaction import compact_batches, read_batches


# Micro-batches between two merges of the changes.
MERGE_EVERY = 50


def _append_changes(path: str, keys: Sequence[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch if keys else batch.coalesce(1), path, batch_id)
        record_batch(spark, path, batch_id, 0, 0)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema)
            compact_batches(spark, path, f"{schema}, {BATCH} bigint", newest_by=keys)

    return write


def current_totals(spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()) -> DataFrame:
    """The newest committed totals under ``path`` (empty and typed before any batch)."""
    last = newest_batch(spark, path)
    return read_batches(spark, path, f"{schema}, {BATCH} bigint", keys, -1 if last is None else last).drop(BATCH)


def running_count(messages: DataFrame) -> DataFrame:
    """``processed`` and ``rejected`` totals of a message stream, judged as the
    rule scorer judges messages (only ``Time``, ``Amount`` and ``Class`` are
    type-checked)."""
    decoded = with_decoded(messages, fields=RULE_FIELDS).select(REASON)
    return decoded.agg(
        F.count_if(F.col(REASON).isNull()).alias("processed"),
        F.count_if(F.col(REASON).isNotNull()).alias("rejected"),
    )


def tier_counts(messages: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Number of rule-scored alerts per risk tier of a message stream."""
    good = accepted(with_decoded(messages, fields=RULE_FIELDS), ["time_s", "amount", "label"])
    scored = score_with_rule(good, rule)
    return scored.groupBy("risk_level").agg(F.count(F.lit(1)).alias("alerts"))


def gateway_hours(messages: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Accepted messages, and those of high and medium risk, by gateway and UTC hour.

    A message counts in the hour it was produced, however late it arrives, so no
    watermark drops state: there is one row for each gateway and hour.
    """
    good = accepted(with_decoded(messages, fields=RULE_FIELDS), ["msg_key", "msg_ts", "time_s", "amount", "label"])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("msg_ts") / 3600) * 3600)
    return (
        score_with_rule(good, rule)
        .groupBy("msg_key", hour.alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("risk_level") == HIGH_RISK).alias("high"),
            F.count_if(F.col("risk_level") == MEDIUM_RISK).alias("medium"),
        )
    )


LAG_PARTS = "scored_in bigint, alerts bigint, matched bigint, min_lag bigint, sum_lag bigint, max_lag bigint"


def _append_lag(messages: DataFrame, path: str):
    """Write what one micro-batch of alerts adds to the lag of each scorer batch."""

    def write(alerts: DataFrame, batch_id: int) -> None:
        # Only this stretch of the topic is read, not all of it every time.
        ends = alerts.agg(F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high")).first()
        named = messages.where(F.col("msg_offset").between(F.lit(ends.low), F.lit(ends.high)))
        sent = named.groupBy(*MESSAGE_ID).agg(F.min("msg_ts").alias("msg_ts"))
        lag = F.unix_micros("inserted_at") - F.unix_micros("msg_ts")
        parts = (
            alerts.join(sent, MESSAGE_ID, "left")
            .groupBy(F.col("batch_id").alias("scored_in"))
            .agg(
                F.count(F.lit(1)).alias("alerts"),
                F.count("msg_ts").alias("matched"),
                F.min(lag).alias("min_lag"),
                F.sum(lag).alias("sum_lag"),
                F.max(lag).alias("max_lag"),
            )
        )
        write_batch(parts, path, batch_id)
        record_batch(alerts.sparkSession, path, batch_id, 0, 0)

    return write


def start_alert_lag(alerts: DataFrame, messages: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the lag of each scorer batch current while its ``alerts`` stream in."""
    return (
        alerts.writeStream.foreachBatch(_append_lag(messages, output_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_lag(spark: SparkSession, path: str) -> DataFrame:
    """Alerts of each scorer batch and the seconds between their messages and their insertion.

    An alert without a known message counts in ``alerts`` only.
    """
    parts = read_batches(spark, path, f"{LAG_PARTS}, {BATCH} bigint")
    return parts.groupBy(F.col("scored_in").alias("batch_id")).agg(
        F.sum("alerts").alias("alerts"),
        F.sum("matched").alias("matched"),
        (F.min("min_lag") / 1e6).alias("min_lag_s"),
        (F.sum("sum_lag") / F.nullif(F.sum("matched"), F.lit(0)) / 1e6).alias("avg_lag_s"),
        (F.max("max_lag") / 1e6).alias("max_lag_s"),
    )


def start_totals_stream(
    totals: DataFrame, output_path: str, checkpoint: str, keys: Sequence[str] = (), trigger: dict | None = None
) -> StreamingQuery:
    """Keep the result of a streaming aggregate by ``keys`` current under ``output_path``."""
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(_append_changes(output_path, keys))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_running_count(
    spark: SparkSession, topic: Topic, output_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    return start_totals_stream(running_count(read_stream(spark, topic)), output_path, checkpoint, trigger=trigger)


def start_tier_counts(
    spark: SparkSession,
    topic: Topic,
    output_path: str,
    checkpoint: str,
    rule: RiskRule = DEFAULT_RULE,
    trigger: dict | None = None,
) -> StreamingQuery:
    return start_totals_stream(tier_counts(read_stream(spark, topic), rule), output_path, checkpoint, ["risk_level"], trigger)
