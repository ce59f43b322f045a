"""Jobs over the transaction topic: decoding, rejects, arrival order and replay."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.functions.random import DEFAULT_SEED
from riskflow.columns import MESSAGE_ID
from riskflow.functions.codec import RULE_FIELDS
from riskflow.operators.messages import REASON, accepted, decode_messages, encode_messages, malformed_messages, with_decoded
from riskflow.operators.groups import join_to_groups
from riskflow.operators.ordering import global_sequence, seeded_shuffle
from riskflow.operators.scoring import score_with_rule
from riskflow.plans.transactions import transactions
from riskflow.session import run_folder, scratch_folder
from riskflow.sources.tables import read_table
from riskflow.sources.topic import Topic, publish


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_messages")


def decode_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transaction rows of every decodable message, keyed by partition and offset."""
    return decode_messages(messages(spark, tables_dir))


def quarantine_malformed_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be decoded, with the raw payload and the reason."""
    return malformed_messages(messages(spark, tables_dir))


def sequence_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free sequence numbers in arrival order (producer time, partition, offset)."""
    ids = messages(spark, tables_dir).select("msg_partition", "msg_offset", "msg_ts")
    numbered = global_sequence(ids, ["msg_ts", "msg_partition", "msg_offset"], name="seq")
    return numbered.select("msg_partition", "msg_offset", "seq")


def replay_transactions(
    txns: DataFrame, topic: Topic, seed: int = DEFAULT_SEED, topic_partitions: int = 12
) -> DataFrame:
    """Publish every transaction as one unkeyed JSON message in a seeded random order.

    Position p (1..n) is the publish order; offline the message lands on
    partition (p - 1) mod ``topic_partitions`` at offset (p - 1) div
    ``topic_partitions``, the round-robin spread of unkeyed messages.
    Producer times follow the position by a microsecond each, so the arrival
    order is the publish order.  Returns (txn_id, position, value).
    """
    bodies = encode_messages(txns)
    ordered = seeded_shuffle(bodies, "txn_id", seed)
    slot = F.col("position") - F.lit(1)
    records = ordered.select(
        "txn_id",
        "position",
        "value",
        F.pmod(slot, F.lit(topic_partitions)).cast("int").alias("msg_partition"),
        F.floor(slot / F.lit(topic_partitions)).cast("bigint").alias("msg_offset"),
        F.lit(None).cast("string").alias("msg_key"),
        F.encode(F.col("value"), "UTF-8").alias("msg_value"),
        F.timestamp_micros(F.unix_micros(F.current_timestamp()) + F.col("position")).alias("msg_ts"),
    )
    publish(records, topic)
    return records.select("txn_id", "position", "value")


def replay_transactions_job(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Replay the history onto a topic (offline: a new folder) and list what was sent."""
    target = topic or Topic(path=os.path.join(run_folder(spark, "replay"), "topic"))
    # The ordering is checkpointed inside the shuffle, so returning the
    # published rows re-reads it instead of redoing the sort.
    return replay_transactions(transactions(spark, tables_dir), target)


def reconcile_alerts(msgs: DataFrame, alerts: DataFrame) -> DataFrame:
    """Messages and alerts that do not belong together one to one.

    ``finding`` is ``lost`` (an accepted message without an alert), ``repeated``
    (with several), ``unexpected`` (a rejected message with any), ``unknown``
    (alerts of a message that does not exist) or ``untraceable`` (one row for all
    alerts without partition or offset).  Both tables are added up by message in
    one aggregation, so a message with very many alerts costs no more.
    """
    usable = F.col(REASON).isNull().alias("usable")
    sent = with_decoded(msgs, fields=RULE_FIELDS).select(*MESSAGE_ID, usable, F.lit(0).alias("alerts"))
    traced = F.col("msg_partition").isNotNull() & F.col("msg_offset").isNotNull()
    ids = [F.when(traced, F.col(c)).alias(c) for c in MESSAGE_ID]
    raised = alerts.select(*ids, F.lit(None).cast("boolean").alias("usable"), F.lit(1).alias("alerts"))
    both = sent.unionByName(raised).groupBy(*MESSAGE_ID).agg(F.max("usable").alias("usable"), F.sum("alerts").alias("alerts"))
    finding = (
        F.when(F.col("msg_partition").isNull(), "untraceable")
        .when(F.col("usable").isNull(), "unknown")
        .when(F.col("usable") & (F.col("alerts") == 0), "lost")
        .when(F.col("usable") & (F.col("alerts") > 1), "repeated")
        .when(~F.col("usable") & (F.col("alerts") > 0), "unexpected")
    )
    return both.select(*MESSAGE_ID, finding.alias("finding"), "alerts").where("finding is not null")


def reconcile_alerts_with_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost, repeated, unexpected and untraceable alerts of the stream scorer."""
    return reconcile_alerts(messages(spark, tables_dir), read_table(spark, tables_dir, "topic_alerts"))


def repair_alerts(msgs: DataFrame, alerts: DataFrame, quarantine_path: str) -> DataFrame:
    """The stream scorer's alerts with exactly one for each accepted message.

    Of a message's alerts the one with the smallest ``alert_id`` is ``kept``; a message
    without one gets it ``added``, numbered after the largest id in arrival order.
    Alerts without a message in the topic stay ``unchecked``.  The alerts taken out, further
    ones of an accepted message (``repeated``) and all of a rejected one
    (``unexpected``), go to ``quarantine_path`` with their ``finding``.
    """
    spark = msgs.sparkSession
    decoded = with_decoded(msgs, fields=RULE_FIELDS).select(*MESSAGE_ID, "msg_ts", REASON, "time_s", "amount", "label")
    scored = F.struct("prediction", "score", "risk_level")
    nothing = {"alert_id": "bigint", "usable": "boolean", "msg_ts": "timestamp", "scored": "struct<prediction:int,score:double,risk_level:string>"}
    absent = lambda name: F.lit(None).cast(nothing[name]).alias(name)
    sent = score_with_rule(decoded).select(*MESSAGE_ID, absent("alert_id"), F.col(REASON).isNull().alias("usable"), "msg_ts", scored.alias("scored"))
    traced = F.col("msg_partition").isNotNull() & F.col("msg_offset").isNotNull()
    raised = alerts.where(traced).select(*MESSAGE_ID, "alert_id", absent("usable"), absent("msg_ts"), absent("scored"))
    both = sent.unionByName(raised).groupBy(*MESSAGE_ID).agg(
        F.min("alert_id").alias("first"),
        F.count("alert_id").alias("alerts"),
        *[F.max(c).alias(c) for c in ("usable", "msg_ts", "scored")],
    )
    folder = scratch_folder(spark, "message-alerts")
    both.write.parquet(folder)
    both = spark.read.parquet(folder)
    judged = join_to_groups(alerts.where(traced), both.where("alerts > 0"), MESSAGE_ID, "alerts", ["alert_id"])
    finding = F.when(F.col("usable") & (F.col("alert_id") != F.col("first")), "repeated").when(~F.col("usable"), "unexpected")
    judged = judged.withColumn("finding", finding)
    judged.where("finding is not null").select(*alerts.columns, "finding").write.mode("overwrite").parquet(quarantine_path)
    columns = ["alert_id", *MESSAGE_ID, "action", "scored.*"]
    known = F.when(F.col("usable").isNull(), "unchecked").otherwise("kept")
    stay = judged.where("finding is null").withColumn("action", known).select(*columns)
    loose = alerts.where(~traced).withColumns({"action": F.lit("unchecked"), "scored": absent("scored")}).select(*columns)
    last = alerts.agg(F.coalesce(F.max("alert_id"), F.lit(0))).first()[0]
    lost = both.where("usable and alerts = 0").withColumn("action", F.lit("added"))
    added = global_sequence(lost, ["msg_ts", *MESSAGE_ID], name="alert_id", start=last + 1)
    return stay.unionByName(loose).unionByName(added.select(*columns))


def repair_live_alerts_job(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """The live alerts after crashes and restarts, brought back to one for each scorable message."""
    folder = output_folder or run_folder(spark, "repair_live_alerts")
    alerts = read_table(spark, tables_dir, "topic_alerts")
    return repair_alerts(messages(spark, tables_dir), alerts, os.path.join(folder, "removed"))


BURST_SECONDS = 3600


def gateway_bursts(msgs: DataFrame, seconds: int = BURST_SECONDS) -> DataFrame:
    """What each decoded message's gateway sent in the ``seconds`` before it.

    ``earlier`` counts transactions, ``same_amount`` those of the same amount; one sent
    again counts once, and not at all if it is the message itself.  Both are null for
    an unkeyed message, and ``same_amount`` for one without a finite amount.

    A gateway's traffic is cut into periods of ``seconds``, each seen together with
    the one before, so a busy gateway spreads over many tasks.  A transaction enters
    a count with its first message and leaves it with its last, which makes every
    count a difference of two running sums.
    """
    span = seconds * 1_000_000
    payload = F.sha2("msg_value", 256).alias("payload")
    decoded = with_decoded(msgs).select(*MESSAGE_ID, "msg_key", F.unix_micros("msg_ts").alias("at"), "amount", payload, REASON)
    decoded = accepted(decoded)
    keyed = decoded.where("msg_key is not null").withColumn("own", F.floor(F.col("at") / span))
    seen = keyed.withColumn("period", F.explode(F.array("own", F.col("own") + 1))).repartition("msg_key", "period")
    group = ["msg_key", "period"]
    same = Window.partitionBy(*group, "payload").orderBy("at", *MESSAGE_ID)
    before = Window.partitionBy(*group, "payload").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = lambda gap: (F.coalesce(gap, F.lit(span + 1)) <= span).cast("int")
    seen = seen.select(
        "*",
        (1 - within(F.col("at") - F.lag("at").over(same))).alias("enters"),
        (1 - within(F.lead("at").over(same) - F.col("at"))).alias("leaves"),
        within(F.col("at") - F.max("at").over(before)).alias("itself"),
        # Equal amounts share a partition; 0.0 and -0.0 are equal.
        (F.col("amount") + 0.0).alias("value"),
    )

    def count(*keys: str) -> Column:
        order = Window.partitionBy(*keys).orderBy("at")
        entered = F.sum("enters").over(order.rangeBetween(Window.unboundedPreceding, -1))
        left = F.sum("leaves").over(order.rangeBetween(Window.unboundedPreceding, -span - 1))
        return (F.coalesce(entered, F.lit(0)) - F.coalesce(left, F.lit(0)) - F.col("itself")).cast("bigint")

    counted = seen.withColumn("earlier", count(*group)).withColumn("same_amount", count(*group, "value")).where("period = own")
    finite = F.abs("amount") < float("inf")
    columns = [*MESSAGE_ID, "msg_key"]
    unkeyed = decoded.where("msg_key is null").select(*columns, *[F.lit(None).cast("bigint").alias(c) for c in ("earlier", "same_amount")])
    return counted.select(*columns, "earlier", F.when(finite, F.col("same_amount")).alias("same_amount")).unionByName(unkeyed)


def gateway_burst_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each live transaction's gateway sent in the hour before, a sign of card testing."""
    return gateway_bursts(messages(spark, tables_dir))


# DuckDB twin over a view named txn_messages.
SEQUENCE_MESSAGES_SQL = """
SELECT msg_partition, msg_offset,
       CAST(row_number() OVER (ORDER BY msg_ts, msg_partition, msg_offset) AS BIGINT) AS seq
FROM txn_messages
"""


def gateway_message_stats(msgs: DataFrame) -> DataFrame:
    """Traffic per sending gateway: messages, rejected messages (by the rule
    scorer's checks), fraud-labelled messages and the first and last producer
    time.  Unkeyed messages form the group whose ``msg_key`` is null.

    One aggregation with map-side partial counts, so a gateway carrying a
    large share of the traffic costs no more than any other.
    """
    decoded = with_decoded(msgs, fields=RULE_FIELDS).select("msg_key", "msg_ts", REASON, "label")
    return decoded.groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col(REASON).isNotNull()).alias("rejected"),
        F.count_if(F.col("label") == 1).alias("fraud"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )


def gateway_message_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-gateway message, reject and fraud counts of the topic."""
    return gateway_message_stats(messages(spark, tables_dir))


def producer_retries(msgs: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Messages that repeat an earlier message's key and payload: producer retries.

    The original of a (key, payload) group is its earliest message by
    producer time, then partition, then offset; every other message of the
    group is a retry and is listed with the original's partition and offset.
    Groups are keyed by a SHA-256 digest of the payload.  Originals come from
    a partial aggregation; the join back divides large groups into
    ``rows_per_task`` (see ``operators.groups``).
    """
    keyed = msgs.select(
        "msg_partition",
        "msg_offset",
        "msg_ts",
        "msg_key",
        F.sha2(F.col("msg_value"), 256).alias("__digest"),
    )
    first = (
        keyed.groupBy("msg_key", "__digest")
        .agg(
            F.min(F.struct("msg_ts", "msg_partition", "msg_offset")).alias("__first"),
            F.count(F.lit(1)).alias("__copies"),
        )
        .where(F.col("__copies") > 1)
    )
    joined = join_to_groups(keyed, first, ["msg_key", "__digest"], "__copies", MESSAGE_ID, rows_per_task)
    is_retry = (F.col("msg_partition") != F.col("__first.msg_partition")) | (
        F.col("msg_offset") != F.col("__first.msg_offset")
    )
    return joined.where(is_retry).select(
        "msg_partition",
        "msg_offset",
        "msg_key",
        F.col("__first.msg_partition").alias("original_partition"),
        F.col("__first.msg_offset").alias("original_offset"),
    )


def producer_retries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retried messages of the topic with the message each one repeats."""
    return producer_retries(messages(spark, tables_dir))


# DuckDB twin over a view named txn_messages.
PRODUCER_RETRIES_SQL = """
WITH k AS (SELECT msg_partition, msg_offset, msg_ts, msg_key, sha256(msg_value) AS d FROM txn_messages),
r AS (SELECT *, row_number() OVER (PARTITION BY msg_key, d ORDER BY msg_ts, msg_partition, msg_offset) AS rn,
             first_value(msg_partition) OVER (PARTITION BY msg_key, d ORDER BY msg_ts, msg_partition, msg_offset) AS fp,
             first_value(msg_offset) OVER (PARTITION BY msg_key, d ORDER BY msg_ts, msg_partition, msg_offset) AS fo
      FROM k)
SELECT msg_partition, msg_offset, msg_key, fp AS original_partition, fo AS original_offset FROM r WHERE rn > 1
"""
