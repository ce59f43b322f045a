"""Scoring the transaction topic as a stream and appending alerts.

Each micro-batch is decoded once; usable messages are scored (by the rule
or by a model, which may be replaced while the stream runs) and appended to the alert table, rejected ones go to
a quarantine table with their reason.  Alert ids continue after all earlier
batches in arrival order (producer time, partition, offset), and every row
carries its insert time.  The checkpoint plus per-batch overwrite make the
output exactly-once across restarts, and the last partial batch is written
like any other.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskflow.columns import FEATURES, MESSAGE_ID, WIRE_FIELDS, WIRE_TO_COLUMN
from riskflow.functions.codec import RULE_FIELDS
from riskflow.functions.rules import DEFAULT_RULE, RiskRule
from riskflow.operators import validation
from riskflow.operators.messages import REASON, accepted, rejected, with_decoded
from riskflow.operators.models import load_model
from riskflow.operators.ordering import sequenced
from riskflow.operators.scoring import score_with_model, score_with_rule
from riskflow.sources.tables import path_exists
from riskflow.sources.topic import Topic, read_stream
from riskflow.sources.versions import newest_version
from riskflow.functions.clock import utc_now_seconds
from riskflow.streaming.batches import read_slot, record_batch, rows_before, write_batch, write_slot
from riskflow.streaming.compaction import compact_batches, read_batches

ALERT_COLUMNS = [
    "alert_id",
    *MESSAGE_ID,
    "txn_id",
    "time_s",
    "amount",
    "label",
    "prediction",
    "score",
    "risk_level",
    "alert_ts",
    "model",
]
ARRIVAL_ORDER = ["msg_ts", "msg_partition", "msg_offset"]


@dataclass(frozen=True)
class Scorer:
    """How a stream scores: the wire fields it decodes and checks, a function
    from decoded messages to (alerts, rejects), and whether messages without
    all features are rejected too."""

    fields: tuple[str, ...]
    score: Callable[[DataFrame], tuple[DataFrame, DataFrame]]
    needs_features: bool = False

    def for_batch(self, spark: SparkSession, alerts_path: str, batch_id: int) -> Scorer:
        """The scorer of one micro-batch."""
        return self

    def decode(self, batch: DataFrame) -> DataFrame:
        """Decoded messages; the raw payload is kept for rejected rows only,
        the only ones that need it, so a cached batch stays small."""
        columns = [WIRE_TO_COLUMN[f] for f in self.fields if f != "Class"]
        decoded = with_decoded(batch, fields=self.fields)
        if self.needs_features:
            problem = F.coalesce(F.col(REASON), validation.feature_problem(FEATURES))
            decoded = decoded.withColumn(REASON, problem)
        payload = F.when(F.col(REASON).isNotNull(), F.col("msg_value")).alias("msg_value")
        return decoded.select(*MESSAGE_ID, "msg_ts", payload, REASON, *columns, "label")


@dataclass(frozen=True)
class StreamPaths:
    """Alert table, quarantine table and checkpoint of one scoring stream."""

    alerts: str
    quarantine: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "StreamPaths":
        return cls(
            os.path.join(folder, "alerts"),
            os.path.join(folder, "quarantine"),
            os.path.join(folder, "checkpoint"),
        )


def rule_scorer(rule: RiskRule = DEFAULT_RULE) -> Scorer:
    """Scores usable messages with the rule.

    Only ``Time``, ``Amount`` and ``Class`` are decoded and type-checked;
    absent, null or NaN values count as 0.
    """

    def score(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
        good = accepted(decoded)
        unknown = F.lit(None).cast("bigint")
        alerts = score_with_rule(good, rule).withColumns({"txn_id": unknown, "model": unknown})
        return alerts, rejected(decoded, [*MESSAGE_ID, "msg_value", REASON])

    return Scorer(tuple(RULE_FIELDS), score)


def model_scorer(model: PipelineModel, medium: float = 0.5, high: float = 0.8, number: int | None = None) -> Scorer:
    """Scores usable messages with a fitted pipeline.

    A message whose features are absent, null or non-finite is also
    rejected; ``Class`` is never a feature and only labels the alert.
    ``number`` is noted on each alert as its ``model``.
    """

    def score(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
        good = accepted(decoded)
        alerts = score_with_model(model, good, medium, high).withColumn("txn_id", F.lit(None).cast("bigint"))
        return alerts.withColumn("model", F.lit(number).cast("bigint")), rejected(decoded, [*MESSAGE_ID, "msg_value", REASON])

    return Scorer(tuple(WIRE_FIELDS), score, needs_features=True)


class NewestModelScorer:
    """Scores each micro-batch with the newest model saved at ``store`` when it begins.

    The choice is noted before anything is scored, so that a batch that runs again
    after a failure is scored by the same model.
    """

    def __init__(self, store: str, medium: float = 0.5, high: float = 0.8):
        self.store, self.medium, self.high = store, medium, high
        self._loaded: tuple[int, Scorer] | None = None

    def for_batch(self, spark: SparkSession, alerts_path: str, batch_id: int) -> Scorer:
        choices = os.path.join(alerts_path, "_models")
        noted = read_slot(spark, choices, batch_id)
        if noted is not None:
            number = noted.first()["model"]
        else:
            newest = newest_version(spark, self.store)
            number = newest.number if newest else None
            write_slot(spark.createDataFrame([(number,)], "model bigint"), choices, batch_id)
        if self._loaded is None or self._loaded[0] != number:
            self._loaded = number, model_scorer(load_model(self.store, number), self.medium, self.high, number)
        return self._loaded[1]


class AlertBatchSink:
    """``foreachBatch`` function appending one micro-batch of alerts."""

    def __init__(self, paths: StreamPaths, scorer: Scorer | NewestModelScorer):
        self.paths = paths
        self.scorer = scorer

    def _append(self, alerts: DataFrame, batch_id: int, first_id: int) -> None:
        """Number the batch's alerts from ``first_id`` in arrival order and write them."""
        with sequenced(alerts, ARRIVAL_ORDER, name="alert_id", start=first_id) as numbered:
            stamped = numbered.withColumn("alert_ts", utc_now_seconds()).select(*ALERT_COLUMNS)
            write_batch(stamped, self.paths.alerts, batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scorer = self.scorer.for_batch(spark, self.paths.alerts, batch_id)
        # Decoded once and kept for both outputs; a micro-batch is bounded by
        # the trigger's file or offset limit.
        decoded = scorer.decode(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            alerts, rejects = scorer.score(decoded)
            before = rows_before(spark, self.paths.alerts, batch_id)
            rows = alerts.count()
            self._append(alerts, batch_id, before + 1)
            write_batch(rejects, self.paths.quarantine, batch_id)
            record_batch(spark, self.paths.alerts, batch_id, rows, before)
        finally:
            decoded.unpersist()


def start_scoring_stream(
    spark: SparkSession,
    topic: Topic,
    paths: StreamPaths,
    scorer: Scorer | NewestModelScorer,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start scoring ``topic`` from its earliest message into ``paths``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    ``{"availableNow": True}`` processes everything present and stops, while
    ``{"processingTime": "1 second"}`` keeps the job running.
    """
    messages = read_stream(spark, topic)
    return (
        messages.writeStream.foreachBatch(AlertBatchSink(paths, scorer))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


REJECT_SCHEMA = "msg_partition int, msg_offset bigint, msg_value binary, reason string, batch_id bigint"
ALERT_SCHEMA = (
    "alert_id bigint, msg_partition int, msg_offset bigint, txn_id bigint, time_s double, "
    "amount double, label int, prediction int, score double, risk_level string, "
    "alert_ts timestamp_ntz, model bigint, batch_id bigint"
)


def read_stream_rejects(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Messages a scoring stream rejected so far, with their reason."""
    return spark.read.schema(REJECT_SCHEMA).parquet(paths.quarantine) if path_exists(
        spark, paths.quarantine
    ) else spark.createDataFrame([], REJECT_SCHEMA)


def read_stream_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Alerts written so far by a scoring stream (empty and typed before the first batch)."""
    return read_batches(spark, paths.alerts, ALERT_SCHEMA)


def compact_stream_alerts(spark: SparkSession, paths: StreamPaths, through: int | None = None) -> int:
    """Gather the alerts of finished micro-batches in few files, also while the stream runs."""
    return compact_batches(spark, paths.alerts, ALERT_SCHEMA, ["alert_id"], through=through)
