"""The transaction topic: publishing messages and reading them as a stream.

A topic is either Kafka (``format='kafka'``, needs Spark's Kafka connector
on the classpath) or, offline, a folder of Parquet files holding the same
record layout as Kafka's source: ``msg_partition``, ``msg_offset``,
``msg_key``, ``msg_value`` (binary payload) and ``msg_ts``.  Jobs only see
that layout, so the same scoring code runs against either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.sources.tables import TXN_MESSAGES, stream_path


@dataclass(frozen=True)
class Topic:
    """Where messages live.

    ``path`` is the folder (or single Parquet file) of an offline topic;
    ``name`` and ``options`` configure Kafka (``kafka.bootstrap.servers`` etc.).
    ``max_per_trigger`` bounds a micro-batch: files per trigger offline,
    offsets per trigger on Kafka.
    """

    format: str = "parquet"
    path: str | None = None
    name: str = "transactions"
    options: dict[str, str] = field(default_factory=dict)
    max_per_trigger: int | None = None


def as_kafka_records(messages: DataFrame) -> DataFrame:
    """Rename Kafka's source columns to the topic layout."""
    return messages.select(
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"),
    )


def read_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """The topic as a streaming DataFrame, from the earliest message."""
    if topic.format == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .options(**topic.options)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
        )
        if topic.max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(topic.max_per_trigger))
        return as_kafka_records(reader.load())
    reader = spark.readStream.schema(TXN_MESSAGES)
    if topic.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(topic.max_per_trigger))
    return reader.parquet(stream_path(topic.path))


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Everything on the topic now, as a batch DataFrame."""
    if topic.format == "kafka":
        reader = spark.read.format("kafka").options(**topic.options).option("subscribe", topic.name)
        return as_kafka_records(reader.option("startingOffsets", "earliest").load())
    return spark.read.schema(TXN_MESSAGES).parquet(topic.path)


def publish(messages: DataFrame, topic: Topic) -> None:
    """Write messages (the topic layout) to the topic.

    On Kafka each row becomes one message with its key (null for unkeyed) and
    value; the producer's ``kafka.retries`` can be set in the options.
    Offline, the rows are appended to the topic folder.
    """
    if topic.format == "kafka":
        (
            messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .options(**topic.options)
            .option("topic", topic.name)
            .save()
        )
        return
    messages.select(*TXN_MESSAGES.fieldNames()).write.mode("append").parquet(topic.path)
