"""Explicit schemas and readers for the tables the jobs consume.

Every reader passes its schema, so no job pays for an inference pass and a
file with drifted types fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskflow.columns import FEATURES

CARD_TXNS = T.StructType(
    [T.StructField("txn_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
    + [T.StructField("label", T.IntegerType())]
)

TXN_MESSAGES = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("msg_ts", T.TimestampType()),
    ]
)

ALERT_LOG = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("time_s", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("alert_ts", T.TimestampNTZType()),
    ]
)

# Alerts of the stream scorer with the message and the micro-batch they came from.
TOPIC_ALERTS = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("inserted_at", T.TimestampType()),
    ]
)

TXN_SCORES = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
    ]
)

CONFUSION = T.StructType(
    [T.StructField(k, T.LongType()) for k in ("TP", "TN", "FP", "FN")]
)

# One record per model, as the training job writes it.
METRICS_REPORT = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("f1_score", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("confusion_matrix", CONFUSION),
    ]
)

# History of training reports: the report plus the run it came from.
MODEL_RUNS = T.StructType(
    [T.StructField("run_id", T.LongType())]
    + list(METRICS_REPORT.fields)
    + [T.StructField("trained_at", T.TimestampType())]
)

SCHEMAS = {
    "card_txns": CARD_TXNS,
    "txn_messages": TXN_MESSAGES,
    "alert_log": ALERT_LOG,
    "topic_alerts": TOPIC_ALERTS,
    "txn_scores": TXN_SCORES,
    "model_runs": MODEL_RUNS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<name>.parquet`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Size of all files under ``folder``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def read_parquet(
    spark: SparkSession, path: str, schema: T.StructType, missing_ok: bool = False
) -> DataFrame:
    """Read Parquet with an explicit schema.

    With ``missing_ok`` an absent table reads as an empty frame of that
    schema; any other error still propagates.
    """
    if missing_ok and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_table(
    spark: SparkSession, tables_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its schema."""
    return read_parquet(spark, table_path(tables_dir, name), SCHEMAS[name], missing_ok)


def stream_path(path: str) -> str:
    """A path a file stream source accepts.

    A glob that matches only ``path``: unlike a plain path, it may name a single
    file, or a folder that does not exist yet.
    """
    head, tail = os.path.split(path.rstrip("/"))
    return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")
