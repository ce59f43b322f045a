"""CSV, JSON-report and alert-table readers and writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskflow.sources.tables import ALERT_LOG, METRICS_REPORT, path_exists, read_parquet


def csv_scan(spark: SparkSession, paths: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """Read the first of ``paths`` that exists as CSV with a header.

    With a schema no inference pass runs.  Having none of the paths is an error.
    """
    for path in paths:
        if path_exists(spark, path):
            reader = spark.read.option("header", "true")
            reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
            return reader.csv(path)
    raise FileNotFoundError(f"none of the input paths exists: {list(paths)}")


def csv_sink(df: DataFrame, path: str) -> None:
    """Write with a header, replacing earlier output at ``path``."""
    df.write.mode("overwrite").option("header", "true").csv(path)


def write_metrics_report(report: DataFrame, path: str) -> None:
    """Store one nested JSON record per model, replacing the earlier report.

    A report has one row per model, so it is written as a single file.
    """
    report.coalesce(1).write.mode("overwrite").json(path)


def read_metrics_report(spark: SparkSession, path: str, schema: T.StructType = METRICS_REPORT) -> DataFrame:
    """Read a report with an explicit schema; a missing report reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("multiLine", "false").json(path)


def append_alerts(alerts: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append scored rows to the alert table (created on first write)."""
    writer = alerts.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_alerts(spark: SparkSession, path: str, schema: T.StructType = ALERT_LOG) -> DataFrame:
    """The alert table; a missing table reads as an empty, typed frame."""
    return read_parquet(spark, path, schema, missing_ok=True)
