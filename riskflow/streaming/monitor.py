"""The live monitor: views over the newest alerts, kept current as alerts stream in.

The state is a snapshot of the newest ``window`` alerts, which is all any
view needs.  Each micro-batch merges its rows into the previous snapshot and
keeps the newest ``window`` (a top-k: each task keeps its own best rows and
one merge keeps the overall best), then rewrites the three views:

* ``summary``: total, high and medium counts in the window;
* ``high_risk``: the newest ``k`` high-risk alerts in the window;
* ``series``: the newest ``n`` scores in time order.

The snapshot and the views live in two alternating slots (see
``riskflow.streaming.batches``): storage stays two batches large however
long the monitor runs, and a retried batch replaces its own output.  ``trigger={"processingTime": "2 seconds"}``
refreshes the views about every two seconds.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskflow.operators import monitor
from riskflow.sources.tables import ALERT_LOG, stream_path
from riskflow.streaming.batches import newest_batch, read_slot, record_batch, write_slot

SUMMARY_SCHEMA = "total bigint, high bigint, medium bigint"
# How often a running monitor refreshes its views.
REFRESH = {"processingTime": "2 seconds"}


@dataclass(frozen=True)
class MonitorPaths:
    folder: str

    def view(self, name: str) -> str:
        return os.path.join(self.folder, name)

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.folder, "checkpoint")


class MonitorBatchSink:
    """``foreachBatch`` function refreshing the monitor views."""

    def __init__(self, paths: MonitorPaths, window: int = 5000, k: int = 10, n: int = 100):
        self.paths, self.window, self.k, self.n = paths, window, k, n

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*monitor.ALERT_COLUMNS)
        previous = read_slot(spark, self.paths.view("snapshot"), batch_id - 1)
        merged = rows if previous is None else previous.unionByName(rows)
        # A scorer's retried batch writes its alerts again, under the same ids.
        merged = merged.dropDuplicates(["alert_id"])
        write_slot(monitor.latest_alerts(merged, self.window), self.paths.view("snapshot"), batch_id)
        current = read_slot(spark, self.paths.view("snapshot"), batch_id)
        if current is None:
            current = spark.createDataFrame([], ALERT_LOG)
        write_slot(monitor.risk_summary(current, self.window), self.paths.view("summary"), batch_id)
        write_slot(monitor.latest_high_risk(current, self.k, self.window), self.paths.view("high_risk"), batch_id)
        write_slot(monitor.score_series(current, self.n), self.paths.view("series"), batch_id)
        record_batch(spark, self.paths.folder, batch_id, 0, 0)


def start_risk_monitor(
    spark: SparkSession,
    alert_path: str,
    paths: MonitorPaths,
    window: int = 5000,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the monitor over an alert table, which may appear later.

    By default it keeps running and refreshes every two seconds; pass
    ``trigger={"availableNow": True}`` to process what is there and stop.
    """
    # Partition folders are only searched: they may appear after the start.
    reader = spark.readStream.schema(ALERT_LOG).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    alerts = reader.parquet(stream_path(alert_path))
    return (
        alerts.writeStream.foreachBatch(MonitorBatchSink(paths, window))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or REFRESH))
        .start()
    )


def current_view(spark: SparkSession, paths: MonitorPaths, name: str, empty_schema: str) -> DataFrame:
    """The newest committed version of a monitor view (empty and typed before any batch)."""
    last = newest_batch(spark, paths.folder)
    view = None if last is None else read_slot(spark, paths.view(name), last)
    if view is None:
        return spark.createDataFrame([], empty_schema)
    return view


def current_summary(spark: SparkSession, paths: MonitorPaths) -> DataFrame:
    """The current summary row; zeros before any alert has arrived."""
    last = newest_batch(spark, paths.folder)
    view = None if last is None else read_slot(spark, paths.view("summary"), last)
    if view is None:
        return spark.createDataFrame([(0, 0, 0)], SUMMARY_SCHEMA)
    return view.select("total", "high", "medium")
