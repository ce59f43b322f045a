"""Idempotent micro-batch output.

A ``foreachBatch`` sink must survive Spark running a batch again after a
failure.  Two layouts make rewrites harmless:

* Data that accumulates (alerts, rejected messages) is written under
  ``batch_id=<n>`` with dynamic partition overwrite, so a retried batch
  replaces exactly its own rows.
* State that only the latest batches need (the monitor's snapshot and views,
  the ledger of alert counts) lives in two alternating slots,
  ``slot=<n mod 2>``, each row tagged with its batch id.  Batch ``n`` reads
  slot ``(n - 1) mod 2`` and rewrites slot ``n mod 2``, so the state stays
  two batches large however long the stream runs, and a retried batch still
  finds its predecessor's state intact.

The ledger (``_batches`` beside the data, hidden from table readers by its
leading underscore) records, per batch, the rows written and the running
total, so new alert ids continue after all earlier batches from one small
read.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.sources.tables import path_exists

BATCH = "batch_id"
SLOT = "slot"
SLOTS = 2


def ledger_path(table_path: str) -> str:
    return os.path.join(table_path, "_batches")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch_id`` partition of ``path``, replacing that partition only."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def write_slot(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the state of ``batch_id`` into its slot of ``path``."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
        .withColumn(SLOT, F.lit(int(batch_id) % SLOTS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SLOT)
        .parquet(path)
    )


def read_slot(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The state written for ``batch_id``, or None when its slot holds no such batch."""
    if batch_id < 0:
        return None
    folder = os.path.join(path, f"{SLOT}={batch_id % SLOTS}")
    if not path_exists(spark, folder):
        return None
    rows = spark.read.parquet(folder)
    if rows.where(F.col(BATCH) == F.lit(int(batch_id))).limit(1).count() == 0:
        return None
    return rows.where(F.col(BATCH) == F.lit(int(batch_id))).drop(BATCH)


def record_batch(spark: SparkSession, table_path: str, batch_id: int, rows: int, before: int) -> None:
    """Note in the ledger that ``batch_id`` wrote ``rows`` rows after ``before`` earlier ones."""
    entry = spark.createDataFrame([(int(rows), int(before + rows))], "rows bigint, total bigint")
    write_slot(entry, ledger_path(table_path), batch_id)


def rows_before(spark: SparkSession, table_path: str, batch_id: int) -> int:
    """Rows written by the batches before ``batch_id``.

    Normally one read of the previous batch's ledger entry.  Without one
    (a table started by other means) the table itself is counted.
    """
    if batch_id == 0:
        return 0
    previous = read_slot(spark, ledger_path(table_path), batch_id - 1)
    if previous is not None:
        return int(previous.first()["total"])
    if not path_exists(spark, table_path):
        return 0
    # Only the partition column is needed, and naming it avoids schema
    # inference, which fails on a table whose batches wrote no files.
    table = spark.read.schema(f"{BATCH} bigint").parquet(table_path)
    return table.where(F.col(BATCH) < F.lit(int(batch_id))).count()


def newest_batch(spark: SparkSession, table_path: str) -> int | None:
    """The newest batch id in the ledger of ``table_path``."""
    ledger = ledger_path(table_path)
    if not path_exists(spark, ledger):
        return None
    top = spark.read.parquet(ledger).agg(F.max(BATCH)).first()[0]
    return None if top is None else int(top)
