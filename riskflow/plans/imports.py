"""Transaction files without a key: loading them, and making synthetic ones."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.columns import WIRE_FIELDS, WIRE_TO_COLUMN
from riskflow.operators.ordering import global_sequence
from riskflow.session import run_folder
from riskflow.sources.files import csv_scan, csv_sink
from riskflow.sources.synthetic import generate_transactions
from riskflow.sources.tables import CARD_TXNS, read_table, table_path

CSV_LAYOUT = T.StructType([T.StructField(field, T.DoubleType()) for field in WIRE_FIELDS])


def import_transactions_csv(spark: SparkSession, paths: Sequence[str], tables_dir: str) -> DataFrame:
    """Write the first existing CSV of ``paths`` as the new table ``card_txns`` in ``tables_dir``.

    The columns are ``Time``, ``V1`` to ``V28``, ``Amount`` and ``Class``.  A row's
    ``txn_id`` is the number of its data line, counted from 1 through all files in
    name order, so it is the same however Spark splits them.  Training and replay
    accept ``tables_dir``.
    """
    rows = csv_scan(spark, paths, CSV_LAYOUT)
    values = [F.col(field).alias(WIRE_TO_COLUMN[field]) for field in WIRE_FIELDS if field != "Class"]
    lines = rows.select(
        *values,
        F.col("Class").try_cast("int").alias("label"),
        F.col("_metadata.file_name").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        # Grows along each block of a file.
        F.monotonically_increasing_id().alias("__line"),
    )
    numbered = global_sequence(lines, ["__file", "__block", "__line"], name="txn_id")
    numbered.select(*CARD_TXNS.fieldNames()).write.parquet(table_path(tables_dir, "card_txns"))
    return read_table(spark, tables_dir, "card_txns")


def generate_transactions_csv_job(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """A synthetic history as large and as rich in fraud as the real one, written as
    ``transactions.csv`` and loaded from there."""
    folder = output_folder or run_folder(spark, "generate_transactions_csv")
    path = os.path.join(folder, "transactions.csv")
    history = read_table(spark, tables_dir, "card_txns")
    size = history.agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("frauds")).first()
    rows = generate_transactions(spark, size.rows, frauds=size.frauds) if size.rows else history
    csv_sink(rows.select(*[F.col(column).alias(field) for field, column in WIRE_TO_COLUMN.items()]), path)
    return import_transactions_csv(spark, [path], folder)
