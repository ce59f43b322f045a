"""Tables of many micro-batches, read from few files.

A stream appends one folder for each micro-batch.  :func:`compact_batches` copies
finished batches into segments of large files and publishes a manifest that says
which segments there are and up to which batch they reach.  :func:`read_batches` takes
the segments of the newest manifest and all later batches, so every row is read once
at any moment: a batch appended meanwhile is later than the manifest, and without its
manifest a compaction does not count.  Only segments that are not full yet are copied
again.

The replaced batch folders are kept, because a reader may still use them and because
plain Parquet readers see the whole table in them.  :func:`replaced_batches` lists them for whoever cleans up.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.sources.tables import folder_bytes, list_names, path_exists
from riskflow.sources.versions import newest_version, publish
from riskflow.streaming.batches import BATCH, newest_batch

FILE_BYTES = 256 << 20
_MANIFEST = "segment string, last_batch bigint, bytes bigint"


def _store(table: str) -> str:
    # Readers of the table pass by folders with a leading underscore.
    return os.path.join(table, "_segments")


def _segments(spark: SparkSession, table: str) -> list:
    """The segments in use, oldest first."""
    manifest = newest_version(spark, _store(table))
    if manifest is None:
        return []
    return sorted(spark.read.schema(_MANIFEST).json(os.path.join(manifest.folder, "manifest")).collect(), key=lambda s: s.last_batch)


def _rows(table: str, segment: str) -> str:
    return os.path.join(_store(table), "versions", segment, "rows")


def _batches(spark: SparkSession, table: str, after: int) -> list[int]:
    found = (int(name.split("=")[1]) for name in list_names(spark, table) if name.startswith(f"{BATCH}="))
    return sorted(batch for batch in found if batch > after)


def _read(spark: SparkSession, table: str, schema: str, segments: Sequence[str], batches: Sequence[int]) -> DataFrame:
    parts = [spark.read.schema(schema).parquet(*[_rows(table, s) for s in segments])] if segments else []
    if batches:
        folders = [os.path.join(table, f"{BATCH}={batch}") for batch in batches]
        parts.append(spark.read.schema(schema).option("basePath", table).parquet(*folders))
    if not parts:
        return spark.createDataFrame([], schema)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _newest(rows: DataFrame, keys: Sequence[str] | None) -> DataFrame:
    """The row of the latest batch for each key; all rows without ``keys``."""
    if keys is None:
        return rows
    latest = F.max_by(F.struct(*[F.col(c) for c in rows.columns]), BATCH).alias("row")
    return rows.groupBy(*keys).agg(latest).where("row is not null").select("row.*")


def read_batches(
    spark: SparkSession, table: str, schema: str, newest_by: Sequence[str] | None = None, through: int | None = None
) -> DataFrame:
    """The rows of all batches, up to ``through`` if given (``schema`` names ``batch_id`` last).

    With ``newest_by``, a row replaces those of earlier batches with the same key.
    """
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    segments = _segments(spark, table)
    if segments or through is not None:
        batches = _batches(spark, table, segments[-1].last_batch if segments else -1)
        rows = _read(spark, table, schema, [s.segment for s in segments], [b for b in batches if through is None or b <= through])
    else:
        rows = spark.read.schema(schema).parquet(table)
    return _newest(rows, newest_by)


def compact_batches(
    spark: SparkSession,
    table: str,
    schema: str,
    order_by: Sequence[str] = (),
    newest_by: Sequence[str] | None = None,
    through: int | None = None,
    file_bytes: int = FILE_BYTES,
) -> int:
    """Copy finished batches into segments; return how many batches there were.

    By default the newest batch is left out, since its stream may still write it again.
    With ``newest_by``, only the newest row of each key is kept.
    """
    if through is None:
        last = newest_batch(spark, table)
        through = -1 if last is None else last - 1
    segments = _segments(spark, table)
    batches = [b for b in _batches(spark, table, segments[-1].last_batch if segments else -1) if b <= through]
    if not batches:
        return 0
    kept = [s for s in segments if newest_by is None and s.bytes >= file_bytes]
    merged = [s for s in segments if s not in kept]
    rows = _newest(_read(spark, table, schema, [s.segment for s in merged], batches), newest_by)
    size = sum(s.bytes for s in merged) + sum(folder_bytes(spark, os.path.join(table, f"{BATCH}={b}")) for b in batches)
    files = max(1, math.ceil(size / file_bytes))
    rows = rows.repartitionByRange(files, *order_by) if order_by and files > 1 else rows.repartition(files)

    def write(folder: str) -> None:
        written = os.path.join(folder, "rows")
        (rows.sortWithinPartitions(*order_by) if order_by else rows).write.parquet(written)
        entries = [(s.segment, s.last_batch, s.bytes) for s in kept]
        entries.append((os.path.basename(folder), batches[-1], folder_bytes(spark, written)))
        spark.createDataFrame(entries, _MANIFEST).coalesce(1).write.json(os.path.join(folder, "manifest"))

    publish(spark, _store(table), write)
    return len(batches)


def replaced_batches(spark: SparkSession, table: str) -> list[str]:
    """Batch folders whose rows the segments hold as well."""
    segments = _segments(spark, table)
    last = segments[-1].last_batch if segments else -1
    return [os.path.join(table, f"{BATCH}={b}") for b in _batches(spark, table, -1) if b <= last]
