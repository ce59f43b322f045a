"""Stores keep the former version until a new one is complete; compaction changes no row."""

import os

import pytest
from pyspark.sql import functions as F

from riskflow.sources.versions import newest_version, publish, version
from riskflow.streaming import compaction
from riskflow.streaming.batches import record_batch, write_batch
from riskflow.streaming.compaction import compact_batches, read_batches, replaced_batches

SCHEMA = "alert_id bigint, note string, batch_id bigint"


def test_a_write_that_is_cut_off_leaves_the_former_version(spark, workdir):
    assert newest_version(spark, workdir) is None
    write = lambda n: lambda folder: spark.range(n).write.parquet(folder)
    first = publish(spark, workdir, write(3))

    def cut_off(folder):
        write(5)(folder)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        publish(spark, workdir, cut_off)
    assert newest_version(spark, workdir) == first
    second = publish(spark, workdir, write(7))
    assert (first.number, second.number) == (1, 2)
    assert spark.read.parquet(newest_version(spark, workdir).folder).count() == 7
    assert version(spark, workdir, 1) == first


def _append(spark, table, batches):
    for batch in batches:
        rows = [(10 * batch + i, None if i else " x ") for i in range(batch % 4)]
        write_batch(spark.createDataFrame(rows, "alert_id bigint, note string"), table, batch)
        record_batch(spark, table, batch, len(rows), 0)


def test_compaction_keeps_every_row_once(spark, workdir, monkeypatch):
    table = os.path.join(workdir, "alerts")
    contents = lambda: sorted(map(str, read_batches(spark, table, SCHEMA).collect()))
    assert compact_batches(spark, table, SCHEMA) == 0 and contents() == []
    _append(spark, table, range(6))
    before, reader = contents(), read_batches(spark, table, SCHEMA)
    # Batches 0 and 4 have no rows.  The newest batch may still be written again, so it stays apart.
    assert compact_batches(spark, table, SCHEMA, ["alert_id"]) == 3
    assert contents() == before == sorted(map(str, reader.collect()))
    assert len(replaced_batches(spark, table)) == 3
    assert compact_batches(spark, table, SCHEMA) == 0
    _append(spark, table, range(5, 12))
    before = contents()

    def fail(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(compaction, "folder_bytes", lambda spark, path: fail() if path.endswith("rows") else 1)
        compact_batches(spark, table, SCHEMA)
    assert contents() == before
    assert compact_batches(spark, table, SCHEMA, ["alert_id"], through=11) == 6
    assert contents() == before and len(read_batches(spark, table, SCHEMA).inputFiles()) == 1
    # Plain readers of the table see the same rows.
    assert sorted(map(str, spark.read.schema(SCHEMA).parquet(table).collect())) == before


def test_full_segments_are_not_copied_again(spark, workdir):
    table = os.path.join(workdir, "alerts")
    _append(spark, table, range(4))
    compact_batches(spark, table, SCHEMA, through=3, file_bytes=1)
    files = set(read_batches(spark, table, SCHEMA).inputFiles())
    _append(spark, table, range(4, 8))
    compact_batches(spark, table, SCHEMA, through=7, file_bytes=1)
    assert files < set(read_batches(spark, table, SCHEMA).inputFiles())


def test_newest_row_of_each_key(spark, workdir):
    table = os.path.join(workdir, "totals")
    schema = "key string, n bigint, batch_id bigint"
    for batch, rows in enumerate([[("a", 1), (None, 1)], [("a", 2)], [("b", 5)], [("a", 3), (None, 4)]]):
        write_batch(spark.createDataFrame(rows, "key string, n bigint"), table, batch)
        record_batch(spark, table, batch, 0, 0)
        if batch == 2:
            compact_batches(spark, table, schema, newest_by=["key"])
    newest = read_batches(spark, table, schema, ["key"])
    assert {(r.key, r.n) for r in newest.collect()} == {("a", 3), (None, 4), ("b", 5)}
    assert read_batches(spark, table, schema, ["key"], through=1).where(F.col("key") == "a").first().n == 2
