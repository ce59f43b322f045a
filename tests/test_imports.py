"""Transaction files without a key: numbering, odd values, and use by other jobs."""

import os

import pytest
from pyspark.sql import functions as F

from riskflow.columns import WIRE_FIELDS, WIRE_TO_COLUMN
from riskflow.plans import messages, training
from riskflow.plans.imports import import_transactions_csv
from riskflow.session import clear_scratch
from riskflow.sources.files import csv_sink
from riskflow.sources.tables import read_table
from tests.frames import assert_same_rows, rows_of


def _line(time, amount="1.5", label="0"):
    return ",".join([time, *["0.25"] * 28, amount, label]) + "\n"


def test_lines_are_numbered_through_all_files(spark, workdir):
    # Made-up lines in two files, the larger one last; small blocks split it.
    folder, header = os.path.join(workdir, "csv"), ",".join(WIRE_FIELDS) + "\n"
    os.mkdir(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write(header + _line("0", "", "1.0") + _line("1", "NaN", ""))
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write(header + "".join(_line(str(i)) for i in range(2, 500)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = import_transactions_csv(spark, [os.path.join(workdir, "absent"), folder], workdir).orderBy("txn_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.txn_id, r.time_s) for r in rows] == [(i + 1, float(i)) for i in range(500)]
    assert (rows[0].amount, rows[0].label) == (None, 1)
    assert rows[1].amount != rows[1].amount and rows[1].label is None


def test_a_missing_file_is_an_error(spark, workdir):
    with pytest.raises(FileNotFoundError):
        import_transactions_csv(spark, [os.path.join(workdir, "absent")], workdir)


def test_imported_table_trains_and_replays(spark, data_root, workdir):
    txns = read_table(spark, os.path.join(data_root, "sf0.01"), "card_txns").orderBy("txn_id")
    path = os.path.join(workdir, "t.csv")
    csv_sink(txns.select(*[F.col(c).alias(f) for f, c in WIRE_TO_COLUMN.items()]), path)
    table = import_transactions_csv(spark, [path], workdir)
    assert_same_rows(rows_of(table.drop("txn_id").collect()), rows_of(txns.drop("txn_id").collect()))
    assert training.train_fraud_models_job(spark, workdir).count() == 2
    sent = messages.replay_transactions_job(spark, workdir)
    assert sent.count() == txns.count()
    clear_scratch(spark)
    assert not [d for d in os.listdir(spark.conf.get("spark.checkpoint.dir")) if d.startswith("ordered-")]
