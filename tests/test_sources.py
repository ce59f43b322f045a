"""Readers and writers: round trips lose nothing, missing inputs behave."""

import os

import pytest
from pyspark.sql import functions as F

from riskflow.plans import messages, transactions
from riskflow.sources.files import csv_scan, csv_sink, read_alerts, read_metrics_report, write_metrics_report
from riskflow.sources.tables import ALERT_LOG, CARD_TXNS, METRICS_REPORT, read_table
from riskflow.sources.topic import Topic, read_batch
from tests.frames import assert_same_rows, spark_rows


def test_csv_round_trip_with_schema(spark, data_root, workdir):
    txns = read_table(spark, os.path.join(data_root, "odd"), "card_txns")
    path = os.path.join(workdir, "txns.csv")
    csv_sink(txns, path)
    back = csv_scan(spark, [os.path.join(workdir, "absent.csv"), path], CARD_TXNS)
    assert_same_rows(spark_rows(back), spark_rows(txns))


def test_csv_scan_without_any_path_fails(spark, workdir):
    with pytest.raises(FileNotFoundError):
        csv_scan(spark, [os.path.join(workdir, "a.csv"), os.path.join(workdir, "b.csv")])


def test_metrics_report_round_trip(spark, workdir):
    rows = [("Random Forest", 0.93, 0.93, 0.94, 0.93, None, (85, 101, 0, 13))]
    report = spark.createDataFrame(rows, METRICS_REPORT)
    path = os.path.join(workdir, "metrics")
    write_metrics_report(report, path)
    write_metrics_report(report, path)
    assert_same_rows(spark_rows(read_metrics_report(spark, path)), spark_rows(report))


def test_missing_alert_table_reads_empty(spark, workdir):
    df = read_alerts(spark, os.path.join(workdir, "nothing"))
    assert df.count() == 0 and df.schema == ALERT_LOG


def test_replay_publishes_every_row_once_in_seeded_order(spark, data_root, workdir):
    tables = os.path.join(data_root, "odd")
    topic = Topic(path=os.path.join(workdir, "topic"))
    sent = messages.replay_transactions(transactions.transactions(spark, tables), topic).collect()
    n = read_table(spark, tables, "card_txns").count()
    assert sorted(r.position for r in sent) == list(range(1, n + 1))
    on_topic = read_batch(spark, topic)
    assert on_topic.count() == n
    assert on_topic.where(F.col("msg_key").isNotNull()).count() == 0
    assert on_topic.select("msg_partition", "msg_offset").distinct().count() == n
    by_position = {r.position: r.value for r in sent}
    for r in on_topic.collect():
        assert by_position[r.msg_offset * 12 + r.msg_partition + 1] == bytes(r.msg_value).decode()
    again = {r.txn_id: r.position for r in messages.replay_transactions(
        transactions.transactions(spark, tables).repartition(5), Topic(path=os.path.join(workdir, "t2"))).collect()}
    assert again == {r.txn_id: r.position for r in sent}


def test_quarantine_writes_clean_and_unfit_tables(spark, data_root, workdir):
    tables = os.path.join(data_root, "odd")
    clean, bad = os.path.join(workdir, "clean"), os.path.join(workdir, "bad")
    unfit = transactions.quarantine_invalid_transactions(spark, tables, clean, bad)
    total = read_table(spark, tables, "card_txns").count()
    assert spark.read.parquet(clean).count() + unfit.count() == total
    assert set(spark.read.parquet(bad).columns) >= {"txn_id", "reason"}
    assert {r.reason for r in unfit.collect()} <= {"missing_feature", "non_finite_feature", "missing_label", "bad_label"}


def test_batch_rule_alerts_append_with_increasing_ids(spark, data_root, workdir):
    tables = os.path.join(data_root, "odd")
    path = os.path.join(workdir, "alerts")
    txns = transactions.transactions(spark, tables)
    transactions.append_rule_alerts(spark, txns, path)
    transactions.append_rule_alerts(spark, txns, path)
    alerts = read_alerts(spark, path)
    n = txns.count()
    assert sorted(r.alert_id for r in alerts.select("alert_id").collect()) == list(range(1, 2 * n + 1))
    assert alerts.where("alert_ts IS NULL").count() == 0
    # The next id comes from the small ledger, which agrees with the table.
    ledger = spark.read.parquet(transactions.id_ledger_path(path))
    assert sorted(r.last_id for r in ledger.collect()) == [n, 2 * n]
    assert transactions.next_alert_id(spark, path) == 2 * n + 1
