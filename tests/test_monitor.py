"""Monitor views: window boundaries, tie-breaks and a missing log."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from riskflow.operators import monitor
from riskflow.plans import monitoring
from riskflow.sources.tables import ALERT_LOG, read_table

T0 = datetime(2026, 3, 2, 0, 0, 0)


def _alerts(spark, rows):
    return spark.createDataFrame(rows, ALERT_LOG)


def _row(alert_id, seconds, level, score=0.5):
    # A made-up alert row for the test.
    return (alert_id, alert_id, 1.0, 10.0, 1, 1, score, level, T0 + timedelta(seconds=seconds))


def test_old_high_risk_row_stays_out_of_the_window(spark):
    rows = [_row(1, 0, "HIGH RISK", 0.97)] + [_row(i, i, "NORMAL", 0.02) for i in range(2, 12)]
    df = _alerts(spark, rows)
    assert monitor.latest_high_risk(df, k=10, window=10).count() == 0
    assert monitor.latest_high_risk(df, k=10, window=11).count() == 1
    summary = monitor.risk_summary(df, window=10).first()
    assert (summary.total, summary.high, summary.medium) == (10, 0, 0)


def test_equal_times_break_ties_by_larger_id(spark):
    rows = [_row(i, 100, "HIGH RISK") for i in range(1, 6)]
    got = [r.alert_id for r in monitor.latest_alerts(_alerts(spark, rows), 3).collect()]
    assert got == [5, 4, 3]


def test_tier_match_is_exact(spark):
    rows = [_row(1, 1, "High Risk"), _row(2, 2, " MEDIUM RISK"), _row(3, 3, "HIGH RISK"), _row(4, 4, "MEDIUM RISK")]
    s = monitor.risk_summary(_alerts(spark, rows)).first()
    assert (s.total, s.high, s.medium) == (4, 1, 1)


def test_score_series_runs_oldest_to_newest(spark):
    rows = [_row(i, 1000 - i, "NORMAL", i / 100) for i in range(1, 31)]
    got = monitor.score_series(_alerts(spark, rows), 5).collect()
    assert [r.position for r in got] == [0, 1, 2, 3, 4]
    assert [r.alert_id for r in got] == [5, 4, 3, 2, 1]


def test_missing_log_gives_empty_views_and_zero_counts(spark, workdir):
    s = monitoring.risk_summary_job(spark, workdir).first()
    assert (s.total, s.high, s.medium) == (0, 0, 0)
    latest = monitoring.latest_alerts_job(spark, workdir)
    assert latest.count() == 0
    assert latest.schema == ALERT_LOG


def test_newest_alerts_are_merged_in_stages(spark, data_root):
    log = read_table(spark, os.path.join(data_root, "sf0.1"), "alert_log")
    ordered = sorted(log.select("alert_ts", "alert_id").collect(), reverse=True)
    for tasks, stages in ((16, 0), (17, 1), (300, 2)):
        latest = monitor.latest_alerts(log.repartition(tasks), 700)
        assert [r.alert_id for r in latest.collect()] == [r.alert_id for r in ordered[:700]]
        assert latest._jdf.queryExecution().optimizedPlan().toString().count("__place") >= stages
    few = monitor.newest_in_stages(log.repartition(40).withColumn("task", F.spark_partition_id()), 5, 40)
    assert few.count() == 5


def test_a_producer_retry_is_no_replay(spark):
    # Made-up alerts: 2 repeats message (0, 7) after a restart, 3 is a retried message of its own.
    schema = "alert_id bigint, msg_partition int, msg_offset bigint, amount double, alert_ts timestamp_ntz"
    rows = [(1, 0, 7, 5.0, T0), (2, 0, 7, 5.0, T0 + timedelta(hours=1)), (3, 0, 8, 5.0, T0 + timedelta(hours=2))]
    assert [tuple(r) for r in monitoring.replayed_alerts(spark.createDataFrame(rows, schema)).collect()] == [(2, 1)]


def test_summary_counts_replayed_alerts_once(spark, workdir):
    # Made-up log: alert 3 says the same as alert 1.
    rows = [_row(1, 1, "HIGH RISK"), _row(2, 2, "MEDIUM RISK"), (3, *_row(1, 1, "HIGH RISK")[1:8], T0 + timedelta(hours=1))]
    _alerts(spark, rows).write.parquet(os.path.join(workdir, "alert_log.parquet"))
    assert tuple(monitoring.deduplicated_risk_summary_job(spark, workdir).first()) == (2, 1, 1)
