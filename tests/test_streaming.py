"""Stream jobs: same rows as batch, exactly once across restarts."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from riskflow.columns import MESSAGE_ID
from riskflow.operators import monitor
from riskflow.functions.codec import RULE_FIELDS
from riskflow.operators.messages import accepted, decode_messages, with_decoded
from riskflow.operators.models import fit_pipeline, random_forest
from riskflow.operators.scoring import score_with_model, score_with_rule
from riskflow.operators.validation import finite_features
from riskflow.plans import transactions
from riskflow.sources.tables import TOPIC_ALERTS, TXN_MESSAGES, read_table
from riskflow.sources.topic import Topic
from riskflow.streaming import counts, jobs, scoring
from riskflow.streaming import monitor as live
from tests.frames import assert_same_rows, rows_of

SCORED = ["time_s", "amount", "label", "prediction", "score", "risk_level"]


def _topic_files(spark, data_root, folder, parts=6):
    msgs = read_table(spark, os.path.join(data_root, "sf0.01"), "txn_messages")
    chunks = msgs.withColumn("__chunk", F.pmod(F.col("msg_offset"), F.lit(parts)))
    for i in range(parts):
        chunks.where(F.col("__chunk") == i).drop("__chunk").coalesce(1).write.mode("append").parquet(folder)
    return msgs


def _batch_rule_alerts(msgs):
    decoded = accepted(with_decoded(msgs, fields=RULE_FIELDS), [*MESSAGE_ID, "time_s", "amount", "label"])
    return score_with_rule(decoded).select(*MESSAGE_ID, *SCORED)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_rule_scoring_equals_batch_and_numbers_alerts(spark, data_root, workdir):
    topic_dir = os.path.join(workdir, "topic")
    msgs = _topic_files(spark, data_root, topic_dir)
    paths = scoring.StreamPaths.under(os.path.join(workdir, "out"))
    topic = Topic(path=topic_dir, max_per_trigger=2)
    _run(scoring.start_scoring_stream(spark, topic, paths, scoring.rule_scorer()))
    alerts = scoring.read_stream_alerts(spark, paths)
    assert alerts.select("batch_id").distinct().count() == 3
    assert_same_rows(rows_of(alerts.select(*MESSAGE_ID, *SCORED).collect()), rows_of(_batch_rule_alerts(msgs).collect()))
    ids = sorted(r.alert_id for r in alerts.select("alert_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    # Later batches get later ids.
    spans = alerts.groupBy("batch_id").agg(F.min("alert_id").alias("lo"), F.max("alert_id").alias("hi")).orderBy("batch_id").collect()
    assert all(a.hi < b.lo for a, b in zip(spans, spans[1:]))
    rejects = spark.read.parquet(paths.quarantine)
    assert rejects.count() + alerts.count() == msgs.count()


def test_stream_resumes_without_losing_or_repeating(spark, data_root, workdir):
    staging = os.path.join(workdir, "staging")
    msgs = _topic_files(spark, data_root, staging, parts=4)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    topic_dir = os.path.join(workdir, "topic")
    os.makedirs(topic_dir)
    paths = scoring.StreamPaths.under(os.path.join(workdir, "out"))
    topic = Topic(path=topic_dir, max_per_trigger=1)
    for f in files[:2]:
        os.link(os.path.join(staging, f), os.path.join(topic_dir, f))
    _run(scoring.start_scoring_stream(spark, topic, paths, scoring.rule_scorer()))
    first = scoring.read_stream_alerts(spark, paths).count()
    # A restart on the same checkpoint resumes after the committed batches.
    _run(scoring.start_scoring_stream(spark, topic, paths, scoring.rule_scorer()))
    assert scoring.read_stream_alerts(spark, paths).count() == first
    for f in files[2:]:
        os.link(os.path.join(staging, f), os.path.join(topic_dir, f))
    _run(scoring.start_scoring_stream(spark, topic, paths, scoring.rule_scorer()))
    alerts = scoring.read_stream_alerts(spark, paths)
    assert_same_rows(rows_of(alerts.select(*MESSAGE_ID, *SCORED).collect()), rows_of(_batch_rule_alerts(msgs).collect()))
    ids = sorted(r.alert_id for r in alerts.select("alert_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_a_short_stream_writes_every_message(spark, workdir):
    # 25 made-up messages: none may be held back in a partial batch.
    rows = [(0, i, None, f'{{"Time": {i}.0, "Amount": {i * 50}.0, "Class": 0.0}}'.encode(), None) for i in range(25)]
    topic_dir = os.path.join(workdir, "topic")
    spark.createDataFrame(rows, TXN_MESSAGES).coalesce(1).write.parquet(topic_dir)
    paths = scoring.StreamPaths.under(os.path.join(workdir, "out"))
    _run(scoring.start_scoring_stream(spark, Topic(path=topic_dir), paths, scoring.rule_scorer()))
    alerts = scoring.read_stream_alerts(spark, paths)
    assert alerts.count() == 25
    assert alerts.where("risk_level = 'MEDIUM RISK'").count() == 8
    assert alerts.where("alert_ts IS NULL").count() == 0


def test_rule_stream_ignores_bad_feature_fields_but_model_stream_rejects_them(spark, workdir):
    # Made-up messages: a string in a V field only matters to the model scorer.
    bodies = [b'{"Time": 1.0, "V5": "abc", "Amount": 900.0, "Class": 0.0}', b'{"Time": 2.0, "Amount": "9", "Class": 0.0}']
    rows = [(0, i, None, b, None) for i, b in enumerate(bodies)]
    topic_dir = os.path.join(workdir, "topic")
    spark.createDataFrame(rows, TXN_MESSAGES).coalesce(1).write.parquet(topic_dir)
    paths = scoring.StreamPaths.under(os.path.join(workdir, "rule"))
    _run(scoring.start_scoring_stream(spark, Topic(path=topic_dir), paths, scoring.rule_scorer()))
    alerts = scoring.read_stream_alerts(spark, paths).collect()
    assert [(a.msg_offset, a.risk_level) for a in alerts] == [(0, "MEDIUM RISK")]
    rejects = spark.read.parquet(paths.quarantine).collect()
    assert [(r.msg_offset, r.reason) for r in rejects] == [(1, "bad_field_type")]
    assert decode_messages(spark.createDataFrame(rows, TXN_MESSAGES)).count() == 0


def test_running_totals_and_tiers_resume(spark, data_root, workdir):
    staging = os.path.join(workdir, "staging")
    msgs = _topic_files(spark, data_root, staging, parts=3)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    topic_dir = os.path.join(workdir, "topic")
    os.makedirs(topic_dir)
    topic = Topic(path=topic_dir, max_per_trigger=1)
    out, ck = os.path.join(workdir, "totals"), os.path.join(workdir, "ck")
    tiers_out, tiers_ck = os.path.join(workdir, "tiers"), os.path.join(workdir, "ck2")
    for batch in (files[:1], files[1:]):
        for f in batch:
            os.link(os.path.join(staging, f), os.path.join(topic_dir, f))
        _run(counts.start_running_count(spark, topic, out, ck))
        _run(counts.start_tier_counts(spark, topic, tiers_out, tiers_ck))
    totals = counts.current_totals(spark, out, "processed bigint, rejected bigint").first()
    assert totals.processed + totals.rejected == msgs.count()
    decoded = with_decoded(msgs, fields=RULE_FIELDS)
    assert totals.rejected == decoded.where("reason IS NOT NULL").count()
    tiers = {r.risk_level: r.alerts for r in counts.current_totals(spark, tiers_out, "risk_level string, alerts bigint", ["risk_level"]).collect()}
    assert sum(tiers.values()) == totals.processed
    expected = {r.risk_level: r["count"] for r in _batch_rule_alerts(msgs).groupBy("risk_level").count().collect()}
    assert tiers == expected


def test_risk_monitor_stream_matches_batch_views(spark, data_root, workdir):
    log = read_table(spark, os.path.join(data_root, "sf0.01"), "alert_log")
    alert_dir = os.path.join(workdir, "alerts")
    chunked = log.withColumn("__c", F.pmod(F.col("alert_id"), F.lit(4)))
    for i in range(4):
        chunked.where(F.col("__c") == i).drop("__c").coalesce(1).write.mode("append").parquet(alert_dir)
    paths = live.MonitorPaths(os.path.join(workdir, "monitor"))
    _run(live.start_risk_monitor(spark, alert_dir, paths, window=300, trigger={"availableNow": True}, max_files_per_trigger=1))
    got = live.current_summary(spark, paths).first()
    want = monitor.risk_summary(log, 300).first()
    assert tuple(got) == tuple(want)
    high = rows_of(live.current_view(spark, paths, "high_risk", "alert_id bigint").collect())
    assert_same_rows(high, rows_of(monitor.latest_high_risk(log, 10, 300).collect()))
    series = rows_of(live.current_view(spark, paths, "series", "position int").collect())
    assert_same_rows(series, rows_of(monitor.score_series(log, 100).collect()))
    # Four batches ran, but the state keeps only two slots.
    slots = [d for d in os.listdir(paths.view("snapshot")) if d.startswith("slot=")]
    assert sorted(slots) == ["slot=0", "slot=1"]


def test_risk_monitor_waits_for_its_table(spark, data_root, workdir):
    log = read_table(spark, os.path.join(data_root, "sf0.01"), "alert_log")
    table, paths = os.path.join(workdir, "alerts"), live.MonitorPaths(os.path.join(workdir, "monitor"))
    query = live.start_risk_monitor(spark, table, paths, window=300)
    try:
        assert tuple(live.current_summary(spark, paths).first()) == (0, 0, 0)
        log.write.parquet(table)
        query.processAllAvailable()
        assert tuple(live.current_summary(spark, paths).first()) == tuple(monitor.risk_summary(log, 300).first())
    finally:
        query.stop()


def test_replay_then_stream_equals_batch_rule_scoring(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    streamed = rows_of(jobs.replay_then_stream_score_job(spark, tables).collect())
    batch = rows_of(transactions.batch_rule_scoring_job(spark, tables).select(*SCORED).collect())
    assert_same_rows(streamed, batch)


def test_model_stream_matches_batch_model_scoring(spark, data_root, workdir):
    tables = os.path.join(data_root, "sf0.01")
    txns = transactions.transactions(spark, tables).where("label IN (0, 1)").na.drop()
    model = fit_pipeline(txns.where(F.expr("NOT isnan(amount)")), random_forest("label", num_trees=5))
    topic_dir = os.path.join(workdir, "topic")
    msgs = _topic_files(spark, data_root, topic_dir, parts=3)
    paths = scoring.StreamPaths.under(os.path.join(workdir, "out"))
    _run(scoring.start_scoring_stream(spark, Topic(path=topic_dir, max_per_trigger=1), paths, scoring.model_scorer(model)))
    alerts = scoring.read_stream_alerts(spark, paths).select(*MESSAGE_ID, *SCORED)
    usable = finite_features(decode_messages(msgs))
    batch = score_with_model(model, usable).select(*MESSAGE_ID, *SCORED)
    assert_same_rows(rows_of(alerts.collect()), rows_of(batch.collect()))
    rejects = spark.read.parquet(paths.quarantine)
    assert rejects.count() + alerts.count() == msgs.count()
    assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= {
        "not_utf8", "not_json_object", "bad_field_type", "missing_feature", "non_finite_feature"
    }


def test_jobs_continue_in_their_output_folder(spark, data_root, workdir):
    tables = os.path.join(workdir, "tables")
    topic = os.path.join(tables, "txn_messages.parquet")
    msgs = read_table(spark, os.path.join(data_root, "sf0.01"), "txn_messages")
    first = F.pmod("msg_offset", F.lit(3)) == 0
    for part in (msgs.where(first), msgs.where(~first), None):
        if part is not None:
            part.write.mode("append").parquet(topic)
        alerts = jobs.stream_rule_scoring_job(spark, tables, os.path.join(workdir, "alerts"))
        totals = jobs.stream_running_count_job(spark, tables, os.path.join(workdir, "totals")).first()
        tiers = jobs.stream_tier_counts_job(spark, tables, os.path.join(workdir, "tiers"))
        assert totals.processed == alerts.count() == tiers.agg(F.sum("alerts")).first()[0]
    assert totals.processed + totals.rejected == msgs.count()
    assert_same_rows(rows_of(alerts.select(*MESSAGE_ID, *SCORED).collect()), rows_of(_batch_rule_alerts(msgs).collect()))


def test_gateway_hours_and_lag(spark, workdir):
    # Made-up traffic: one gateway in two hours, one unkeyed message, one that cannot be read.
    at = lambda hour, minute: datetime(2026, 3, 2, hour, minute, tzinfo=timezone.utc)
    body = lambda amount, label: f'{{"Time": 1.0, "Amount": {amount}, "Class": {label}}}'.encode()
    rows = [
        (0, 0, "g", body(5.0, 1.0), at(1, 59)),
        (0, 1, "g", body(900.0, 0.0), at(1, 0)),
        (0, 2, "g", body(5.0, 0.0), at(2, 0)),
        (0, 3, None, body(5.0, 0.0), at(2, 5)),
        (0, 4, "g", b"oops", at(2, 5)),
    ]
    spark.createDataFrame(rows, TXN_MESSAGES).write.parquet(os.path.join(workdir, "txn_messages.parquet"))
    hours = jobs.stream_gateway_hourly_risk_job(spark, workdir)
    epoch = F.unix_seconds("hour") - int(at(0, 0).timestamp())
    found = hours.select("msg_key", (epoch / 3600).cast("int"), "messages", "high", "medium").collect()
    assert {tuple(r) for r in found} == {("g", 1, 2, 1, 1), ("g", 2, 1, 0, 0), (None, 2, 1, 0, 0)}
    alerts = [(1, 4, 0, 0, at(2, 0)), (2, 4, 0, 1, at(1, 2)), (3, 4, None, 1, at(1, 2)), (4, 5, 9, 9, at(1, 2))]
    spark.createDataFrame(alerts, TOPIC_ALERTS).write.parquet(os.path.join(workdir, "topic_alerts.parquet"))
    folder = os.path.join(workdir, "lag")
    for _ in range(2):
        lag = jobs.stream_alert_latency_job(spark, workdir, folder).collect()
        assert {tuple(r) for r in lag} == {(4, 3, 2, 60.0, 90.0, 120.0), (5, 1, 0, None, None, None)}


def test_monitor_follows_the_scorer_alert_table(spark, data_root, workdir):
    topic_dir = os.path.join(workdir, "topic")
    _topic_files(spark, data_root, topic_dir, parts=3)
    paths = scoring.StreamPaths.under(os.path.join(workdir, "scorer"))
    _run(scoring.start_scoring_stream(spark, Topic(path=topic_dir, max_per_trigger=1), paths, scoring.rule_scorer()))
    view = live.MonitorPaths(os.path.join(workdir, "monitor"))
    _run(live.start_risk_monitor(spark, paths.alerts, view, window=500, trigger={"availableNow": True}))
    alerts = scoring.read_stream_alerts(spark, paths)
    assert tuple(live.current_summary(spark, view).first()) == tuple(monitor.risk_summary(alerts, 500).first())


@pytest.mark.parametrize(
    "bodies",
    [
        # Made-up topics: only unusable payloads, then only usable ones.
        [b"{oops", b"null", b""],
        [b'{"Time": 1.0, "Amount": 5.0, "Class": 0.0}', b'{"Time": 2.0, "Amount": 900.0, "Class": 1.0}'],
    ],
    ids=["all_rejected", "none_rejected"],
)
def test_batches_with_an_empty_output(spark, workdir, bodies):
    rows = [(0, i, None, b, None) for i, b in enumerate(bodies)]
    topic_dir = os.path.join(workdir, "topic")
    spark.createDataFrame(rows, TXN_MESSAGES).coalesce(1).write.parquet(topic_dir)
    paths = scoring.StreamPaths.under(os.path.join(workdir, "out"))
    _run(scoring.start_scoring_stream(spark, Topic(path=topic_dir), paths, scoring.rule_scorer()))
    alerts = scoring.read_stream_alerts(spark, paths)
    rejects = scoring.read_stream_rejects(spark, paths)
    assert alerts.count() + rejects.count() == len(bodies)


def test_stream_jobs_on_the_odd_tables_agree_with_batch(spark, data_root):
    tables = os.path.join(data_root, "odd")
    msgs = read_table(spark, tables, "txn_messages")
    streamed = rows_of(jobs.stream_rule_scoring_job(spark, tables).collect())
    assert_same_rows(streamed, rows_of(_batch_rule_alerts(msgs).collect()))
    totals = jobs.stream_running_count_job(spark, tables).first()
    assert totals.processed == len(streamed)
    assert totals.processed + totals.rejected == msgs.count()
    summary = jobs.stream_risk_monitor_job(spark, tables).first()
    assert tuple(summary) == tuple(monitor.risk_summary(read_table(spark, tables, "alert_log")).first())


def test_alert_count_without_a_ledger_entry(spark, workdir):
    from riskflow.streaming.batches import rows_before, write_batch

    path = os.path.join(workdir, "alerts")
    df = spark.createDataFrame([(i,) for i in range(7)], "alert_id bigint")
    write_batch(df, path, 0)
    write_batch(df.limit(3), path, 1)
    assert rows_before(spark, path, 2) == 10
    assert rows_before(spark, os.path.join(workdir, "absent"), 5) == 0
