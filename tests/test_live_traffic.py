"""Jobs over live traffic: bursts, repaired alerts, retraining and explanations."""

import json
import math
import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from riskflow.columns import FEATURES, MESSAGE_ID, WIRE_FEATURES
from riskflow.operators.models import fit_pipeline, load_model, random_forest, save_model
from riskflow.operators.scoring import score_with_model
from riskflow.operators.validation import finite_features
from riskflow.plans import training
from riskflow.plans.messages import gateway_bursts, reconcile_alerts, repair_alerts
from riskflow.sources.tables import TOPIC_ALERTS, TXN_MESSAGES, read_table
from riskflow.sources.topic import Topic
from riskflow.streaming.scoring import NewestModelScorer, StreamPaths, read_stream_alerts, start_scoring_stream

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_bursts_equal_a_plain_count(spark):
    # Made-up traffic: a busy gateway, one with an empty name, unkeyed and unreadable messages.
    rng = random.Random(10)
    rows = []
    for offset in range(900):
        amount = rng.choice(["1.0", "0.0", "-0.0", "9.99", "NaN", "null", "Infinity", "-1"])
        body = "oops" if rng.random() < 0.03 else f'{{"Time": {rng.randrange(40)}, "Amount": {amount}}}'
        at = T0 + timedelta(seconds=rng.randrange(0, 15_000, rng.choice([1, 600])), microseconds=rng.choice([0, 0, 1]))
        rows.append((0, offset, rng.choice(["busy"] * 6 + ["", None, "Busy"]), body.encode(), at))
    got = {r.msg_offset: (r.earlier, r.same_amount) for r in gateway_bursts(spark.createDataFrame(rows, TXN_MESSAGES)).collect()}
    read = [(o, k, b, t, json.loads(b).get("Amount")) for _, o, k, b, t in rows if b != b"oops"]
    assert set(got) == {r[0] for r in read}
    for offset, key, body, at, amount in read:
        if key is None:
            assert got[offset] == (None, None)
            continue
        window = {b: a for _, k, b, t, a in read if k == key and b != body and timedelta(0) < at - t <= timedelta(hours=1)}
        same = sum(a == amount for a in window.values()) if amount is not None and math.isfinite(amount) else None
        assert got[offset] == (len(window), same)


def test_repair_leaves_one_alert_for_each_scorable_message(spark, data_root, workdir):
    tables = os.path.join(data_root, "odd")
    msgs, alerts = read_table(spark, tables, "txn_messages"), read_table(spark, tables, "topic_alerts")
    removed = os.path.join(workdir, "removed")
    repaired = repair_alerts(msgs, alerts, removed)
    actions = {r.action: r["count"] for r in repaired.groupBy("action").count().collect()}
    gone = spark.read.parquet(removed)
    assert actions["kept"] + actions["unchecked"] + gone.count() == alerts.count()
    assert repaired.select("alert_id").distinct().count() == repaired.count()
    ids = sorted(r.alert_id for r in repaired.where("action = 'added'").collect())
    last = alerts.agg(F.max("alert_id")).first()[0]
    assert ids == list(range(last + 1, last + 1 + len(ids)))
    # A second repair finds nothing to do.
    again = repaired.select("alert_id", F.lit(1).cast("bigint").alias("batch_id"), *MESSAGE_ID, F.lit(T0).alias("inserted_at"))
    findings = {r.finding for r in reconcile_alerts(msgs, again).collect()}
    assert findings <= {"unknown", "untraceable"}
    second = repair_alerts(msgs, spark.createDataFrame(again.collect(), TOPIC_ALERTS), os.path.join(workdir, "again"))
    assert second.where("action = 'added'").count() == spark.read.parquet(os.path.join(workdir, "again")).count() == 0


def test_repair_without_alerts_starts_at_one(spark, workdir):
    body = b'{"Time": 5.0, "Amount": 900.0, "Class": 0.0}'
    msgs = spark.createDataFrame([(0, 1, None, body, T0), (0, 0, None, b"", T0), (1, 0, "g", body, T0 - timedelta(1))], TXN_MESSAGES)
    got = repair_alerts(msgs, spark.createDataFrame([], TOPIC_ALERTS), os.path.join(workdir, "removed"))
    assert sorted((r.alert_id, r.msg_partition, r.action, r.risk_level) for r in got.collect()) == [(1, 1, "added", "MEDIUM RISK"), (2, 0, "added", "MEDIUM RISK")]


@pytest.fixture(scope="module")
def history(spark, data_root):
    rows = finite_features(read_table(spark, os.path.join(data_root, "sf0.1"), "card_txns").where("label in (0, 1)"))
    return rows.where("label = 1 or txn_id % 60 = 0").cache()


def _message(offset, values):
    return (0, offset, None, json.dumps(dict(zip(WIRE_FEATURES, values))).encode(), T0)


def test_a_running_stream_takes_up_the_new_model(spark, history, workdir):
    store, topic = os.path.join(workdir, "forest"), os.path.join(workdir, "topic")
    models = [fit_pipeline(history, random_forest(num_trees=trees, max_depth=3)) for trees in (2, 7)]
    rows = [tuple(r) for r in history.select(*FEATURES).limit(40).collect()]
    messages = spark.createDataFrame([_message(i, r) for i, r in enumerate(rows)], TXN_MESSAGES)
    assert save_model(models[0], store) == 1
    paths = StreamPaths.under(os.path.join(workdir, "scorer"))
    scorer = NewestModelScorer(store)
    query = start_scoring_stream(spark, Topic(path=topic), paths, scorer, {"processingTime": "0 seconds"})
    try:
        for number, part in enumerate([messages.where("msg_offset < 20"), messages.where("msg_offset >= 20")], 1):
            part.coalesce(1).write.mode("append").parquet(topic)
            query.processAllAvailable()
            if number == 1:
                assert save_model(models[1], store) == 2
    finally:
        query.stop()
    got = {r.msg_offset: (r.model, r.score) for r in read_stream_alerts(spark, paths).collect()}
    inputs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], ["i", *FEATURES])
    expected = [{r.i: r.score for r in score_with_model(m, inputs).select("i", "score").collect()} for m in models]
    assert got == {i: (1 if i < 20 else 2, expected[i >= 20][i]) for i in range(40)}
    # A batch that runs again keeps its first model, also in a new process.
    assert NewestModelScorer(store).for_batch(spark, paths.alerts, 0).score(scorer.for_batch(spark, paths.alerts, 0).decode(messages))[0].first().model == 1


def test_a_save_that_is_cut_off_keeps_the_former_model(spark, history, workdir, monkeypatch):
    store = os.path.join(workdir, "forest")
    model = fit_pipeline(history, random_forest(num_trees=2, max_depth=2))
    save_model(model, store)
    writer = type(model.write())
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):

        def half(self, path):
            spark.range(1).write.parquet(os.path.join(path, "metadata"))
            raise KeyboardInterrupt

        patch.setattr(writer, "save", half)
        save_model(model, store)
    assert load_model(store).stages[-1].getNumTrees == 2


def test_retraining_publishes_only_a_better_forest(spark, history, workdir):
    rng = random.Random(11)
    rows = [list(r) for r in history.select(*FEATURES, "label").collect()]
    messages = []
    for offset, (*values, label) in enumerate(rows):
        at = T0 + timedelta(days=rng.randrange(14))
        body = json.dumps(dict(zip(WIRE_FEATURES, values)) | {"Class": float(label)}).encode()
        messages += [(0, 2 * offset, "g", body, at), (0, 2 * offset + 1, "g", body, at)][: rng.choice([1, 1, 2])]
    messages = spark.createDataFrame(messages, TXN_MESSAGES)
    store = os.path.join(workdir, "forest")
    assert training.labelled_traffic(messages).count() == len(rows)
    blind = fit_pipeline(history.withColumn("label", F.lit(0)).unionByName(history.limit(1).withColumn("label", F.lit(1))), random_forest(num_trees=1, max_depth=1))
    for current, published in ((blind, "retrained"), (None, None)):
        current = current or load_model(store)
        result = {r.model: r for r in training.retrain_on_live_traffic(current, history, messages, "2026-03-09 00:00:00", store).collect()}
        assert set(result) == {"current", "retrained"} and sum(r.published for r in result.values()) == 1
        assert result["retrained"].published == (result["retrained"].roc_auc > result["current"].roc_auc)
        assert published is None or result[published].published
    assert result["current"].roc_auc == result["retrained"].roc_auc and result["current"].published


def test_explanations_equal_scoring_with_one_usual_value(spark, history):
    model = fit_pipeline(history, random_forest(num_trees=10, max_depth=4))
    usual = training.usual_values(history)
    valid = history.where("label = 0").toPandas()
    assert usual == {f: valid[f].median() for f in FEATURES}
    rows = score_with_model(model, history.where("label = 1").limit(3)).select("txn_id", "score", *FEATURES)
    found = {}
    for r in training.explain_scores(model, rows, usual, ["txn_id"], k=30).collect():
        found.setdefault(r.txn_id, {})[r["rank"]] = (r.feature, r.effect)
    changed = [(r.txn_id, f, *[usual[f] if f == g else r[g] for g in FEATURES]) for r in rows.collect() for f in FEATURES]
    scores = score_with_model(model, spark.createDataFrame(changed, ["txn_id", "changed", *FEATURES]))
    without = {(r.txn_id, r.changed): r.score for r in scores.select("txn_id", "changed", "score").collect()}
    for r in rows.collect():
        effects = {f: r.score - without[r.txn_id, f] for f in FEATURES}
        order = sorted(FEATURES, key=lambda f: (-effects[f], FEATURES.index(f)))
        assert [found[r.txn_id][i] for i in range(1, 31)] == [(f, effects[f]) for f in order]
