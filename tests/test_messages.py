"""Message decoding and encoding against a plain-Python model of the rules."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskflow.columns import FEATURES, WIRE_FIELDS
from riskflow.functions.codec import RULE_FIELDS
from riskflow.operators.messages import decode_messages, encode_messages, malformed_messages, with_decoded
from riskflow.plans.messages import gateway_message_stats, reconcile_alerts, replay_transactions, sequence_messages_job
from riskflow.sources.tables import TXN_MESSAGES, read_table
from riskflow.sources.topic import Topic

FIELD_TO_COLUMN = dict(zip(WIRE_FIELDS, [*FEATURES, "label"]))


def python_decode(payload: bytes):
    """(reason, values) following the decoding rules, with Python's json module."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json_object", None
    if not isinstance(obj, dict):
        return "not_json_object", None
    for f in WIRE_FIELDS:
        v = obj.get(f)
        if f in obj and v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return "bad_field_type", None
    values = {}
    for f in WIRE_FIELDS[:-1]:
        v = obj.get(f)
        values[FIELD_TO_COLUMN[f]] = None if v is None else float(v)
    c = obj.get("Class")
    if c is None or math.isnan(float(c)) or math.isinf(float(c)) or abs(float(c)) >= 2**31:
        values["label"] = None
    else:
        values["label"] = int(float(c))
    return None, values


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def _check(spark, rows):
    df = spark.createDataFrame(rows, TXN_MESSAGES)
    decoded = {(r.msg_partition, r.msg_offset): r for r in decode_messages(df).collect()}
    bad = {(r.msg_partition, r.msg_offset): r.reason for r in malformed_messages(df).collect()}
    assert len(decoded) + len(bad) == len(rows)
    for row in rows:
        key = (row[0], row[1])
        reason, values = python_decode(row[3])
        if reason is None:
            assert key in decoded, (row[3][:120], bad.get(key))
            got = decoded[key].asDict()
            for col, want in values.items():
                assert _same(got[col], want), (row[3][:120], col, got[col], want)
        else:
            assert bad.get(key) == reason, (row[3][:120], bad.get(key), reason)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_decoding_matches_python_json_on_the_topic(spark, data_root, scale):
    table = pq.read_table(os.path.join(data_root, scale, "txn_messages.parquet"))
    rows = [tuple(r.values()) for r in table.to_pylist()]
    _check(spark, rows)


def test_decoding_edge_cases(spark):
    # Made-up payloads covering every rejection rule and tolerated form.
    payloads = [
        b"{}",
        b'{"Class": 1.0}',
        b'{"Amount": 900.0, "other": "x"}',
        b'{"Amount": NaN}',
        b'{"Amount": null}',
        b'{"Class": "1"}',
        b"{oops",
        b"",
        b"null",
        b"[1, 2]",
        b'"text"',
        b"42",
        b'{"Time": true}',
        b'{"Time": [1]}',
        b'{"Time": {"a": 1}}',
        b'{"Time": "NaN"}',
        b'{"Amount": Infinity, "Time": -Infinity}',
        b'{"amount": 5, "class": 1}',
        b'{"Class": -1.9}',
        b'{"Class": 1e20}',
        b'{"Time": 1, "Time": 2}',
        b'  {"Time": 3}  \n',
        b'{"Time": 1} trailing',
        b'{"Time": 1.0, "Amou',
        b"\xff\xfe{}",
        b'{"V1": 1, "extra": "' + b"y" * 8000 + b'"}',
        b'{"nested": {"Time": "x"}, "Time": 5}',
        b'{"nested": {"Time": "x"}, "Time": NaN}',
        b'{"nested": {"a": [1, {"Time": "x"}]}, "Time": "NaN"}',
        b'{"Time": 1}{"Time": 2}',
        b'{"Time": 1} junk}',
        b'{"Time": 1}, {"Amount": 5}',
        b'{"Time": +INF}',
        b'{"Time": -INF}',
        b'{"Time": 1e+2, "note": "+INF, : +1"}',
        b'{"a": {"b": 1}} {"c": 2}',
        b'{"nested": {"Time": "x", "a": {"b": {"c": {"d": {"e": [{}]}}}}}, "Time": NaN}',
        b'{"flag": true, "Time": 1e999, "Amount": -1E999, "other": false, "V1": NaN}',
        b'{"flag": true, "Time": 1e999, "Amount": "INF"}',
        b'{"note": "NaN, \\"Infinity", "Amount": -Infinity, "Time": "-Infinity"}',
        b'{"note": "' + b"y" * 1_000_000 + b'+", "Time": 1.0}',
        b'{"note": "' + b"\\n+INF" * 150_000 + b'", "Time": NaN, "Amount": 2}',
        b'{"note": "' + b"\\\\" * 400_000 + b'+", "Time": "NaN"}',
        b'{"V1": NaN, "list": [' + b'"NaN", ' * 100_000 + b'+1], "Time": 1}',
    ]
    rows = [(0, i, None, p, None) for i, p in enumerate(payloads)]
    _check(spark, rows)
    messages = spark.createDataFrame(rows, TXN_MESSAGES)
    reasons = {f: [r.reason for r in with_decoded(messages, fields=f).select("reason").collect()] for f in (tuple(RULE_FIELDS), tuple(WIRE_FIELDS))}
    assert len(set(map(tuple, reasons.values()))) == 1


def test_encoding_round_trips_every_value(spark, data_root):
    txns = spark.read.parquet(os.path.join(data_root, "odd", "card_txns.parquet"))
    encoded = {r.txn_id: r.value for r in encode_messages(txns).collect()}
    for row in txns.collect():
        body = json.loads(encoded[row.txn_id])
        assert list(body) == WIRE_FIELDS
        for field, col in FIELD_TO_COLUMN.items():
            want = row[col]
            got = body[field]
            assert isinstance(got, float)
            if want is None or (isinstance(want, float) and math.isnan(want)):
                assert math.isnan(got)
            else:
                assert got == float(want)


def test_encoded_label_is_a_float(spark):
    df = spark.createDataFrame([(1, 5.0, 1)], "txn_id bigint, time_s double, label int")
    for c in FEATURES[1:]:
        df = df.withColumn(c, F.lit(0.5))
    value = encode_messages(df).first().value
    assert '"Class": 1.0' in value


def _rule_reason(payload: bytes):
    """Rejection as the rule scorer judges it: only Time, Amount and Class are checked."""
    try:
        obj = json.loads(payload.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "rejected", None
    if not isinstance(obj, dict):
        return "rejected", None
    for f in ("Time", "Amount", "Class"):
        v = obj.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return "rejected", None
    c = obj.get("Class")
    label = None if c is None or math.isnan(c) or math.isinf(c) or abs(c) >= 2**31 else int(c)
    return None, label


def test_gateway_stats_match_python_json(spark, data_root):
    table = pq.read_table(os.path.join(data_root, "sf0.1", "txn_messages.parquet")).to_pylist()
    want = {}
    for r in table:
        s = want.setdefault(r["msg_key"], [0, 0, 0])
        reason, label = _rule_reason(r["msg_value"])
        s[0] += 1
        s[1] += reason is not None
        s[2] += label == 1
    df = spark.read.parquet(os.path.join(data_root, "sf0.1", "txn_messages.parquet"))
    got = {r.msg_key: [r.messages, r.rejected, r.fraud] for r in gateway_message_stats(df).collect()}
    assert got == want


def test_every_message_and_alert_is_accounted_for(spark):
    # Made-up topic and alerts: offset 4 cannot be read.
    good = b'{"Time": 1.0, "Amount": 5.0, "Class": 0.0}'
    msgs = spark.createDataFrame([(0, i, None, good if i < 4 else b"x", None) for i in range(6)], TXN_MESSAGES)
    ids = [(0, 0), (0, 1), (0, 1), (0, 4), (9, 9), (None, 1), (0, None)]
    alerts = spark.createDataFrame(ids, "msg_partition int, msg_offset bigint")
    assert {tuple(r) for r in reconcile_alerts(msgs, alerts).collect()} == {
        (0, 1, "repeated", 2),
        (0, 2, "lost", 0),
        (0, 3, "lost", 0),
        (0, 4, "unexpected", 1),
        (9, 9, "unknown", 1),
        (None, None, "untraceable", 2),
    }


def test_replayed_messages_arrive_in_publish_order(spark, data_root, workdir):
    topic = Topic(path=os.path.join(workdir, "txn_messages.parquet"))
    sent = replay_transactions(read_table(spark, os.path.join(data_root, "sf0.001"), "card_txns"), topic)
    arrived = sequence_messages_job(spark, workdir)
    assert arrived.where("seq != msg_offset * 12 + msg_partition + 1").count() == 0
    assert arrived.count() == sent.count()
