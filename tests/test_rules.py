"""The risk rule and the probability tiers on boundary cases."""

import pytest

from riskflow.operators.messages import with_decoded
from riskflow.operators.scoring import score_with_rule, tier_scores

# (label, amount, time_s) -> (score, risk_level, prediction)
RULE_CASES = [
    ((1, 0.0, 0.0), (0.95, "HIGH RISK", 1)),
    ((1, 1000.0, 0.0), (0.97, "HIGH RISK", 1)),
    ((1, 2000.0, 0.0), (0.99, "HIGH RISK", 1)),
    ((1, 90000.0, 0.0), (0.99, "HIGH RISK", 1)),
    ((1, -10000.0, 0.0), (0.75, "HIGH RISK", 1)),
    ((0, 800.0, 250.0), (0.06, "NORMAL", 0)),
    ((0, 801.0, 0.0), (0.6301, "MEDIUM RISK", 1)),
    ((0, 9000.0, 0.0), (0.75, "MEDIUM RISK", 1)),
    ((2, 900.0, 0.0), (0.64, "MEDIUM RISK", 1)),
    ((0, 10.0, 199.0), (0.109, "NORMAL", 0)),
    ((0, 10.0, 200.0), (0.01, "NORMAL", 0)),
    ((0, 10.0, -30.0), (0.08, "NORMAL", 0)),
    ((None, None, None), (0.01, "NORMAL", 0)),
    ((None, float("nan"), float("nan")), (0.01, "NORMAL", 0)),
]


def test_rule_branches(spark):
    rows = [(i, *inp) for i, (inp, _) in enumerate(RULE_CASES)]
    df = spark.createDataFrame(rows, "txn_id int, label int, amount double, time_s double")
    got = {r.txn_id: r for r in score_with_rule(df).collect()}
    for i, (_, (score, tier, pred)) in enumerate(RULE_CASES):
        assert got[i].score == pytest.approx(score, abs=1e-12)
        assert got[i].risk_level == tier
        assert got[i].prediction == pred


def test_substituted_values_are_returned(spark):
    df = spark.createDataFrame([(1, None, float("nan"), None)], "txn_id int, label int, amount double, time_s double")
    row = score_with_rule(df).first()
    assert (row.label, row.amount, row.time_s) == (0, 0.0, 0.0)


def test_message_cases(spark):
    # Made-up message bodies, scored the way the stream scorer scores them.
    cases = [
        (b"{}", ("NORMAL", 0.01)),
        (b'{"Class": 1.0}', ("HIGH RISK", 0.95)),
        (b'{"Amount": 900.0, "other": "x"}', ("MEDIUM RISK", 0.64)),
        (b'{"Amount": NaN}', ("NORMAL", 0.01)),
        (b'{"Amount": null}', ("NORMAL", 0.01)),
    ]
    rows = [(0, i, None, body, None) for i, (body, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_key string, msg_value binary, msg_ts timestamp")
    decoded = with_decoded(df).where("reason IS NULL")
    got = {r.msg_offset: r for r in score_with_rule(decoded).collect()}
    for i, (_, (tier, score)) in enumerate(cases):
        assert got[i].risk_level == tier
        assert got[i].score == pytest.approx(score, abs=1e-12)


def test_probability_tiers_are_inclusive(spark):
    scores = [0.8, 0.79999, 0.5, 0.49999, 1.0, 0.0, None, float("nan")]
    df = spark.createDataFrame([(s,) for s in scores], "score double")
    got = [(r.risk_level, r.prediction) for r in tier_scores(df).collect()]
    assert got == [
        ("HIGH RISK", 1),
        ("MEDIUM RISK", 1),
        ("MEDIUM RISK", 0),
        ("NORMAL", 0),
        ("HIGH RISK", 1),
        ("NORMAL", 0),
        ("NORMAL", 0),
        ("NORMAL", 0),
    ]
