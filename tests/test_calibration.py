"""Calibrated scores against the formula that defines isotonic regression."""

import random

import pytest

from riskflow.operators.calibration import calibrate


def plain_isotonic(pairs):
    """The largest, over all starts, of the smallest mean over all ends, for each score."""
    scores = sorted({s for _, s in pairs})
    n = [sum(s == t for _, t in pairs) for s in scores]
    p = [sum(label for label, t in pairs if s == t) for s in scores]
    mean = lambda a, b: sum(p[a : b + 1]) / sum(n[a : b + 1])
    return {s: max(min(mean(a, b) for b in range(i, len(n))) for a in range(i + 1)) for i, s in enumerate(scores)}


def test_known_values_and_one_class(spark):
    rows = [("m", 0, 0.1), ("m", 1, 0.2), ("m", 0, 0.3), ("m", 0, 0.4), ("m", 1, 0.9), ("m", None, 0.5), ("m", 1, None)]
    rows += [("ones", 1, -0.0), ("ones", 1, 0.0), ("none", 0, 0.7), (None, 0, 0.2)]
    df = spark.createDataFrame(rows, "name string, label int, score double")
    got = {(r.name, r.score): (r.rows, r.positives, r.calibrated) for r in calibrate(df, ["name"]).collect()}
    third = pytest.approx(1 / 3)
    assert got == {
        ("m", 0.1): (1, 0, 0),
        ("m", 0.2): (1, 1, third),
        ("m", 0.3): (1, 0, third),
        ("m", 0.4): (1, 0, third),
        ("m", 0.9): (1, 1, 1),
        ("ones", 0.0): (2, 2, 1),
        ("none", 0.7): (1, 0, 0),
        (None, 0.2): (1, 0, 0),
    }


def test_random_scores_over_many_tasks(spark):
    rng = random.Random(12)
    rows = [(name, int(rng.random() < score), score) for name in "ab" for score in (rng.randrange(90) / 90 for _ in range(1500))]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = calibrate(spark.createDataFrame(rows, "name string, label int, score double"), ["name"]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for name in "ab":
        expected = plain_isotonic([(label, score) for n, label, score in rows if n == name])
        assert {r.score: pytest.approx(r.calibrated) for r in got if r.name == name} == expected
    assert sum(r.rows * r.calibrated for r in got) == pytest.approx(sum(r.positives for r in got))


def test_no_rows(spark):
    assert calibrate(spark.createDataFrame([], "name string, label int, score double"), ["name"]).count() == 0
