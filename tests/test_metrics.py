"""Metric formulas: golden values, ties, and agreement with MLlib's evaluators."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from riskflow.operators import metrics

GOLDEN = [
    # tp, tn, fp, fn -> accuracy, weighted precision, weighted f1
    ((87, 96, 5, 11), (0.9195979899497487, 0.9210589722280643, 0.9194881289036274)),
    ((85, 101, 0, 13), (0.9346733668341709, 0.9421228951776426, 0.9343280131755487)),
    ((0, 3, 0, 1), (0.75, 0.5625, 0.6428571428571429)),
]


def _rows(tp, tn, fp, fn):
    return [(1, 1)] * tp + [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn


@pytest.mark.parametrize("counts,expected", GOLDEN)
def test_golden_weighted_metrics(spark, counts, expected):
    df = spark.createDataFrame(_rows(*counts), "label int, prediction int")
    row = metrics.with_weighted_metrics(metrics.confusion_counts(df)).first()
    assert (row.tp, row.tn, row.fp, row.fn) == counts
    acc, prec, f1 = expected
    assert row.accuracy == pytest.approx(acc, abs=1e-15)
    assert row.recall == pytest.approx(acc, abs=1e-15)
    assert row.precision == pytest.approx(prec, abs=1e-15)
    assert row.f1_score == pytest.approx(f1, abs=1e-15)


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "label int, score double")
    assert metrics.roc_auc(df).first().roc_auc == pytest.approx(0.875)


def test_auc_is_null_for_one_class_and_skips_unusable_rows(spark):
    df = spark.createDataFrame(
        [("a", 1, 0.9), ("a", 1, 0.2), ("b", 1, 0.9), ("b", 0, float("nan")), ("b", 0, None), ("b", 2, 0.1), ("b", 0, 0.3)],
        "g string, label int, score double",
    )
    got = {r.g: r.roc_auc for r in metrics.roc_auc(df, ["g"]).collect()}
    assert got["a"] is None
    assert got["b"] == pytest.approx(1.0)


def _brute_auc(pairs):
    pos = [s for l, s in pairs if l == 1]
    neg = [s for l, s in pairs if l == 0]
    total = sum((1.0 if p > n else 0.5 if p == n else 0.0) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_matches_brute_force_and_mllib(spark):
    rnd = random.Random(7)
    pairs = []
    for _ in range(600):
        label = rnd.random() < 0.3
        score = round(rnd.random() * 0.6 + (0.3 if label else 0.0), 2)  # coarse: many ties
        pairs.append((int(label), score))
    df = spark.createDataFrame(pairs, "label int, score double")
    exact = metrics.roc_auc(df).first().roc_auc
    assert exact == pytest.approx(_brute_auc(pairs), abs=1e-12)
    raw = spark.createDataFrame([(float(l), Vectors.dense([1 - s, s])) for l, s in pairs], ["label", "raw"])
    mllib = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", numBins=0).evaluate(raw)
    assert exact == pytest.approx(mllib, abs=1e-12)


def test_weighted_metrics_match_mllib(spark):
    rnd = random.Random(3)
    rows = [(float(rnd.random() < 0.4), float(rnd.random() < 0.5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = metrics.with_weighted_metrics(
        metrics.confusion_counts(df.select(F.col("label").cast("int").alias("label"), "prediction"))
    ).first()
    for metric, value in [
        ("accuracy", ours.accuracy),
        ("weightedPrecision", ours.precision),
        ("weightedRecall", ours.recall),
        ("f1", ours.f1_score),
    ]:
        expected = MulticlassClassificationEvaluator(metricName=metric).evaluate(df)
        assert value == pytest.approx(expected, abs=1e-12), metric


def test_binned_auc_is_exact_with_few_scores_and_close_otherwise(spark):
    rnd = random.Random(11)
    coarse = [(int(rnd.random() < 0.5), round(rnd.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(coarse, "label int, score double")
    assert metrics.roc_auc_binned(df).first().roc_auc == pytest.approx(_brute_auc(coarse), abs=1e-12)
    fine = [(int(l), rnd.random() * 0.7 + 0.3 * l) for l in (rnd.random() < 0.5 for _ in range(3000))]
    df = spark.createDataFrame(fine, "label int, score double")
    exact = metrics.roc_auc(df).first().roc_auc
    binned = metrics.roc_auc_binned(df, num_bins=50).first().roc_auc
    assert abs(binned - exact) <= 0.01 * exact


def test_group_results_do_not_depend_on_partitioning(spark):
    rnd = random.Random(5)
    rows = [(rnd.randrange(3), int(rnd.random() < 0.3), round(rnd.random(), 3)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g int, label int, score double")
    one = sorted(metrics.roc_auc(df.repartition(1), ["g"]).collect())
    many = sorted(metrics.roc_auc(df.repartition(13), ["g"]).collect())
    assert [r.g for r in one] == [r.g for r in many]
    for a, b in zip(one, many):
        assert a.roc_auc == pytest.approx(b.roc_auc, abs=1e-12)


def test_auc_with_one_dominant_score_is_exact(spark):
    rnd = random.Random(19)
    # Nine in ten rows share one score, as a coarse forest produces.
    pairs = [(int(rnd.random() < 0.4), 0.5 if rnd.random() < 0.9 else round(rnd.random(), 1)) for _ in range(4000)]
    df = spark.createDataFrame(pairs, "label int, score double").repartition(6)
    assert metrics.roc_auc(df).first().roc_auc == pytest.approx(_brute_auc(pairs), abs=1e-12)


def test_binned_auc_keeps_heavy_neighbours_apart(spark):
    # Two adjacent scores hold most rows; 2,000 others hold one row each.
    rows = [(0, 0.5, 20_000), (1, 0.5001, 20_000)] + [(i % 2, i / 1e4, 1) for i in range(1000)] + [(i % 2, 0.6 + i / 1e4, 1) for i in range(1000)]
    df = spark.createDataFrame(rows, "label int, score double, n int").selectExpr("label", "score", "explode(sequence(1, n)) as k")
    exact = metrics.roc_auc(df).first().roc_auc
    assert exact > 0.9
    assert abs(metrics.roc_auc_binned(df).first().roc_auc - exact) <= 0.002


def test_flagged_and_caught_at_every_threshold(spark):
    rows = [("a", 1, 0.9), ("a", 1, 0.5), ("a", 0, 0.5), ("a", 0, 0.1), ("b", 0, -0.0), ("b", 0, 0.0), ("b", 1, None)]
    got = metrics.by_threshold(spark.createDataFrame(rows, "g string, label int, score double"), ["g"]).collect()
    assert {tuple(r) for r in got} == {
        ("a", 0.9, 1, 1, 1.0, 0.5),
        ("a", 0.5, 3, 2, 2 / 3, 1.0),
        ("a", 0.1, 4, 2, 0.5, 1.0),
        ("b", 0.0, 2, 0, 0.0, None),
    }


def test_largest_gap_between_two_distributions(spark):
    history, live = [1.0, 2.0, 2.0, 3.0], [2.0, 3.0, 3.0, 4.0]
    rows = [("a", 1, v) for v in history] + [("a", 0, v) for v in live] + [("same", s, v) for s in (0, 1) for v in live] + [("one", 1, 2.0)]
    gaps = metrics.distribution_gap(spark.createDataFrame(rows, "g string, side int, value double"), ["g"], "side", "value")
    assert {tuple(r) for r in gaps.collect()} == {("a", 4, 4, 0.5), ("same", 4, 4, 0.0), ("one", 1, 0, None)}


def _gap(ones, zeros):
    """The gap by definition: both shares counted at every value."""
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    return max(abs(share(ones, x) - share(zeros, x)) for x in {*ones, *zeros})


def test_gap_ranks_only_values_that_may_decide_it(spark, monkeypatch):
    ranked = []
    with_lower = metrics._with_lower
    monkeypatch.setattr(metrics, "_with_lower", lambda rows, *rest: ranked.append(rows) or with_lower(rows, *rest))
    rng = random.Random(5)
    sides = {
        "moved": ([rng.gauss(0, 1) for _ in range(800)], [rng.gauss(0.5, 1) for _ in range(700)]),
        "inside a bin": ([1 + i * 1e-7 for i in range(300)] + [5.0], [1 + i * 1e-7 for i in range(200, 500)] + [-5.0]),
        "around zero": ([-1e-5, -0.0, 0.0, 1e-5], [0.0, 1e-5, 2e-5, -3.0]),
        "endless": ([float("-inf"), 1e300, float("inf")], [-1e300, 2.0, float("inf")]),
        "same": ([1e-6 * i for i in range(50)], [1e-6 * i for i in range(50)]),
    }
    rows = [(g, s, v) for g, both in sides.items() for s, values in zip((1, 0), both) for v in values]
    rows += [("moved", 1, None), ("moved", 0, float("nan")), ("moved", None, 1.0), ("moved", 2, 1.0), (None, 1, 1.0), ("no side", None, 1.0)]
    df = spark.createDataFrame(rows, "g string, side int, value double")
    got = {r.g: (r.ones, r.zeros, r.gap) for r in metrics.distribution_gap(df, ["g"], "side", "value").collect()}
    assert got == {g: (len(a), len(b), _gap(a, b)) for g, (a, b) in sides.items()}

    moved = ranked[0].where("g = 'moved'").agg(F.count("*"), F.sum("pos"), F.sum("neg")).first()
    assert moved[0] < 1400 and moved[1:] == (800, 700)
