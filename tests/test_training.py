"""Training, model scoring and the stored report: laws that hold for any fit."""

import os

import pytest
from pyspark.sql import functions as F

from riskflow.columns import FEATURES, FOREST, LOGISTIC
from riskflow.operators import metrics, sampling
from riskflow.operators.models import load_model
from riskflow.operators.validation import finite_features
from riskflow.plans import training
from riskflow.sources.files import read_metrics_report
from riskflow.sources.tables import CARD_TXNS, METRICS_REPORT, read_table


@pytest.fixture(scope="module")
def trained(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("training"))
    out = training.TrainingOutput(folder)
    txns = read_table(spark, os.path.join(data_root, "sf0.1"), "card_txns")
    report, models = training.train_models(spark, txns, out)
    return out, report.collect(), models


def test_report_laws(spark, trained):
    out, rows, _ = trained
    prepared = spark.read.parquet(out.prepared)
    test_rows = prepared.where("split = 'test'").count()
    assert {r.model_name for r in rows} == {LOGISTIC, FOREST}
    for r in rows:
        cm = r.confusion_matrix
        assert cm.TP + cm.TN + cm.FP + cm.FN == test_rows
        assert r.recall == pytest.approx(r.accuracy, abs=1e-12)
        assert r.roc_auc >= 0.8


def test_report_is_written_and_forest_saved(spark, trained):
    out, rows, _ = trained
    counts = {r.stage: (r.fraud, r.valid) for r in spark.read.parquet(out.class_counts).collect()}
    assert counts["before"][0] == counts["after"][0] and counts["after"][1] < counts["before"][1]
    stored = read_metrics_report(spark, out.report).collect()
    assert sorted(r.model_name for r in stored) == sorted(r.model_name for r in rows)
    assert os.path.isdir(out.model(FOREST))


def test_balancing_keeps_every_fit_fraud_row(spark, data_root, trained):
    out, _, _ = trained
    txns = read_table(spark, os.path.join(data_root, "sf0.1"), "card_txns")
    quarantined = spark.read.parquet(out.quarantine).select("txn_id")
    fit_fraud = txns.where("label = 1").join(quarantined, "txn_id", "left_anti").count()
    prepared = spark.read.parquet(out.prepared)
    assert prepared.where("label = 1").count() == fit_fraud
    assert prepared.where("label NOT IN (0, 1)").count() == 0


def test_reloaded_forest_scores_identically(spark, data_root, trained):
    out, _, models = trained
    txns = read_table(spark, os.path.join(data_root, "sf0.01"), "card_txns")
    a = training.score_table_with_model(models[FOREST], txns)
    b = training.score_table_with_model(load_model(out.model(FOREST)), txns)
    joined = a.alias("a").join(b.alias("b"), "txn_id")
    assert joined.count() == a.count()
    assert joined.where(F.col("a.score") != F.col("b.score")).count() == 0


def test_batch_model_scoring_laws(spark, data_root, trained):
    out, _, _ = trained
    tables = os.path.join(data_root, "sf0.1")
    scored = training.batch_model_scoring_job(spark, tables, out.model(FOREST))
    txns = read_table(spark, tables, "card_txns")
    usable = txns.where(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES))
    assert scored.count() == usable.count()
    assert scored.where("score < 0 OR score > 1").count() == 0
    bad_tier = scored.where(
        "risk_level != CASE WHEN score >= 0.8 THEN 'HIGH RISK' WHEN score >= 0.5 THEN 'MEDIUM RISK' ELSE 'NORMAL' END"
        " OR prediction != CASE WHEN score > 0.5 THEN 1 ELSE 0 END"
    )
    assert bad_tier.count() == 0
    with_label = scored.join(txns.select("txn_id", "label"), "txn_id")
    auc = metrics.roc_auc(with_label, [], "label", "score").first().roc_auc
    assert auc >= 0.8


def test_natural_ratio_test_part_keeps_real_ratio(spark, data_root, workdir):
    report = training.evaluate_at_natural_ratio_job(spark, os.path.join(data_root, "sf0.1"), workdir).collect()
    prepared = spark.read.parquet(training.TrainingOutput(workdir).prepared)
    test = prepared.where("split = 'test'")
    fraud = test.where("label = 1").count()
    for r in report:
        cm = r.confusion_matrix
        assert cm.TP + cm.FN == fraud
        assert cm.TP + cm.TN + cm.FP + cm.FN == test.count()
        assert r.recall == pytest.approx(r.accuracy, abs=1e-12)
        assert r.roc_auc >= 0.8
    assert test.where("label = 0").count() > 10 * fraud


def test_coefficients_and_importances(spark, data_root, workdir):
    tables = os.path.join(data_root, "sf0.1")
    terms = training.fit_logistic_job(spark, tables, os.path.join(workdir, "lr")).collect()
    assert [t.term for t in terms] == ["intercept", *FEATURES]
    imps = training.fit_forest_job(spark, tables, os.path.join(workdir, "rf")).collect()
    assert [r.feature for r in imps] == FEATURES
    assert all(r.importance >= 0 for r in imps)
    assert sum(r.importance for r in imps) == pytest.approx(1.0, abs=1e-9)


def test_training_without_fraud_fails_clearly(spark, workdir):
    rows = [(i, float(i), *([0.1] * 28), 5.0, 0) for i in range(20)]
    df = spark.createDataFrame(rows, CARD_TXNS)
    with pytest.raises(ValueError, match="no fraud"):
        training.train_models(spark, df, training.TrainingOutput(workdir))


def test_missing_report_reads_empty(spark, workdir):
    df = read_metrics_report(spark, os.path.join(workdir, "none"))
    assert df.count() == 0 and df.schema == METRICS_REPORT


def test_scoring_uses_the_forest_training_stored(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    training.train_fraud_models_job(spark, tables)
    stored = training.stored_forest_path(spark, tables)
    local = stored.removeprefix("file:")
    assert os.path.isdir(local)
    stamp = os.path.getmtime(local)
    scored = training.batch_model_scoring_job(spark, tables)
    direct = training.score_table_with_model(load_model(stored), read_table(spark, tables, "card_txns"))
    assert sorted(scored.collect()) == sorted(direct.collect())
    assert os.path.getmtime(local) == stamp


def test_training_twice_into_one_folder_replaces_its_output(spark, data_root, workdir):
    tables = os.path.join(data_root, "sf0.01")
    first = training.train_fraud_models_job(spark, tables, workdir).collect()
    second = training.train_fraud_models_job(spark, tables, workdir).collect()
    assert sorted(r.model_name for r in first) == sorted(r.model_name for r in second)
    assert [r.confusion_matrix for r in sorted(first)] == [r.confusion_matrix for r in sorted(second)]


def test_tuning_chooses_one_forest(spark, data_root):
    rows = finite_features(read_table(spark, os.path.join(data_root, "sf0.1"), "card_txns").where("label in (0, 1)"))
    rows = sampling.undersample(rows, "label", "txn_id")
    tuned = training.tune_forest(rows, tree_counts=[10], depths=[1, 2], folds=2).collect()
    best = max(tuned, key=lambda r: (r.roc_auc, -r.max_depth))
    assert [r.max_depth for r in tuned if r.chosen] == [best.max_depth]
    assert all(0.8 < r.roc_auc <= 1 for r in tuned)
    alone = training.tune_forest(rows.where("label = 0"), tree_counts=[3], depths=[1, 2], folds=2).collect()
    assert [(r.roc_auc, r.chosen) for r in sorted(alone)] == [(None, True), (None, False)]
