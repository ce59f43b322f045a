"""Offline training: balance, split, fit both classifiers, evaluate, store.

The flow for one labelled table:

1. read it with an explicit schema and cast the label to integer;
2. set unfit rows aside in a quarantine table (missing or non-finite
   features, missing or bad label);
3. balance the classes (every fraud row, a keyed random share of valid
   rows) and split 80/20 with a keyed random draw, both independent of
   partitioning; the class counts before and after balancing are logged and
   written as a small table;
4. write the balanced, split rows once, so both fits and the evaluation
   read a small table instead of re-deriving it from the full history;
5. fit logistic regression and the random forest on the training part,
   score the test part and evaluate both models in one grouped pass with
   the exact metrics of ``riskflow.operators.metrics``;
6. write the metrics report and save the forest, replacing earlier output.

``natural_ratio=True`` splits first and balances only the training part,
so the test part keeps the real class ratio.
"""

from __future__ import annotations

import hashlib
import logging
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.columns import FEATURES, FOREST, LOGISTIC, MESSAGE_ID
from riskflow.functions.random import DEFAULT_SEED, uniform
from riskflow.functions.rules import positive_prediction
from riskflow.operators import metrics, sampling, validation
from riskflow.operators.messages import decode_messages
from riskflow.operators.models import (
    classifiers,
    fit_pipeline,
    forest_importances,
    load_model,
    logistic_terms,
    random_forest,
    save_model,
)
from riskflow.operators.scoring import probability_of_fraud, score_with_model
from riskflow.plans.messages import producer_retries
from riskflow.session import checkpoint_root, run_folder, scratch_folder
from riskflow.sources.files import read_metrics_report, write_metrics_report
from riskflow.sources.tables import METRICS_REPORT, read_table
from riskflow.sources.versions import newest_version

log = logging.getLogger(__name__)

REPORT_COLUMNS = ["model_name", "accuracy", "f1_score", "precision", "recall", "roc_auc", "confusion_matrix"]


@dataclass(frozen=True)
class TrainingOutput:
    """Where a training run leaves its results."""

    folder: str

    @property
    def quarantine(self) -> str:
        return os.path.join(self.folder, "quarantine")

    @property
    def prepared(self) -> str:
        return os.path.join(self.folder, "prepared")

    @property
    def predictions(self) -> str:
        return os.path.join(self.folder, "predictions")

    @property
    def report(self) -> str:
        return os.path.join(self.folder, "metrics")

    @property
    def tuning(self) -> str:
        return os.path.join(self.folder, "tuning")

    @property
    def tuned_test(self) -> str:
        return os.path.join(self.folder, "tuned_test")

    @property
    def class_counts(self) -> str:
        return os.path.join(self.folder, "class_counts")

    def model(self, name: str) -> str:
        return os.path.join(self.folder, "models", name.lower().replace(" ", "_"))


def prepare_training_rows(
    spark: SparkSession,
    txns: DataFrame,
    out: TrainingOutput,
    seed: int = DEFAULT_SEED,
    natural_ratio: bool = False,
) -> DataFrame:
    """Quarantine unfit rows, balance and split; write and return the
    prepared rows (features, label, ``split``)."""
    txns = sampling.cast_label(txns)
    fit, unfit = validation.split_fit_rows(txns)
    unfit.write.mode("overwrite").parquet(out.quarantine)
    tagged = fit.select("txn_id", *FEATURES, "label", sampling.split_column("txn_id", 0.8, seed).alias("split"))
    if natural_ratio:
        train = tagged.where(F.col("split") == "train")
        test = tagged.where(F.col("split") == "test")
        counts = sampling.log_class_counts(train, "of the training part before balancing")
        prepared = sampling.undersample(train, "label", "txn_id", seed, counts).unionByName(test)
    else:
        counts = sampling.log_class_counts(tagged, "before balancing")
        prepared = sampling.undersample(tagged, "label", "txn_id", seed, counts)
    prepared.write.mode("overwrite").parquet(out.prepared)
    written = spark.read.parquet(out.prepared)
    after = sampling.log_class_counts(
        written.where(F.col("split") == "train") if natural_ratio else written, "after balancing"
    )
    # The counts that drove balancing, kept beside the run's other outputs.
    rows = [("before", counts.fraud, counts.valid), ("after", after.fraud, after.valid)]
    spark.createDataFrame(rows, "stage string, fraud bigint, valid bigint").coalesce(1).write.mode(
        "overwrite"
    ).parquet(out.class_counts)
    return written


def test_predictions(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Label, P(fraud) as ``score`` and the 0/1 ``prediction`` of a fitted pipeline."""
    scored = model.transform(test).select("label", probability_of_fraud("probability").alias("score"))
    # Predicted fraud exactly when P(fraud) > 0.5, whatever the classifier's tie rule.
    return scored.withColumn("prediction", positive_prediction(F.col("score")))


def train_models(
    spark: SparkSession,
    txns: DataFrame,
    out: TrainingOutput,
    seed: int = DEFAULT_SEED,
    natural_ratio: bool = False,
    forest_path: str | None = None,
) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Fit and evaluate both classifiers; write the report and save the forest
    (to ``forest_path``, by default into the run folder).

    Both models are evaluated in one grouped pass over their test
    predictions.  Returns the report (one row per model) and the fitted
    pipelines.
    """
    prepared = prepare_training_rows(spark, txns, out, seed, natural_ratio)
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    models = {name: fit_pipeline(train, classifier) for name, classifier in classifiers("label").items()}
    predictions = [
        test_predictions(model, test).withColumn("model_name", F.lit(name)) for name, model in models.items()
    ]
    # Written once, because the evaluation reads them several times.
    sampling.union_all(*predictions).write.mode("overwrite").parquet(out.predictions)
    combined = spark.read.parquet(out.predictions)
    ranks = os.path.join(out.folder, "ranked_scores")
    report = metrics.evaluation_report(combined, ["model_name"], "label", "prediction", "score", ranks)
    write_metrics_report(report.select(*REPORT_COLUMNS), out.report)
    # The forest is the stored model whatever the metrics say.
    save_model(models[FOREST], forest_path or out.model(FOREST))
    return read_metrics_report(spark, out.report, METRICS_REPORT).select(*REPORT_COLUMNS), models


def stored_forest_path(spark: SparkSession, tables_dir: str) -> str:
    """Where training on ``tables_dir`` stores the forest that scoring jobs load.

    One location per input folder under the checkpoint root.  Every training
    run on that folder adds a version there, and scoring uses the newest.
    """
    digest = hashlib.sha256(os.path.abspath(tables_dir).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "stored-models", digest, "random_forest")


def train_fraud_models_job(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Train and compare both classifiers on the balanced history; return the report.

    The forest is saved as the stored model of ``tables_dir``, replacing the
    one stored before, whatever the metrics say.
    """
    out = TrainingOutput(output_folder or run_folder(spark, "train_fraud_models"))
    txns = read_table(spark, tables_dir, "card_txns")
    report, _ = train_models(spark, txns, out, forest_path=stored_forest_path(spark, tables_dir))
    return report


def stored_or_trained_forest(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The stored forest of ``tables_dir``; trains and stores one first when there is none."""
    path = stored_forest_path(spark, tables_dir)
    if newest_version(spark, path) is None:
        train_fraud_models_job(spark, tables_dir)
    return load_model(path)


def evaluate_at_natural_ratio_job(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Train on a balanced training part, evaluate on a test part at the real class ratio."""
    out = TrainingOutput(output_folder or run_folder(spark, "evaluate_at_natural_ratio"))
    report, _ = train_models(spark, read_table(spark, tables_dir, "card_txns"), out, natural_ratio=True)
    return report


def fit_logistic_job(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Fit logistic regression on the balanced training part, save it, report its coefficients."""
    out = TrainingOutput(output_folder or run_folder(spark, "fit_logistic"))
    prepared = prepare_training_rows(spark, read_table(spark, tables_dir, "card_txns"), out)
    model = fit_pipeline(prepared.where(F.col("split") == "train"), classifiers("label")[LOGISTIC])
    save_model(model, out.model(LOGISTIC))
    return logistic_terms(spark, load_model(out.model(LOGISTIC)))


def fit_forest_job(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Fit the random forest on the balanced training part, save it, report feature importances."""
    out = TrainingOutput(output_folder or run_folder(spark, "fit_forest"))
    prepared = prepare_training_rows(spark, read_table(spark, tables_dir, "card_txns"), out)
    model = fit_pipeline(prepared.where(F.col("split") == "train"), classifiers("label")[FOREST])
    save_model(model, out.model(FOREST))
    return forest_importances(spark, load_model(out.model(FOREST)))


def tune_forest(
    train: DataFrame,
    tree_counts: Sequence[int] = (20, 50),
    depths: Sequence[int] = (5, 10),
    folds: int = 3,
    seed: int = DEFAULT_SEED,
    side_by_side: int = 4,
) -> DataFrame:
    """Cross-validated ROC AUC of each forest size and depth; ``chosen`` marks the best.

    All combinations share the same folds, drawn by ``txn_id``.  A fold does not
    count when its rows, or the others, are all of one class.  Ties go to fewer
    trees, then to less depth.  ``side_by_side`` forests are fitted at once.
    """
    spark = train.sparkSession
    stored = scratch_folder(spark, "folds")
    train.withColumn("fold", F.floor(uniform("txn_id", "fold", seed) * folds).cast("int")).write.parquet(stored)
    rows = spark.read.parquet(stored)
    # At most one row for each fold and class.
    sizes = {(r.fold, r.label): r["count"] for r in rows.groupBy("fold", "label").count().collect()}
    both = lambda chosen: all(any((fold, label) in sizes for fold in chosen) for label in (0, 1))
    usable = [fold for fold in range(folds) if both([fold]) and both(set(range(folds)) - {fold})]
    grid = [(trees, depth) for trees in sorted(tree_counts) for depth in sorted(depths)]
    folder = scratch_folder(spark, "tuning")

    def fit_and_test(task: tuple[int, int, int]) -> str:
        trees, depth, fold = task
        model = fit_pipeline(rows.where(F.col("fold") != fold), random_forest("label", num_trees=trees, max_depth=depth))
        scored = test_predictions(model, rows.where(F.col("fold") == fold))
        tagged = scored.select("label", "score", F.lit(trees).alias("num_trees"), F.lit(depth).alias("max_depth"), F.lit(fold).alias("fold"))
        # Jobs that run at once must not write to one folder.
        path = os.path.join(folder, f"{trees}-{depth}-{fold}")
        tagged.write.parquet(path)
        return path

    # The fits do not depend on each other; the largest ones start first.
    tasks = [(trees, depth, fold) for trees, depth in reversed(grid) for fold in usable]
    with ThreadPoolExecutor(side_by_side) as pool:
        tested = list(pool.map(inheritable_thread_target(spark)(fit_and_test), tasks))
    combinations = spark.createDataFrame(grid, "num_trees int, max_depth int")
    key = ["num_trees", "max_depth"]
    if usable:
        per_fold = metrics.roc_auc(spark.read.parquet(*tested), [*key, "fold"])
        combinations = combinations.join(per_fold.groupBy(*key).agg(F.avg("roc_auc").alias("roc_auc")), key, "left")
    else:
        combinations = combinations.withColumn("roc_auc", F.lit(None).cast("double"))
    # A window over the few combinations.
    order = Window.orderBy(F.col("roc_auc").desc_nulls_last(), *key)
    return combinations.select(*key, "roc_auc", (F.row_number().over(order) == 1).alias("chosen"))


def tune_forest_job(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Choose the forest's size and depth by cross-validation, then fit, test and publish that forest."""
    out = TrainingOutput(output_folder or run_folder(spark, "tune_forest"))
    prepared = prepare_training_rows(spark, read_table(spark, tables_dir, "card_txns"), out)
    train = prepared.where(F.col("split") == "train")
    tune_forest(train).coalesce(1).write.mode("overwrite").parquet(out.tuning)
    result = spark.read.parquet(out.tuning)
    best = result.where("chosen").first()
    model = fit_pipeline(train, random_forest("label", num_trees=best.num_trees, max_depth=best.max_depth))
    save_model(model, out.model(FOREST))
    save_model(model, live_forest_path(spark, tables_dir))
    tested = metrics.roc_auc(test_predictions(model, prepared.where(F.col("split") == "test")))
    tested.select(F.lit(best.num_trees).alias("num_trees"), F.lit(best.max_depth).alias("max_depth"), "roc_auc").coalesce(1).write.mode(
        "overwrite"
    ).parquet(out.tuned_test)
    return result


LIVE_TEST_FROM = "2026-03-09 00:00:00"


def live_forest_path(spark: SparkSession, tables_dir: str) -> str:
    """Where tuning and retraining publish the forest for live scoring.

    A stream that scores with it (``model_path``) takes up each new version.
    """
    return os.path.join(os.path.dirname(stored_forest_path(spark, tables_dir)), "live_forest")


def labelled_traffic(messages: DataFrame) -> DataFrame:
    """Transactions of the topic that a model can learn from: finite features, label 0
    or 1, and each retried message once.  ``txn_id`` is text, the message's position."""
    decoded = decode_messages(messages, [*MESSAGE_ID, "msg_ts"]).where(validation.unfit_reason(FEATURES).isNull())
    first = decoded.join(producer_retries(messages).select(*MESSAGE_ID), MESSAGE_ID, "left_anti")
    return first.select(F.concat_ws(":", *MESSAGE_ID).alias("txn_id"), "msg_ts", *FEATURES, "label")


def retrain_on_live_traffic(
    current: PipelineModel, txns: DataFrame, messages: DataFrame, test_from: str, store: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare ``current`` with a forest that has also learnt from live traffic.

    Both are tested on the traffic from ``test_from`` (UTC) on; the other forest learns from
    all fit rows of ``txns`` and all earlier traffic, balanced.  If its ROC AUC is
    higher, it is saved in ``store``.  Returns one row for each of the two.
    """
    spark = txns.sparkSession
    folder = scratch_folder(spark, "live-traffic")
    is_test = F.col("msg_ts") >= F.to_timestamp(F.lit(test_from + "+00:00"))
    labelled_traffic(messages).withColumn("is_test", is_test).write.parquet(folder)
    live = spark.read.parquet(folder)
    fit, _ = validation.split_fit_rows(sampling.cast_label(txns))
    columns = ["txn_id", *FEATURES, "label"]
    history = fit.withColumn("txn_id", F.col("txn_id").cast("string"))
    rows = sampling.union_all(history.select(*columns), live.where("not is_test").select(*columns))
    balanced = scratch_folder(spark, "retraining-rows")
    sampling.undersample(rows, "label", "txn_id", seed).write.parquet(balanced)
    retrained = fit_pipeline(spark.read.parquet(balanced), random_forest("label"))

    test, tested = live.where("is_test"), scratch_folder(spark, "retraining-test")
    scored = [test_predictions(m, test).withColumn("model", F.lit(name)) for name, m in (("current", current), ("retrained", retrained))]
    sampling.union_all(*scored).write.parquet(tested)
    auc = {r.model: r.roc_auc for r in metrics.roc_auc(spark.read.parquet(tested), ["model"]).collect()}
    counts = sampling.collect_class_counts(test, "label")
    better = None not in (auc.get("current"), auc.get("retrained")) and auc["retrained"] > auc["current"]
    if better:
        save_model(retrained, store)
    result = [(name, counts.fraud, counts.valid, auc.get(name), (name == "retrained") == better) for name in ("current", "retrained")]
    return spark.createDataFrame(result, "model string, fraud bigint, valid bigint, roc_auc double, published boolean")


def retrain_on_live_traffic_job(spark: SparkSession, tables_dir: str, test_from: str = LIVE_TEST_FROM) -> DataFrame:
    """Retrain the forest on history and live traffic; publish it for live scoring if it is the better one."""
    current, store = stored_or_trained_forest(spark, tables_dir), live_forest_path(spark, tables_dir)
    if newest_version(spark, store) is None:
        save_model(current, store)
    tables = [read_table(spark, tables_dir, name) for name in ("card_txns", "txn_messages")]
    return retrain_on_live_traffic(current, *tables, test_from, store)


def explain_scores(model: PipelineModel, rows: DataFrame, usual: dict[str, float], id_columns: Sequence[str], k: int = 3) -> DataFrame:
    """The ``k`` features that raise each row's fraud score most.

    ``effect`` is what the score (``score``, P(fraud)) loses when only this ``feature`` has its
    ``usual`` value.  Ties go to the feature that comes first in model order.
    """
    names = F.array(*[F.lit(f) for f in FEATURES])
    variants = rows.select(*id_columns, "score", *FEATURES, F.explode(F.sequence(F.lit(0), F.lit(len(FEATURES) - 1))).alias("changed"))
    replaced = {f: F.when(F.col("changed") == i, F.lit(usual[f])).otherwise(F.col(f)) for i, f in enumerate(FEATURES)}
    without = model.transform(variants.withColumns(replaced)).withColumn("effect", F.col("score") - probability_of_fraud("probability"))
    order = Window.partitionBy(*id_columns).orderBy(F.desc("effect"), "changed")
    ranked = without.select(*id_columns, "score", "changed", "effect").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*id_columns, "rank", "score", names[F.col("changed")].alias("feature"), "effect")


def usual_values(txns: DataFrame) -> dict[str, float]:
    """The median of each feature among fit valid transactions."""
    fit, _ = validation.split_fit_rows(sampling.cast_label(txns))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURES])
    medians = metrics.exact_medians(sampling.filter_class(fit, 0).select(F.inline(pairs)), ["feature"], "value")
    return {r.feature: r["median"] for r in medians.collect()}


def explain_high_risk_messages_job(spark: SparkSession, tables_dir: str, high: float = 0.8) -> DataFrame:
    """Why the forest calls live transactions high risk: the three features that raise each score most."""
    model = stored_or_trained_forest(spark, tables_dir)
    live = validation.finite_features(decode_messages(read_table(spark, tables_dir, "txn_messages")))
    scored = score_with_model(model, live, high=high).where(F.col("score") >= high)
    folder = scratch_folder(spark, "high-risk")
    scored.select(*MESSAGE_ID, "score", *FEATURES).write.parquet(folder)
    usual = usual_values(read_table(spark, tables_dir, "card_txns"))
    return explain_scores(model, spark.read.parquet(folder), usual, MESSAGE_ID)


def score_table_with_model(model: PipelineModel, txns: DataFrame, medium: float = 0.5, high: float = 0.8) -> DataFrame:
    """Score every row with usable features: txn_id, score, prediction, risk_level.

    Rows with a null or non-finite feature are set aside first, so the
    assembler never meets an invalid value.
    """
    usable = validation.finite_features(txns).select("txn_id", *FEATURES)
    scored = score_with_model(model, usable, medium, high)
    return scored.select("txn_id", "score", "prediction", "risk_level")


def batch_model_scoring_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the whole history with a stored forest: the one at ``model_path``,
    else the one training stored for ``tables_dir`` (trained first if absent)."""
    model = load_model(model_path) if model_path else stored_or_trained_forest(spark, tables_dir)
    return score_table_with_model(model, read_table(spark, tables_dir, "card_txns"))
