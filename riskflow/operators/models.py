"""Feature vectors and the two MLlib classifiers.

Both models are two-stage pipelines: a ``VectorAssembler`` packing the
thirty features unscaled, in the order ``time_s``, ``v1``..``v28``,
``amount``, and the classifier.  Training, prediction and scoring run inside
Spark's JVM; the label is never a feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.columns import FEATURES, FOREST, LOGISTIC
from riskflow.functions.random import DEFAULT_SEED
from riskflow.sources.versions import newest_version, publish, version


def select_features(df: DataFrame, exclude: Sequence[str] = ("label", "txn_id", "event_ts")) -> list[str]:
    """Every column except the label and identifiers, in table order."""
    return [c for c in df.columns if c not in set(exclude)]


def feature_array(features: Sequence[str] = FEATURES):
    """The features as an ``array<double>`` column in model order."""
    return F.array(*[F.col(c).cast("double") for c in features])


def assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    """Vector of the features, unscaled; a null feature is an error."""
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def logistic_regression(label: str = "label", max_iter: int = 10) -> LogisticRegression:
    """Binary logistic regression: no regularisation, standardised, with intercept, threshold 0.5."""
    return LogisticRegression(
        labelCol=label,
        featuresCol="features",
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        threshold=0.5,
        family="binomial",
    )


def random_forest(label: str = "label", num_trees: int = 20, seed: int = DEFAULT_SEED, max_depth: int = 5) -> RandomForestClassifier:
    """Random forest: 32 bins, Gini, bootstrap, sqrt(features) per split, fixed seed."""
    return RandomForestClassifier(
        labelCol=label,
        featuresCol="features",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=32,
        impurity="gini",
        bootstrap=True,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )


def classifiers(label: str = "label") -> dict[str, object]:
    """The two classifiers the training job compares, by report name."""
    return {LOGISTIC: logistic_regression(label), FOREST: random_forest(label)}


def fit_pipeline(train: DataFrame, classifier, features: Sequence[str] = FEATURES) -> PipelineModel:
    """Fit assembler + classifier on ``train``; the label column must be numeric."""
    labelled = train.withColumn(classifier.getLabelCol(), F.col(classifier.getLabelCol()).cast("double"))
    return Pipeline(stages=[assembler(features), classifier]).fit(labelled)


def save_model(model: PipelineModel, path: str) -> int:
    """Store a fitted pipeline as the newest version at ``path`` and return its number.

    Until it is complete, and if saving is cut off, the version before stays in use.
    """
    return publish(SparkSession.active(), path, lambda folder: model.write().save(folder)).number


def load_model(path: str, number: int | None = None) -> PipelineModel:
    """The newest pipeline saved at ``path``, or the one with a ``number``.

    ``path`` may also be a folder that MLlib itself wrote.
    """
    spark = SparkSession.active()
    saved = newest_version(spark, path) if number is None else version(spark, path, number)
    return PipelineModel.load(saved.folder if saved else path)


def logistic_terms(spark: SparkSession, model: PipelineModel, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per term (``intercept`` then each feature) with its coefficient
    on the original feature scale."""
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))]
    rows += [(name, float(c)) for name, c in zip(features, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def forest_importances(spark: SparkSession, model: PipelineModel, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per feature with its importance (non-negative, summing to 1)."""
    rf = model.stages[-1]
    values = rf.featureImportances.toArray()
    rows = [(name, float(v)) for name, v in zip(features, values)]
    return spark.createDataFrame(rows, "feature string, importance double")
