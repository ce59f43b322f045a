"""Rule scoring and model scoring of transaction rows."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.rules import (
    DEFAULT_RULE,
    RiskRule,
    missing_as_zero,
    positive_prediction,
    probability_tier,
    rule_columns,
)


def score_with_rule(
    df: DataFrame,
    rule: RiskRule = DEFAULT_RULE,
    label: str = "label",
    amount: str = "amount",
    time_s: str = "time_s",
) -> DataFrame:
    """Replace null/NaN label, amount and time by 0 and add prediction, score, risk_level.

    The label is truncated to an integer first; the rule's first matching
    branch sets all three outputs, so a fraud row with a negative amount stays
    ``HIGH RISK`` even though its score is low.
    """
    lab = F.coalesce(
        F.when(~F.isnan(F.col(label).cast("double")), F.col(label).cast("double").try_cast("int")),
        F.lit(0),
    )
    out = df.withColumns(
        {
            label: lab,
            amount: missing_as_zero(F.col(amount).cast("double")),
            time_s: missing_as_zero(F.col(time_s).cast("double")),
        }
    )
    score, tier, prediction = rule_columns(F.col(label), F.col(amount), F.col(time_s), rule)
    return out.withColumns({"prediction": prediction, "score": score, "risk_level": tier})


def probability_of_fraud(probability: str = "probability"):
    """Second element of a probability vector: P(label = 1)."""
    return vector_to_array(F.col(probability)).getItem(1)


def tier_scores(df: DataFrame, score: str = "score", medium: float = 0.5, high: float = 0.8) -> DataFrame:
    """Add ``risk_level`` from a probability and ``prediction`` (1 when above ``medium``)."""
    return df.withColumns(
        {
            "prediction": positive_prediction(F.col(score), medium),
            "risk_level": probability_tier(F.col(score), medium, high),
        }
    )


def score_with_model(model, df: DataFrame, medium: float = 0.5, high: float = 0.8) -> DataFrame:
    """Apply a fitted pipeline and add ``score`` (P(fraud)), ``prediction`` and ``risk_level``.

    MLlib's own ``prediction``, ``rawPrediction``, ``probability`` and
    ``features`` columns are dropped; scoring stays inside the JVM.
    """
    out = model.transform(df)
    out = out.withColumn("score", probability_of_fraud("probability"))
    out = out.drop("rawPrediction", "probability", "prediction", "features")
    return tier_scores(out, "score", medium, high)
