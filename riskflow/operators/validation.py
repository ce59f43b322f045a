"""Fitness checks of labelled transactions before training or scoring.

A row is unfit for the first reason that applies: ``missing_feature`` (a
model feature is null), ``non_finite_feature`` (NaN or infinite),
``missing_label`` or ``bad_label`` (neither 0 nor 1).  Negative and zero
amounts are fit.  Each check is a column expression, so splitting a table
into fit and unfit rows is a single narrow pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.columns import FEATURES

MISSING_FEATURE = "missing_feature"
NON_FINITE_FEATURE = "non_finite_feature"
MISSING_LABEL = "missing_label"
BAD_LABEL = "bad_label"

_INF = float("inf")


def any_null(cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def any_non_finite(cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(_INF))
    return out


def feature_problem(features: Sequence[str] = FEATURES) -> Column:
    """Reason a row's features are unusable, or null when they are all finite."""
    return F.when(any_null(features), F.lit(MISSING_FEATURE)).when(
        any_non_finite(features), F.lit(NON_FINITE_FEATURE)
    )


def unfit_reason(features: Sequence[str] = FEATURES, label: str = "label") -> Column:
    """First reason a labelled row is unfit for training, or null when it is fit."""
    lab = F.col(label)
    return (
        F.when(any_null(features), F.lit(MISSING_FEATURE))
        .when(any_non_finite(features), F.lit(NON_FINITE_FEATURE))
        .when(lab.isNull(), F.lit(MISSING_LABEL))
        .when(~lab.isin(0, 1), F.lit(BAD_LABEL))
    )


def finite_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows whose features are all present and finite."""
    return df.where(feature_problem(features).isNull())


def split_fit_rows(
    df: DataFrame, features: Sequence[str] = FEATURES, label: str = "label"
) -> tuple[DataFrame, DataFrame]:
    """(fit rows, unfit rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", unfit_reason(features, label))
    fit = tagged.where(F.col("reason").isNull()).drop("reason")
    unfit = tagged.where(F.col("reason").isNotNull())
    return fit, unfit
