"""Evaluation of binary fraud predictions, grouped by any columns.

All metrics derive from one aggregate of four counts per group:

* accuracy = (TP + TN) / N
* weighted precision = (P * TP/(TP+FP) + Q * TN/(TN+FN)) / N
* weighted recall    = (P * TP/P + Q * TN/Q) / N, which equals accuracy
* weighted F1        = (P * 2TP/(2TP+FP+FN) + Q * 2TN/(2TN+FP+FN)) / N

with P = TP + FN positives, Q = TN + FP negatives and N = P + Q; a ratio
with a zero denominator counts as 0.  These are the per-class figures
weighted by true class size that Spark's multiclass evaluator reports.

The ROC AUC is the share of (positive, negative) pairs in which the positive
has the higher score, ties counted half.  Rows are first added up for each
distinct score.  Those sums are sorted over many tasks and each learns how many
negatives lie below it, so neither a large group nor a score shared by most rows
has to fit in one task.  The binned variant does the same on a bounded number of
thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.session import scratch_folder

_EXACT = "decimal(38,0)"
# A bin of values spans about 1 / 2048 of their size.
_BINS = 2048


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def labelled(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows whose label is 0 or 1; null and other labels are left out."""
    return df.where(F.col(label).isin(0, 1))


def confusion_counts(
    df: DataFrame,
    group_by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """``tp``, ``tn``, ``fp``, ``fn`` per group over rows labelled 0 or 1.

    A prediction equal to 1 is positive; anything else, null included, is
    negative.
    """
    lab = F.col(label)
    pos_pred = F.coalesce(F.col(prediction) == F.lit(1), F.lit(False))
    return labelled(df, label).groupBy(*group_by).agg(
        F.count_if((lab == 1) & pos_pred).alias("tp"),
        F.count_if((lab == 0) & ~pos_pred).alias("tn"),
        F.count_if((lab == 0) & pos_pred).alias("fp"),
        F.count_if((lab == 1) & ~pos_pred).alias("fn"),
    )


def accuracy_expr() -> Column:
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    return _ratio(tp + tn, tp + tn + fp + fn)


def weighted_precision_expr() -> Column:
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    p, q = tp + fn, tn + fp
    return _ratio(p * _ratio(tp, tp + fp) + q * _ratio(tn, tn + fn), p + q)


def weighted_recall_expr() -> Column:
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    p, q = tp + fn, tn + fp
    return _ratio(p * _ratio(tp, p) + q * _ratio(tn, q), p + q)


def weighted_f1_expr() -> Column:
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    p, q = tp + fn, tn + fp
    f1_pos = _ratio(2 * tp, 2 * tp + fp + fn)
    f1_neg = _ratio(2 * tn, 2 * tn + fp + fn)
    return _ratio(p * f1_pos + q * f1_neg, p + q)


def with_weighted_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and f1_score (weighted) to a counts frame."""
    return counts.select(
        "*",
        accuracy_expr().alias("accuracy"),
        weighted_precision_expr().alias("precision"),
        weighted_recall_expr().alias("recall"),
        weighted_f1_expr().alias("f1_score"),
    )


def confusion_struct() -> Column:
    """Counts in the report's nested layout ``struct<TP, TN, FP, FN>``."""
    return F.struct(
        F.col("tp").cast("bigint").alias("TP"),
        F.col("tn").cast("bigint").alias("TN"),
        F.col("fp").cast("bigint").alias("FP"),
        F.col("fn").cast("bigint").alias("FN"),
    )


def scored(df: DataFrame, label: str, score: str) -> DataFrame:
    """Rows usable for AUC: label 0 or 1 and a score that is neither null nor NaN."""
    s = F.col(score)
    return labelled(df, label).where(s.isNotNull() & ~F.isnan(s))


def per_score(df: DataFrame, keys: Sequence[str], label: str, score: str) -> DataFrame:
    """Positives and negatives (``pos``, ``neg``) of each distinct score."""
    return (
        scored(df, label, score)
        .groupBy(*keys, F.col(score).alias("__score"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    )


def _with_lower(per_score: DataFrame, keys: Sequence[str], folder: str | None = None) -> DataFrame:
    """Add ``below``, ``pos_below`` and ``rank``: the negatives, the positives and
    the distinct scores with a lower score.

    The sums are range-partitioned by score and written once, to ``folder`` or a
    new folder under the checkpoint root.  Each partition adds up its own; the
    totals of earlier partitions, one row for each partition and group, are
    broadcast.
    """
    spark = per_score.sparkSession
    folder = folder or scratch_folder(spark, "scores")
    group = F.struct(*keys) if keys else F.struct(F.lit(0))
    order = [F.col("__group"), F.col("__score")]
    ranged = per_score.withColumn("__group", F.xxhash64(group)).repartitionByRange(*order)
    ranged.withColumn("__part", F.spark_partition_id()).write.mode("overwrite").parquet(folder)
    ordered = spark.read.parquet(folder)
    earlier = Window.partitionBy("__group").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("__group", "__part").agg(F.sum("neg").alias("__neg"), F.sum("pos").alias("__pos"), F.count("*").alias("__scores"))
    offsets = totals.select(
        "__group",
        "__part",
        F.coalesce(F.sum("__neg").over(earlier), F.lit(0)).alias("__neg"),
        F.coalesce(F.sum("__pos").over(earlier), F.lit(0)).alias("__pos"),
        F.coalesce(F.sum("__scores").over(earlier), F.lit(0)).alias("__scores"),
    )
    own = Window.partitionBy("__group", "__part").orderBy("__score").rowsBetween(Window.unboundedPreceding, -1)
    joined = ordered.join(F.broadcast(offsets), ["__group", "__part"])
    below = F.col("__neg") + F.coalesce(F.sum("neg").over(own), F.lit(0))
    pos_below = F.col("__pos") + F.coalesce(F.sum("pos").over(own), F.lit(0))
    rank = F.col("__scores") + F.coalesce(F.count("neg").over(own), F.lit(0))
    return joined.select(*keys, "__score", "pos", "neg", below.alias("below"), pos_below.alias("pos_below"), rank.alias("rank"))


def _with_totals(lower: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``all_pos`` and ``all_neg``, the group's positives and negatives (one row a group is broadcast)."""
    totals = lower.groupBy(*keys).agg(F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg"))
    return lower.join(F.broadcast(totals), list(keys))


def by_threshold(df: DataFrame, group_by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """What each distinct score would flag as a threshold, per group.

    ``flagged`` rows score at least ``threshold``, ``caught`` are the positives
    among them; ``recall`` is null in a group without positives.
    """
    rows = _with_totals(_with_lower(per_score(df, group_by, label, score), group_by), group_by)
    caught = F.col("all_pos") - F.col("pos_below")
    flagged = caught + F.col("all_neg") - F.col("below")
    return rows.select(
        *group_by,
        F.col("__score").alias("threshold"),
        flagged.alias("flagged"),
        caught.alias("caught"),
        (caught / flagged).alias("precision"),
        F.when(F.col("all_pos") > 0, F.try_divide(caught, F.col("all_pos"))).alias("recall"),
    )


def _bin(value: str) -> Column:
    """Number of a value's bin, which never falls as the value rises.

    Bins widen with the size of their values, so more rows hardly add bins.
    """
    number = F.col(value).cast("double")
    return F.signum(number) * F.floor(F.log1p(F.abs(number)) * _BINS)


def _per_score_near_gap(df: DataFrame, keys: Sequence[str], label: str, score: str) -> DataFrame:
    """:func:`per_score`, with scores merged where the largest gap between the sides can't lie.

    Rows are first counted in bins.  The counts up to both ends of a bin limit
    the gap at any score inside it.  A bin whose limit is no larger than a gap
    found at the end of some bin becomes one row at its highest score; only the
    other bins keep each distinct score.  ``df`` is read twice, so that no
    task has to hold or sort all distinct scores.
    """
    spark = df.sparkSession
    binned = df.withColumn("__bin", _bin(score))
    counts = scored(binned, label, score).groupBy(*keys, "__bin").agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
        F.min(score).alias("__lowest"),
        F.max(score).alias("__score"),
    )
    group = Window.partitionBy(*keys)
    up_to = group.orderBy("__bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = counts.select(
        "*",
        F.sum("pos").over(up_to).alias("__pos"),
        F.sum("neg").over(up_to).alias("__neg"),
        F.sum("pos").over(group).alias("all_pos"),
        F.sum("neg").over(group).alias("all_neg"),
    )
    ones, zeros = F.try_divide("__pos", "all_pos"), F.try_divide("__neg", "all_neg")
    ones_before = F.try_divide(F.col("__pos") - F.col("pos"), "all_pos")
    zeros_before = F.try_divide(F.col("__neg") - F.col("neg"), "all_neg")
    limit = F.greatest(ones - zeros_before, zeros - ones_before)
    limited = summed.withColumns({"__gap": F.abs(ones - zeros), "__limit": limit})
    may_hold = (F.col("__lowest") < F.col("__score")) & (F.col("__limit") > F.max("__gap").over(group))
    folder = scratch_folder(spark, "bins")
    split = F.coalesce(may_hold, F.lit(False)).alias("__split")
    limited.select(*keys, "__bin", "__score", "pos", "neg", split).write.parquet(folder)

    bins = spark.read.parquet(folder)
    # The number of bins depends on the range of the values, not on the number of rows.
    kept = binned.join(F.broadcast(bins.where("__split").select(*keys, "__bin")), [*keys, "__bin"], "left_semi")
    merged = bins.where("not __split").select(*keys, "__score", "pos", "neg")
    return per_score(kept, keys, label, score).unionByName(merged)


def distribution_gap(df: DataFrame, group_by: Sequence[str], side: str, value: str) -> DataFrame:
    """Largest difference between the cumulative shares of two sides, per group.

    This is the two-sample Kolmogorov-Smirnov statistic ``gap`` of the values
    with ``side`` 1 and 0, which ``ones`` and ``zeros`` count; null when a side
    has none.
    """
    rows = _with_totals(_with_lower(_per_score_near_gap(df, group_by, side, value), group_by), group_by)
    ones = F.try_divide(F.col("pos_below") + F.col("pos"), F.col("all_pos"))
    zeros = F.try_divide(F.col("below") + F.col("neg"), F.col("all_neg"))
    return rows.groupBy(*group_by).agg(
        F.first("all_pos").alias("ones"), F.first("all_neg").alias("zeros"), F.max(F.abs(ones - zeros)).alias("gap")
    )


def exact_medians(df: DataFrame, group_by: Sequence[str], value: str) -> DataFrame:
    """``median`` of each group's values, the mean of the middle two if their number is even.

    The values are ranked by all tasks together; null and NaN do not count.
    """
    rows = per_score(df.withColumn("__side", F.lit(0)), group_by, "__side", value)
    rows = _with_totals(_with_lower(rows, group_by), group_by)
    holds = lambda place: (F.col("below") <= place) & (place < F.col("below") + F.col("neg"))
    low, high = F.floor((F.col("all_neg") - 1) / 2), F.floor(F.col("all_neg") / 2)
    middle = [F.max(F.when(holds(place), F.col("__score"))) for place in (low, high)]
    return rows.groupBy(*group_by).agg(((middle[0] + middle[1]) / 2).alias("median"))


def _area(lower: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``roc_auc`` of each group from rows with ``pos``, ``neg`` and ``below``, in exact decimals."""
    twice = F.col("pos").cast(_EXACT) * (2 * F.col("below") + F.col("neg")).cast(_EXACT)
    sums = lower.groupBy(*keys).agg(F.sum(twice).alias("__twice"), F.sum("pos").alias("__p"), F.sum("neg").alias("__q"))
    pairs = F.lit(2.0) * F.col("__p").cast("double") * F.col("__q").cast("double")
    return sums.select(*keys, F.when(pairs > 0, F.col("__twice").cast("double") / pairs).alias("roc_auc"))


def roc_auc(
    df: DataFrame,
    group_by: Sequence[str] = (),
    label: str = "label",
    score: str = "score",
    folder: str | None = None,
) -> DataFrame:
    """Exact area under the ROC curve per group; null when a class is absent.

    The sums per score are written to ``folder`` (default: a new folder under
    the checkpoint root).
    """
    return _area(_with_lower(per_score(df, group_by, label, score), group_by, folder), group_by)


def roc_auc_binned(
    df: DataFrame,
    group_by: Sequence[str] = (),
    label: str = "label",
    score: str = "score",
    num_bins: int = 1000,
) -> DataFrame:
    """Approximate AUC per group on at most ``num_bins`` score thresholds.

    With at most ``num_bins`` distinct scores each is a threshold and the result
    is exact.  Otherwise a score with more than ``2 / num_bins`` of the negatives
    is a threshold of its own, and the others are cut wherever that share of the
    negatives is reached, so the error is at most ``1 / num_bins``.  Groups
    lacking a class are left out.
    """
    if num_bins < 2:
        raise ValueError("num_bins must be at least 2")
    keys = list(group_by) or ["__all"]
    rows = df if group_by else df.withColumn("__all", F.lit(0))
    lower = _with_lower(per_score(rows, keys, label, score), keys)
    sizes = lower.groupBy(*keys).agg((F.max("rank") + 1).alias("__distinct"), F.sum("neg").alias("__q"))
    # One row for each group.
    sized = lower.join(F.broadcast(sizes), keys)
    share = F.greatest(F.ceil(F.col("__q") * 2 / num_bins), F.lit(1))
    cut = F.floor(F.col("below") / share)
    heavy = F.when(F.col("neg") >= share, F.col("rank")).otherwise(F.lit(-1))
    fine = F.col("__distinct") <= num_bins
    bins = sized.groupBy(*keys, F.when(fine, F.col("rank")).otherwise(cut).alias("__cut"), F.when(fine, F.lit(-1)).otherwise(heavy).alias("__heavy"))
    merged = bins.agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.min("below").alias("below"))
    return _area(merged, keys).where("roc_auc is not null").select(*group_by, "roc_auc")


def evaluation_report(
    df: DataFrame,
    group_by: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
    score: str = "score",
    folder: str | None = None,
) -> DataFrame:
    """Per group: accuracy, f1_score, precision, recall, exact roc_auc and the
    confusion matrix struct, the nested layout of the training report.
    ``folder`` receives the ranked scores of the AUC."""
    keys = list(group_by)
    if not keys:
        df = df.withColumn("__all", F.lit(0))
        keys = ["__all"]
    counts = with_weighted_metrics(confusion_counts(df, keys, label, prediction))
    auc = roc_auc(df, keys, label, score, folder)
    joined = counts.join(auc, keys, "left")
    return joined.select(
        *group_by,
        "accuracy",
        "f1_score",
        "precision",
        "recall",
        "roc_auc",
        confusion_struct().alias("confusion_matrix"),
    )
