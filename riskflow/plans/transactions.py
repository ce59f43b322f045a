"""Jobs over the labelled transaction history (``card_txns``)."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.columns import FEATURES
from riskflow.functions.clock import utc_now_seconds
from riskflow.functions.random import DEFAULT_SEED, uniform_sql
from riskflow.functions.rules import DEFAULT_RULE, RiskRule
from riskflow.operators import metrics, sampling, validation
from riskflow.operators.messages import encode_messages
from riskflow.operators.models import feature_array, select_features
from riskflow.operators.ordering import seeded_shuffle, sequenced
from riskflow.operators.scoring import score_with_rule
from riskflow.plans.sqltext import sql_finite, sql_isnan, sql_non_finite
from riskflow.session import run_folder
from riskflow.sources.files import append_alerts, read_alerts
from riskflow.sources.tables import path_exists, read_table

log = logging.getLogger(__name__)


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled history read with its explicit schema, label cast to integer."""
    return sampling.cast_label(read_table(spark, tables_dir, "card_txns"))


def class_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud and valid counts and their ratio, the figure that drives balancing."""
    return sampling.class_counts(transactions(spark, tables_dir))


def bernoulli_sample_job(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Ids of the rows kept when each is kept independently with probability ``fraction``."""
    return sampling.bernoulli_sample(transactions(spark, tables_dir), fraction, "txn_id", seed).select("txn_id")


def undersample_valid_rows_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every fraud row and a random share of valid rows about equal in number.

    Logs the class counts before and after; raises when there is no fraud row.
    """
    rows = metrics.labelled(transactions(spark, tables_dir)).select("txn_id", "label")
    balanced = sampling.undersample(rows, "label", "txn_id", seed)
    sampling.log_class_counts(balanced, "after balancing")
    return balanced


def train_test_split_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each row's part, 'train' (80%) or 'test' (20%), drawn independently per row."""
    rows = transactions(spark, tables_dir)
    return rows.select("txn_id", sampling.split_column("txn_id", 0.8, seed).alias("split"))


def seeded_shuffle_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible random permutation of the table: position 1..n per row."""
    rows = transactions(spark, tables_dir).select("txn_id")
    return seeded_shuffle(rows, "txn_id", seed)


def feature_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirty model features of each usable row packed into one ordered array."""
    rows = validation.finite_features(transactions(spark, tables_dir))
    return rows.select("txn_id", "label", feature_array(select_features(rows)).alias("features"))


def quarantine_invalid_transactions(
    spark: SparkSession, tables_dir: str, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write the fit rows to ``clean_path`` and the unfit rows with their reason
    to ``quarantine_path``; return the unfit rows (txn_id, reason)."""
    fit, unfit = validation.split_fit_rows(transactions(spark, tables_dir))
    fit.write.mode("overwrite").parquet(clean_path)
    unfit.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path).select("txn_id", "reason")


def quarantine_invalid_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the history into a clean table and a quarantine table in a new run folder."""
    out = run_folder(spark, "quarantine_transactions")
    return quarantine_invalid_transactions(
        spark, tables_dir, os.path.join(out, "clean"), os.path.join(out, "quarantine")
    )


ALERT_OUTPUT = ["txn_id", "time_s", "amount", "label", "prediction", "score", "risk_level"]


def id_ledger_path(alert_path: str) -> str:
    """Ledger of the last alert id after each append (hidden from table readers)."""
    return os.path.join(alert_path, "_alert_ids")


def next_alert_id(spark: SparkSession, alert_path: str) -> int:
    """First unused alert id of an alert table (1 for a new table).

    Read from the small id ledger that appends keep; only a table without
    one (written by other means) is scanned for its largest id.
    """
    if not path_exists(spark, alert_path):
        return 1
    ledger = id_ledger_path(alert_path)
    if path_exists(spark, ledger):
        top = spark.read.parquet(ledger).agg(F.max("last_id")).first()[0]
    else:
        top = read_alerts(spark, alert_path).agg(F.max("alert_id")).first()[0]
    return 1 if top is None else int(top) + 1


def rule_scored_alerts(txns: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Alert rows of a transaction table scored with the rule."""
    return score_with_rule(txns, rule).select(*ALERT_OUTPUT)


def append_rule_alerts(spark: SparkSession, txns: DataFrame, alert_path: str, rule: RiskRule = DEFAULT_RULE) -> None:
    """Score ``txns`` with the rule and append them to the alert table with
    increasing alert ids (in txn_id order) and the insert time."""
    scored = rule_scored_alerts(txns, rule)
    first = next_alert_id(spark, alert_path)
    # The ids are taken before any is used: a run that stops in between leaves
    # a gap, and the next one cannot use them again.
    last = first + txns.count() - 1
    spark.createDataFrame([(last,)], "last_id bigint").write.mode("append").parquet(id_ledger_path(alert_path))
    with sequenced(scored, ["txn_id"], name="alert_id", start=first) as numbered:
        stamped = numbered.withColumn("alert_ts", utc_now_seconds())
        append_alerts(stamped.select("alert_id", *ALERT_OUTPUT, "alert_ts"), alert_path)


def batch_rule_scoring_job(spark: SparkSession, tables_dir: str, alert_path: str | None = None) -> DataFrame:
    """Score the whole history with the rule, append the alert rows, return them."""
    path = alert_path or os.path.join(run_folder(spark, "batch_rule_scoring"), "alerts")
    append_rule_alerts(spark, transactions(spark, tables_dir), path)
    return read_alerts(spark, path).select(*ALERT_OUTPUT)


def encode_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON message body of each transaction, label included."""
    return encode_messages(transactions(spark, tables_dir))


def amount_threshold_detector(txns: DataFrame, threshold: float = 800.0) -> DataFrame:
    """The amount alone as a detector: prediction = amount > threshold, score = amount.

    A NaN amount counts as 0; only rows labelled 0 or 1 take part.
    """
    amount = F.nanvl(F.col("amount"), F.lit(0.0))
    return metrics.labelled(txns).select(
        "label",
        F.when(amount > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
        amount.alias("score"),
    )


def amount_rule_evaluation_job(spark: SparkSession, tables_dir: str, threshold: float = 800.0) -> DataFrame:
    """Counts, weighted metrics and exact AUC of the amount threshold as a detector."""
    rows = amount_threshold_detector(transactions(spark, tables_dir), threshold)
    report = metrics.evaluation_report(rows, [], "label", "prediction", "score")
    cm = F.col("confusion_matrix")
    return report.select(
        cm["TP"].alias("tp"),
        cm["TN"].alias("tn"),
        cm["FP"].alias("fp"),
        cm["FN"].alias("fn"),
        "accuracy",
        "precision",
        "recall",
        "f1_score",
        "roc_auc",
    )


# DuckDB twins over a view named card_txns.
CLASS_COUNTS_SQL = """
SELECT CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS fraud,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE)
         / nullif(CAST(count(*) FILTER (WHERE label = 0) AS DOUBLE), 0) AS ratio
FROM card_txns
"""

BERNOULLI_SAMPLE_SQL = f"""
SELECT txn_id FROM card_txns WHERE {uniform_sql('txn_id', 'sample')} < 0.1
"""

UNDERSAMPLE_VALID_ROWS_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE label = 1) AS fraud, count(*) FILTER (WHERE label = 0) AS valid
           FROM card_txns)
SELECT txn_id, label FROM card_txns, c
WHERE label = 1
   OR (label = 0 AND {uniform_sql('txn_id', 'sample')}
                     < least(1.0, CAST(fraud AS DOUBLE) / CAST(valid AS DOUBLE)))
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT txn_id, CASE WHEN {uniform_sql('txn_id', 'split')} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM card_txns
"""

SEEDED_SHUFFLE_SQL = f"""
SELECT txn_id, CAST(row_number() OVER (ORDER BY {uniform_sql('txn_id', 'shuffle')}, txn_id) AS BIGINT) AS position
FROM card_txns
"""

_FINITE = " AND ".join(sql_finite(c) for c in FEATURES)

FEATURE_VECTORS_SQL = f"""
SELECT txn_id, label, [{', '.join(FEATURES)}] AS features
FROM card_txns WHERE {_FINITE}
"""

_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in FEATURES)
_ANY_NON_FINITE = " OR ".join(sql_non_finite(c) for c in FEATURES)

QUARANTINE_INVALID_TRANSACTIONS_SQL = f"""
SELECT txn_id, reason FROM (
  SELECT txn_id, CASE WHEN {_ANY_NULL} THEN 'missing_feature'
                      WHEN {_ANY_NON_FINITE} THEN 'non_finite_feature'
                      WHEN label IS NULL THEN 'missing_label'
                      WHEN label NOT IN (0, 1) THEN 'bad_label' END AS reason
  FROM card_txns)
WHERE reason IS NOT NULL
"""


def _zero(c: str) -> str:
    return f"coalesce(CASE WHEN {sql_isnan(c)} THEN NULL ELSE {c} END, 0.0)"


BATCH_RULE_SCORING_SQL = f"""
WITH t AS (SELECT txn_id, {_zero('time_s')} AS time_s, {_zero('amount')} AS amount,
                  coalesce(label, 0) AS label FROM card_txns),
m AS (SELECT *, CASE WHEN time_s % 100.0 < 0 THEN (time_s % 100.0 + 100.0) % 100.0 ELSE time_s % 100.0 END AS m
      FROM t)
SELECT txn_id, time_s, amount, label,
       CASE WHEN label = 1 OR amount > 800.0 THEN 1 ELSE 0 END AS prediction,
       least(CASE WHEN label = 1 THEN 0.95::DOUBLE + least(amount / 50000.0::DOUBLE, 0.04::DOUBLE)
                  WHEN amount > 800.0 THEN 0.55::DOUBLE + least(amount / 10000.0::DOUBLE, 0.20::DOUBLE)
                  ELSE 0.01::DOUBLE + least(m / 1000.0::DOUBLE, 0.1::DOUBLE) END, 0.999::DOUBLE) AS score,
       CASE WHEN label = 1 THEN 'HIGH RISK' WHEN amount > 800.0 THEN 'MEDIUM RISK' ELSE 'NORMAL' END AS risk_level
FROM m
"""

AMOUNT_RULE_EVALUATION_SQL = f"""
WITH t AS (SELECT label, CASE WHEN {sql_isnan('amount')} THEN 0.0 ELSE amount END AS score
           FROM card_txns WHERE label IN (0, 1)),
c AS (SELECT CAST(count(*) FILTER (WHERE label = 1 AND coalesce(score > 800, false)) AS BIGINT) AS tp,
             CAST(count(*) FILTER (WHERE label = 0 AND NOT coalesce(score > 800, false)) AS BIGINT) AS tn,
             CAST(count(*) FILTER (WHERE label = 0 AND coalesce(score > 800, false)) AS BIGINT) AS fp,
             CAST(count(*) FILTER (WHERE label = 1 AND NOT coalesce(score > 800, false)) AS BIGINT) AS fn
      FROM t),
m AS (SELECT *, tp + fn AS p, tn + fp AS q, tp + tn + fp + fn AS n FROM c),
d AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM t WHERE score IS NOT NULL GROUP BY score),
w AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM d),
a AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                  THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc FROM w)
SELECT tp, tn, fp, fn,
       coalesce((tp + tn) / nullif(CAST(n AS DOUBLE), 0), 0) AS accuracy,
       coalesce((p * coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0)
                 + q * coalesce(tn / nullif(CAST(tn + fn AS DOUBLE), 0), 0)) / nullif(CAST(n AS DOUBLE), 0), 0) AS precision,
       coalesce((p * coalesce(tp / nullif(CAST(p AS DOUBLE), 0), 0)
                 + q * coalesce(tn / nullif(CAST(q AS DOUBLE), 0), 0)) / nullif(CAST(n AS DOUBLE), 0), 0) AS recall,
       coalesce((p * coalesce(2 * tp / nullif(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0)
                 + q * coalesce(2 * tn / nullif(CAST(2 * tn + fp + fn AS DOUBLE), 0), 0)) / nullif(CAST(n AS DOUBLE), 0), 0) AS f1_score,
       CAST(a.roc_auc AS DOUBLE) AS roc_auc
FROM m, a
"""
