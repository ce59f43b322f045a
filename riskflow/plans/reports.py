"""The model comparison table of the newest training report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.formatting import fixed_decimals
from riskflow.sources.tables import read_table

METRIC_COLUMNS = ["accuracy", "f1_score", "precision", "recall", "roc_auc"]


def newest_report(runs: DataFrame) -> DataFrame:
    """Rows of the newest run: latest ``trained_at``, ties broken by the larger ``run_id``.

    The newest run is found with one global max over (trained_at, run_id)
    and selected by a semi join on that single value.
    """
    newest = runs.agg(F.max(F.struct("trained_at", "run_id"))["run_id"].alias("run_id"))
    return runs.join(F.broadcast(newest), "run_id", "left_semi")


def comparison_table(runs: DataFrame, digits: int = 4) -> DataFrame:
    """One row per model of the newest report with metrics as fixed-decimal text.

    A report row written twice shows once; the confusion matrix is not shown.
    """
    report = newest_report(runs).dropDuplicates(["run_id", "model_name"])
    return report.select(
        "model_name", *[fixed_decimals(F.col(m), digits).alias(m) for m in METRIC_COLUMNS]
    )


def model_comparison_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest training report as a comparison table; no report reads as empty."""
    runs = read_table(spark, tables_dir, "model_runs", missing_ok=True)
    return comparison_table(runs)


# DuckDB twin over a view named model_runs.
MODEL_COMPARISON_REPORT_SQL = """
WITH newest AS (SELECT run_id FROM model_runs ORDER BY trained_at DESC, run_id DESC LIMIT 1),
r AS (SELECT DISTINCT ON (model_name) * FROM model_runs WHERE run_id = (SELECT run_id FROM newest))
SELECT model_name,
       printf('%.4f', accuracy) AS accuracy, printf('%.4f', f1_score) AS f1_score,
       printf('%.4f', precision) AS precision, printf('%.4f', recall) AS recall,
       CASE WHEN roc_auc IS NULL THEN NULL ELSE printf('%.4f', roc_auc) END AS roc_auc
FROM r
"""
