"""Command line: run one job over a folder of tables.

    python -m riskflow JOB TABLES_DIR [--output PATH] [--show N] [--folder PATH]
    spark-submit --py-files riskflow.zip riskflow/cli.py JOB TABLES_DIR [--output PATH]

With ``--output`` the result is written as Parquet (replacing what is
there); otherwise its first rows are printed.  ``--folder`` keeps a stream or
training job's own output; a stream job called again with it continues where it
stopped.  ``--list`` names the jobs.

    python -m riskflow generate ROWS OUTPUT [--fraud-ratio 0.02] [--seed 42]

writes a synthetic labelled transaction table of ROWS rows for trials.

    python -m riskflow import CSV TABLES_DIR

loads a CSV file of transactions as the table ``card_txns`` of TABLES_DIR.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskflow.functions.random import DEFAULT_SEED
from riskflow.plans import drift, evaluation, imports, messages, monitoring, reports, training, transactions
from riskflow.session import clear_scratch
from riskflow.sources.synthetic import generate_transactions
from riskflow.streaming import jobs as stream_jobs

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "train_fraud_models": training.train_fraud_models_job,
    "evaluate_at_natural_ratio": training.evaluate_at_natural_ratio_job,
    "fit_logistic": training.fit_logistic_job,
    "fit_forest": training.fit_forest_job,
    "tune_forest": training.tune_forest_job,
    "feature_drift": drift.feature_drift_job,
    "retrain_on_live_traffic": training.retrain_on_live_traffic_job,
    "explain_high_risk_messages": training.explain_high_risk_messages_job,
    "generate_transactions_csv": imports.generate_transactions_csv_job,
    "batch_model_scoring": training.batch_model_scoring_job,
    "batch_rule_scoring": transactions.batch_rule_scoring_job,
    "class_counts": transactions.class_counts_job,
    "bernoulli_sample": transactions.bernoulli_sample_job,
    "undersample_valid_rows": transactions.undersample_valid_rows_job,
    "train_test_split": transactions.train_test_split_job,
    "seeded_shuffle": transactions.seeded_shuffle_job,
    "feature_vectors": transactions.feature_vectors_job,
    "quarantine_invalid_transactions": transactions.quarantine_invalid_transactions_job,
    "encode_messages": transactions.encode_messages_job,
    "amount_rule_evaluation": transactions.amount_rule_evaluation_job,
    "decode_messages": messages.decode_messages_job,
    "quarantine_malformed_messages": messages.quarantine_malformed_messages_job,
    "sequence_messages": messages.sequence_messages_job,
    "replay_transactions": messages.replay_transactions_job,
    "reconcile_alerts_with_topic": messages.reconcile_alerts_with_topic_job,
    "repair_live_alerts": messages.repair_live_alerts_job,
    "gateway_burst_features": messages.gateway_burst_features_job,
    "gateway_message_stats": messages.gateway_message_stats_job,
    "producer_retries": messages.producer_retries_job,
    "confusion_by_model": evaluation.confusion_by_model_job,
    "accuracy_by_model": evaluation.accuracy_by_model_job,
    "weighted_precision_by_model": evaluation.weighted_precision_by_model_job,
    "weighted_recall_by_model": evaluation.weighted_recall_by_model_job,
    "weighted_f1_by_model": evaluation.weighted_f1_by_model_job,
    "roc_auc_by_model": evaluation.roc_auc_by_model_job,
    "roc_auc_binned": evaluation.roc_auc_binned_job,
    "calibrate_model_scores": evaluation.calibrate_model_scores_job,
    "precision_recall_by_threshold": evaluation.precision_recall_by_threshold_job,
    "evaluation_report_by_model": evaluation.evaluation_report_by_model_job,
    "tier_model_scores": evaluation.tier_model_scores_job,
    "risk_summary": monitoring.risk_summary_job,
    "latest_alerts": monitoring.latest_alerts_job,
    "latest_high_risk": monitoring.latest_high_risk_job,
    "score_series": monitoring.score_series_job,
    "number_alerts": monitoring.number_alerts_job,
    "replayed_alerts": monitoring.replayed_alerts_job,
    "deduplicated_risk_summary": monitoring.deduplicated_risk_summary_job,
    "model_comparison_report": reports.model_comparison_report_job,
    "stream_rule_scoring": stream_jobs.stream_rule_scoring_job,
    "stream_model_scoring": stream_jobs.stream_model_scoring_job,
    "stream_running_count": stream_jobs.stream_running_count_job,
    "stream_tier_counts": stream_jobs.stream_tier_counts_job,
    "stream_gateway_hourly_risk": stream_jobs.stream_gateway_hourly_risk_job,
    "stream_alert_latency": stream_jobs.stream_alert_latency_job,
    "stream_risk_monitor": stream_jobs.stream_risk_monitor_job,
    "replay_then_stream_score": stream_jobs.replay_then_stream_score_job,
}


def generate(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="riskflow generate", description="Write a synthetic transaction table.")
    parser.add_argument("rows", type=int)
    parser.add_argument("output")
    parser.add_argument("--fraud-ratio", type=float, default=0.02)
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("riskflow-generate").getOrCreate()
    table = generate_transactions(spark, args.rows, args.fraud_ratio, args.seed)
    table.write.mode("overwrite").parquet(args.output)
    return 0


def import_csv(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="riskflow import", description="Load a CSV file of transactions.")
    parser.add_argument("csv", help="file or folder with the columns Time, V1 to V28, Amount and Class")
    parser.add_argument("tables_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("riskflow-import").getOrCreate()
    imports.import_transactions_csv(spark, [args.csv], args.tables_dir)
    clear_scratch(spark)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "generate":
        return generate(argv[1:])
    if argv and argv[0] == "import":
        return import_csv(argv[1:])
    parser = argparse.ArgumentParser(prog="riskflow", description="Run a riskflow job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--folder", help="lasting folder for the job's own output and progress")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")
    job = JOBS[args.job]
    if args.folder and "output_folder" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no output of its own")
    spark = SparkSession.builder.appName(f"riskflow-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **({"output_folder": args.folder} if args.folder else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    clear_scratch(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
