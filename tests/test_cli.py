"""The command line runs a job and writes its result."""

import os

from riskflow.cli import JOBS, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "risk_summary" in listed and "train_fraud_models" in listed


def test_runs_a_job_into_parquet(spark, data_root, workdir):
    out = os.path.join(workdir, "counts")
    assert main(["class_counts", os.path.join(data_root, "sf0.01"), "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.fraud > 0 and row.valid > row.fraud


def test_every_job_has_a_description():
    assert all((fn.__doc__ or "").strip() for fn in JOBS.values())


def test_generates_a_synthetic_table(spark, workdir):
    out = os.path.join(workdir, "card_txns.parquet")
    assert main(["generate", "2000", out, "--fraud-ratio", "0.05"]) == 0
    table = spark.read.parquet(out)
    assert table.count() == 2000 and table.where("label = 1").count() == 100
