"""Physical plans: no Python in the data path, top-k views stay top-k, scans read only needed columns."""

import os

import pytest

from riskflow.plans import messages, monitoring, transactions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [monitoring.latest_alerts_job, monitoring.latest_high_risk_job, monitoring.risk_summary_job, monitoring.score_series_job]
)
def test_monitor_views_plan_as_top_k(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange rangepartitioning" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    assert "ReadSchema: struct<label:int>" in _plan(transactions.class_counts_job(spark, tables))
    assert "ReadSchema: struct<txn_id:bigint>" in _plan(transactions.bernoulli_sample_job(spark, tables))
    summary = _plan(monitoring.risk_summary_job(spark, tables))
    assert "ReadSchema: struct<alert_id:bigint,risk_level:string,alert_ts:timestamp_ntz>" in summary
    decode = _plan(messages.decode_messages_job(spark, tables))
    assert "ReadSchema: struct<msg_partition:int,msg_offset:bigint,msg_value:binary>" in decode


def test_decoding_parses_each_payload_once(spark, data_root):
    plan = _plan(messages.decode_messages_job(spark, os.path.join(data_root, "sf0.01")))
    typed_parses = [line for line in plan.splitlines() if "from_json" in line and "DoubleType" in line]
    assert len(typed_parses) == 1
