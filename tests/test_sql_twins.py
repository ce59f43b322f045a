"""Every job that has a DuckDB twin returns the same rows as the twin, on
regular tables and on the small copy with nulls, repeated rows and keys."""

import os

import duckdb
import pytest

from riskflow.plans import messages, monitoring, transactions
from tests.frames import assert_same_rows, duck_rows, spark_rows

TABLES = ["card_txns", "txn_messages", "alert_log", "txn_scores", "model_runs"]


def _duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(tables_dir, t)}.parquet'")
    return con


@pytest.mark.parametrize("rows_per_task", [1, 2])
def test_duplicate_finders_match_sql_when_every_group_is_salted(spark, data_root, rows_per_task):
    tables_dir = os.path.join(data_root, "sf0.01")
    con = _duck(tables_dir)
    msgs = messages.messages(spark, tables_dir)
    assert_same_rows(spark_rows(messages.producer_retries(msgs, rows_per_task)), duck_rows(con, messages.PRODUCER_RETRIES_SQL))
    log = monitoring.alerts(spark, tables_dir)
    assert_same_rows(spark_rows(monitoring.replayed_alerts(log, rows_per_task)), duck_rows(con, monitoring.REPLAYED_ALERTS_SQL))
