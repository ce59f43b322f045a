"""The synthetic table: exact fraud count, plausible distributions, reproducible."""

import pytest
from pyspark.sql import functions as F

from riskflow.sources.synthetic import generate_transactions
from riskflow.sources.tables import CARD_TXNS


@pytest.mark.parametrize("n,ratio", [(5000, 0.02), (10000, 0.015), (999, 0.5), (7, 0.0)])
def test_fraud_count_is_exact(spark, n, ratio):
    df = generate_transactions(spark, n, ratio)
    assert df.count() == n
    assert df.where("label = 1").count() == int(n * ratio)


def test_columns_and_distributions(spark):
    df = generate_transactions(spark, 20000, 0.02)
    assert [f.name for f in df.schema.fields] == CARD_TXNS.fieldNames()
    stats = df.where("label = 0").agg(
        F.avg("v5").alias("m"), F.stddev("v5").alias("s"), F.min("time_s").alias("t0"),
        F.max("time_s").alias("t1"), F.min("amount").alias("a0"), F.expr("percentile_approx(amount, 0.5)").alias("med"),
    ).first()
    assert abs(stats.m) < 0.05 and abs(stats.s - 1) < 0.05
    assert stats.t0 >= 0 and stats.t1 < 172800
    assert stats.a0 >= 0 and 5 < stats.med < 10  # log-normal median e^2 ~ 7.4
    fraud = df.where("label = 1").agg(F.avg("v1").alias("v1"), F.avg("v3").alias("v3"), F.min("amount").alias("a")).first()
    assert fraud.v1 < -4 and fraud.v3 < -5 and fraud.a >= 100


def test_same_table_at_any_partitioning(spark):
    a = generate_transactions(spark, 3000, 0.05, num_partitions=1).orderBy("txn_id").collect()
    b = generate_transactions(spark, 3000, 0.05, num_partitions=7).orderBy("txn_id").collect()
    assert a == b
