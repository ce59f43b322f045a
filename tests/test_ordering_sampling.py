"""Numbering, shuffling, sampling and splitting: complete, and independent of partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from riskflow.operators import sampling
from riskflow.operators.ordering import global_sequence, seeded_shuffle


def test_global_sequence_is_gap_free_and_ordered(spark):
    rows = [(i % 7, (i * 37) % 101, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b int, id int")
    got = global_sequence(df, ["a", "b", "id"], num_partitions=5).collect()
    seqs = sorted(r.seq for r in got)
    assert seqs == list(range(1, 1001))
    by_seq = [(r.a, r.b, r.id) for r in sorted(got, key=lambda r: r.seq)]
    assert by_seq == sorted(rows)


def test_global_sequence_handles_nulls_and_one_hot_key(spark):
    # A third of the rows share one sort value; nulls sort first.
    rows = [(None if i % 50 == 0 else (5 if i % 3 == 0 else i), i) for i in range(900)]
    df = spark.createDataFrame(rows, "k int, id int")
    got = sorted(global_sequence(df, ["k", "id"], start=0).collect(), key=lambda r: r.seq)
    assert [r.seq for r in got] == list(range(900))
    keys = [(r.k is not None, r.k if r.k is not None else 0, r.id) for r in got]
    assert keys == sorted(keys)


def test_seeded_shuffle_is_a_permutation_independent_of_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "txn_id")
    one = {r.txn_id: r.position for r in seeded_shuffle(df.repartition(1), "txn_id").collect()}
    many = {r.txn_id: r.position for r in seeded_shuffle(df.repartition(9), "txn_id").collect()}
    assert sorted(one.values()) == list(range(1, 2001))
    assert one == many
    other_seed = {r.txn_id: r.position for r in seeded_shuffle(df, "txn_id", seed=7).collect()}
    assert other_seed != one
    in_order = [k for k, _ in sorted(one.items(), key=lambda kv: kv[1])]
    assert in_order[:50] != sorted(in_order[:50])


def test_bernoulli_sample_is_reproducible_and_within_bounds(spark):
    n, p = 20000, 0.1
    df = spark.range(n).withColumnRenamed("id", "txn_id")
    a = {r.txn_id for r in sampling.bernoulli_sample(df.repartition(1), p).collect()}
    b = {r.txn_id for r in sampling.bernoulli_sample(df.repartition(8), p).collect()}
    assert a == b
    assert abs(len(a) - n * p) <= 5 * (n * p * (1 - p)) ** 0.5


def test_split_is_disjoint_complete_and_reproducible(spark):
    n = 10000
    df = spark.range(n).withColumnRenamed("id", "txn_id")
    train, test = sampling.train_test_split(df.repartition(3))
    tr = {r.txn_id for r in train.collect()}
    te = {r.txn_id for r in test.collect()}
    assert not tr & te and len(tr | te) == n
    assert abs(len(te) - 0.2 * n) <= 5 * (0.16 * n) ** 0.5
    train2, _ = sampling.train_test_split(df.repartition(7))
    assert {r.txn_id for r in train2.collect()} == tr


def test_undersample_keeps_every_fraud_row(spark):
    rows = [(i, 1 if i % 50 == 0 else (None if i % 77 == 0 else 0)) for i in range(5000)]
    df = spark.createDataFrame(rows, "txn_id bigint, label int")
    kept = sampling.undersample(df).collect()
    fraud = {r.txn_id for r in kept if r.label == 1}
    assert fraud == {i for i, l in rows if l == 1}
    valid = [r for r in kept if r.label == 0]
    counts = sampling.collect_class_counts(df)
    f = counts.fraud / counts.valid
    assert abs(len(valid) - counts.fraud) <= 5 * (counts.valid * f * (1 - f)) ** 0.5
    assert all(r.label in (0, 1) for r in kept)


def test_undersample_without_fraud_fails(spark):
    df = spark.createDataFrame([(1, 0), (2, 0)], "txn_id bigint, label int")
    with pytest.raises(ValueError, match="no fraud"):
        sampling.undersample(df)


def test_class_counts_ratio(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (None,), (3,)], "label int")
    row = sampling.class_counts(df).first()
    assert (row.fraud, row.valid, row.ratio) == (2, 1, 2.0)
    empty = sampling.class_counts(df.where(F.col("label") == 1)).first()
    assert empty.ratio is None


def test_sequenced_removes_its_table(spark):
    from riskflow.operators.ordering import sequenced
    from riskflow.session import checkpoint_root

    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    df = spark.range(100).withColumnRenamed("id", "k")
    with sequenced(df, ["k"]) as numbered:
        assert sorted(r.seq for r in numbered.collect()) == list(range(1, 101))
    after = set(os.listdir(root))
    assert not {d for d in after - before if d.startswith("ordered-")}


def test_global_sequence_of_nothing_is_empty(spark):
    df = spark.createDataFrame([], "k bigint, v string")
    out = global_sequence(df, ["k"])
    assert out.count() == 0 and out.columns == ["k", "v", "seq"]
