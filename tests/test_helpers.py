"""Small building blocks: label casting, class filters, union, feature selection."""

from riskflow.columns import FEATURES
from riskflow.operators import sampling
from riskflow.operators.models import feature_array, select_features


def test_cast_label_goes_through_double(spark):
    df = spark.createDataFrame([("1.0",), ("0",), (None,), ("2.9",)], "label string")
    assert [r.label for r in sampling.cast_label(df).collect()] == [1, 0, None, 2]


def test_filter_class_ignores_null_and_other_labels(spark):
    df = spark.createDataFrame([(1,), (0,), (None,), (2,), (1,)], "label int")
    assert sampling.filter_class(df, 1).count() == 2
    assert sampling.filter_class(df, 0).count() == 1


def test_union_keeps_duplicates_and_matches_by_name(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, v string")
    b = spark.createDataFrame([("x", 1)], "v string, id int")
    assert sorted(tuple(r) for r in sampling.union_all(a, b).collect()) == [(1, "x")] * 3


def test_features_exclude_label_and_ids_in_table_order(spark):
    cols = ["txn_id", *FEATURES, "label"]
    df = spark.createDataFrame([tuple(float(i) for i in range(len(cols)))], ", ".join(f"{c} double" for c in cols))
    assert select_features(df) == FEATURES
    row = df.select(feature_array().alias("f")).first()
    assert row.f == [float(i) for i in range(1, 31)]


def test_keyless_sampling_falls_back_to_spark(spark):
    df = spark.range(5000).selectExpr("id", "CAST(id % 20 = 0 AS INT) AS label")
    kept = sampling.bernoulli_sample(df, 0.2, key=None).count()
    assert 800 < kept < 1200
    balanced = sampling.undersample(df, key=None).collect()
    assert sum(r.label for r in balanced) == 250
    train, test = sampling.train_test_split(df, key=None)
    assert train.count() + test.count() == 5000
