"""Fixed-decimal report text: nearest to the exact binary value, nulls stay null."""

import random
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from riskflow.functions.formatting import fixed_decimals


def test_fixed_decimals(spark):
    wanted = {
        0.91959: "0.9196",
        0.12345: "0.1235",
        0.00015: "0.0001",
        0.90625: "0.9062",
        0.96875: "0.9688",
        0.00005: "0.0001",
        1.0: "1.0000",
        0.0: "0.0000",
        0.99995: "1.0000",
        0.9761567993534048: "0.9762",
        None: None,
    }
    df = spark.createDataFrame([(v,) for v in wanted], "x double")
    assert [r.t for r in df.select(fixed_decimals(F.col("x")).alias("t")).collect()] == list(wanted.values())


def test_rounding_equals_exact_decimal_arithmetic(spark):
    rng = random.Random(3)
    values = [rng.random() for _ in range(20_000)]
    values += [(k + 0.5) / 10_000 for k in range(10_000)]
    values += [k / 64 for k in range(-64, 20_000, 7)] + [rng.uniform(-1e6, 1e6) for _ in range(5_000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for digits in (2, 4, 6):
        got = [r.t for r in df.select(fixed_decimals(F.col("x"), digits).alias("t")).collect()]
        for value, text in zip(values, got):
            exact = Decimal(value).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_EVEN)
            assert Decimal(text) == exact and len(text.split(".")[1]) == digits, (value, text)


def test_no_grouping_separators(spark):
    df = spark.createDataFrame([(12345.678,)], "x double")
    assert df.select(fixed_decimals(F.col("x"), 2).alias("t")).first().t == "12345.68"
