"""Join helpers: sampled hot keys and the hot-key split join match a plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators.joins import bounded_broadcast, hot_keys, join_splitting_hot_keys


def test_hot_keys_finds_a_key_holding_a_third(spark):
    df = spark.range(30000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string"))
                                   .alias("k"))
    assert hot_keys(df, "k", share=0.05, fraction=0.2) == ["hot"]


def test_split_join_equals_plain_join(spark):
    left = spark.createDataFrame(
        [("hot", i) for i in range(50)] + [("a", 1), ("b", 2), (None, 3), ("gone", 4)], "k string, v int"
    )
    right = spark.createDataFrame([("hot", "x"), ("hot", "y"), ("a", "z"), (None, "n")], "k string, w string")
    for how in ("inner", "left"):
        plain = left.join(right, "k", how)
        split = join_splitting_hot_keys(left, right, "k", ["hot", "gone"], how)
        assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0, how


def test_bounded_broadcast_only_marks_small_sides(spark):
    small = bounded_broadcast(spark.range(10), max_rows=100)
    big = bounded_broadcast(spark.range(1000), max_rows=100)
    plan = spark.range(5000).join(small, "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan.lower()
    plan_big = spark.range(5000).join(big, "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" not in plan_big.lower()
