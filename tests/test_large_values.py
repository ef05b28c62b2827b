"""Values beyond the exact accumulator, empty sources, and files that differ in their header."""

import math

from pyspark.sql import functions as F

from starmart.functions.money import exact_avg, exact_sum
from starmart.operators.measures import final_avg, final_sum, merge_parts, sum_exceeds, sum_parts
from starmart.plans import diagnostics, jobs
from starmart.sources.raw import load_csv_mapped


def test_sums_keep_values_of_any_size(spark):
    df = spark.createDataFrame([("a", 1e29), ("a", 1.0), ("b", 0.1), ("b", 0.2), ("c", math.nan), ("d", None)], "k string, x double")
    direct = {r["k"]: (r["s"], r["m"]) for r in df.groupBy("k").agg(exact_sum("x").alias("s"), exact_avg("x").alias("m")).collect()}
    for part in ("x", F.col("x")):
        staged = df.groupBy("k").agg(*sum_parts(part, "v")).groupBy("k").agg(*merge_parts("v"))
        rows = {r["k"]: (r["s"], r["m"], r["over"]) for r in staged.select("k", final_sum("v").alias("s"), final_avg("v").alias("m"), sum_exceeds("v", 2000).alias("over")).collect()}
        for found in (direct, rows):
            assert found["a"][:2] == (1e29, 5e28) and found["b"][0] == 0.3 and math.isnan(found["c"][0]) and found["d"][:2] == (None, None)
        assert (rows["a"][2], rows["b"][2], rows["c"][2]) == (True, False, True)


def test_null_profile_reports_an_empty_table(spark):
    rows = diagnostics.raw_null_profile({"t": spark.createDataFrame([], "a string, b string")}).collect()
    assert [tuple(r) for r in rows] == [("t", "a", 0, 0, 0, 0), ("t", "b", 0, 0, 0, 0)]


def test_csv_columns_are_mapped_by_name_in_every_file(spark, tmp_path):
    (tmp_path / "s1.csv").write_text("id,state\nx1,SP\n")
    (tmp_path / "s2.csv").write_text("state,id\nRJ,x2\n")
    rows = load_csv_mapped(spark, str(tmp_path), r"s\d\.csv", {"id": "seller_id", "state": "seller_state"}).collect()
    assert {tuple(r) for r in rows} == {("x1", "SP"), ("x2", "RJ")}


def test_quarantine_without_rejects_is_empty(spark, small_dir, tmp_path, monkeypatch):
    tagged = diagnostics.tagged_rejects
    monkeypatch.setattr(diagnostics, "tagged_rejects", lambda raw: tagged(raw).limit(0))
    assert jobs.quarantine_raw_rejects(spark, small_dir, str(tmp_path / "q")).count() == 0
