"""Lenient conversions of raw text, on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions.calendar import date_key, day_diff, month_offset, month_start
from starmart.functions.casts import integer_text, lenient_timestamp, number_text
from starmart.functions.money import exact_sum, round_half_up


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_timestamps(spark):
    values = [
        "2023-01-05 10:00:00",
        " 2023-1-5 1:2:3 ",
        "2023-01-05T10:00",
        "2023-01",
        "2023",
        "2023-02-30 10:00:00",
        "0000-01-01 00:00:00",
        "2024-13-01 09:00:00",
        "31/12/2023 10:15",
        "not-a-date",
        "",
        None,
        "2023-01-05 10:00:00Z",
        "2023-01-05 10:00:00+01:00",
        "2023-01-05 10:00:00.1234567",
    ]
    got = _one_col(spark, values, lenient_timestamp)
    assert got == [
        dt.datetime(2023, 1, 5, 10),
        dt.datetime(2023, 1, 5, 1, 2, 3),
        dt.datetime(2023, 1, 5, 10),
        dt.datetime(2023, 1, 1),
        dt.datetime(2023, 1, 1),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        dt.datetime(2023, 1, 5, 10, 0, 0, 123456),
    ]


def test_numbers(spark):
    values = ["58.9", " 49.9", "1,299.90", "12.5.1", "n/a", "", None, "1e5", "1.5d", "0x1p3", "-3.5", ".5", "NaN"]
    got = _one_col(spark, values, number_text)
    assert got[:12] == [58.9, 49.9, None, None, None, None, None, 100000.0, None, None, -3.5, 0.5]
    assert got[12] != got[12]


def test_integers(spark):
    values = ["3", "3.7", ".5", "2.0", "1e2", "abc", "99999999999", "", None, " 7 ", "one", "-2.9"]
    assert _one_col(spark, values, integer_text) == [3, 3, 0, 2, None, None, None, None, None, 7, None, -2]


def test_calendar(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2017, 1, 1, 23, 59), dt.datetime(2017, 1, 2, 0, 1)),
         (dt.datetime(2024, 1, 31, 12), dt.datetime(2024, 2, 1, 0, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(
        date_key("a"), day_diff("b", "a"), month_offset("a", "b"), month_start("a"),
        F.dayofweek("a"), F.weekofyear("a"),
    ).collect()
    assert tuple(rows[0]) == (20170101, 1, 0, dt.datetime(2017, 1, 1), 1, 52)
    assert tuple(rows[1])[:3] == (20240131, 1, 1)


def test_exact_sum_is_order_free_and_rounds_half_up(spark):
    vals = [0.1] * 10 + [0.2] * 10
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(7)
    assert df.agg(exact_sum("x")).first()[0] == 3.0
    r = spark.createDataFrame([(1.005,), (2.675,), (-1.005,)], "x double").select(round_half_up("x", 2)).collect()
    assert [x[0] for x in r] == [1.01, 2.68, -1.01]


def test_a_year_or_month_may_have_a_time(spark):
    values = ["2023 10:00", " 2023-02T1:05:07.5 ", "2023-13 10:00", "0000 10:00", "2023-02-30 10:00"]
    want = [dt.datetime(2023, 1, 1, 10), dt.datetime(2023, 2, 1, 1, 5, 7, 500000), None, None, None]
    assert _one_col(spark, values, lenient_timestamp) == want
    assert _one_col(spark, values, lambda _: lenient_timestamp("s")) == want
