"""Anonymising ends with the same tables, wherever a run stops. All persons are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.sources import privacy
from starmart.sources.star_io import export_csv, write_table
from starmart.sources.storage import fresh_folder

CUSTOMERS = [("c1", "old", "01", "a", "SP"), ("c2", "old", "02", "b", "RJ"), ("c3", "back", "03", "c", "SP"), ("c4", "back", "03", "c", "SP"),
             ("c5", "silent", "04", "d", "SP"), ("c6", None, "05", "e", None)]
BLANK = {("c1", None, None, None, "SP", True), ("c2", None, None, None, "RJ", True)}
AFTER = BLANK | {(*c, False) for c in CUSTOMERS[2:]}


def orders(spark):
    # The newest month is 2024-03: with three months kept, December 2023 is just too old.
    rows = [("c1", 2023, 12), ("c2", 2021, 5), ("c3", 2020, 1), ("c4", 2024, 1), ("c6", 2020, 1), ("gone", 2024, 3)]
    return spark.createDataFrame([(c, dt.datetime(y, m, 28)) for c, y, m in rows], "customer_id string, order_purchase_timestamp timestamp_ntz")


def written(spark):
    folder = fresh_folder(spark, "privacy-test")
    customers = spark.createDataFrame(CUSTOMERS, privacy.STAR_DDL["dim_customer"])
    write_table(customers, f"{folder}/dim_customer")
    write_table(customers.select("customer_unique_id", "customer_city"), f"{folder}/history")
    return folder


def run(spark, folder, history="history"):
    out = privacy.anonymise_inactive_persons(spark, f"{folder}/dim_customer", orders(spark), history and f"{folder}/{history}", keep_months=3)
    return {tuple(r) for r in out.collect()}


def persons(spark, folder):
    return sorted((r[0] or "" for r in spark.read.parquet(f"{folder}/history").collect()))


def test_a_rerun_changes_nothing_and_a_later_history_is_cleared(spark):
    folder = written(spark)
    assert run(spark, folder, history=None) == AFTER
    assert persons(spark, folder) == ["", "back", "back", "old", "old", "silent"]
    for _ in range(2):
        assert run(spark, folder) == AFTER
        assert persons(spark, folder) == ["", "back", "back", "silent"]
    assert [r["table_name"] for r in export_csv(spark, folder, f"{folder}-csv").collect()] == ["dim_customer", "history"]


@pytest.mark.parametrize("stop_at", range(1, 9))
def test_a_stop_at_any_write_is_mended_by_the_next_run(spark, monkeypatch, stop_at):
    folder = written(spark)
    original, calls = privacy.write_table, []

    def stop(df, path):
        calls.append(path)
        if len(calls) * 2 - 1 == stop_at:  # halfway: the old rows are gone, the new ones not there
            original(df.limit(0), path)
            raise KeyboardInterrupt
        original(df, path)
        if len(calls) * 2 == stop_at:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(privacy, "write_table", stop)
        with pytest.raises(KeyboardInterrupt):
            run(spark, folder)
    assert run(spark, folder) == AFTER
    assert persons(spark, folder) == ["", "back", "back", "silent"]


def test_an_empty_dimension(spark):
    folder = fresh_folder(spark, "privacy-test")
    write_table(spark.createDataFrame([], privacy.STAR_DDL["dim_customer"]), f"{folder}/dim_customer")
    assert run(spark, folder, history="none") == set()
