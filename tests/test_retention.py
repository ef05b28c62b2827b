"""Archiving loses and doubles no row, wherever a run stops."""

from __future__ import annotations

from collections import Counter

import pytest

from starmart.schemas import FACT_COLUMNS, STAR_SCHEMAS
from starmart.sources import retention
from starmart.sources.star_io import read_table, write_partitioned
from starmart.sources.storage import fresh_folder

STEPS = ["copy_months", "check_copies", "note_files", "empty_months"]


def fact_rows(spark, months, price=1.0):
    """Made-up fact rows, one of them repeated, for each month."""
    rows = [(f"o{y}-{m}-{i // 2}", price, y, m) for y, m in months for i in range(5)]
    some = spark.createDataFrame(rows, "order_id string, price double, year int, month int")
    return spark.createDataFrame([], STAR_SCHEMAS["fact_orders"]).select(*FACT_COLUMNS).unionByName(some, allowMissingColumns=True)


def rows_of(spark, path):
    return Counter((r["order_id"], r["price"], r["year"], r["month"]) for r in read_table(spark, path, "fact_orders").collect())


def written(spark):
    months = [(2022, 1), (2022, 2), (2022, 12), (2023, 1), (2023, 3)]
    folder = fresh_folder(spark, "retention-test")
    write_partitioned(fact_rows(spark, months), f"{folder}/fact")
    return f"{folder}/fact", f"{folder}/archive", Counter({tuple(r): n for r, n in rows_of(spark, f"{folder}/fact").items()})


@pytest.mark.parametrize("step", STEPS)
@pytest.mark.parametrize("done", [False, True])
def test_a_stop_at_any_step_keeps_every_row_once(spark, monkeypatch, step, done):
    fact, archive, rows = written(spark)
    original = getattr(retention, step)

    def stop(*args):
        if done:
            original(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(retention, step, stop)
        with pytest.raises(KeyboardInterrupt):
            retention.archive_expired_months(spark, fact, archive, keep_months=4)
    report = retention.archive_expired_months(spark, fact, archive, keep_months=4).collect()
    assert [tuple(r) for r in report] == [(2022, 1, 5, True), (2022, 2, 5, True), (2022, 12, 5, False), (2023, 1, 5, False), (2023, 3, 5, False)]
    assert rows_of(spark, fact) + rows_of(spark, archive) == rows
    assert {r[2:] for r in rows_of(spark, archive)} == {(2022, 1), (2022, 2)}


def test_a_month_half_removed_is_not_copied_again(spark, monkeypatch):
    fact, archive, rows = written(spark)
    with monkeypatch.context() as patch:
        patch.setattr(retention, "empty_months", lambda spark, path, months: retention_stop(spark, path, months))

        def retention_stop(spark, path, months):
            raise KeyboardInterrupt

        with pytest.raises(KeyboardInterrupt):
            retention.archive_expired_months(spark, fact, archive, keep_months=4)
    retention.empty_months(spark, fact, [(2022, 1)])
    retention.archive_expired_months(spark, fact, archive, keep_months=4)
    retention.archive_expired_months(spark, fact, archive, keep_months=4)
    assert rows_of(spark, fact) + rows_of(spark, archive) == rows


def test_a_new_build_of_an_archived_month_replaces_it(spark):
    fact, archive, _ = written(spark)
    retention.archive_expired_months(spark, fact, archive, keep_months=4)
    write_partitioned(fact_rows(spark, [(2022, 1), (2023, 3)], price=2.0), fact)
    report = retention.archive_expired_months(spark, fact, archive, keep_months=4).collect()
    assert [tuple(r) for r in report] == [(2022, 1, 5, True), (2022, 2, 5, True), (2023, 3, 5, False)]
    assert {r[1] for r in rows_of(spark, archive) if r[3] == 1} == {2.0}


def test_an_incomplete_copy_stops_the_move(spark, monkeypatch):
    fact, archive, rows = written(spark)
    monkeypatch.setattr(retention, "copy_months", lambda table, path, months: write_partitioned(table.where("month = 1 and year = 2022").limit(3), path))
    with pytest.raises(RuntimeError, match="not complete"):
        retention.archive_expired_months(spark, fact, archive, keep_months=4)
    assert rows_of(spark, fact) == rows
