"""A build is published whole or not at all. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from starmart.schemas import STAR_SCHEMAS, STAR_TABLES
from starmart.sources import publishing
from starmart.sources.star_io import read_table
from starmart.sources.storage import fresh_folder

T0 = dt.datetime(2024, 1, 2)


def star(spark, rows):
    """Star tables with one customer, product and seller, and fact rows given as dicts of what differs."""
    def table(name, values):
        schema = STAR_SCHEMAS[name]
        return spark.createDataFrame([tuple(v.get(f) for f in schema.names) for v in values], schema)

    good = {"customer_id": "c", "product_id": "p", "seller_id": "s", "freight_value": 0.0, "order_purchase_timestamp": T0, "year": 2024, "month": 1}
    ids = {"dim_customer": {"customer_id": "c"}, "dim_product": {"product_id": "p"}, "dim_seller": {"seller_id": "s"}, "dim_date": {"date_id": 1}}
    return {name: table(name, [ids[name]] if name in ids else [good | r for r in rows]) for name in STAR_TABLES}


def published_orders(spark, root):
    folder = publishing.published_dir(spark, root)
    return folder and sorted(r["order_id"] for r in read_table(spark, f"{folder}/fact_orders", "fact_orders").collect())


def test_each_check_counts_its_rows(spark):
    bad = [{"customer_id": "C"}, {"customer_id": None}, {"product_id": "p "}, {"seller_id": None}, {"seller_id": None}, {"seller_id": "x"},
           {"freight_value": math.nan}, {"freight_value": math.inf}, {"freight_value": -0.01}, {"freight_value": None},
           {"order_delivered_customer_date": T0 - dt.timedelta(seconds=1)}, {"order_delivered_customer_date": T0}, {}]
    found = {r["check_name"]: (r["fact_rows"], r["failed_rows"]) for r in publishing.fact_checks(star(spark, bad)).collect()}
    assert found == {"customer_known": (13, 2), "product_known": (13, 1), "seller_known": (13, 3), "freight_valid": (13, 4), "delivery_after_purchase": (13, 1)}


def test_only_a_build_that_passes_replaces_the_published_one(spark, monkeypatch):
    root = fresh_folder(spark, "publish-test")
    assert published_orders(spark, root) is None
    bad = publishing.publish_checked_warehouse(star(spark, [{"order_id": "x", "seller_id": "?"}]), root).collect()
    assert [r["passed"] for r in bad].count(False) == 1 and not any(r["published"] for r in bad)
    assert published_orders(spark, root) is None
    for order in ("a", "b"):
        assert all(r["published"] for r in publishing.publish_checked_warehouse(star(spark, [{"order_id": order}]), root).collect())
        assert published_orders(spark, root) == [order]
    publishing.publish_checked_warehouse(star(spark, []), root)  # a fact without rows passes no check
    assert published_orders(spark, root) == ["b"]

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(publishing, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        publishing.publish_checked_warehouse(star(spark, [{"order_id": "c"}]), root)
    assert published_orders(spark, root) == ["b"]


def test_the_limit_itself_passes(spark):
    rows = [{"order_id": str(i), "freight_value": None if i < 1 else 1.0} for i in range(100)]
    found = publishing.publish_checked_warehouse(star(spark, rows), fresh_folder(spark, "publish-test"), max_failed_pct=1).collect()
    assert all(r["published"] for r in found)
