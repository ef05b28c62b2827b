"""Sales cube, product classes and order backlog on made-up rows."""

from __future__ import annotations

import datetime as dt
import math

from starmart.plans import sales, service
from starmart.sources.storage import fresh_folder

FACT = "order_id string, customer_id string, product_id string, order_status string, total_value double, year int, month int"


def classes(spark, values):
    fact = spark.createDataFrame([("o", "c", p, "delivered", v, 2024, 1) for p, v in values], FACT)
    return [tuple(r) for r in sales.product_abc_classes(fact, fresh_folder(spark, "abc-test")).collect()]


def test_the_product_that_crosses_a_limit_is_in_the_better_class(spark):
    found = classes(spark, [("a", 79.0), ("b", 1.0), ("c", 15.0), ("d", 5.0), ("e", None), ("e", math.nan), ("f", math.inf), ("g", -3.0)])
    assert found == [("a", 79.0, 1, 79.0, "A"), ("c", 15.0, 2, 94.0, "A"), ("d", 5.0, 3, 99.0, "B"), ("b", 1.0, 4, 100.0, "C"),
                     ("e", 0.0, 5, 100.0, "C"), ("f", 0.0, 6, 100.0, "C"), ("g", -3.0, 7, 100.0, "C")]


def test_products_without_revenue_and_no_products(spark):
    assert classes(spark, [("b", 0.0), ("a", None)]) == [("a", 0.0, 1, 100.0, "A"), ("b", 0.0, 2, 100.0, "C")]
    assert classes(spark, []) == []


def test_many_equal_products_are_ranked_by_id(spark):
    found = classes(spark, [(f"p{i:04}", 1.0) for i in reversed(range(2000))])
    assert [r[0] for r in found] == [f"p{i:04}" for i in range(2000)] and [r[2] for r in found] == list(range(1, 2001))
    assert [sum(r[4] == c for r in found) for c in "ABC"] == [1600, 300, 100]


def test_subtotals_count_orders_and_persons_once(spark):
    rows = [("o1", "c1", "toy", "delivered", 1.0, 2024, 1), ("o1", "c1", "book", "delivered", 2.0, 2024, 1), ("o1", "c1", "book", "delivered", 2.0, 2024, 1),
            ("o2", "c2", "toy", "delivered", None, 2024, 2), ("o3", "?", "?", "delivered", 4.0, 2024, 2), ("o4", "c1", "toy", "Delivered", 9.0, 2024, 1)]
    customers = spark.createDataFrame([("c1", "ann", "SP"), ("c2", "ann", "RJ")], "customer_id string, customer_unique_id string, customer_state string")
    products = spark.createDataFrame([("toy", "toys"), ("book", "books")], "product_id string, product_category_en string")
    found = {tuple(r[:7]): tuple(r[7:]) for r in sales.sales_cube(spark.createDataFrame(rows, FACT), customers, products).collect()}
    off = (None, None)
    assert found[False, False, False, *off, *off] == (5, 9.0, 3, 1)
    assert found[False, True, False, *off, None, None] == (1, 4.0, 1, 0)  # no state, not a subtotal
    assert found[False, True, False, *off, "SP", None] == (3, 5.0, 1, 1)
    assert found[False, False, True, *off, None, "toys"] == (2, 1.0, 2, 1)
    assert found[True, False, True, 2024, 2, None, "toys"] == (1, None, 1, 1)
    assert sum(v[0] for v in found.values()) == 8 * 5
    assert sales.sales_cube(spark.createDataFrame([], FACT), customers, products).count() == 0


def test_backlog_counts_at_the_end_of_each_day(spark):
    def at(day, hour=12):
        return day and dt.datetime(2024, 1, day, hour)

    rows = [("a", "shipped", 1, "2024-01-02 10:00:00", None, 3), ("a", "shipped", 1, "2024-01-02 10:00:00", None, 3),
            ("b", "delivered", 2, "unreadable", 4, None), ("c", "delivered", 2, "2024-01-01", 2, 1), ("d", " Canceled ", 1, None, None, 1),
            ("e", "delivered", 1, None, None, 1), ("f", "created", 5, "2024-01-01", 3, 1)]
    orders = spark.createDataFrame([(o, s, at(p), c, at(d), at(e)) for o, s, p, c, d, e in rows],
                                   "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_delivered_carrier_date string, "
                                   "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    found = [(r["day"].day, *r[1:]) for r in service.daily_order_backlog(orders).collect()]
    assert found == [(1, 1, 1, 0, 0, 1), (2, 2, 1, 1, 0, 1), (3, 2, 1, 1, 1, 1), (4, 1, 0, 1, 1, 1), (5, 1, 0, 1, 1, 1)]
    assert service.daily_order_backlog(orders.limit(0)).count() == 0
