"""Hand-made edge cases for report semantics that real extracts rarely exercise."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators.modelling import build_star
from starmart.plans import analytics, diagnostics

T0 = dt.datetime(2023, 5, 1, 12)


def _fact(spark, rows):
    schema = ("order_id string, customer_id string, product_id string, seller_id string, order_status string, "
              "order_purchase_timestamp timestamp_ntz, total_value double, review_score double")
    return spark.createDataFrame(rows, schema)


def test_tied_categories_go_to_the_first_name(spark):
    fact = _fact(spark, [("o1", "c1", "p1", "s", "delivered", T0, 50.0, None),
                         ("o2", "c1", "p2", "s", "delivered", T0, 50.0, None)])
    customers = spark.createDataFrame([("c1", "SP")], "customer_id string, customer_state string")
    products = spark.createDataFrame([("p1", "toys"), ("p2", "books")], "product_id string, product_category_en string")
    out = analytics.top_category_per_state(fact, customers, products).collect()
    assert [(r.customer_state, r.product_category_en, r.category_revenue) for r in out] == [("SP", "books", 50.0)]


def test_state_with_unknown_revenue_sorts_last(spark):
    fact = _fact(spark, [("o1", "c1", "p", "s", "delivered", T0, None, None),
                         ("o2", "c2", "p", "s", "delivered", T0, 1.0, None)])
    customers = spark.createDataFrame([("c1", "AC"), ("c2", "ZZ")], "customer_id string, customer_state string")
    out = analytics.revenue_by_state(fact, customers).collect()
    assert [(r.customer_state, r.total_revenue, r.order_count) for r in out] == [("ZZ", 1.0, 1), ("AC", None, 1)]


def test_status_text_must_match_exactly(spark):
    fact = _fact(spark, [("o1", "c1", "p", "s", "Delivered", T0, 10.0, None),
                         ("o2", "c1", "p", "s", "delivered ", T0, 10.0, None)])
    customers = spark.createDataFrame([("c1", "SP")], "customer_id string, customer_state string")
    assert analytics.revenue_by_state(fact, customers).count() == 0
    assert analytics.revenue_by_state_all_statuses(fact, customers).first().order_count == 2


def test_null_key_counts_as_one_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "customer_id string")
    card = diagnostics.key_cardinality({"t": df}, "customer_id", "n").first()
    assert card.n == 2
    completeness = diagnostics.key_completeness(df, "total", {"with_id": "customer_id"}).first()
    assert (completeness.total, completeness.with_id) == (3, 2)


def test_order_without_items_is_dated_but_not_in_the_fact(spark):
    # Made-up raw rows: one order with an item, one without.
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", "2017-01-01 10:00:00", None, None, "2017-01-02 00:01:00", "2017-01-05 00:00:00"),
         ("o2", "c1", "delivered", "2017-03-04 23:59:00", None, None, None, "2017-03-10 00:00:00")],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string",
    )
    items = spark.createDataFrame([("o1", "1", "p", "s", "2017-01-02 00:00:00", "10.0", None)],
                                  "order_id string, order_item_id string, product_id string, seller_id string, "
                                  "shipping_limit_date string, price string, freight_value string")
    empty = {
        "raw_payments": "order_id string, payment_sequential string, payment_type string, "
                        "payment_installments string, payment_value string",
        "raw_reviews": "review_id string, order_id string, review_score string, review_comment_title string, "
                       "review_comment_message string, review_creation_date string, review_answer_timestamp string",
    }
    raw = {"raw_orders": orders, "raw_order_items": items}
    raw.update({k: spark.createDataFrame([], v) for k, v in empty.items()})
    star = build_star(raw)
    dates = {r.date_id: (r.weekday, r.week_of_year, r.year) for r in star.dim_date.collect()}
    assert dates == {20170101: (1, 52, 2017), 20170304: (7, 9, 2017)}
    fact = star.fact_orders.collect()
    assert len(fact) == 1 and fact[0].order_id == "o1"
    assert fact[0].total_value is None and fact[0].delivery_days == 1 and fact[0].payment_type is None
    assert star.fact_orders.filter(F.col("review_score").isNotNull()).count() == 0
