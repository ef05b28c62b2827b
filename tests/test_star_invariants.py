"""Invariants of the star schema and the reports that no single oracle states."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from starmart.operators import cleaning
from starmart.operators.modelling import build_star, payments_per_order
from starmart.plans import analytics, jobs
from starmart.schemas import STAR_SCHEMAS
from starmart.sources.raw import read_raw_tables


def test_dimension_keys_are_unique(spark, odd_dir):
    star = build_star(read_raw_tables(spark, odd_dir))
    for name, key in [("dim_customer", "customer_id"), ("dim_product", "product_id"),
                      ("dim_seller", "seller_id"), ("dim_date", "date_id")]:
        df = getattr(star, name)
        assert df.count() == df.select(key).distinct().count(), name


def test_left_joins_add_no_fact_rows(spark, odd_dir):
    star = build_star(read_raw_tables(spark, odd_dir))
    inner = star.clean_order_items.join(star.clean_orders, "order_id").count()
    assert star.fact_orders.count() == inner


def test_reject_law(spark, odd_dir):
    raw = read_raw_tables(spark, odd_dir)
    report = {(r.source, r.reason): r.row_count for r in jobs.raw_reject_report_job(spark, odd_dir).collect()}
    star = build_star(raw)
    clean = {"raw_orders": star.clean_orders, "raw_order_items": star.clean_order_items,
             "raw_payments": star.clean_payments, "raw_reviews": star.clean_reviews}
    for source, df in clean.items():
        dropped = raw[source].count() - df.count()
        assert dropped == sum(v for (s, _), v in report.items() if s == source), source


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    a = jobs.revenue_by_state_job(spark, mid_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.revenue_by_state_job(spark, mid_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_cohort_offset_zero_is_full(spark, mid_dir):
    df = jobs.cohort_retention_unique_customers_job(spark, mid_dir)
    zero = df.filter(F.col("months_since_first_order") == 0)
    assert zero.filter(F.col("retention_rate_pct") != 100.0).count() == 0
    assert zero.count() == df.select("cohort_month").distinct().count()


def _fact(spark, rows):
    schema = ("order_id string, customer_id string, seller_id string, order_status string, "
              "order_purchase_timestamp timestamp_ntz, total_value double, review_score double, "
              "delivery_days int")
    return spark.createDataFrame(rows, schema)


def test_rank_is_taken_before_the_order_filter(spark):
    t = dt.datetime(2023, 1, 1)
    rows = []
    # seller a: highest revenue but one order; b and c tie below it with two orders each.
    rows.append(("o1", "c1", "a", "delivered", t, 500.0, 5.0, 3))
    for s in ("b", "c"):
        rows += [(f"{s}1", "c2", s, "delivered", t, 100.0, 4.0, 2), (f"{s}2", "c3", s, "delivered", t, 100.0, 4.0, 2)]
    fact = _fact(spark, rows)
    sellers = spark.createDataFrame([("a", "SP"), ("b", "RJ"), ("c", "MG")], "seller_id string, seller_state string")
    out = analytics.seller_scorecard(fact, sellers, min_orders=2, limit=20).collect()
    assert [(r.seller_id, r.revenue_rank) for r in out] == [("b", 2), ("c", 2)]


def test_segments_compare_exact_spend(spark):
    t = dt.datetime(2023, 1, 1)
    spends = {"a": 100.0, "b": 500.0, "c": 2000.0, "d": 2000.01, "e": None}
    fact = _fact(spark, [(f"o{k}", k, "s", "delivered", t, v, None, None) for k, v in spends.items()])
    out = {r.customer_segment: r.customer_count for r in analytics.customer_segments(fact).collect()}
    assert out == {"Casual": 2, "Regular": 1, "Premium": 1, "VIP": 1}


def test_month_gap_is_skipped(spark):
    fact = _fact(spark, [
        ("o1", "c1", "s", "delivered", dt.datetime(2023, 1, 31, 23), 100.0, None, None),
        ("o2", "c1", "s", "delivered", dt.datetime(2023, 3, 1, 1), 150.0, None, None),
    ]).withColumn("date_id", (F.year("order_purchase_timestamp") * 10000 + F.month("order_purchase_timestamp") * 100
                               + F.dayofmonth("order_purchase_timestamp")).cast("int"))
    dates = fact.select("date_id", F.year("order_purchase_timestamp").alias("year"),
                        F.month("order_purchase_timestamp").alias("month"))
    out = analytics.monthly_revenue_growth(fact, dates).collect()
    assert [(r.month, r.previous_month_revenue, r.growth_pct) for r in out] == [(1, None, None), (3, 100.0, 50.0)]
    cohorts = analytics.cohort_retention(fact).collect()
    assert [(r.months_since_first_order, r.customer_count) for r in cohorts] == [(0, 1), (2, 1)]


def test_first_payment_type(spark):
    df = spark.createDataFrame(
        [("o", "2", "voucher", 1, 5.0), ("o", "1", "boleto", 1, 5.0), ("o", "1", "credit_card", 2, None),
         ("p", "x", "voucher", 1, 1.0), ("p", "10", "debit_card", 1, 1.0)],
        "order_id string, payment_sequential string, payment_type string, payment_installments int, "
        "payment_value double",
    )
    out = {r.order_id: (r.payment_type, r.total_payment_value, r.total_installments)
           for r in payments_per_order(df).collect()}
    assert out == {"o": ("boleto", 10.0, 4), "p": ("debit_card", 2.0, 2)}


def test_payment_rules_keep_unreadable_values(spark):
    # Made-up payment rows covering the text rules.
    df = spark.createDataFrame(
        [("1", "1.2.3"), ("1", "."), ("x", "5"), (" 2", "5"), ("3.0", "5"), ("2", "-1.00"), ("2", "10.5")],
        "payment_installments string, payment_value string",
    ).withColumn("order_id", F.lit("o"))
    kept = cleaning.clean_payments(df).collect()
    assert [(r.payment_installments, r.payment_value) for r in kept] == [(1, None), (1, None), (2, 10.5)]


def test_results_do_not_depend_on_time_zone_or_ansi_mode(spark, mid_dir):
    names = ("fact_orders", "cohort_retention", "monthly_revenue_growth", "clean_orders")
    base = {n: sorted(map(tuple, getattr(jobs, f"{n}_job")(spark, mid_dir).collect()), key=repr) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for n in names:
            got = sorted(map(tuple, getattr(jobs, f"{n}_job")(spark, mid_dir).collect()), key=repr)
            assert got == base[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_triage_suite_reports_each_check(spark, mid_dir):
    rows = jobs.diagnose_empty_results_job(spark, mid_dir).collect()
    checks = {r.check for r in rows}
    assert {"row_count", "status_rows", "distinct_customers", "fact_keys", "joined_records",
            "revenue_all_statuses", "customer_keys", "sample"} <= checks
    samples = [r for r in rows if r.check == "sample"]
    assert sorted(r.item for r in samples) == ["dim_customer"] * 3 + ["fact_orders"] * 3
    assert all(set(json.loads(r.value)) == set(STAR_SCHEMAS[r.item].names) for r in samples)
    counts = {r.table_name: str(r.row_count) for r in jobs.table_row_counts_job(spark, mid_dir).collect()}
    assert {r.item: r.value for r in rows if r.check == "row_count"} == counts


def test_hot_order_split_gives_the_same_fact(spark):
    from starmart.operators.modelling import fact_orders

    # Made-up rows: one order holds most items and repeats its order row.
    items = spark.createDataFrame(
        [("big", i, "p", "s", 1.0, 0.5) for i in range(300)] + [("o1", 1, "p", "s", 2.0, None), ("o2", 1, "p", "s", 3.0, 1.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double",
    )
    t = dt.datetime(2023, 1, 1)
    orders = spark.createDataFrame(
        [("big", "c", "delivered", t, None, None), ("big", "c", "delivered", t, None, None),
         ("o1", "c", "delivered", t, None, None)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    payments = spark.createDataFrame([("big", 10.0, "voucher", 1)],
                                      "order_id string, total_payment_value double, payment_type string, "
                                      "total_installments bigint")
    reviews = spark.createDataFrame([("o1", 4.0)], "order_id string, review_score double")
    plain = fact_orders(items, orders, payments, reviews)
    split = fact_orders(items, orders, payments, reviews, hot_order_share=0.2)
    assert plain.count() == split.count() == 601
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
