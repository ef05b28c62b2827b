"""Approximate reports stay inside their stated error against brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart.plans import analytics, jobs


def test_distinct_persons_within_five_percent(spark, mid_dir):
    star = jobs.load_star(spark, mid_dir)
    approx = {r.customer_state: r.approx_persons for r in
              analytics.approx_distinct_persons_by_state(star.fact_orders, star.dim_customer).collect()}
    exact_rows = (analytics.delivered_rows(star.fact_orders)
                  .join(star.dim_customer.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
                  .groupBy("customer_state").agg(F.countDistinct("customer_unique_id").alias("n")).collect())
    exact = {r.customer_state: r.n for r in exact_rows}
    assert set(approx) == set(exact)
    for state, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(approx[state] - n) <= allowed, (state, approx[state], n)


def test_quantiles_within_one_percent_of_rank(spark, mid_dir):
    star = jobs.load_star(spark, mid_dir)
    got = {r.customer_state: r for r in
           analytics.approx_delivery_days_quantiles(star.fact_orders, star.dim_customer).collect()}
    per_order = (analytics.delivered_rows(star.fact_orders).filter(F.col("delivery_days").isNotNull())
                 .groupBy("order_id", "customer_id").agg(F.min("delivery_days").alias("d"))
                 .join(star.dim_customer.select("customer_id", "customer_state"), "customer_id"))
    values = {}
    for r in per_order.collect():
        values.setdefault(r.customer_state, []).append(r.d)
    assert set(values) == set(got)
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[state]
        assert row.orders == n and row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (state, q, v, target, lo, hi)
