"""Physical plans: filters reach the scans, no Python runs per row, broadcasts stay bounded."""

from __future__ import annotations

import pytest

from starmart.plans import jobs

REPORTS = [
    "revenue_by_state",
    "top_category_per_state",
    "monthly_revenue_growth",
    "customer_segments",
    "cohort_retention",
    "seller_customer_state_flows",
    "raw_null_profile",
    "freight_by_distance",
    "customer_rfm",
    "payment_type_mix",
    "state_delivery_sla",
    "seller_cohort_activity",
    "zip_centroids",
    "delivery_performance_by_state",
    "category_monthly_growth",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python_evaluation(spark, small_dir, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_status_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.revenue_by_state_job(spark, small_dir))
    assert "EqualTo(order_status,delivered)" in plan
    # The orders scan reads only the columns the report needs.
    assert "order_approved_at" not in plan


def test_unused_pre_aggregates_are_pruned(spark, small_dir):
    plan = _plan(jobs.revenue_by_state_job(spark, small_dir))
    assert "raw_payments" not in plan


def test_per_order_aggregation_reuses_the_fact_partitioning(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.revenue_by_state_job(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # items, orders, reviews and customers are each shuffled once for the
    # joins; the per-order, per-customer and per-state aggregations add one
    # exchange each only where the key changes (customer, state), plus the
    # final range sort for the top-k.
    assert plan.count("Exchange hashpartitioning") <= 6, plan
