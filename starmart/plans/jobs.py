"""Runnable jobs: read the raw sources under a folder and produce one report.

Each job takes a session and the folder holding the raw tables (one
``<name>.parquet`` per source) and returns a lazy DataFrame. The star
schema is built on the fly from the raw tables, so a report always
reflects the current extracts; nothing is cached between jobs.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.models import forecasting, learning
from starmart.operators import cleaning
from starmart.operators.modelling import Star, build_star
from starmart.plans import analytics, assortment, diagnostics, geography, places, review_text, sales, service
from starmart.schemas import ALL_RAW_TABLES, RAW_KEYS, STAR_TABLES
from starmart.sources import privacy, publishing
from starmart.sources.raw import check_required_columns, discover_raw_schemas, join_path, read_raw_tables
from starmart.sources.star_io import read_table, write_partitioned, write_star, write_table
from starmart.sources.storage import fresh_folder


def load_star(spark: SparkSession, raw_dir: str) -> Star:
    """The lazily built star schema of the raw tables under ``raw_dir``."""
    return build_star(read_raw_tables(spark, raw_dir))


# ---- cleaning and modelling ------------------------------------------------


def clean_orders_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_star(spark, raw_dir).clean_orders


def clean_order_items_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_star(spark, raw_dir).clean_order_items


def clean_payments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_star(spark, raw_dir).clean_payments


def clean_reviews_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_star(spark, raw_dir).clean_reviews


def clean_products_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_star(spark, raw_dir).clean_products


def payments_per_order_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_star(spark, raw_dir).payments_per_order


def reviews_per_order_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_star(spark, raw_dir).reviews_per_order


def dim_customer_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_star(spark, raw_dir).dim_customer


def dim_product_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_star(spark, raw_dir).dim_product


def dim_seller_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_star(spark, raw_dir).dim_seller


def dim_date_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_star(spark, raw_dir).dim_date


def fact_orders_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_star(spark, raw_dir).fact_orders


# ---- reports ---------------------------------------------------------------


def revenue_by_state_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.revenue_by_state(s.fact_orders, s.dim_customer)


def revenue_by_state_rounded_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.revenue_by_state_rounded(s.fact_orders, s.dim_customer)


def revenue_by_state_orders_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.revenue_by_state_orders(s.fact_orders, s.dim_customer)


def revenue_by_state_all_statuses_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.revenue_by_state_all_statuses(s.fact_orders, s.dim_customer)


def top_category_per_state_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.top_category_per_state(s.fact_orders, s.dim_customer, s.dim_product)


def monthly_revenue_growth_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.monthly_revenue_growth(s.fact_orders, s.dim_date)


def customer_segments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.customer_segments(s.fact_orders)


def customer_segments_unique_customers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.customer_segments(s.fact_orders, key="customer_unique_id", dim_customer=s.dim_customer)


def seller_scorecard_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.seller_scorecard(s.fact_orders, s.dim_seller)


def cohort_retention_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.cohort_retention(s.fact_orders)


def cohort_retention_unique_customers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.cohort_retention(s.fact_orders, key="customer_unique_id", dim_customer=s.dim_customer)


def seller_cohort_activity_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.seller_cohort_activity(load_star(spark, raw_dir).fact_orders)


def state_delivery_sla_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.state_delivery_sla(s.fact_orders, s.dim_customer)


def state_monthly_revenue_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.state_monthly_revenue(s.fact_orders, s.dim_customer)


def category_monthly_growth_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.category_monthly_growth(s.fact_orders, s.dim_product)


def seller_customer_state_flows_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.seller_customer_state_flows(s.fact_orders, s.dim_seller, s.dim_customer)


def delivery_performance_by_state_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.delivery_performance_by_state(s.fact_orders, s.dim_customer)


def seller_late_delivery_rate_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.seller_late_delivery_rate(s.fact_orders, s.dim_seller)


def payment_type_mix_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.payment_type_mix(s.clean_payments, s.clean_orders)


def installment_profile_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.installment_profile(s.clean_payments)


def review_score_by_delivery_delay_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.review_score_by_delivery_delay(s.clean_orders, s.reviews_per_order)


def repeat_purchase_rate_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.repeat_purchase_rate(s.fact_orders, s.dim_customer)


def customer_rfm_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.customer_rfm(s.fact_orders, s.dim_customer)


def freight_share_by_category_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.freight_share_by_category(s.fact_orders, s.dim_product)


def basket_size_distribution_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.basket_size_distribution(s.fact_orders)


def top_products_by_revenue_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.top_products_by_revenue(s.fact_orders, s.dim_product)


def order_payment_reconciliation_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.order_payment_reconciliation(s.clean_orders, s.clean_order_items, s.payments_per_order)


def revenue_by_weekday_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.revenue_by_weekday(s.fact_orders, s.dim_date)


def category_translation_coverage_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.category_translation_coverage(s.fact_orders, s.dim_product)


def approx_distinct_persons_by_state_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.approx_distinct_persons_by_state(s.fact_orders, s.dim_customer)


def approx_delivery_days_quantiles_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return analytics.approx_delivery_days_quantiles(s.fact_orders, s.dim_customer)


def fulfilment_stage_times_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return service.fulfilment_stage_times(s.clean_orders, s.clean_order_items)


def daily_order_backlog_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return service.daily_order_backlog(load_star(spark, raw_dir).clean_orders)


def sales_cube_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The cube, written as a table to a fresh folder under the shared work folder."""
    s = load_star(spark, raw_dir)
    return sales.write_sales_cube(spark, sales.sales_cube(s.fact_orders, s.dim_customer, s.dim_product), fresh_folder(spark, "sales-cube"))


def product_abc_classes_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.product_abc_classes(load_star(spark, raw_dir).fact_orders, fresh_folder(spark, "ranked-products"))


def seller_review_trend_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return service.seller_review_trend(load_star(spark, raw_dir).fact_orders)


def categories_bought_together_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return assortment.categories_bought_together(s.fact_orders, s.dim_customer, s.dim_product)


def category_price_bands_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return assortment.category_price_bands(s.fact_orders, s.dim_product)


def review_word_scores_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return review_text.review_word_scores(load_star(spark, raw_dir).clean_reviews)


def standard_city_names_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, raw_dir, ("raw_customers", "raw_sellers"))
    return places.standard_city_names(raw["raw_customers"], raw["raw_sellers"])


def dim_person_history_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The history, written as a table to a fresh folder under the shared work folder."""
    s = load_star(spark, raw_dir)
    return places.write_person_history(spark, places.dim_person_history(s.clean_orders, s.dim_customer), fresh_folder(spark, "person-history"))


# ---- diagnostics -----------------------------------------------------------


def table_row_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.table_row_counts(load_star(spark, raw_dir).tables())


# Row counts of the full public marketplace extract the star schema was
# first built from; callers reconciling their own loads pass their own.
FULL_EXTRACT_ROW_COUNTS = {
    "dim_customer": 99441,
    "dim_product": 32951,
    "dim_seller": 3095,
    "dim_date": 634,
    "fact_orders": 112650,
}


def reconcile_row_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.reconcile_row_counts(load_star(spark, raw_dir).tables(), FULL_EXTRACT_ROW_COUNTS)


def order_status_distribution_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.order_status_distribution(load_star(spark, raw_dir).fact_orders)


def customer_key_cardinality_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return diagnostics.customer_key_cardinality(s.fact_orders, s.dim_customer)


def sample_rows_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.sample_rows(diagnostics.fact_of_few_orders(read_raw_tables(spark, raw_dir), rows=3))


def fact_key_completeness_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.fact_key_completeness(load_star(spark, raw_dir).fact_orders)


def customer_key_completeness_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.customer_key_completeness(load_star(spark, raw_dir).dim_customer)


def customer_join_coverage_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return diagnostics.customer_join_coverage(s.fact_orders, s.dim_customer)


def raw_null_profile_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.raw_null_profile(read_raw_tables(spark, raw_dir, ALL_RAW_TABLES))


def raw_reject_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.raw_reject_report(read_raw_tables(spark, raw_dir, tuple(cleaning.REJECT_RULES)))


def duplicate_key_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, raw_dir, tuple(RAW_KEYS))
    return diagnostics.duplicate_key_report(raw, RAW_KEYS)


def orphan_key_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.orphan_key_report(read_raw_tables(spark, raw_dir))


# ---- warehouse build, quarantine and triage ---------------------------------


def build_star_warehouse(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Read the eight raw sources, clean and model them, write the five tables.

    Fails before writing anything when a source lacks a required column.
    Every table folder is replaced, so a rerun after a failure leaves the
    same tables. Returns ``(table_name, row_count)`` counted from the files.
    """
    raw = read_raw_tables(spark, raw_dir)
    check_required_columns(raw)
    return write_star(build_star(raw).tables(), out_dir)


def build_star_warehouse_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The warehouse build into a fresh folder under the shared work folder."""
    return build_star_warehouse(spark, raw_dir, fresh_folder(spark, "star"))


def publish_checked_warehouse(spark: SparkSession, raw_dir: str, root: str, max_failed_pct: float = 1) -> DataFrame:
    """Build the warehouse aside and publish it under ``root`` if its fact passes every check; see ``publishing``."""
    raw = read_raw_tables(spark, raw_dir)
    check_required_columns(raw)
    return publishing.publish_checked_warehouse(build_star(raw).tables(), root, max_failed_pct)


def publish_checked_warehouse_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The first publication of a warehouse, in a fresh folder under the shared work folder."""
    return publish_checked_warehouse(spark, raw_dir, fresh_folder(spark, "published"))


def anonymise_inactive_persons_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A customer dimension and a person history, written to a fresh folder and then anonymised."""
    s = load_star(spark, raw_dir)
    folder = fresh_folder(spark, "anonymised")
    customer_dir, history_dir = join_path(folder, "dim_customer"), join_path(folder, "dim_person_history")
    write_table(s.dim_customer, customer_dir)
    places.write_person_history(spark, places.dim_person_history(s.clean_orders, s.dim_customer), history_dir)
    return privacy.anonymise_inactive_persons(spark, customer_dir, s.clean_orders, history_dir)


def quarantine_raw_rejects(spark: SparkSession, raw_dir: str, quarantine_dir: str) -> DataFrame:
    """Write every raw row cleaning drops to a quarantine table partitioned by source.

    A rerun replaces the table. Returns the quarantined rows read back:
    ``source``, ``reason`` and the raw ``record`` as a map of column to text.
    """
    rejects = diagnostics.tagged_rejects(read_raw_tables(spark, raw_dir, tuple(cleaning.REJECT_RULES)))
    write_partitioned(rejects, quarantine_dir, by=("source",))
    # With an explicit schema, a table without a single reject reads as an empty one.
    return spark.read.schema(rejects.schema).parquet(quarantine_dir).select("source", "reason", "record")


def quarantine_raw_rejects_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quarantine_raw_rejects(spark, raw_dir, fresh_folder(spark, "quarantine"))


def discover_raw_schemas_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return discover_raw_schemas(read_raw_tables(spark, raw_dir, ALL_RAW_TABLES))


def diagnose_empty_results(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Triage suite for an empty smoke query, as ``(check, item, value)`` rows.

    Row counts per table, fact rows per status text, distinct customer ids on
    both sides of the join, NULL join keys of the fact and of the customer
    dimension, join size, the state revenue report without the status filter,
    and three sample rows of both tables as JSON. Values are text so that all
    checks share one result.
    """
    fact, customers = tables["fact_orders"], tables["dim_customer"]

    def rows(df: DataFrame, check: str, item: Column, value: Column) -> DataFrame:
        return df.select(F.lit(check).alias("check"), item.cast("string").alias("item"), value.cast("string").alias("value"))

    def each_column(df: DataFrame, check: str) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in df.columns])).alias("p")
        return rows(df.select(pairs), check, F.col("p.item"), F.col("p.value"))

    def samples(df: DataFrame, name: str) -> DataFrame:
        return rows(df.limit(3), "sample", F.lit(name), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}))

    parts = [
        rows(diagnostics.table_row_counts(tables), "row_count", F.col("table_name"), F.col("row_count")),
        rows(diagnostics.order_status_distribution(fact), "status_rows", F.col("order_status"), F.col("count")),
        rows(diagnostics.customer_key_cardinality(fact, customers), "distinct_customers", F.col("source"), F.col("distinct_customers")),
        each_column(diagnostics.fact_key_completeness(fact), "fact_keys"),
        each_column(diagnostics.customer_key_completeness(customers), "customer_keys"),
        rows(diagnostics.customer_join_coverage(fact, customers), "joined_records", F.lit("fact_orders"), F.col("joined_records")),
        rows(analytics.revenue_by_state_all_statuses(fact, customers), "revenue_all_statuses", F.col("customer_state"), F.col("total_revenue")),
        samples(fact, "fact_orders"),
        samples(customers, "dim_customer"),
    ]
    return reduce(DataFrame.unionByName, parts)


def diagnose_empty_results_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The suite over a warehouse built once, so that its checks read files and not the raw tables."""
    out_dir = fresh_folder(spark, "star")
    build_star_warehouse(spark, raw_dir, out_dir)
    return diagnose_empty_results({name: read_table(spark, join_path(out_dir, name), name) for name in STAR_TABLES})


# ---- models -------------------------------------------------------------------


def rfm_kmeans_segments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return learning.rfm_kmeans_segments(analytics.customer_rfm(s.fact_orders, s.dim_customer))


def late_delivery_model_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    scores, _ = learning.late_delivery_model(s.fact_orders, s.dim_customer)
    return scores


def review_score_model_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return learning.review_score_model(s.fact_orders, s.dim_customer)


def category_demand_forecast_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return forecasting.category_demand_forecast(s.fact_orders, s.dim_product)


def category_forecast_error_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    return forecasting.category_forecast_error(s.fact_orders, s.dim_product)


# ---- geography ----------------------------------------------------------------


def zip_centroids_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    geo = read_raw_tables(spark, raw_dir, ("raw_geolocation",))["raw_geolocation"]
    return geography.zip_centroids(geo)


def freight_by_distance_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = load_star(spark, raw_dir)
    centroids = zip_centroids_job(spark, raw_dir)
    return geography.freight_by_distance(s.fact_orders, s.dim_seller, s.dim_customer, s.dim_product, centroids)
