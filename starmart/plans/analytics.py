"""Business reports over the star schema.

Each report takes star tables as DataFrames and returns a lazy DataFrame
in its documented column order and sort. Unless a report says otherwise it
uses delivered fact rows (``order_status`` exactly ``'delivered'``; case
and spaces count) and revenue is the sum of ``total_value``.

Plans aggregate before they join. The fact arrives partitioned by
``order_id`` (its build joins on that key), so per-order pre-aggregation
needs no shuffle and collapses items to orders. Joins to the customer,
seller and product dimensions then move order- or customer-grain rows
instead of item rows, and hot sellers or products are combined map-side
before any exchange. Distinct counts become plain counts of pre-grouped
rows, which avoids Spark's row-multiplying ``Expand``. Sums go through
exact decimals (see :mod:`starmart.operators.measures`), so totals, tiers
and ranks do not depend on partitioning.

An order's rows share one customer and one purchase time, because raw
order rows that share an ``order_id`` are exact copies; per-order
pre-aggregation relies on that.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import day_diff
from starmart.functions.money import exact_avg, exact_sum, round_half_up
from starmart.operators.joins import join_salted
from starmart.operators.measures import final_avg, final_decimal, final_sum, merge_parts, sum_exceeds, sum_parts
from starmart.operators.ranking import top_k_with_rank

DELIVERED = "delivered"


def delivered_rows(fact: DataFrame, status: str | None = DELIVERED) -> DataFrame:
    """Fact rows whose status text equals ``status`` exactly; all rows for None."""
    return fact if status is None else fact.filter(F.col("order_status") == F.lit(status))


def _pct(part: str, whole: str) -> F.Column:
    """``part * 100 / whole`` rounded half away from zero to 2 places."""
    return round_half_up(F.col(part) * F.lit(100.0) / F.col(whole), 2)


# --------------------------------------------------------------------------
# Revenue by customer state and its variants
# --------------------------------------------------------------------------


def state_measures(fact: DataFrame, dim_customer: DataFrame, status: str | None = DELIVERED) -> DataFrame:
    """Per customer state: revenue, review and count parts of the state reports.

    Rows join ``dim_customer`` on ``customer_id``; fact rows without a
    customer row drop out. A NULL state is a group of its own.
    """
    rows = delivered_rows(fact, status)
    per_order = rows.groupBy("order_id", "customer_id").agg(
        *sum_parts("total_value", "v"), *sum_parts("review_score", "r")
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.count("*").alias("orders"), *merge_parts("v"), *merge_parts("r")
    )
    located = per_customer.join(dim_customer.select("customer_id", "customer_state"), "customer_id")
    return located.groupBy("customer_state").agg(
        F.sum("orders").alias("order_count"),
        F.count("*").alias("customer_count"),
        *merge_parts("v"),
        *merge_parts("r"),
    )


def _revenue_order() -> list[F.Column]:
    return [
        final_sum("v").desc_nulls_last(),
        final_decimal("v").desc_nulls_last(),
        F.col("customer_state").asc_nulls_last(),
    ]


def revenue_by_state(
    fact: DataFrame, dim_customer: DataFrame, limit: int = 10, status: str | None = DELIVERED
) -> DataFrame:
    """Top customer states by revenue with distinct orders and customers and mean item value and score.

    ``avg_order_value`` is the mean per item row, and ``avg_review_score``
    is item-weighted, as the fact's grain makes them.
    """
    m = state_measures(fact, dim_customer, status)
    top = m.orderBy(*_revenue_order()).limit(limit)
    return top.select(
        "customer_state",
        final_sum("v").alias("total_revenue"),
        "order_count",
        "customer_count",
        final_avg("v").alias("avg_order_value"),
        final_avg("r").alias("avg_review_score"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_state").asc_nulls_last())


def revenue_by_state_orders(
    fact: DataFrame, dim_customer: DataFrame, limit: int = 10, status: str | None = DELIVERED
) -> DataFrame:
    """The state revenue report without the customer count."""
    r = revenue_by_state(fact, dim_customer, limit, status)
    return r.select("customer_state", "total_revenue", "order_count", "avg_order_value", "avg_review_score")


def revenue_by_state_all_statuses(fact: DataFrame, dim_customer: DataFrame, limit: int = 10) -> DataFrame:
    """Diagnostic variant over every fact row, whatever its status text."""
    return revenue_by_state_orders(fact, dim_customer, limit, status=None)


def revenue_by_state_rounded(
    fact: DataFrame, dim_customer: DataFrame, limit: int = 10, status: str | None = DELIVERED
) -> DataFrame:
    """Smoke query after a load: renamed columns, measures rounded to 2 places,
    chosen and sorted on the rounded revenue."""
    m = state_measures(fact, dim_customer, status).select(
        "customer_state",
        F.col("order_count").alias("orders"),
        F.col("customer_count").alias("customers"),
        round_half_up(final_sum("v"), 2).alias("revenue"),
        round_half_up(final_avg("v"), 2).alias("avg_order_value"),
        round_half_up(final_avg("r"), 2).alias("avg_review_score"),
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_state").asc_nulls_last()]
    return m.orderBy(*order).limit(limit).orderBy(*order)


def state_monthly_revenue(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Delivered revenue, distinct orders and item rows per customer state and purchase month."""
    rows = delivered_rows(fact)
    # One row per order (no shuffle: the fact is partitioned by order id);
    # each order has one month and one customer, so orders count as rows.
    per_order = rows.groupBy("order_id", "customer_id", "year", "month").agg(
        F.count("*").alias("items"), *sum_parts("total_value", "v")
    )
    located = per_order.join(dim_customer.select("customer_id", "customer_state"), "customer_id")
    g = located.groupBy("customer_state", "year", "month").agg(
        F.count("*").alias("order_count"), F.sum("items").alias("item_rows"), *merge_parts("v")
    )
    return g.select(
        "customer_state", "year", "month", final_sum("v").alias("revenue"), "order_count", "item_rows"
    ).orderBy(F.col("customer_state").asc_nulls_last(), "year", "month")


# --------------------------------------------------------------------------
# Categories and products
# --------------------------------------------------------------------------


def top_category_per_state(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, n: int = 1
) -> DataFrame:
    """Per customer state, the ``n`` English categories with the highest delivered revenue.

    Products without an English category are left out. Ties go to the
    alphabetically first category; NULL revenue ranks last.
    """
    # Items of one product in one order collapse first, without a shuffle.
    per_line = delivered_rows(fact).groupBy("order_id", "customer_id", "product_id").agg(
        *sum_parts("total_value", "v")
    )
    located = per_line.join(dim_customer.select("customer_id", "customer_state"), "customer_id")
    per_product = located.groupBy("customer_state", "product_id").agg(*merge_parts("v"))
    named = per_product.join(
        dim_product.filter(F.col("product_category_en").isNotNull()).select("product_id", "product_category_en"),
        "product_id",
    )
    per_cat = named.groupBy("customer_state", "product_category_en").agg(*merge_parts("v"))
    w = Window.partitionBy("customer_state").orderBy(
        final_sum("v").desc_nulls_last(), final_decimal("v").desc_nulls_last(), F.col("product_category_en")
    )
    best = per_cat.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return best.select(
        "customer_state", "product_category_en", final_sum("v").alias("category_revenue")
    ).orderBy(F.col("category_revenue").desc_nulls_last(), F.col("customer_state").asc_nulls_last(),
              "product_category_en")


def category_monthly_growth(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Delivered revenue per English category and month, with the category's
    previous active month and the percent growth between them."""
    rows = delivered_rows(fact)
    per_product = rows.groupBy("product_id", "year", "month").agg(*sum_parts("total_value", "v"))
    named = per_product.join(dim_product.select("product_id", "product_category_en"), "product_id")
    g = named.groupBy("product_category_en", "year", "month").agg(*merge_parts("v"))
    w = Window.partitionBy("product_category_en").orderBy("year", "month")
    out = g.select("product_category_en", "year", "month", final_sum("v").alias("revenue")).withColumn(
        "previous_revenue", F.lag("revenue").over(w)
    )
    growth = F.when(
        F.col("previous_revenue").isNotNull() & (F.col("previous_revenue") != 0) & F.col("revenue").isNotNull(),
        round_half_up((F.col("revenue") - F.col("previous_revenue")) / F.col("previous_revenue") * 100, 2),
    )
    return out.withColumn("growth_pct", growth).orderBy(
        F.col("product_category_en").asc_nulls_last(), "year", "month"
    )


def freight_share_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """How much freight adds to the price of delivered items, per English category."""
    rows = delivered_rows(fact).filter(F.col("freight_value").isNotNull())
    per_product = rows.groupBy("product_id").agg(
        F.count("*").alias("items"), *sum_parts("price", "p"), *sum_parts("freight_value", "f")
    )
    named = per_product.join(dim_product.select("product_id", "product_category_en"), "product_id")
    g = named.groupBy("product_category_en").agg(
        F.sum("items").alias("item_rows"), *merge_parts("p"), *merge_parts("f")
    )
    out = g.select(
        "product_category_en",
        "item_rows",
        final_sum("p").alias("price_total"),
        final_sum("f").alias("freight_total"),
    )
    share = F.when(
        (F.col("price_total") != 0) & ~F.isnan("price_total"),
        round_half_up(F.col("freight_total") * 100 / F.col("price_total"), 2),
    )
    return out.withColumn("freight_share_pct", share).orderBy(
        F.col("freight_share_pct").desc_nulls_last(), F.col("product_category_en").asc_nulls_last()
    )


def top_products_by_revenue(fact: DataFrame, dim_product: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest delivered revenue, with category, units and orders."""
    rows = delivered_rows(fact)
    per_order = rows.groupBy("product_id", "order_id").agg(
        F.count("*").alias("items"), *sum_parts("total_value", "v")
    )
    per_product = per_order.groupBy("product_id").agg(
        F.sum("items").alias("units"), F.count("*").alias("order_count"), *merge_parts("v")
    )
    order = [final_sum("v").desc_nulls_last(), final_decimal("v").desc_nulls_last(), F.col("product_id")]
    top = per_product.orderBy(*order).limit(k)
    named = top.join(dim_product.select("product_id", "product_category_en"), "product_id", "left")
    return named.select(
        "product_id", "product_category_en", "units", "order_count", final_sum("v").alias("revenue")
    ).orderBy(F.col("revenue").desc_nulls_last(), "product_id")


def category_translation_coverage(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Categories without an English name: their products, fact rows and revenue (all statuses)."""
    untranslated = dim_product.filter(F.col("product_category_en").isNull()).select(
        "product_id", "product_category_pt"
    )
    per_product = fact.groupBy("product_id").agg(F.count("*").alias("rows"), *sum_parts("total_value", "v"))
    joined = untranslated.join(per_product, "product_id", "left")
    g = joined.groupBy("product_category_pt").agg(
        F.count("*").alias("product_count"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        *merge_parts("v"),
    )
    return g.select("product_category_pt", "product_count", "fact_rows", final_sum("v").alias("revenue")).orderBy(
        F.col("product_category_pt").asc_nulls_last()
    )


# --------------------------------------------------------------------------
# Time series
# --------------------------------------------------------------------------


def monthly_revenue_growth(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Delivered revenue per purchase month, the previous month's revenue and
    the percent change. Months without rows are absent, so a gap is skipped."""
    per_date = delivered_rows(fact).groupBy("date_id").agg(*sum_parts("total_value", "v"))
    dated = per_date.join(dim_date.select("date_id", "year", "month"), "date_id")
    g = dated.groupBy("year", "month").agg(*merge_parts("v"))
    # One row per calendar month: a window over the whole series is small.
    w = Window.orderBy("year", "month")
    out = g.select("year", "month", final_sum("v").alias("monthly_revenue")).withColumn(
        "previous_month_revenue", F.lag("monthly_revenue").over(w)
    )
    prev = F.col("previous_month_revenue")
    growth = F.when(
        prev.isNotNull() & (prev != 0),
        round_half_up((F.col("monthly_revenue") - prev) / prev * 100, 2),
    )
    return out.withColumn("growth_pct", growth).orderBy("year", "month")


def revenue_by_weekday(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Delivered revenue, distinct orders and item rows by weekday of purchase (1 = Sunday)."""
    per_order = delivered_rows(fact).groupBy("order_id", "date_id").agg(
        F.count("*").alias("items"), *sum_parts("total_value", "v")
    )
    per_date = per_order.groupBy("date_id").agg(
        F.count("*").alias("orders"), F.sum("items").alias("items"), *merge_parts("v")
    )
    dated = per_date.join(dim_date.select("date_id", "weekday"), "date_id")
    g = dated.groupBy("weekday").agg(F.sum("orders").alias("order_count"), F.sum("items").alias("item_rows"),
                                     *merge_parts("v"))
    return g.select("weekday", final_sum("v").alias("revenue"), "order_count", "item_rows").orderBy("weekday")


def payment_type_mix(clean_payments: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Clean payment rows, distinct orders and value per purchase month and payment type.

    Orders reduce to one month per order id (their repeated rows agree) in
    an aggregation keyed by order id alone, so payments meet them in a join
    on the same partitioning, and the per-order grouping after it needs no
    further shuffle.
    """
    ts = F.col("order_purchase_timestamp")
    months = clean_orders.groupBy("order_id").agg(
        F.min(F.year(ts)).alias("year"), F.min(F.month(ts)).alias("month")
    )
    dated_rows = clean_payments.select("order_id", "payment_type", "payment_value").join(months, "order_id")
    dated = dated_rows.groupBy("order_id", "payment_type", "year", "month").agg(
        F.count("*").alias("rows"), *sum_parts("payment_value", "v")
    )
    g = dated.groupBy("year", "month", "payment_type").agg(
        F.sum("rows").alias("payment_rows"), F.count("*").alias("order_count"), *merge_parts("v")
    )
    return g.select(
        "year", "month", "payment_type", "payment_rows", "order_count", final_sum("v").alias("total_value")
    ).orderBy("year", "month", F.col("payment_type").asc_nulls_last())


def installment_profile(clean_payments: DataFrame) -> DataFrame:
    """How payments split into installments, per payment type."""
    inst = F.col("payment_installments")
    g = clean_payments.groupBy("payment_type").agg(
        F.count("*").alias("payment_rows"),
        F.avg(inst).alias("avg_installments"),
        F.max(inst).alias("max_installments"),
        F.count(F.when(inst > 1, 1)).alias("_multi"),
        F.count(inst).alias("_known"),
        exact_avg("payment_value").alias("avg_value"),
    )
    return g.select(
        "payment_type",
        "payment_rows",
        "avg_installments",
        "max_installments",
        F.when(F.col("_known") > 0, _pct("_multi", "_known")).alias("multi_installment_pct"),
        "avg_value",
    ).orderBy(F.col("payment_rows").desc(), F.col("payment_type").asc_nulls_last())


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders by the number of fact rows they hold, with the mean order value per size (all statuses)."""
    per_order = fact.groupBy("order_id").agg(F.count("*").alias("items"), *sum_parts("total_value", "v"))
    g = per_order.groupBy("items").agg(
        F.count("*").alias("orders"),
        F.count(F.when(F.col("v__n") > 0, 1)).alias("_valued"),
        *merge_parts("v"),
    )
    return g.select(
        "items", "orders", (final_sum("v") / F.col("_valued")).alias("avg_order_value")
    ).orderBy("items")


# --------------------------------------------------------------------------
# Customers
# --------------------------------------------------------------------------


def _per_key_spend(fact: DataFrame, key: str, dim_customer: DataFrame | None) -> DataFrame:
    """Per customer key over delivered rows: distinct ``orders`` and spend parts ``v``."""
    per_order = delivered_rows(fact).groupBy("order_id", "customer_id").agg(*sum_parts("total_value", "v"))
    if key != "customer_id":
        if dim_customer is None:
            raise ValueError(f"key {key!r} needs dim_customer")
        per_order = per_order.join(dim_customer.select("customer_id", key), "customer_id")
    else:
        per_order = per_order.filter(F.col("customer_id").isNotNull())
    return per_order.groupBy(key).agg(F.count("*").alias("orders"), *merge_parts("v"))


# Lifetime-spend tiers, highest first: a customer above a threshold gets its
# name; everyone else, NULL spend included, is Casual.
DEFAULT_TIERS: Sequence[tuple[str, float]] = (("VIP", 2000), ("Premium", 500), ("Regular", 100))


def customer_segments(
    fact: DataFrame,
    key: str = "customer_id",
    dim_customer: DataFrame | None = None,
    tiers: Sequence[tuple[str, float]] = DEFAULT_TIERS,
    rest: str = "Casual",
) -> DataFrame:
    """Tier customers by delivered lifetime spend and summarise each tier.

    Thresholds compare the exact spend strictly (2000 is Premium, 2000.01 VIP).
    ``key="customer_unique_id"`` tiers persons, taken from ``dim_customer``.
    """
    spend = _per_key_spend(fact, key, dim_customer)
    tier = None
    for name, threshold in tiers:
        cond = sum_exceeds("v", threshold)
        tier = F.when(cond, F.lit(name)) if tier is None else tier.when(cond, F.lit(name))
    tier = F.lit(rest) if tier is None else tier.otherwise(F.lit(rest))
    tiered = spend.withColumn("customer_segment", tier)
    g = tiered.groupBy("customer_segment").agg(
        F.count("*").alias("customer_count"),
        F.count(F.when(F.col("v__n") > 0, 1)).alias("_valued"),
        F.avg("orders").alias("avg_orders_per_customer"),
        *merge_parts("v"),
    )
    return g.select(
        "customer_segment",
        "customer_count",
        final_sum("v").alias("segment_revenue"),
        (final_sum("v") / F.col("_valued")).alias("avg_customer_value"),
        "avg_orders_per_customer",
    ).orderBy(F.col("segment_revenue").desc_nulls_last(), "customer_segment")


def cohort_retention(
    fact: DataFrame,
    key: str = "customer_id",
    dim_customer: DataFrame | None = None,
    count_name: str = "customer_count",
) -> DataFrame:
    """Keys active in each month offset after their first delivered month, as a percent of the cohort.

    ``key`` is a fact column (``customer_id``, ``seller_id``) or a column of
    ``dim_customer`` reached through the fact's customer id
    (``customer_unique_id``). Each key's active months form a set bounded by
    the calendar span, so the per-key aggregation stays small however many
    rows a key has, and it is combined map-side before the shuffle.
    """
    ts = F.col("order_purchase_timestamp")
    ym = (F.year(ts) * 12 + F.month(ts) - 1).alias("ym")
    through_customers = key not in fact.columns
    own = "customer_id" if through_customers else key
    # One row per order first: the fact is partitioned by order id, so this
    # collapses items without a shuffle before anything moves by key.
    months = delivered_rows(fact).groupBy("order_id", own, ym).count().select(own, "ym")
    if through_customers:
        if dim_customer is None:
            raise ValueError(f"key {key!r} needs dim_customer")
        months = months.join(dim_customer.select("customer_id", key), "customer_id")
    keyed = months.select(F.col(key).alias("k"), "ym").filter(F.col("k").isNotNull())
    per_key = keyed.groupBy("k").agg(F.min("ym").alias("first"), F.collect_set("ym").alias("months"))
    active = per_key.select("first", F.explode("months").alias("ym"))
    g = active.groupBy("first", (F.col("ym") - F.col("first")).cast("int").alias("months_since_first_order")).agg(
        F.count("*").alias(count_name)
    )
    # One row per cohort month and offset: partitioning by cohort is small.
    size = F.max(F.when(F.col("months_since_first_order") == 0, F.col(count_name))).over(
        Window.partitionBy("first")
    )
    out = g.withColumn("cohort_size", size).select(
        F.make_timestamp_ntz(
            (F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0)
        ).alias("cohort_month"),
        "cohort_size",
        "months_since_first_order",
        count_name,
        _pct(count_name, "cohort_size").alias("retention_rate_pct"),
    )
    return out.orderBy("cohort_month", "months_since_first_order")


def seller_cohort_activity(fact: DataFrame) -> DataFrame:
    """Sellers still selling in each month after the month of their first delivered sale.

    A seller is active in a month when it has a delivered item purchased
    then; ``seller_count`` and the cohort size count distinct sellers.
    """
    return cohort_retention(fact, key="seller_id", count_name="seller_count")


def state_delivery_sla(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer state and purchase month, the share of delivered orders that kept their promise.

    Counts delivered orders with both a delivery time and a promised date,
    once per order; ``on_time_orders`` arrived no later than promised.
    """
    per_order = (
        delivered_rows(fact)
        .filter(F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull())
        .groupBy("order_id", "customer_id", "year", "month")
        .agg(F.min((F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")).cast("int"))
             .alias("on_time"))
    )
    located = per_order.join(dim_customer.select("customer_id", "customer_state"), "customer_id")
    g = located.groupBy("customer_state", "year", "month").agg(
        F.count("*").alias("delivered_orders"), F.sum("on_time").cast("bigint").alias("on_time_orders")
    )
    return g.withColumn("on_time_pct", _pct("on_time_orders", "delivered_orders")).orderBy(
        F.col("customer_state").asc_nulls_last(), "year", "month"
    )


def _person_orders(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Delivered orders with their person and customer state."""
    per_order = delivered_rows(fact).groupBy("order_id", "customer_id").agg(
        F.min("order_purchase_timestamp").alias("first_ts"),
        F.max("order_purchase_timestamp").alias("last_ts"),
        *sum_parts("total_value", "v"),
    )
    return per_order.join(
        dim_customer.select("customer_id", "customer_unique_id", "customer_state"), "customer_id"
    )


def repeat_purchase_rate(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Share of persons with two or more delivered orders, by the state of their first one."""
    orders = _person_orders(fact, dim_customer)
    first = F.min(
        F.struct(
            F.col("first_ts").alias("ts"),
            F.col("customer_state").isNull().alias("n"),
            F.col("customer_state").alias("s"),
        )
    )
    persons = orders.groupBy("customer_unique_id").agg(first["s"].alias("customer_state"),
                                                       F.count("*").alias("orders"))
    g = persons.groupBy("customer_state").agg(
        F.count("*").alias("persons"), F.count(F.when(F.col("orders") >= 2, 1)).alias("repeat_persons")
    )
    return g.withColumn("repeat_rate_pct", _pct("repeat_persons", "persons")).orderBy(
        F.col("persons").desc(), F.col("customer_state").asc_nulls_last()
    )


def customer_rfm(fact: DataFrame, dim_customer: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary value per person over delivered orders.

    ``as_of`` defaults to the day after the latest delivered purchase date of
    the fact: a scalar subquery, a distributed max that Spark evaluates once
    within the same plan.
    """
    orders = _person_orders(fact, dim_customer)
    if as_of is None:
        as_of_date = delivered_rows(fact).agg(F.date_add(F.max(F.to_date("order_purchase_timestamp")), 1)).scalar()
    else:
        as_of_date = F.lit(as_of)
    g = orders.groupBy("customer_unique_id").agg(
        F.min("first_ts").alias("first_purchase"),
        F.max("last_ts").alias("last_purchase"),
        F.count("*").alias("frequency"),
        *merge_parts("v"),
    )
    return g.select(
        "customer_unique_id",
        "first_purchase",
        "last_purchase",
        F.datediff(as_of_date, F.to_date("last_purchase")).alias("recency_days"),
        "frequency",
        final_sum("v").alias("monetary"),
        final_avg("v").alias("avg_item_value"),
    )


def approx_distinct_persons_by_state(fact: DataFrame, dim_customer: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons with delivered orders per customer state (HyperLogLog++).

    Sketches combine map-side, so the cost grows with rows scanned, not with
    the number of distinct persons held in memory.
    """
    customers = delivered_rows(fact).select("customer_id").distinct()
    located = customers.join(dim_customer.select("customer_id", "customer_unique_id", "customer_state"),
                             "customer_id")
    return located.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("approx_persons")
    ).orderBy(F.col("customer_state").asc_nulls_last())


def approx_delivery_days_quantiles(fact: DataFrame, dim_customer: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per state, one value per order."""
    per_order = (
        delivered_rows(fact)
        .filter(F.col("delivery_days").isNotNull())
        .groupBy("order_id", "customer_id")
        .agg(F.min("delivery_days").alias("delivery_days"))
    )
    located = per_order.join(dim_customer.select("customer_id", "customer_state"), "customer_id")
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy)
    g = located.groupBy("customer_state").agg(F.count("*").alias("orders"), q.alias("_q"))
    return g.select(
        "customer_state",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    ).orderBy(F.col("customer_state").asc_nulls_last())


# --------------------------------------------------------------------------
# Sellers and delivery
# --------------------------------------------------------------------------


def seller_scorecard(
    fact: DataFrame, dim_seller: DataFrame, min_orders: int = 100, limit: int = 20
) -> DataFrame:
    """Rank all sellers by revenue on reviewed delivered items, then show the
    first ``limit`` by rank among those with at least ``min_orders`` orders.

    The rank is taken before the order filter, so shown ranks may have gaps.
    """
    rows = delivered_rows(fact).filter(F.col("review_score").isNotNull())
    per_order = rows.groupBy("seller_id", "order_id").agg(
        *sum_parts("total_value", "v"),
        *sum_parts("review_score", "r"),
        F.sum("delivery_days").alias("dd_sum"),
        F.count("delivery_days").alias("dd_n"),
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.count("*").alias("order_count"),
        *merge_parts("v"),
        *merge_parts("r"),
        F.sum("dd_sum").alias("dd_sum"),
        F.sum("dd_n").alias("dd_n"),
    )
    located = per_seller.join(dim_seller.select("seller_id", "seller_state"), "seller_id")
    stats = located.select(
        "seller_id",
        "seller_state",
        final_sum("v").alias("total_revenue"),
        "order_count",
        round_half_up(final_avg("r"), 2).alias("avg_review_score"),
        round_half_up(F.col("dd_sum") / F.col("dd_n"), 1).alias("avg_delivery_days"),
    )
    ranked = top_k_with_rank(
        stats,
        value="total_revenue",
        keep=F.col("order_count") >= min_orders,
        tie_breakers=["seller_id"],
        k=limit,
        rank_name="revenue_rank",
    )
    return ranked.orderBy("revenue_rank", "seller_id")


def _late(delivered: str = "order_delivered_customer_date", promised: str = "order_estimated_delivery_date"):
    return F.coalesce(F.col(delivered) > F.col(promised), F.lit(False))


def delivery_performance_by_state(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, late orders, late rate and mean delivery days, per order."""
    per_order = (
        delivered_rows(fact)
        .filter(F.col("order_delivered_customer_date").isNotNull())
        .groupBy("order_id", "customer_id")
        .agg(F.max(_late().cast("int")).alias("late"), F.min("delivery_days").alias("delivery_days"))
    )
    located = per_order.join(dim_customer.select("customer_id", "customer_state"), "customer_id")
    g = located.groupBy("customer_state").agg(
        F.count("*").alias("delivered_orders"),
        F.count(F.when(F.col("late") == 1, 1)).alias("late_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )
    return g.select(
        "customer_state",
        "delivered_orders",
        "late_orders",
        _pct("late_orders", "delivered_orders").alias("late_rate_pct"),
        "avg_delivery_days",
    ).orderBy(F.col("late_rate_pct").desc_nulls_last(), F.col("customer_state").asc_nulls_last())


def seller_late_delivery_rate(fact: DataFrame, dim_seller: DataFrame, min_orders: int = 30) -> DataFrame:
    """Sellers by the share of their delivered orders that arrived after the promised date."""
    per_order = (
        delivered_rows(fact)
        .filter(F.col("order_delivered_customer_date").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(F.max(_late().cast("int")).alias("late"), F.min("delivery_days").alias("delivery_days"))
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.count("*").alias("orders"),
        F.count(F.when(F.col("late") == 1, 1)).alias("late_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )
    located = per_seller.filter(F.col("orders") >= min_orders).join(
        dim_seller.select("seller_id", "seller_state"), "seller_id"
    )
    return located.select(
        "seller_id",
        "seller_state",
        "orders",
        "late_orders",
        _pct("late_orders", "orders").alias("late_rate_pct"),
        "avg_delivery_days",
    ).orderBy(F.col("late_rate_pct").desc_nulls_last(), F.col("orders").desc(), "seller_id")


def seller_customer_state_flows(fact: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Delivered trade between seller states and customer states."""
    per_seller_order = delivered_rows(fact).groupBy("order_id", "customer_id", "seller_id").agg(
        F.count("*").alias("items"),
        *sum_parts("total_value", "v"),
        *sum_parts("freight_value", "f"),
        F.sum("delivery_days").alias("dd_sum"),
        F.count("delivery_days").alias("dd_n"),
    )
    with_seller = join_salted(per_seller_order, dim_seller.select("seller_id", "seller_state"), "seller_id", spread_by="order_id")
    located = with_seller.join(dim_customer.select("customer_id", "customer_state"), "customer_id")
    # Keyed by customer id too, so this grouping reuses the join's partitioning;
    # an order counts once per state pair however many sellers it had there.
    per_state_order = located.groupBy("customer_id", "order_id", "seller_state", "customer_state").agg(
        F.sum("items").alias("items"),
        *merge_parts("v"),
        *merge_parts("f"),
        F.sum("dd_sum").alias("dd_sum"),
        F.sum("dd_n").alias("dd_n"),
    )
    g = per_state_order.groupBy("seller_state", "customer_state").agg(
        F.sum("items").alias("item_rows"),
        F.count("*").alias("order_count"),
        *merge_parts("v"),
        *merge_parts("f"),
        F.sum("dd_sum").alias("dd_sum"),
        F.sum("dd_n").alias("dd_n"),
    )
    return g.select(
        "seller_state",
        "customer_state",
        "item_rows",
        "order_count",
        final_sum("v").alias("revenue"),
        final_avg("f").alias("avg_freight"),
        (F.col("dd_sum") / F.col("dd_n")).alias("avg_delivery_days"),
    ).orderBy(F.col("seller_state").asc_nulls_last(), F.col("customer_state").asc_nulls_last())


def review_score_by_delivery_delay(
    clean_orders: DataFrame, reviews_by_order: DataFrame, clip_days: int = 30
) -> DataFrame:
    """Mean review score by days an order arrived before (negative) or after its promised date."""
    orders = (
        clean_orders.filter(
            (F.col("order_status") == DELIVERED)
            & F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull()
        )
        .groupBy("order_id")
        .agg(
            F.min(day_diff("order_delivered_customer_date", "order_estimated_delivery_date")).alias("delay")
        )
    )
    reviewed = orders.join(reviews_by_order, "order_id")
    delay = F.greatest(F.lit(-clip_days), F.least(F.lit(clip_days), F.col("delay"))).cast("int")
    g = reviewed.groupBy(delay.alias("delay_days")).agg(
        F.count("*").alias("orders"), exact_avg("review_score").alias("avg_review_score")
    )
    return g.orderBy("delay_days")


def order_payment_reconciliation(
    clean_orders: DataFrame, clean_items: DataFrame, payments_by_order: DataFrame
) -> DataFrame:
    """Orders whose clean item totals and payment totals differ by more than one cent, or lack a side.

    Item totals add price and freight (NULL freight as 0) exactly; the cent
    threshold compares exact decimals, so 0.01 is not more than a cent.
    """
    orders = clean_orders.select("order_id").distinct()
    line = F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0.0))
    items = clean_items.groupBy("order_id").agg(exact_sum(line).alias("items_total"))
    joined = orders.join(items, "order_id", "left").join(
        payments_by_order.select("order_id", F.col("total_payment_value").alias("payment_total")),
        "order_id",
        "left",
    )
    exact = "decimal(38,10)"
    diff = F.col("payment_total").try_cast(exact) - F.col("items_total").try_cast(exact)
    out = joined.withColumn(
        "difference",
        F.when(diff.isNotNull(), diff.cast("double")).otherwise(F.col("payment_total") - F.col("items_total")),
    )
    flagged = out.filter(
        F.col("items_total").isNull()
        | F.col("payment_total").isNull()
        | F.coalesce(F.abs(diff) > F.lit(0.01).cast(exact), F.abs(F.col("difference")) > 0.01)
        | F.isnan("difference")
    )
    return flagged.select("order_id", "items_total", "payment_total", "difference")
