"""Dimensional modelling: per-order pre-aggregates, dimensions and the fact.

The fact grain is one order item. Payments and reviews have their own
grain, so they are reduced to one row per order *before* they meet the
items; joining them raw would multiply item rows.

All four fact inputs join on ``order_id``. Spark shuffles each input once
by that key and chains the three sort-merge joins on the same
partitioning, so the fact costs one exchange per input and no more.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key, day_diff
from starmart.functions.casts import integer_text
from starmart.functions.money import exact_sum
from starmart.operators import cleaning
from starmart.operators.dedup import keep_first
from starmart.operators.joins import bounded_broadcast, hot_keys, join_splitting_hot_keys
from starmart.schemas import FACT_COLUMNS


def payments_per_order(clean_payments: DataFrame) -> DataFrame:
    """One row per order: total value, the first payment's type, total installments.

    The first payment is the one with the smallest ``payment_sequential``
    read as an integer; ties (and unreadable sequence numbers, which rank
    last) go to the smallest type text. Repeated rows count every time.
    """
    seq = integer_text("payment_sequential")
    first = F.min(F.struct(seq.isNull().alias("n"), seq.alias("seq"), F.col("payment_type").alias("t")))
    return clean_payments.groupBy("order_id").agg(
        exact_sum("payment_value").alias("total_payment_value"),
        first["t"].alias("payment_type"),
        F.sum(F.col("payment_installments").cast("bigint")).alias("total_installments"),
    )


def reviews_per_order(clean_reviews: DataFrame) -> DataFrame:
    """One row per reviewed order with the mean of its clean scores."""
    return clean_reviews.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))


def dim_customer(raw_customers: DataFrame) -> DataFrame:
    """One row per customer id; all raw columns of a deterministic survivor."""
    cols = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
    return keep_first(raw_customers.select(*cols), "customer_id", cols[1:])


def dim_seller(raw_sellers: DataFrame) -> DataFrame:
    """One row per seller id; all raw columns of a deterministic survivor."""
    cols = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
    return keep_first(raw_sellers.select(*cols), "seller_id", cols[1:])


def dim_product(clean_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with Portuguese and English category names, one row per product id.

    Untranslated products, NULL categories included, keep a NULL English
    name. The translation is a fixed lookup; it is broadcast only after its
    size is checked, and reduced to distinct pairs first (duplicate pairs
    would only repeat a candidate row).
    """
    lookup = translation.select(
        F.col("product_category_name").alias("product_category_pt"),
        F.col("product_category_name_english").alias("product_category_en"),
    ).distinct()
    paired = clean_products.select(
        "product_id",
        F.col("product_category_name").alias("product_category_pt"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_photos_qty",
    ).join(bounded_broadcast(lookup), "product_category_pt", "left")
    cols = [
        "product_id",
        "product_category_pt",
        "product_category_en",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_photos_qty",
    ]
    return keep_first(paired.select(*cols), "product_id", cols[1:])


def dim_date(clean_orders: DataFrame) -> DataFrame:
    """One row per calendar date with at least one clean purchase, all statuses.

    ``weekday`` is 1 for Sunday through 7 for Saturday; ``week_of_year`` is
    the ISO week while ``year`` stays the calendar year.
    """
    dates = clean_orders.select(F.to_date("order_purchase_timestamp").alias("full_date")).distinct()
    d = F.col("full_date")
    return dates.select(
        date_key(d).alias("date_id"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("weekday"),
        F.weekofyear(d).alias("week_of_year"),
    )


def fact_orders(
    clean_items: DataFrame,
    clean_orders: DataFrame,
    payments_by_order: DataFrame,
    reviews_by_order: DataFrame,
    hot_order_share: float | None = None,
) -> DataFrame:
    """Order-item fact: each clean item with its clean order and per-order aggregates.

    Items or orders without a partner vanish; repeated order rows multiply
    their items; nothing is deduplicated. Payment and review columns are
    NULL for orders without them.

    By default all four inputs meet in shuffle joins on ``order_id``, which
    leaves the fact partitioned by order for the reports' per-order
    aggregation. With ``hot_order_share`` set, orders estimated to hold at
    least that share of the items instead join without a shuffle (their
    order, payment and review rows are replicated), so one giant order
    cannot pile into a single task; the fact then loses that partitioning.
    """
    items = clean_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    orders = clean_orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    hot = hot_keys(items, "order_id", hot_order_share) if hot_order_share else []
    joined = join_splitting_hot_keys(items, orders, "order_id", hot, "inner")
    joined = join_splitting_hot_keys(joined, payments_by_order, "order_id", hot, "left")
    joined = join_splitting_hot_keys(joined, reviews_by_order, "order_id", hot, "left")
    purchase = F.col("order_purchase_timestamp")
    derived = joined.withColumns(
        {
            "total_value": F.col("price") + F.col("freight_value"),
            "date_id": date_key(purchase),
            "year": F.year(purchase),
            "month": F.month(purchase),
            "delivery_days": day_diff("order_delivered_customer_date", purchase),
        }
    )
    return derived.select(*FACT_COLUMNS)


class Star:
    """The five star tables of a set of raw sources, each built lazily on first use.

    Building a table only defines its plan; nothing runs until an action.
    Tables a report does not touch are never planned at all.
    """

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw = raw

    @cached_property
    def clean_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw["raw_orders"])

    @cached_property
    def clean_order_items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw["raw_order_items"])

    @cached_property
    def clean_payments(self) -> DataFrame:
        return cleaning.clean_payments(self.raw["raw_payments"])

    @cached_property
    def clean_reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw["raw_reviews"])

    @cached_property
    def clean_products(self) -> DataFrame:
        return cleaning.clean_products(self.raw["raw_products"])

    @cached_property
    def payments_per_order(self) -> DataFrame:
        return payments_per_order(self.clean_payments)

    @cached_property
    def reviews_per_order(self) -> DataFrame:
        return reviews_per_order(self.clean_reviews)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return fact_orders(self.clean_order_items, self.clean_orders, self.payments_per_order,
                           self.reviews_per_order)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.raw["raw_customers"])

    @cached_property
    def dim_product(self) -> DataFrame:
        return dim_product(self.clean_products, self.raw["raw_category_translation"])

    @cached_property
    def dim_seller(self) -> DataFrame:
        return dim_seller(self.raw["raw_sellers"])

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.clean_orders)

    def tables(self) -> dict[str, DataFrame]:
        """The five tables by name, in name order."""
        return {
            "dim_customer": self.dim_customer,
            "dim_date": self.dim_date,
            "dim_product": self.dim_product,
            "dim_seller": self.dim_seller,
            "fact_orders": self.fact_orders,
        }


def build_star(raw: Mapping[str, DataFrame]) -> Star:
    """Clean the raw sources and model them as the star schema, lazily."""
    return Star(raw)
