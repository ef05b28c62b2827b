"""Cleaning rules for the raw sources.

Each ``clean_*`` function takes the all-text raw DataFrame, converts the
columns the warehouse types, and drops only the rows its rule rejects.
Other columns pass through as raw text. The same rules name a reject
reason per raw row (``*_reject_reason``), so audits and quarantine tables
count exactly the rows cleaning drops: raw rows minus clean rows equals
the rows with a reason.

Everything is a projection and a filter, so Spark pushes the filters into
the scans and fuses the casts into one generated stage per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.casts import (
    digits_and_dots,
    digits_only,
    integer_text,
    lenient_timestamp,
    number_text,
)

# Review scores that clean_reviews keeps, exactly one character each.
VALID_SCORES = ("1", "2", "3", "4", "5")

# Reject reasons per raw source, in the order a row is tested against them.
REJECT_REASONS: dict[str, tuple[str, ...]] = {
    "raw_orders": ("bad_purchase_time",),
    "raw_order_items": ("bad_price", "price_not_positive"),
    "raw_payments": ("bad_installments", "bad_value"),
    "raw_reviews": ("bad_score",),
}


def orders_reject_reason() -> Column:
    """Reason a raw order row is dropped, NULL when it is kept."""
    return F.when(lenient_timestamp("order_purchase_timestamp").isNull(), F.lit("bad_purchase_time"))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parse purchase, delivery and estimated times; drop rows without a purchase time.

    A bad delivery or estimate becomes NULL and keeps its row. Status and the
    other columns keep their raw text, case and spaces included.
    """
    typed = orders.withColumns(
        {
            "order_purchase_timestamp": lenient_timestamp("order_purchase_timestamp"),
            "order_delivered_customer_date": lenient_timestamp("order_delivered_customer_date"),
            "order_estimated_delivery_date": lenient_timestamp("order_estimated_delivery_date"),
        }
    )
    return typed.filter(F.col("order_purchase_timestamp").isNotNull())


def items_reject_reason() -> Column:
    """Reason a raw item row is dropped, NULL when it is kept."""
    price = number_text("price")
    return F.when(price.isNull(), F.lit("bad_price")).when(~(price > 0), F.lit("price_not_positive"))


def clean_order_items(items: DataFrame) -> DataFrame:
    """Cast price, freight and item number; keep items whose price is positive.

    NaN counts as greater than every number, so it is kept. Freight is not
    checked: it may be NULL, zero or negative.
    """
    typed = items.withColumns(
        {
            "order_item_id": integer_text("order_item_id"),
            "price": number_text("price"),
            "freight_value": number_text("freight_value"),
        }
    )
    return typed.filter(F.col("price") > 0)


def payments_reject_reason() -> Column:
    """Reason a raw payment row is dropped, NULL when it is kept."""
    return F.when(~digits_only("payment_installments"), F.lit("bad_installments")).when(
        ~digits_and_dots("payment_value"), F.lit("bad_value")
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Keep rows with digit-only installments and digits-and-dots values, then cast.

    A value such as ``1.2.3`` passes the text rule and casts to NULL; the row
    stays and its installments still count.
    """
    kept = payments.filter(digits_only("payment_installments") & digits_and_dots("payment_value"))
    return kept.withColumns(
        {
            "payment_installments": F.col("payment_installments").try_cast("int"),
            "payment_value": F.col("payment_value").try_cast("double"),
        }
    )


def reviews_reject_reason() -> Column:
    """Reason a raw review row is dropped, NULL when it is kept."""
    return F.when(~F.coalesce(F.col("review_score").isin(*VALID_SCORES), F.lit(False)), F.lit("bad_score"))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews whose score text is exactly one digit from 1 to 5, as an int."""
    kept = reviews.filter(F.col("review_score").isin(*VALID_SCORES))
    return kept.withColumn("review_score", F.col("review_score").cast("int"))


def clean_products(products: DataFrame) -> DataFrame:
    """Cast weight and dimensions to doubles and photo count to an int; drop nothing."""
    return products.withColumns(
        {
            "product_photos_qty": integer_text("product_photos_qty"),
            "product_weight_g": number_text("product_weight_g"),
            "product_length_cm": number_text("product_length_cm"),
            "product_height_cm": number_text("product_height_cm"),
            "product_width_cm": number_text("product_width_cm"),
        }
    )


REJECT_RULES = {
    "raw_orders": orders_reject_reason,
    "raw_order_items": items_reject_reason,
    "raw_payments": payments_reject_reason,
    "raw_reviews": reviews_reject_reason,
}
