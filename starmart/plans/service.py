"""Reports on how orders are fulfilled and how sellers serve.

Times are compared without a time zone, and durations are exact decimal
seconds, so means do not depend on partitioning or on the session's zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.casts import lenient_timestamp, trimmed
from starmart.functions.money import round_half_up
from starmart.operators.measures import final_avg, sum_parts
from starmart.plans.analytics import delivered_rows


def seconds_between(start: str, end: str) -> Column:
    """Exact seconds from one zone-less time to another, with fractions; may be negative."""

    def of_day(c: str) -> str:
        return f"(hour({c}) * 3600 + minute({c}) * 60 + extract(SECOND FROM {c}))"

    return F.expr(f"datediff(to_date({end}), to_date({start})) * 86400 + {of_day(end)} - {of_day(start)}").cast("decimal(18,6)")


def _mean_hours(seconds: str) -> Column:
    return F.sum(seconds).cast("double") / F.count(seconds) / 3600


def fulfilment_stage_times(clean_orders: DataFrame, clean_items: DataFrame) -> DataFrame:
    """Per purchase month, mean hours of approval, seller handling and carrier transit of delivered orders.

    Takes orders with status exactly ``'delivered'`` and a delivery time, each
    once. A mean covers the orders with both of its times, and is NULL if there
    are none. ``late_orders`` arrived after their estimate;
    ``late_handover_orders`` are those of them that the carrier got after the
    shipping limit of at least one of their items.
    """
    orders = clean_orders.filter((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
    orders = orders.select(
        "order_id",
        F.col("order_purchase_timestamp").alias("purchased"),
        lenient_timestamp("order_approved_at").alias("approved"),
        lenient_timestamp("order_delivered_carrier_date").alias("handed_over"),
        F.col("order_delivered_customer_date").alias("delivered"),
        F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False)).alias("late"),
    ).dropDuplicates(["order_id"])
    # Later than any item's limit is later than the first one.
    limits = clean_items.groupBy("order_id").agg(F.min(lenient_timestamp("shipping_limit_date")).alias("first_limit"))
    timed = orders.join(limits, "order_id", "left").select(
        F.year("purchased").alias("year"),
        F.month("purchased").alias("month"),
        "late",
        (F.col("late") & (F.col("handed_over") > F.col("first_limit"))).alias("late_handover"),
        seconds_between("purchased", "approved").alias("approval"),
        seconds_between("approved", "handed_over").alias("handling"),
        seconds_between("handed_over", "delivered").alias("transit"),
    )
    return timed.groupBy("year", "month").agg(
        F.count("*").alias("orders"),
        _mean_hours("approval").alias("avg_approval_hours"),
        _mean_hours("handling").alias("avg_handling_hours"),
        _mean_hours("transit").alias("avg_transit_hours"),
        F.count_if("late").alias("late_orders"),
        F.count_if("late_handover").alias("late_handover_orders"),
    ).orderBy("year", "month")


def seller_review_trend(fact: DataFrame) -> DataFrame:
    """Per seller and purchase month, mean review score and share of late orders, with their change.

    A delivered order counts once for each of its sellers. The change is that of
    the rounded values against the seller's preceding month with orders. Item
    rows collapse to orders where the fact already lies, and orders to months
    before they are shuffled, so even a seller with a third of all orders only
    brings one row per month and task.
    """
    # Rows of one order and seller agree, so any of them stands for all.
    entries = delivered_rows(fact).groupBy("order_id", "seller_id").agg(
        F.min("year").alias("year"),
        F.min("month").alias("month"),
        F.min("review_score").alias("score"),
        F.min("order_delivered_customer_date").alias("delivered"),
        F.min("order_estimated_delivery_date").alias("estimate"),
    )
    months = entries.groupBy("seller_id", "year", "month").agg(
        F.count("*").alias("orders"),
        *sum_parts("score", "s"),
        F.count("delivered").alias("arrived"),
        F.count_if(F.col("delivered") > F.col("estimate")).alias("late"),
    )
    rated = months.select(
        "seller_id", "year", "month", "orders",
        round_half_up(final_avg("s"), 2).alias("avg_review_score"),
        F.when(F.col("arrived") > 0, round_half_up(F.col("late") * F.lit(100.0) / F.col("arrived"), 2)).alias("late_rate_pct"),
    )
    before = Window.partitionBy("seller_id").orderBy("year", "month")
    return rated.select(
        "*",
        round_half_up(F.col("avg_review_score") - F.lag("avg_review_score").over(before), 2).alias("score_change"),
        round_half_up(F.col("late_rate_pct") - F.lag("late_rate_pct").over(before), 2).alias("late_rate_change"),
    ).orderBy("seller_id", "year", "month")


def daily_order_backlog(clean_orders: DataFrame) -> DataFrame:
    """For every day, orders open at its end: at the seller, with the carrier, overdue, or never delivered.

    Canceled and unavailable orders are left out, and delivered ones without a
    delivery time. Each order adds one on the day it enters a state and takes it
    back on the day it is delivered; the counts are running sums of those
    changes, so the work after the first aggregation grows with days alone.
    """
    status = F.coalesce(F.lower(trimmed("order_status")), F.lit(""))
    kept = clean_orders.where(~status.isin("canceled", "unavailable") & ~((status == "delivered") & F.col("order_delivered_customer_date").isNull()))
    orders = kept.select(
        "order_id",
        F.to_date("order_purchase_timestamp").alias("purchased"),
        F.to_date(lenient_timestamp("order_delivered_carrier_date")).alias("handed_over"),
        F.to_date("order_delivered_customer_date").alias("delivered"),
        F.to_date("order_estimated_delivery_date").alias("due"),
    ).dropDuplicates(["order_id"])
    counts = {
        "open_orders": F.col("purchased"),
        "with_carrier": F.when(F.col("handed_over").isNotNull(), F.greatest("purchased", "handed_over")),
        "overdue_orders": F.when(F.col("due").isNotNull(), F.greatest("purchased", "due")),
        "never_delivered": F.when(F.col("delivered").isNull(), F.col("purchased")),
    }
    # A state that would start on or after the day of delivery never shows at the end of a day.
    changes = []
    for name, start in counts.items():
        shows = start.isNotNull() & (F.col("delivered").isNull() | (start < F.col("delivered")))
        for day, change in ((start, 1), (F.col("delivered"), -1)):
            changes.append(F.struct(F.when(shows, day).alias("day"), F.lit(name).alias("name"), F.lit(change).alias("change")))
    daily = orders.select(F.inline(F.array(*changes))).where("day is not null").groupBy("day").agg(
        *[F.sum(F.when(F.col("name") == name, F.col("change"))).alias(name) for name in counts]
    )
    days = orders.agg(F.min("purchased").alias("a"), F.max("purchased").alias("b")).select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.partitionBy().orderBy("day")  # one row per calendar day
    running = days.join(daily, "day", "left").select("day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in counts])
    at_seller = (F.col("open_orders") - F.col("with_carrier")).alias("at_seller")
    return running.select("day", "open_orders", at_seller, "with_carrier", "overdue_orders", "never_delivered").orderBy("day")
