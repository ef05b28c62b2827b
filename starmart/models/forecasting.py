"""Demand forecasts per product category from monthly sales.

A category's forecast is its recent share of all items times a forecast of the
total: the total of the same month a year earlier, scaled by how much the latest
three months grew over theirs. Small categories are too noisy for a season of
their own, while their share moves slowly. Everything works on one row per
category and month, which stays small at any size of the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARE_MONTHS = 12
GROWTH_MONTHS = 3
HORIZON = 3


def monthly_items(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Item rows per English category (NULL is one) and purchase month.

    ``at`` numbers the months; ``newest`` is that of the latest one, on every row.
    """
    sold = fact.groupBy("product_id", "year", "month").agg(F.count("*").alias("items"))
    named = sold.join(dim_product.select("product_id", "product_category_en"), "product_id")
    months = named.groupBy("product_category_en", "year", "month").agg(F.sum("items").alias("items"))
    at = F.col("year") * 12 + F.col("month") - 1
    # One row per category and month, so one task sees them all easily.
    return months.select("product_category_en", at.alias("at"), "items", F.max(at).over(Window.partitionBy()).alias("newest"))


def _forecasts(monthly: DataFrame, hidden: int) -> DataFrame:
    """Forecasts that do not know the ``hidden`` newest months, for the three months after the known ones."""
    known = monthly.withColumn("age", F.col("newest") - hidden - F.col("at")).where("age >= 0")

    def items(low: int, months: int) -> Column:
        return F.sum(F.when(F.col("age").between(low, low + months - 1), F.col("items")).otherwise(0))

    totals = known.groupBy("newest").agg(
        items(0, SHARE_MONTHS).alias("year_total"),
        items(0, GROWTH_MONTHS).alias("recent"),
        items(12, GROWTH_MONTHS).alias("year_before"),
        F.array(*[items(12 - ahead, 1) for ahead in range(1, HORIZON + 1)]).alias("same_month"),
    )
    shares = known.groupBy("newest", "product_category_en").agg(items(0, SHARE_MONTHS).alias("own"))
    months = shares.join(F.broadcast(totals), "newest").select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("ahead"))
    same_month = F.get("same_month", F.col("ahead") - 1)
    # Without a year of history, months go on as the latest ones were.
    seasonal = F.when((F.col("year_before") > 0) & (same_month > 0), same_month * F.col("recent") / F.col("year_before"))
    total = F.coalesce(seasonal, F.col("recent") / GROWTH_MONTHS)
    forecast = total * F.col("own") / F.greatest("year_total", F.lit(1))
    return months.select("product_category_en", (F.col("newest") - hidden + F.col("ahead")).alias("at"), forecast.alias("forecast"))


def _with_past_months(monthly: DataFrame) -> DataFrame:
    """Per category and month around the newest one: ``actual``, ``forecast`` and the items of a year earlier."""
    none = F.lit(None).cast("long")
    zero = F.lit(0.0)
    at = F.explode(F.sequence(F.col("newest") - HORIZON + 1, F.col("newest") + HORIZON)).alias("at")
    every = monthly.select("product_category_en", "newest").distinct().select("product_category_en", "newest", at)
    recent = F.col("at") > F.col("newest") - HORIZON
    parts = [
        every.select("product_category_en", "at", F.when(F.col("at") <= F.col("newest"), 0).cast("long").alias("actual"), zero.alias("forecast"), F.lit(0).alias("last_year")),
        monthly.where(recent).select("product_category_en", "at", "items", zero, F.lit(0)),
        monthly.where((F.col("at") + 12).between(F.col("newest") - HORIZON + 1, F.col("newest") + HORIZON)).select("product_category_en", F.col("at") + 12, none, zero, "items"),
        *[_forecasts(monthly, hidden).select("product_category_en", "at", none, "forecast", F.lit(0)) for hidden in (HORIZON, 0)],
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionAll(part)
    sums = rows.groupBy("product_category_en", "at").agg(*[F.sum(c).alias(c) for c in ("actual", "forecast", "last_year")])
    return sums.select("product_category_en", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"), "actual", "forecast", "last_year")


def category_demand_forecast(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Items per category for the three months after the newest one, and a back-test on the latest three.

    The back-test only knows rows from before all three of its months. Past
    months also have their ``actual_items``. Sorted by category and month.
    """
    rows = _with_past_months(monthly_items(fact, dim_product))
    out = rows.select("product_category_en", "year", "month", F.col("actual").alias("actual_items"), F.col("forecast").alias("forecast_items"))
    return out.orderBy(F.col("product_category_en").asc_nulls_last(), "year", "month")


def category_forecast_error(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The back-test's error per month beside that of repeating the same month a year earlier.

    Errors are the categories' absolute differences from the actual items, as a
    percentage of all actual items of the month.
    """
    def error(guess: str) -> Column:
        return F.sum(F.abs(F.col("actual") - F.col(guess))) * 100.0 / F.sum("actual")

    past = _with_past_months(monthly_items(fact, dim_product)).where("actual is not null")
    return past.groupBy("year", "month").agg(
        F.sum("actual").alias("actual_items"), error("forecast").alias("forecast_error_pct"), error("last_year").alias("last_year_error_pct")
    ).orderBy("year", "month")
