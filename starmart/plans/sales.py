"""Reports on delivered sales: a cube of subtotals, and products by their part in revenue."""

from __future__ import annotations

from itertools import chain, combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import exact_sum_decimal
from starmart.operators.measures import final_sum, merge_parts, sum_parts
from starmart.operators.ranking import running_totals
from starmart.plans.analytics import delivered_rows
from starmart.sources.star_io import read_table, write_table

SPLITS = {"by_month": ("year", "month"), "by_state": ("customer_state",), "by_category": ("product_category_en",)}


def sales_cube(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Delivered items, revenue, orders and persons for every combination of month, customer state and category.

    ``by_month``, ``by_state`` and ``by_category`` tell a subtotal, whose column
    is NULL, from the group of rows that have no value. An order has one month
    and one customer, so orders add up over those; where categories are summed
    too, each order counts in the first of its categories only. That leaves the
    persons as the one distinct count over all subtotals.
    """
    sold = delivered_rows(fact).groupBy("order_id", "customer_id", "year", "month", "product_id").agg(
        F.count("*").alias("items"), *sum_parts("total_value", "v")
    )
    named = sold.join(dim_product.select("product_id", "product_category_en"), "product_id", "left")
    orders = named.groupBy("order_id", "customer_id", "year", "month", "product_category_en").agg(F.sum("items").alias("items"), *merge_parts("v"))
    in_order = Window.partitionBy("order_id").orderBy("product_category_en")
    orders = orders.withColumn("once", (F.row_number().over(in_order) == 1).cast("long"))
    placed = orders.join(dim_customer.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")
    columns = list(chain(*SPLITS.values()))
    persons = placed.groupBy("customer_unique_id", *columns).agg(
        F.sum("items").alias("items"), F.count("*").alias("orders"), F.sum("once").alias("once"), *merge_parts("v")
    )
    sets = [list(chain(*on)) for size in range(len(SPLITS) + 1) for on in combinations(SPLITS.values(), size)]
    cube = persons.groupingSets(sets, *columns).agg(
        *[(F.grouping(names[0]) == 0).alias(split) for split, names in SPLITS.items()],
        F.sum("items").alias("item_rows"), F.sum("orders").alias("orders"), F.sum("once").alias("once"), *merge_parts("v"),
        F.count_distinct("customer_unique_id").alias("person_count"),
    ).where("item_rows > 0")
    return cube.select(
        *SPLITS, *columns, "item_rows", final_sum("v").alias("revenue"),
        F.when(F.col("by_category"), F.col("orders")).otherwise(F.col("once")).alias("order_count"), "person_count",
    )


def write_sales_cube(spark: SparkSession, cube: DataFrame, path: str) -> DataFrame:
    """Replace the warehouse table at ``path`` with the cube, and read it back."""
    write_table(cube, path)
    return read_table(spark, path)


def product_abc_classes(fact: DataFrame, work_dir: str, a_pct: float = 80, b_pct: float = 95) -> DataFrame:
    """Products by delivered revenue, in classes A, B and C by the share of those ranked before them.

    Values that are no finite number count as 0. The product that crosses a limit
    belongs to the better class. ``work_dir`` takes the ranked products.
    """
    revenue = F.round(F.coalesce(exact_sum_decimal("total_value"), F.lit(0)), 2).cast("decimal(38,2)")
    products = delivered_rows(fact).groupBy("product_id").agg(revenue.alias("revenue"))
    counted = products.withColumn("counted", F.greatest("revenue", F.lit(0).cast("decimal(38,2)")))
    ranked = running_totals(counted, [F.desc("revenue"), F.asc("product_id")], "counted", work_dir)

    def share(part: str):
        # The last products reach the whole sum, which is 100 exactly.
        pct = F.expr(part).cast("double") * 100 / F.col("total").cast("double")
        return F.when(F.expr(part) == F.col("total"), F.lit(100.0)).otherwise(F.least(pct, F.lit(100.0)))

    before = F.when(F.col("row_number") == 1, F.lit(0.0)).otherwise(share("running - counted"))
    return ranked.select(
        "product_id", F.col("revenue").cast("double").alias("revenue"), F.col("row_number").alias("revenue_rank"),
        share("running").alias("cumulative_pct"),
        F.when(before < a_pct, "A").when(before < b_pct, "B").otherwise("C").alias("abc_class"),
    ).orderBy("revenue_rank")
