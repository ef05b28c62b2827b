"""Reports on what is sold together and at which prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import round_half_up
from starmart.operators.measures import final_sum, merge_parts, sum_parts
from starmart.plans.analytics import delivered_rows

PRICE_EDGES = (25, 50, 100, 250, 500, 1000)


def categories_bought_together(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Pairs of English categories that the same persons bought, in one delivered order or several.

    Per pair: persons who bought both and each, and the ``lift``, how many times
    as many bought both as chance would have it. Categories come from a short
    fixed list, so most persons share their set of categories with many others:
    pairs are formed once per distinct set and weighted by its persons.
    """
    bought = delivered_rows(fact).select("customer_id", "product_id").distinct()
    named = bought.join(dim_product.select("product_id", "product_category_en"), "product_id").where("product_category_en is not null")
    persons = named.join(dim_customer.select("customer_id", "customer_unique_id"), "customer_id")
    sets = persons.groupBy("customer_unique_id").agg(F.array_sort(F.collect_set("product_category_en")).alias("names"))
    sets = sets.groupBy("names").agg(F.count("*").alias("persons"))
    # A category with itself counts its buyers; NULL with itself counts everyone.
    pairs = sets.select("persons", F.expr(
        "concat(array(struct(string(null) as a, string(null) as b)), flatten(transform(names, (x, i) -> transform(slice(names, i + 1, size(names)), y -> struct(x as a, y as b)))))"
    ).alias("pairs")).select("persons", F.explode("pairs").alias("pair"))
    counts = pairs.groupBy("pair.a", "pair.b").agg(F.sum("persons").alias("n"))
    # At most one row per category: safe to replicate, and to see in one task.
    buyers = counts.where("a <=> b").select("a", "n", F.max(F.when(F.col("a").isNull(), F.col("n"))).over(Window.partitionBy()).alias("everyone"))
    out = (
        counts.where("a <> b").select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), F.col("n").alias("persons_both"))
        .join(F.broadcast(buyers.select(F.col("a").alias("category_a"), F.col("n").alias("persons_a"), "everyone")), "category_a")
        .join(F.broadcast(buyers.select(F.col("a").alias("category_b"), F.col("n").alias("persons_b"))), "category_b")
    )
    lift = F.col("persons_both").cast("double") * F.col("everyone") / (F.col("persons_a") * F.col("persons_b"))
    return out.select("category_a", "category_b", "persons_both", "persons_a", "persons_b", lift.alias("lift")).orderBy(
        F.desc("lift"), "category_a", "category_b"
    )


def category_price_bands(fact: DataFrame, dim_product: DataFrame, edges: Sequence[float] = PRICE_EDGES) -> DataFrame:
    """Delivered items and revenue per English category and price band.

    A band holds the prices above ``price_over`` up to and including
    ``price_up_to``. The last one has no upper end and takes infinite and NaN
    prices too. ``item_share_pct`` is the band's share of its category's items.
    """
    band = F.lit(len(edges))
    for i in reversed(range(len(edges))):
        band = F.when(F.col("price") <= edges[i], i).otherwise(band)
    rows = delivered_rows(fact).select("product_id", band.alias("band"), "total_value")
    per_product = rows.groupBy("product_id", "band").agg(F.count("*").alias("items"), *sum_parts("total_value", "v"))
    bands = per_product.join(dim_product.select("product_id", "product_category_en"), "product_id").groupBy("product_category_en", "band").agg(
        F.sum("items").alias("item_rows"), *merge_parts("v")
    )
    limits = F.array(*[F.lit(float(e)) for e in (0, *edges)])
    share = F.col("item_rows") * F.lit(100.0) / F.sum("item_rows").over(Window.partitionBy("product_category_en"))
    return bands.select(
        "product_category_en",
        F.get(limits, F.col("band")).alias("price_over"),
        F.get(limits, F.col("band") + 1).alias("price_up_to"),
        "item_rows",
        final_sum("v").alias("revenue"),
        round_half_up(share, 2).alias("item_share_pct"),
    ).orderBy(F.col("product_category_en").asc_nulls_last(), "price_over")
