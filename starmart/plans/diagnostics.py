"""Load diagnostics and data-quality profiles.

The first checks a team runs when a report comes back empty or a load
looks wrong: table sizes, status values, key cardinality and completeness,
join coverage, counts against expectations, and profiles of the raw dirt
(NULLs, blanks, duplicate keys, orphans, rows cleaning would drop).

Every profile is a single pass per table: one aggregation with many
conditional counts, or a stack of (column, value) pairs combined
map-side, never a loop of jobs per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import cleaning
from starmart.operators.modelling import build_star


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` per table, repeats included, sorted by name."""
    counts = [
        df.groupBy().agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in sorted(tables.items())
    ]
    return union_all(counts).orderBy("table_name")


def reconcile_row_counts(tables: Mapping[str, DataFrame], expected: Mapping[str, int]) -> DataFrame:
    """Row counts next to expected ones; ``matches`` is false when they differ or none is expected."""
    counts = table_row_counts(tables)
    spark = counts.sparkSession
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("expected", T.LongType())]
    )
    exp = spark.createDataFrame([(k, int(v)) for k, v in expected.items()], schema)
    joined = counts.join(F.broadcast(exp), "table_name", "left")
    return joined.select(
        "table_name",
        "row_count",
        "expected",
        F.coalesce(F.col("row_count") == F.col("expected"), F.lit(False)).alias("matches"),
    ).orderBy("table_name")


def value_distribution(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Rows per exact value of ``col``, most frequent first, ties by value."""
    return (
        df.groupBy(col)
        .agg(F.count("*").alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(col).asc_nulls_last())
    )


def order_status_distribution(fact: DataFrame) -> DataFrame:
    """Fact rows (item rows, not orders) per exact status text."""
    return value_distribution(fact, "order_status")


def key_cardinality(tables: Mapping[str, DataFrame], key: str, count_name: str) -> DataFrame:
    """Distinct values of ``key`` per table, a NULL counting as one value."""
    parts = [
        df.select(key).distinct().groupBy().agg(F.count("*").alias(count_name)).select(
            F.lit(name).alias("source"), count_name
        )
        for name, df in tables.items()
    ]
    return union_all(parts)


def customer_key_cardinality(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Distinct customer ids in the fact and in the customer dimension."""
    return key_cardinality({"fact_orders": fact, "dim_customer": dim_customer}, "customer_id",
                           "distinct_customers")


def key_completeness(df: DataFrame, total_name: str, columns: Mapping[str, str]) -> DataFrame:
    """One row: total rows and, per output name, the rows whose column is not NULL."""
    aggs = [F.count("*").alias(total_name)] + [F.count(F.col(c)).alias(name) for name, c in columns.items()]
    return df.agg(*aggs)


def fact_key_completeness(fact: DataFrame) -> DataFrame:
    """Fact rows and how many carry each join key (empty text counts as present)."""
    return key_completeness(
        fact,
        "total_orders",
        {
            "orders_with_customer_id": "customer_id",
            "orders_with_product_id": "product_id",
            "orders_with_seller_id": "seller_id",
            "orders_with_date_id": "date_id",
        },
    )


def customer_key_completeness(dim_customer: DataFrame) -> DataFrame:
    """Customer dimension rows and how many have an id and a state."""
    return key_completeness(
        dim_customer, "total", {"with_customer_id": "customer_id", "with_state": "customer_state"}
    )


def join_coverage(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """One row: fact rows whose ``key`` finds a row of ``dim`` (a keyed dimension)."""
    keys = dim.select(key).distinct()
    return fact.select(key).join(keys, key, "left_semi").agg(F.count("*").alias("joined_records"))


def customer_join_coverage(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Fact rows that survive the inner join to the customer dimension, any status."""
    return join_coverage(fact, dim_customer, "customer_id")


def sample_rows(
    fact: DataFrame, label: str = "fact_orders sample:", n: int = 3, order_by: list[str] | None = None
) -> DataFrame:
    """``n`` real fact rows behind a literal ``info`` label.

    Which rows is free unless ``order_by`` names columns to take the first
    rows by (a distributed top-k, never a full sort).
    """
    rows = fact.orderBy(*order_by).limit(n) if order_by else fact.limit(n)
    return rows.select(F.lit(label).alias("info"), *fact.columns)


def fact_of_few_orders(raw: Mapping[str, DataFrame], rows: int) -> DataFrame:
    """Fact rows of a few orders, at least ``rows`` of them if the whole fact has as many.

    Some item rows are taken as they come, and the fact is built for their
    orders alone: the ids filter each source where it is read. Only if too few
    of those items have an order does it take more, and at last all.
    """
    items = build_star(raw).clean_order_items.select("order_id")
    for tried in (10 * rows, 1000 * rows):
        ids = [r["order_id"] for r in items.limit(tried).collect()]
        chosen = F.col("order_id").isin(sorted({i for i in ids if i is not None}))
        fact = build_star({name: raw[name].where(chosen) for name in ("raw_orders", "raw_order_items", "raw_payments", "raw_reviews")}).fact_orders
        if len(ids) < tried or fact.limit(rows).count() == rows:
            return fact
    return build_star(raw).fact_orders


def raw_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table and column: rows, NULLs, blank text and distinct non-NULL values.

    Blank means empty or only white space (tabs and line breaks included).
    Each table is unpivoted into (column, value) pairs once; the counts are
    combined map-side, and distinct values are counted from a pre-grouped
    (column, value) relation rather than one distinct aggregate per column.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        pairs = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                        for c in cols
                    ]
                )
            ).alias("p")
        ).select("p.*")
        per_value = pairs.groupBy("column_name", "value").agg(F.count("*").alias("n"))
        blank = F.col("value").isNotNull() & F.col("value").rlike(r"^\s*\z")
        per_col = per_value.groupBy("column_name").agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
            F.sum(F.when(blank, F.col("n"))).alias("blank_count"),
            F.count(F.col("value")).alias("distinct_count"),
        )
        parts.append(per_col.withColumn("table_name", F.lit(name)))
    # Every column is listed, so that an empty table is reported too.
    spark = next(iter(tables.values())).sparkSession
    listed = spark.createDataFrame([(name, c) for name, df in tables.items() for c in df.columns], "table_name string, column_name string")
    counts = ("row_count", "null_count", "blank_count", "distinct_count")
    return F.broadcast(listed).join(union_all(parts), ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *[F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c) for c in counts]
    ).orderBy("table_name", "column_name")


def tagged_rejects(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every raw row that cleaning drops: ``source``, ``reason`` and its raw ``record``.

    ``record`` maps each column name of the source to its raw text.
    """
    parts = []
    for source, rule in cleaning.REJECT_RULES.items():
        df = raw[source]
        record = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.col(c).cast("string"))])
        parts.append(
            df.select(F.lit(source).alias("source"), rule().alias("reason"), record.alias("record")).filter(
                F.col("reason").isNotNull()
            )
        )
    return union_all(parts)


def raw_reject_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows cleaning drops per raw source and reason; every reason listed, zero included."""
    parts = []
    for source, rule in cleaning.REJECT_RULES.items():
        df = raw[source]
        reason = rule()
        aggs = [
            F.count(F.when(reason == F.lit(r), 1)).alias(r) for r in cleaning.REJECT_REASONS[source]
        ]
        counted = df.agg(*aggs)
        stacked = counted.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(source).alias("source"), F.lit(r).alias("reason"),
                                 F.col(r).cast("bigint").alias("row_count"))
                        for r in cleaning.REJECT_REASONS[source]
                    ]
                )
            ).alias("x")
        ).select("x.*")
        parts.append(stacked)
    return union_all(parts).orderBy("source", "reason")


def duplicate_key_report(raw: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Raw key values held by two or more rows, with the number of distinct full rows.

    ``distinct_rows`` of 1 means exact repeats; more means conflicting versions.
    Rows are first grouped by all their columns (NULL equal to NULL), which
    combines exact repeats map-side, so a hot key never gathers all of its
    rows in one task.
    """
    parts = []
    for source, key in keys.items():
        df = raw[source]
        per_version = df.groupBy(*df.columns).agg(F.count("*").alias("n"))
        per_key = per_version.groupBy(F.col(key).alias("key_value")).agg(
            F.sum("n").alias("row_count"), F.count("*").alias("distinct_rows")
        )
        parts.append(per_key.filter(F.col("row_count") > 1).select(F.lit(source).alias("source"), "*"))
    out = union_all(parts)
    return out.select(
        "source",
        "key_value",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
    ).orderBy("source", F.col("key_value").asc_nulls_last())


# References between raw tables: (child table, child column, parent table);
# the parent's key column has the same name.
RAW_LINKS = (
    ("raw_order_items", "order_id", "raw_orders"),
    ("raw_payments", "order_id", "raw_orders"),
    ("raw_reviews", "order_id", "raw_orders"),
    ("raw_orders", "customer_id", "raw_customers"),
    ("raw_order_items", "product_id", "raw_products"),
    ("raw_order_items", "seller_id", "raw_sellers"),
    ("raw_products", "product_category_name", "raw_category_translation"),
)


def orphan_key_report(raw: Mapping[str, DataFrame], links=RAW_LINKS) -> DataFrame:
    """Per link, child rows with a key and how many rows and distinct keys find no parent.

    Children are first reduced to (key, rows) so a hot key crosses the join
    as one row; parents contribute distinct keys only, so the left join
    never multiplies child rows.
    """
    parts = []
    for child, col, parent in links:
        keys = raw[child].filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n"))
        parents = raw[parent].select(col).filter(F.col(col).isNotNull()).distinct()
        found = keys.join(parents.withColumn("_found", F.lit(True)), col, "left")
        missing = F.col("_found").isNull()
        parts.append(
            found.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
                F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.when(missing, 1)).cast("bigint").alias("orphan_keys"),
            ).select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "child_rows",
                "orphan_rows",
                "orphan_keys",
            )
        )
    return union_all(parts)
