"""Where customers and sellers live: one name per city, and each person's moves."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.star_io import read_table, write_table


def tidy_text(c: Column) -> Column:
    """The text with each run of Unicode white space as one space and none at its ends; NULL if nothing is left."""
    tidy = F.trim(F.regexp_replace(c, r"(?U)\s+", " "))
    return F.when(tidy != "", tidy)


def with_place_keys(names: DataFrame) -> DataFrame:
    """Adds ``place``, the ``city`` in upper case and without accents, to distinct names (state, city, n).

    Spark has no function for canonical decomposition, so this step runs in
    Python, on Arrow batches.
    """
    decompose, is_mark = unicodedata.normalize, re.compile("[^\x00-\x7f]").search
    category = unicodedata.category

    def key(name: str | None) -> str | None:
        if name is None or not is_mark(name):
            return name and name.upper()
        return "".join(c for c in decompose("NFD", name) if category(c) != "Mn").upper()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [key(name) for name in batch.column("city").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.string())], names=[*batch.schema.names, "place"])

    return names.mapInArrow(add, "state string, city string, n long, place string")


def standard_city_names(raw_customers: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """One standard ``city`` and ``state`` for every written pair of state and city.

    Spellings that differ in case, accents or white space are one place. It gets
    the spelling that most rows have, ties by code points. Rows are counted per
    written pair first, so everything after works on distinct spellings.
    """
    written = raw_customers.select(F.col("customer_state").alias("raw_state"), F.col("customer_city").alias("raw_city")).unionAll(
        raw_sellers.select("seller_state", "seller_city")
    ).groupBy("raw_state", "raw_city").agg(F.count("*").alias("row_count"))
    tidy = written.select("*", F.upper(tidy_text(F.col("raw_state"))).alias("state"), tidy_text(F.col("raw_city")).alias("city"))
    names = tidy.where("city is not null").groupBy("state", "city").agg(F.sum("row_count").alias("n"))
    place = Window.partitionBy("state", "place")
    best = F.min(F.struct(-F.col("n"), "city")).over(place)["city"]
    standard = with_place_keys(names).select(F.col("state").alias("s"), F.col("city").alias("c"), best.alias("standard"))
    matched = tidy.join(standard, F.col("state").eqNullSafe(F.col("s")) & (F.col("city") == F.col("c")), "left")
    return matched.select("raw_state", "raw_city", "state", F.col("standard").alias("city"), "row_count")


def dim_person_history(clean_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Where each person lived when: a version per run of orders from one zip prefix, with its validity.

    Orders count once and go by purchase time, ties by order id. A return to an
    earlier zip opens a new version; another spelling of the city does not.
    Zip, city and state are those of the run's first order. The last version is
    the current one and has no end.
    """
    orders = clean_orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at")).dropDuplicates(["order_id"])
    placed = orders.join(dim_customer, "customer_id")
    in_order = Window.partitionBy("customer_unique_id").orderBy("at", "order_id")
    zip_code = F.col("customer_zip_code_prefix")
    moved = (F.row_number().over(in_order) == 1) | ~zip_code.eqNullSafe(F.lag(zip_code).over(in_order))
    # Sums over a person's orders so far; rows stream through the sorted partition.
    numbered = placed.withColumn("moved", moved).withColumn("version", F.count_if("moved").over(in_order).cast("int"))
    first = F.min(F.struct("at", "order_id", "customer_zip_code_prefix", "customer_city", "customer_state"))
    runs = numbered.groupBy("customer_unique_id", "version").agg(first.alias("first"), F.count("*").alias("orders"))
    ends = F.lead("first.at").over(Window.partitionBy("customer_unique_id").orderBy("version"))
    return runs.select(
        "customer_unique_id", "version", "first.customer_zip_code_prefix", "first.customer_city", "first.customer_state",
        F.col("first.at").alias("valid_from"), ends.alias("valid_to"), ends.isNull().alias("is_current"), "orders",
    )


def write_person_history(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """Replace the warehouse table at ``path`` with a person history, and read it back."""
    write_table(history, path)
    return read_table(spark, path)
