"""Removing who and where from persons who stopped ordering.

The written customer dimension is rewritten in place, so a stop halfway must
lose nothing. The new rows are first written whole to a folder beside the table,
then noted as ready, then copied over the table. A run that finds the note of an
earlier one repeats the copy before it does anything else. Afterwards the folder
is emptied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import STAR_DDL
from starmart.sources.star_io import path_exists, write_table

PERSONAL = ("customer_unique_id", "customer_zip_code_prefix", "customer_city")
CUSTOMER_DDL = STAR_DDL["dim_customer"] + ", anonymised boolean"


def _beside(path: str, name: str) -> str:
    """A hidden folder next to a table's, which is not taken for a table."""
    folder, _, table = path.rstrip("/").rpartition("/")
    return f"{folder}/_{table}_{name}"


def stage(df: DataFrame, path: str) -> None:
    """Write the new rows of the table at ``path`` beside it, then note that they are whole."""
    write_table(df, _beside(path, "next"))
    df.sparkSession.range(1).coalesce(1).write.mode("overwrite").parquet(_beside(path, "ready"))


def finish(spark: SparkSession, path: str) -> None:
    """Copy staged rows over the table at ``path`` if they are whole, and empty their folder."""
    ready = _beside(path, "ready")
    if not path_exists(spark, ready) or spark.read.schema("id long").parquet(ready).isEmpty():
        return
    staged = spark.read.parquet(_beside(path, "next"))
    write_table(staged, path)
    spark.range(0).coalesce(1).write.mode("overwrite").parquet(ready)
    write_table(spark.createDataFrame([], staged.schema).coalesce(1), _beside(path, "next"))


def inactive_persons(customers: DataFrame, clean_orders: DataFrame, keep_months: int) -> DataFrame:
    """Distinct ``customer_unique_id`` of persons whose orders all precede the newest ``keep_months`` months."""
    at = F.col("order_purchase_timestamp")
    last = clean_orders.groupBy("customer_id").agg(F.max(F.year(at) * 12 + F.month(at)).alias("last_month"))
    persons = customers.join(last, "customer_id").groupBy("customer_unique_id").agg(F.max("last_month").alias("last_month"))
    old = persons.where(F.col("last_month") <= last.agg(F.max("last_month")).scalar() - keep_months)
    return old.where("customer_unique_id is not null").select("customer_unique_id")


def anonymise_inactive_persons(
    spark: SparkSession, customer_dir: str, clean_orders: DataFrame, history_dir: str | None = None, keep_months: int = 24
) -> DataFrame:
    """Blank id, zip and city of inactive persons in the written customer dimension, and drop their history.

    The state stays, so reports by state do not change. Rows of an earlier run
    stay blank and count as ``anonymised``. Persons without orders are kept.
    Returns the dimension as written. A new warehouse build brings the data of
    its extracts back, so the job belongs after each build.
    """
    finish(spark, customer_dir)
    customers = spark.read.schema(CUSTOMER_DDL).parquet(customer_dir)
    inactive = inactive_persons(customers, clean_orders, keep_months).withColumn("inactive", F.lit(True))
    blank = F.coalesce("anonymised", "inactive", F.lit(False))
    marked = customers.withColumn("anonymised", F.when(F.col("anonymised"), True)).join(inactive, "customer_unique_id", "left")
    stage(marked.select(
        "customer_id", *[F.when(~blank, F.col(c)).alias(c) for c in PERSONAL], "customer_state", blank.alias("anonymised")
    ), customer_dir)
    finish(spark, customer_dir)
    written = spark.read.schema(CUSTOMER_DDL).parquet(customer_dir)
    if history_dir and (path_exists(spark, history_dir) or path_exists(spark, _beside(history_dir, "ready"))):
        finish(spark, history_dir)
        # A person of the history without a row in the dimension was blanked there, now or by an earlier run.
        history = spark.read.parquet(history_dir)
        gone = history.select("customer_unique_id").distinct().join(written, "customer_unique_id", "left_anti")
        stage(history.join(gone, "customer_unique_id", "left_anti").select(*history.columns), history_dir)
        finish(spark, history_dir)
    return written
