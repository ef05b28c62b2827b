"""Catalog tables of the star schema and the loads that fill them.

The warehouse is a namespace of five typed catalog tables. They are loaded
either from the CSV exchange files (typed by position, bad lines skipped
and counted) or straight from the written Parquet folders. Each load is
one Spark job per table; dimensions load before the fact.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.casts import lenient_timestamp, number_text
from starmart.schemas import STAR_DDL, STAR_SCHEMAS, STAR_TABLES
from starmart.sources.raw import join_path
from starmart.sources.star_io import concurrently, read_table, star_row_counts

log = logging.getLogger(__name__)

# Field text a CSV load reads as NULL.
NULL_TOKENS = ("", "NULL", "null")


def create_star_tables(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if needed and drop and recreate the five typed tables.

    ``location`` places a new namespace's tables in a chosen (shared) folder
    instead of the session's warehouse folder.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{where}")
    for name in STAR_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        spark.sql(f"CREATE TABLE {namespace}.{name} ({STAR_DDL[name]}) USING parquet")


def _typed(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(value, ok) for one field: the typed value and whether non-NULL text parsed."""
    if isinstance(data_type, T.StringType):
        value = text
    elif isinstance(data_type, (T.IntegerType, T.LongType)):
        # Integers may arrive as '3.0' from tools that write nullable ints as floats.
        whole = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)(?:[.]0*)?\s*$", 1)
        value = F.when(whole != "", whole.try_cast(data_type.simpleString()))
    elif isinstance(data_type, T.DoubleType):
        value = number_text(text)
    elif isinstance(data_type, T.DateType):
        value = F.when(text.rlike(r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s*$"), text.try_cast("date"))
    elif isinstance(data_type, T.TimestampNTZType):
        value = lenient_timestamp(text)
    else:
        value = text.try_cast(data_type.simpleString())
    return value, text.isNull() | value.isNotNull()


def load_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens=NULL_TOKENS,
    on_error: str = "continue",
) -> tuple[DataFrame, DataFrame]:
    """Read headered CSV by position into ``schema``: (accepted rows, rejected lines).

    Every field is read as text first. A line is rejected when its field
    count differs from the schema's, or when a non-NULL field does not parse
    as its column's type. The reject test reads every column, so which lines
    are rejected never depends on the columns a later query selects.
    ``on_error="abort"`` fails the load instead when any line is rejected.
    """
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType()) for f in schema.fields]
        + [T.StructField("_corrupt_record", T.StringType())]
    )
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    values, checks = [], []
    for f in schema.fields:
        text = F.when(~F.col(f.name).isin(*null_tokens), F.col(f.name))
        value, ok = _typed(text, f.dataType)
        values.append(value.cast(f.dataType).alias(f.name))
        checks.append(ok)
    fits = F.col("_corrupt_record").isNull()
    for ok in checks:
        fits = fits & ok
    tagged = raw.select(*values, fits.alias("_fits"), "_corrupt_record")
    accepted = tagged.filter(F.col("_fits")).select(*[f.name for f in schema.fields])
    rejected = tagged.filter(~F.col("_fits")).drop("_fits")
    if on_error == "abort":
        bad = rejected.limit(1).count()
        if bad:
            raise ValueError(f"{path}: a line does not fit the table; nothing loaded")
    elif on_error != "continue":
        raise ValueError(f"on_error must be 'continue' or 'abort', not {on_error!r}")
    return accepted, rejected


def load_star_from_csv(
    spark: SparkSession, namespace: str, csv_dir: str, location: str | None = None
) -> DataFrame:
    """Recreate the five tables and load the exported CSV folders, dimensions first.

    Returns ``(table_name, accepted_rows, rejected_rows)``; the tables then
    hold exactly the accepted rows.
    """
    create_star_tables(spark, namespace, location)

    def load(name: str):
        accepted, rejected = load_csv(spark, join_path(csv_dir, name), STAR_SCHEMAS[name])
        accepted.write.insertInto(f"{namespace}.{name}", overwrite=True)
        return (name, spark.table(f"{namespace}.{name}").count(), rejected.count())

    dims = [n for n in STAR_TABLES if n != "fact_orders"]
    # Dimensions load side by side, and before the fact.
    results = concurrently(load, dims) + [load("fact_orders")]
    schema = "table_name string, accepted_rows bigint, rejected_rows bigint"
    return spark.createDataFrame(results, schema)


def load_parquet(spark: SparkSession, path: str, table: str) -> int:
    """Append a Parquet folder to a declared table, columns matched by name and cast.

    Partition columns that live only in folder names are restored by the
    read. Returns the rows the table holds afterwards.
    """
    _append(spark.read.parquet(path), table)
    return spark.table(table).count()


def _append(df: DataFrame, table: str) -> None:
    """Insert ``df`` into ``table``, columns matched by name and cast to the declared types."""
    target = df.sparkSession.table(table)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields]
    df.select(*cols).write.insertInto(table)


def load_star_from_parquet(spark: SparkSession, namespace: str, star_dir: str) -> DataFrame:
    """Append each written Parquet table to its declared table, columns matched by name.

    The fact's year and month live only in its folder names; reading the
    folder restores them. Returns ``(table_name, row_count)`` after the load.
    Loading twice appends twice.
    """
    for name in STAR_TABLES:
        _append(read_table(spark, join_path(star_dir, name), name), f"{namespace}.{name}")
    return warehouse_row_counts(spark, namespace)


def warehouse_row_counts(spark: SparkSession, namespace: str) -> DataFrame:
    """``(table_name, row_count)`` of the five loaded tables."""
    parts = [
        spark.table(f"{namespace}.{name}")
        .groupBy()
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in STAR_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def verify_warehouse_load(spark: SparkSession, namespace: str, star_dir: str) -> tuple[DataFrame, bool]:
    """Compare loaded row counts with the written Parquet tables and run the smoke query.

    Returns the report ``(table_name, row_count, expected, matches)`` for all
    five tables and whether the load passed: every count matches and the
    state revenue smoke query over the loaded tables returns a row.
    """
    from starmart.plans.analytics import revenue_by_state_rounded

    loaded = warehouse_row_counts(spark, namespace)
    written = star_row_counts(spark, star_dir).withColumnRenamed("row_count", "expected")
    report = loaded.join(written, "table_name", "left").select(
        "table_name",
        "row_count",
        "expected",
        F.coalesce(F.col("row_count") == F.col("expected"), F.lit(False)).alias("matches"),
    )
    rows = report.collect()
    smoke = revenue_by_state_rounded(
        spark.table(f"{namespace}.fact_orders"), spark.table(f"{namespace}.dim_customer")
    ).limit(1).count()
    passed = all(r["matches"] for r in rows) and smoke > 0
    if not passed:
        log.error("warehouse load in %s failed verification (smoke rows: %d)", namespace, smoke)
    schema = "table_name string, row_count bigint, expected bigint, matches boolean"
    return spark.createDataFrame([tuple(r) for r in rows], schema), passed
