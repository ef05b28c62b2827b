"""Writing the star schema as Parquet, reading it back, listing and exporting it.

The fact is written in ``year=YYYY/month=M`` folders so that month-bounded
reads touch only their folders. It is written through Spark's rebalance
hint on the partition columns: adaptive execution splits a busy month into
several evenly sized files and merges quiet ones, instead of one task per
month (which would write a peak month alone) or every task writing a
sliver of every month.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import FACT_COLUMNS, FACT_PARTITIONS, STAR_SCHEMAS, STAR_TABLES
from starmart.sources.raw import join_path


def _overwrite(df: DataFrame):
    # Replace the whole table folder, whatever the session's partition
    # overwrite mode: a rerun must leave exactly this run's files.
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_partitioned(df: DataFrame, path: str, by: tuple[str, ...] = FACT_PARTITIONS) -> None:
    """Replace ``path`` with ``df`` as Parquet in one folder per value of ``by``."""
    _overwrite(df.hint("rebalance", *by)).partitionBy(*by).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as unpartitioned Parquet."""
    _overwrite(df).parquet(path)


def write_star(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the five star tables under ``out_dir`` and count rows from the written files.

    The fact goes to ``fact_orders/year=YYYY/month=M``; dimensions go to
    their own folders. Returns ``(table_name, row_count)`` per table, in
    load order (dimensions first).
    """
    spark = next(iter(tables.values())).sparkSession

    def write(name: str) -> None:
        path = join_path(out_dir, name)
        if name == "fact_orders":
            write_partitioned(tables[name], path)
        else:
            write_table(tables[name], path)

    # The five writes are independent jobs; submitting them together lets
    # the small dimension jobs fill the cluster beside the fact.
    concurrently(write, STAR_TABLES)
    return star_row_counts(spark, out_dir)


def concurrently(action, items) -> list:
    """Run ``action`` on each item in its own thread, so Spark schedules the jobs side by side.

    Returns the results in item order and re-raises the first failure.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(i) for i in items]
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        return list(pool.map(action, items))


def star_row_counts(spark: SparkSession, star_dir: str) -> DataFrame:
    """``(table_name, row_count)`` of each written star table, counted from its files."""
    parts = [
        read_table(spark, join_path(star_dir, name), name)
        .groupBy()
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in STAR_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a written star table; the fact's year and month come from its folders.

    With a known ``name`` the declared schema is applied, so types never
    depend on partition-value inference.
    """
    reader = spark.read
    if name in STAR_SCHEMAS:
        reader = reader.schema(STAR_SCHEMAS[name])
    df = reader.parquet(path)
    return df.select(*FACT_COLUMNS) if name == "fact_orders" else df


def read_star_table(
    spark: SparkSession, path: str, from_month: str | None = None, to_month: str | None = None
) -> DataFrame:
    """Fact rows of the months ``from_month`` to ``to_month`` (``yyyy-MM``, inclusive).

    The bounds are predicates on the partition columns only, so Spark lists
    and reads just the folders in range.
    """
    df = read_table(spark, path, "fact_orders")
    ym = F.col("year") * 100 + F.col("month")

    def key(text: str) -> int:
        y, m = text.split("-")
        return int(y) * 100 + int(m)

    if from_month:
        df = df.filter(ym >= key(from_month))
    if to_month:
        df = df.filter(ym <= key(to_month))
    return df


def file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file of a partitioned fact: path, partition values and rows.

    Rows are counted per file from the hidden file-metadata column; files
    without rows do not appear.
    """
    df = read_table(spark, path, "fact_orders")
    return (
        df.select(F.col("_metadata.file_path").alias("file_path"), "year", "month")
        .groupBy("file_path", "year", "month")
        .agg(F.count("*").alias("row_count"))
        .orderBy("year", "month", "file_path")
    )


def write_clustered(
    df: DataFrame,
    table: str,
    bucket_col: str = "customer_id",
    sort_cols: tuple[str, ...] = ("year", "month"),
    buckets: int = 64,
    path: str | None = None,
) -> DataFrame:
    """Write ``df`` as a catalog table bucketed by ``bucket_col``, sorted within buckets.

    All rows of one key land in one bucket, so later joins and aggregations
    on the key read the buckets without a shuffle. Rows are shuffled into
    their buckets first, so each bucket is one file rather than one file
    per writing task. Rewriting replaces the table. ``path`` keeps the
    files in a chosen (shared) folder instead of the warehouse folder.
    Returns the table.
    """
    spark = df.sparkSession
    writer = df.repartition(buckets, bucket_col).write
    if path:
        writer = writer.option("path", path)
    (
        writer.mode("overwrite")
        .format("parquet")
        .bucketBy(buckets, bucket_col)
        .sortBy(*sort_cols)
        .saveAsTable(table)
    )
    return spark.table(table)


# CSV exchange format: quoted only where needed, quotes doubled, nothing
# trimmed, NULL as an empty field, times without a 'T'.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files directly under ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isFile())


def export_csv(spark: SparkSession, in_dir: str, out_dir: str, single_file: bool = False) -> DataFrame:
    """Export every table folder under ``in_dir``, hidden ones aside, as headered CSV under ``out_dir``.

    Returns ``(table_name, row_count, error)`` per folder. A folder that
    cannot be read or written gets a NULL count and its error, and the
    other tables are still exported. ``single_file`` writes one CSV per
    table through a single task; the default writes one file per task.
    """

    def export(name: str):
        try:
            df = read_table(spark, join_path(in_dir, name), name if name in STAR_SCHEMAS else None)
            rows = df.count()
            out = df.coalesce(1) if single_file else df
            out.write.mode("overwrite").options(**CSV_OPTIONS).csv(join_path(out_dir, name))
            return (name, rows, None)
        except Exception as exc:  # a bad folder must not stop the others
            return (name, None, f"{type(exc).__name__}: {exc}")

    results = concurrently(export, [name for name in list_folders(spark, in_dir) if not name.startswith(("_", "."))])
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("row_count", T.LongType()),
            T.StructField("error", T.StringType()),
        ]
    )
    return spark.createDataFrame(results, schema)
