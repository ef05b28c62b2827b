"""Moving expired months of the written fact to an archive.

A month leaves the fact only once the archive holds it whole. The steps are

1. copy the expired months to the archive, replacing older copies of them,
2. compare rows and checksums of every copied month,
3. note the files that the months consisted of, in ``_moved`` in the archive,
4. overwrite the months' folders in the fact with no rows.

A run that stops leaves every row in at least one table. The next run reads the
notes: a month of which only noted files are left was copied whole, so it is
just emptied. Any other file comes from a new build, and its month is copied
again. Both tables keep the layout that ``read_star_table`` reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import FACT_COLUMNS, FACT_PARTITIONS
from starmart.sources.raw import join_path
from starmart.sources.star_io import concurrently, path_exists, read_table

Month = tuple[int, int]


def _fact(spark: SparkSession, path: str) -> DataFrame | None:
    return read_table(spark, path, "fact_orders") if path_exists(spark, path) else None


def _in_months(df: DataFrame, months: list[Month]) -> DataFrame:
    """Rows of the months; a filter on the folders alone."""
    return df.where((F.col("year") * 100 + F.col("month")).isin([y * 100 + m for y, m in months]))


def month_counts(df: DataFrame) -> DataFrame:
    """Rows per year and month."""
    return df.groupBy("year", "month").agg(F.count("*").alias("row_count"))


def _month_sums(df: DataFrame) -> dict[Month, tuple]:
    """Per month, its rows and an order-independent checksum of all columns."""
    row_sum = F.sum(F.xxhash64(*FACT_COLUMNS).cast("decimal(20,0)"))
    return {(r[0], r[1]): (r[2], r[3]) for r in df.groupBy("year", "month").agg(F.count("*"), row_sum).collect()}


def _files(df: DataFrame) -> DataFrame:
    """Name, year and month of every data file with rows."""
    return df.select("year", "month", F.col("_metadata.file_name").alias("file_name")).distinct()


def copy_months(fact: DataFrame, archive_dir: str, months: list[Month]) -> None:
    """Write the months to the archive. Each replaces only its own older copy."""
    rows = _in_months(fact, months).hint("rebalance", *FACT_PARTITIONS)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*FACT_PARTITIONS).parquet(archive_dir)


def check_copies(fact: DataFrame, archive: DataFrame, months: list[Month]) -> None:
    """Fail unless every month has the same rows in both tables."""
    want, have = _month_sums(_in_months(fact, months)), _month_sums(_in_months(archive, months))
    differing = sorted(m for m in months if want.get(m) != have.get(m))
    if differing:
        raise RuntimeError(f"not complete in the archive: {differing}")


def note_files(fact: DataFrame, notes_dir: str, months: list[Month]) -> None:
    """Remember which files the copied months consisted of; one file, so the note is whole or absent."""
    _files(_in_months(fact, months)).coalesce(1).write.mode("append").parquet(notes_dir)


def empty_months(spark: SparkSession, fact_dir: str, months: list[Month]) -> None:
    """Overwrite the months' folders with no rows."""
    fact = read_table(spark, fact_dir, "fact_orders")
    none = spark.createDataFrame([], fact.drop(*FACT_PARTITIONS).schema).coalesce(1)
    concurrently(lambda m: none.write.mode("overwrite").parquet(join_path(fact_dir, f"year={m[0]}/month={m[1]}")), months)


def archive_expired_months(spark: SparkSession, fact_dir: str, archive_dir: str, keep_months: int = 24) -> DataFrame:
    """Keep the newest ``keep_months`` calendar months in the fact and move all earlier ones to the archive.

    Returns ``year``, ``month``, ``row_count`` and ``archived`` for every month
    of both tables. Months are a bounded list, so the driver goes through them.
    """
    fact = read_table(spark, fact_dir, "fact_orders")
    present = [(r["year"], r["month"]) for r in month_counts(fact).collect()]
    newest = max((y * 12 + m for y, m in present), default=0)
    expired = sorted((y, m) for y, m in present if y * 12 + m <= newest - keep_months)
    if expired:
        notes_dir = join_path(archive_dir, "_moved")
        files = _files(_in_months(fact, expired))
        if path_exists(spark, notes_dir):
            noted = spark.read.schema(files.schema).parquet(notes_dir)
            files = files.join(noted, ["year", "month", "file_name"], "left_anti")
        fresh = sorted((r["year"], r["month"]) for r in files.select("year", "month").distinct().collect())
        if fresh:
            copy_months(fact, archive_dir, fresh)
            check_copies(fact, read_table(spark, archive_dir, "fact_orders"), fresh)
            note_files(fact, notes_dir, fresh)
        empty_months(spark, fact_dir, expired)
    report = month_counts(read_table(spark, fact_dir, "fact_orders")).withColumn("archived", F.lit(False))
    archive = _fact(spark, archive_dir)
    if archive is not None:
        report = report.unionByName(month_counts(archive).withColumn("archived", F.lit(True)))
    return report.orderBy("year", "month")
