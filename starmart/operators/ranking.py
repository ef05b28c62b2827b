"""Ranks without a single task over every row: of a top-k report, and of a whole table.

``RANK() OVER (ORDER BY x)`` with no partitioning runs in a single task
over every row. A report that shows only its first ``k`` rows needs the
rank of those ``k`` rows alone, and the rank of a value is one plus the
number of rows that sort strictly before it. So the ``k`` rows are taken
with a distributed top-k, and their ranks come from one distributed,
map-side combined count per distinct shown value. Nothing but the ``k``
shown rows ever reaches the driver.

Where every row needs its place, the table is split into ranges of the order.
Places within a range are shifted by the rows of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.star_io import write_table


def top_k_with_rank(
    stats: DataFrame,
    value: str,
    keep: Column,
    tie_breakers: list[str],
    k: int,
    rank_name: str,
) -> DataFrame:
    """The first ``k`` rows of ``stats`` passing ``keep``, with their global rank.

    Rows are ordered by ``value`` descending, NULLs last, then by
    ``tie_breakers``. ``rank_name`` is the standard competition rank of the
    row's ``value`` (descending, NULLs last) among *all* rows of ``stats``,
    including those ``keep`` rejects, so shown ranks may have gaps.
    """
    order = [F.col(value).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    # Both passes below read ``stats``; keep it between them instead of
    # recomputing its whole lineage. The result is built from the shown
    # rows alone, so the cache is released before returning.
    stats = stats.persist()
    shown = stats.filter(keep).orderBy(*order).limit(k).collect()
    thresholds = sorted({r[value] for r in shown if r[value] is not None})
    counts = [F.count(F.when(F.col(value) > F.lit(t), 1)).alias(f"gt{i}") for i, t in enumerate(thresholds)]
    counts.append(F.count(F.col(value)).alias("non_null"))
    totals = stats.agg(*counts).first()
    above = {t: totals[f"gt{i}"] for i, t in enumerate(thresholds)}
    rows = []
    for r in shown:
        v = r[value]
        rank = 1 + (above[v] if v is not None else totals["non_null"])
        rows.append(tuple(r) + (rank,))
    schema = T.StructType(stats.schema.fields + [T.StructField(rank_name, T.IntegerType(), True)])
    stats.unpersist()
    return stats.sparkSession.createDataFrame(rows, schema)


def running_totals(df: DataFrame, order: Sequence[Column], value: str, work_dir: str) -> DataFrame:
    """Adds ``row_number``, ``running`` and ``total``: each row's place, the sum of ``value`` up to it and that of all.

    ``order`` must tell any two rows apart. The ranges are drawn from a sample, so
    they are written to ``work_dir``: a task that is run again finds the same ones.
    """
    write_table(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), work_dir)
    ranges = df.sparkSession.read.parquet(work_dir)
    # One row per range, as many as there are shuffle partitions.
    sums = ranges.groupBy("range").agg(F.count("*").alias("n"), F.sum(value).alias("v"))
    before = Window.partitionBy().orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("v").over(before), F.lit(0)).alias("sum_before"), F.sum("v").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranges.join(F.broadcast(sums), "range").select(
        *df.columns, (F.count("*").over(within) + F.col("rows_before")).alias("row_number"),
        (F.sum(value).over(within) + F.col("sum_before")).alias("running"), "total",
    )
