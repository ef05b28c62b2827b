"""Publishing a warehouse build only if its fact passes every check.

Each build is written to a folder of its own, ``builds/<name>`` under the
warehouse's root. What readers see is decided by one small table beside them,
``published``, to which a publication appends a single file with a single row.
That file is there or not, so all five tables change at once, and a run that
stops leaves the earlier build in place. Earlier builds stay on disk, which lets
running reports finish; a retention rule of the storage can expire them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.raw import join_path
from starmart.sources.star_io import path_exists, read_table, write_star

PUBLICATIONS = "version long, build string"
KNOWN_KEYS = {"customer_known": ("customer_id", "dim_customer"), "product_known": ("product_id", "dim_product"), "seller_known": ("seller_id", "dim_seller")}


def _latest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    path = join_path(root, "published")
    if not path_exists(spark, path):
        return None
    row = spark.read.schema(PUBLICATIONS).parquet(path).agg(F.max(F.struct("version", "build")).alias("last")).first()
    return tuple(row["last"]) if row["last"] else None


def published_dir(spark: SparkSession, root: str) -> str | None:
    """Folder of the published build's five tables, or None before the first publication.

    A report that reads several tables asks once and reads all of them there.
    """
    latest = _latest(spark, root)
    return join_path(root, f"builds/{latest[1]}") if latest else None


def publish(spark: SparkSession, root: str, build: str) -> None:
    """Make a complete build the published one."""
    latest = _latest(spark, root)
    row = [((latest[0] if latest else 0) + 1, build)]
    spark.createDataFrame(row, PUBLICATIONS).coalesce(1).write.mode("append").parquet(join_path(root, "published"))


def fact_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``check_name``, ``fact_rows`` and ``failed_rows`` of five checks of a fact against its dimensions.

    A row without an id or with a freight that is no finite number of at least 0
    fails; a delivery time that is NULL passes. The fact is counted per id before
    it meets a dimension, so a very popular id is one row there.
    """
    fact = tables["fact_orders"]
    freight, delivered = F.col("freight_value"), F.col("order_delivered_customer_date")
    valid = F.coalesce((freight >= 0) & (freight < float("inf")), F.lit(False))  # NaN is above infinity
    failed = {
        "freight_valid": F.count_if(~valid),
        "delivery_after_purchase": F.count_if(delivered < F.col("order_purchase_timestamp")),
    }
    totals = fact.agg(F.count("*").alias("fact_rows"), *[n.alias(check) for check, n in failed.items()])
    for check, (key, dimension) in KNOWN_KEYS.items():
        unknown = fact.groupBy(key).agg(F.count("*").alias("n")).join(tables[dimension].select(key), key, "left_anti")
        totals = totals.withColumn(check, unknown.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar())
    checks = F.array(*[F.struct(F.lit(n).alias("check_name"), "fact_rows", F.col(n).alias("failed_rows")) for n in (*KNOWN_KEYS, *failed)])
    return totals.select(F.inline(checks))


def publish_checked_warehouse(tables: Mapping[str, DataFrame], root: str, max_failed_pct: float = 1) -> DataFrame:
    """Write the star tables aside, check the new fact, and publish them if every check passes.

    A check passes if the fact has rows and at most ``max_failed_pct`` percent of
    them fail it. Returns one row per check, with ``published`` for the build.
    """
    spark = tables["fact_orders"].sparkSession
    build = uuid.uuid4().hex
    out_dir = join_path(root, f"builds/{build}")
    write_star(tables, out_dir)
    rows = fact_checks({name: read_table(spark, join_path(out_dir, name), name) for name in tables}).collect()
    passed = [r["fact_rows"] > 0 and r["failed_rows"] * 100 <= max_failed_pct * r["fact_rows"] for r in rows]
    if all(passed):
        publish(spark, root, build)
    return spark.createDataFrame(
        [(*r, ok, all(passed)) for r, ok in zip(rows, passed, strict=True)],
        "check_name string, fact_rows long, failed_rows long, passed boolean, published boolean",
    )
