"""Incremental jobs over raw extracts that arrive as a stream of files.

Every job reads its sources with Structured Streaming from folders of
Parquet files (the raw export, delivered in pieces), records its progress
in a checkpoint folder, and survives restarts: a rerun with the same
checkpoint picks up exactly the files not yet processed. Jobs run with
the ``availableNow`` trigger, processing everything present and stopping,
which suits scheduled runs; the same queries run continuously with a
processing-time trigger.

Two kinds of jobs are here:

* Native stateful streams: deduplication and counting keep their state in
  Spark's state store (``stream_dedup_orders``, ``stream_order_status_counts``,
  ``stream_daily_orders``).
* Micro-batch upserts for results that need the star schema's joins and
  exact distinct counts across sources arriving in any order
  (``stream_fact_orders``, ``stream_revenue_by_state``): each batch's raw rows
  are staged idempotently by batch id; the fact job recomputes the orders
  the batch touches and replaces just the month partitions holding them,
  and the state job merges the batch's change into versioned per-state
  totals. A
  replayed batch rewrites the same files, so nothing is lost or counted
  twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.casts import lenient_timestamp
from starmart.operators import cleaning
from starmart.operators.joins import bounded_broadcast
from starmart.operators.measures import final_avg, final_sum, merge_parts, sum_parts
from starmart.operators.modelling import build_star
from starmart.plans import analytics
from starmart.schemas import FACT_PARTITIONS, RAW_COLUMNS
from starmart.sources.star_io import list_folders, path_exists, read_table

STAGED_BATCH = "_batch"


def raw_schema(source: str) -> T.StructType:
    """All-text schema of a raw source, needed up front by a streaming read."""
    return T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS[source]])


def raw_stream(spark: SparkSession, folder: str, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A raw source folder as a stream of its rows, oldest files first."""
    return (
        spark.readStream.schema(raw_schema(source))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(folder)
    )


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


# ---------------------------------------------------------------------------
# Native stateful streams
# ---------------------------------------------------------------------------


def stream_dedup_orders(
    spark: SparkSession, orders_dir: str, out_dir: str, checkpoint: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Append each order id once, when first seen, to a clean orders table.

    Seen ids live in the state store for good, so a copy arriving months
    later is still dropped. The file sink commits each batch exactly once.
    """
    stream = raw_stream(spark, orders_dir, "raw_orders", max_files_per_trigger).dropDuplicates(["order_id"])
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_dir)
    )
    _run(query)
    return spark.read.parquet(out_dir).select(*RAW_COLUMNS["raw_orders"])


def stream_order_status_counts(
    spark: SparkSession, orders_dir: str, out_dir: str, checkpoint: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Keep distinct orders per exact status text current in an output table.

    Orders are deduplicated on (order id, status) in the state store and
    counted per status; each batch replaces the output table with the
    complete current counts, so a replayed batch writes the same table.
    """
    stream = raw_stream(spark, orders_dir, "raw_orders", max_files_per_trigger)
    counts = (
        stream.select("order_id", "order_status")
        .dropDuplicates(["order_id", "order_status"])
        .groupBy("order_status")
        .agg(F.count("*").alias("orders"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(out_dir)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(out_dir).select("order_status", "orders")


def _utc_instant(ts):
    """The zone-less time as an instant on the UTC clock, for event-time watermarks.

    Watermarks need zoned timestamps; reading the wall-clock time as UTC
    keeps day windows on calendar days whatever the session's time zone.
    """
    seconds = F.second(ts) + F.date_format(ts, "SSSSSS").cast("int") / F.lit(1000000)
    return F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), seconds.cast("decimal(8,6)"),
        F.lit("UTC"),
    )


def stream_daily_orders(
    spark: SparkSession,
    orders_dir: str,
    out_dir: str,
    checkpoint: str,
    lateness: str = "3 days",
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Append each purchase date's distinct orders once its lateness allowance has passed.

    Purchase times are read as in order cleaning; rows without one are
    ignored. Rows more than ``lateness`` behind the latest time seen are
    too late and dropped by the watermark, which also evicts old state.
    """
    stream = raw_stream(spark, orders_dir, "raw_orders", max_files_per_trigger)
    ts = lenient_timestamp("order_purchase_timestamp")
    events = (
        stream.select("order_id", ts.alias("ts"))
        .filter(F.col("ts").isNotNull())
        .select("order_id", _utc_instant(F.col("ts")).alias("event_time"), F.to_date("ts").alias("purchase_date"))
        # A row exactly as old as the allowance still counts; the watermark alone would drop it.
        .withWatermark("event_time", f"{lateness} 1 millisecond")
        .dropDuplicates(["order_id", "event_time"])
    )
    daily = events.groupBy(F.window("event_time", "1 day"), "purchase_date").agg(F.count("*").alias("orders"))
    query = (
        daily.select("purchase_date", "orders")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_dir)
    )
    _run(query)
    return spark.read.parquet(out_dir).select("purchase_date", "orders")


def close_open_dates(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Dates still waiting for their lateness allowance, with their counts so far.

    At the end of a feed no later row will move the watermark on, so a job
    that knows its input is complete takes the remaining dates from the
    aggregation's state (read through Spark's state data source) instead
    of waiting for them.
    """
    for operator in range(4):
        try:
            state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
        except Exception:  # no such operator in this checkpoint
            continue
        key_fields = state.schema["key"].dataType.fieldNames()
        if "purchase_date" in key_fields:
            # The aggregation buffer holds the running count as its only field.
            count_field = state.schema["value"].dataType.fieldNames()[0]
            return state.select(
                F.col("key.purchase_date").alias("purchase_date"),
                F.col("value").getField(count_field).cast("bigint").alias("orders"),
            )
    raise ValueError(f"no daily aggregation state under {checkpoint}")


# ---------------------------------------------------------------------------
# Micro-batch upserts over staged raw rows
# ---------------------------------------------------------------------------


def _packed(spark: SparkSession, folders: Mapping[str, str], max_files_per_trigger: int) -> DataFrame:
    """Several raw sources as one stream of (source, record) rows, in any interleaving."""
    parts = []
    for source, folder in folders.items():
        s = raw_stream(spark, folder, source, max_files_per_trigger)
        record = F.create_map(*[x for c in RAW_COLUMNS[source] for x in (F.lit(c), F.col(c))])
        parts.append(s.select(F.lit(source).alias("source"), record.alias("record")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stage(batch: DataFrame, batch_id: int, staging_dir: str, sources) -> None:
    """Write a batch's rows per source under ``<staging>/<source>/_batch=<id>``, replacing a replay."""
    for source in sources:
        rows = batch.filter(F.col("source") == source).select(
            *[F.col("record")[c].alias(c) for c in RAW_COLUMNS[source]]
        )
        rows.write.mode("overwrite").parquet(f"{staging_dir}/{source}/{STAGED_BATCH}={batch_id}")


class _StagedTables(Mapping[str, DataFrame]):
    """All rows staged so far, per raw source; an empty frame before the first row."""

    def __init__(self, spark: SparkSession, staging_dir: str, sources):
        self.spark, self.staging_dir, self.sources = spark, staging_dir, tuple(sources)

    def __getitem__(self, source: str) -> DataFrame:
        schema = raw_schema(source).add(STAGED_BATCH, T.LongType())
        folder = f"{self.staging_dir}/{source}"
        if path_exists(self.spark, folder):
            return self.spark.read.schema(schema).parquet(folder).drop(STAGED_BATCH)
        return self.spark.createDataFrame([], schema).drop(STAGED_BATCH)

    def __iter__(self):
        return iter(self.sources)

    def __len__(self) -> int:
        return len(self.sources)


FACT_SOURCES = ("raw_orders", "raw_order_items", "raw_payments", "raw_reviews")


def stream_fact_orders(
    spark: SparkSession,
    folders: Mapping[str, str],
    target_dir: str,
    staging_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Keep the order-item fact current while orders, items, payments and reviews stream in.

    Each batch stages its raw rows and recomputes the fact rows of just the
    orders it touches (an item, payment or review arriving after its order
    touches that order too), reading the staged rows of those orders only.
    The purchase months holding them are then rewritten: the month's other
    rows are carried over through a table written in the staging folder
    (never read and overwritten in one pass), joined by the fresh rows, and
    only those ``year=/month=`` folders are replaced. The carried rows are
    complete before the first folder goes. A batch that was stopped in between
    and runs again takes them from there, not from the half-replaced fact. The
    next batch overwrites them, so staging holds one copy at most.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _stage(batch, batch_id, staging_dir, FACT_SOURCES)
        touched = (
            spark.read.schema(raw_schema("raw_orders").add(STAGED_BATCH, T.LongType()))
            .parquet(*[f"{staging_dir}/{s}/{STAGED_BATCH}={batch_id}" for s in FACT_SOURCES])
            .select("order_id")
            .distinct()
        )
        # Keys of one batch: bounded by the batch, checked before replication.
        keys = bounded_broadcast(touched)
        staged = _StagedTables(spark, staging_dir, FACT_SOURCES)
        star = build_star({s: staged[s].join(keys, "order_id", "left_semi") for s in FACT_SOURCES})
        fresh = star.fact_orders
        # One row per calendar month touched: small by construction.
        months = [(r.year, r.month) for r in fresh.select("year", "month").distinct().collect()]
        if not months:
            return
        wanted = F.lit(False)
        for y, m in months:
            wanted = wanted | ((F.col("year") == y) & (F.col("month") == m))
        carry_dir, note_dir = f"{staging_dir}/_carry", f"{staging_dir}/_carried_batch"
        carried_before = path_exists(spark, note_dir) and not spark.read.schema("id long").parquet(note_dir).where(F.col("id") == batch_id).isEmpty()
        if not carried_before and _has_files(spark, target_dir):
            kept = read_table(spark, target_dir, "fact_orders").filter(wanted).join(keys, "order_id", "left_anti")
            kept.write.mode("overwrite").parquet(carry_dir)
            # Noted in a file of its own, since not every cluster marks a finished write.
            spark.range(batch_id, batch_id + 1).coalesce(1).write.mode("overwrite").parquet(note_dir)
            carried_before = True
        if carried_before:
            carried = spark.read.schema(fresh.schema).parquet(carry_dir).select(*fresh.columns)
            fresh = fresh.unionByName(carried)
        (
            fresh.hint("rebalance", *FACT_PARTITIONS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*FACT_PARTITIONS)
            .parquet(target_dir)
        )

    query = (
        _packed(spark, {s: folders[s] for s in FACT_SOURCES}, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return read_table(spark, target_dir, "fact_orders")


def _has_files(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` already holds partition folders of a written table."""
    return path_exists(spark, folder) and any(n.startswith(f"{FACT_PARTITIONS[0]}=") for n in list_folders(spark, folder))


def stream_revenue_by_state(
    spark: SparkSession,
    folders: Mapping[str, str],
    dim_customer: DataFrame,
    out_dir: str,
    staging_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Keep delivered revenue, orders and customers per customer state current.

    Orders and items stream in any interleaving against a fixed customer
    dimension. Each batch computes only the change it causes: the fact rows
    it completes (its items with any order seen so far, earlier items with
    its orders), the orders and customers that appear for the first time,
    and merges those into the previous per-state totals. Earlier staged rows
    are only looked up for the order and customer keys the batch touches.
    Totals are kept as exact-sum parts in one small versioned table per
    batch, so a replayed batch rebuilds its version from the one before.
    """
    sources = ("raw_orders", "raw_order_items")
    states = dim_customer.select("customer_id", "customer_state")

    def merge(batch: DataFrame, batch_id: int) -> None:
        _stage(batch, batch_id, staging_dir, sources)
        delta = _state_delta(spark, staging_dir, batch_id, states)
        previous = _latest_version(spark, out_dir, below=batch_id)
        merged = delta if previous is None else delta.unionByName(previous)
        totals = merged.groupBy("customer_state").agg(
            *merge_parts("v"), F.sum("orders").alias("orders"), F.sum("customers").alias("customers")
        )
        totals.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/{_VERSION}={batch_id}")

    query = (
        _packed(spark, {s: folders[s] for s in sources}, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    latest = _latest_version(spark, out_dir)
    if latest is None:
        schema = "customer_state string, total_revenue double, order_count bigint, customer_count bigint, " \
                 "avg_order_value double"
        return spark.createDataFrame([], schema)
    return latest.select(
        "customer_state",
        final_sum("v").alias("total_revenue"),
        F.col("orders").cast("bigint").alias("order_count"),
        F.col("customers").cast("bigint").alias("customer_count"),
        final_avg("v").alias("avg_order_value"),
    )


_VERSION = "_version"


def _latest_version(spark: SparkSession, out_dir: str, below: int | None = None) -> DataFrame | None:
    """The newest per-state totals written before batch ``below`` (any batch when None)."""
    names = list_folders(spark, out_dir) if path_exists(spark, out_dir) else []
    versions = [int(n.split("=", 1)[1]) for n in names if n.startswith(f"{_VERSION}=")]
    versions = [v for v in versions if below is None or v < below]
    if not versions:
        return None
    return spark.read.parquet(f"{out_dir}/{_VERSION}={max(versions)}")


def _state_delta(spark: SparkSession, staging_dir: str, batch_id: int, states: DataFrame) -> DataFrame:
    """Per-state change caused by one staged batch: exact-sum parts, new orders, new customers."""

    def staged(source: str) -> DataFrame:
        schema = raw_schema(source).add(STAGED_BATCH, T.LongType())
        return spark.read.schema(schema).parquet(f"{staging_dir}/{source}")

    orders = cleaning.clean_orders(staged("raw_orders")).filter(F.col("order_status") == analytics.DELIVERED)
    orders = orders.select("order_id", "customer_id", STAGED_BATCH)
    items = cleaning.clean_order_items(staged("raw_order_items")).select(
        "order_id", (F.col("price") + F.col("freight_value")).alias("total_value"), STAGED_BATCH
    )
    is_new = F.col(STAGED_BATCH) == batch_id
    is_old = F.col(STAGED_BATCH) < batch_id
    new_orders, new_items = orders.filter(is_new).drop(STAGED_BATCH), items.filter(is_new).drop(STAGED_BATCH)
    touched = new_orders.select("order_id").unionByName(new_items.select("order_id")).distinct()
    old_orders = orders.filter(is_old).drop(STAGED_BATCH).join(touched, "order_id", "left_semi")
    old_items = items.filter(is_old).drop(STAGED_BATCH).join(touched, "order_id", "left_semi")
    # Fact rows this batch completes, each exactly once.
    rows = new_items.join(old_orders.unionByName(new_orders), "order_id").unionByName(
        old_items.join(new_orders, "order_id").select("order_id", "total_value", "customer_id")
    )
    # Orders and customers that already had fact rows before this batch.
    seen_orders = old_items.join(old_orders, "order_id", "left_semi").select("order_id").distinct()
    touched_customers = rows.select("customer_id").distinct()
    customer_orders = orders.filter(is_old).drop(STAGED_BATCH).join(touched_customers, "customer_id", "left_semi")
    seen_customers = (
        customer_orders.join(items.filter(is_old).drop(STAGED_BATCH), "order_id", "left_semi")
        .select("customer_id")
        .distinct()
    )
    per_order = rows.groupBy("order_id", "customer_id").agg(*sum_parts("total_value", "v"))
    per_order = per_order.join(seen_orders.withColumn("_seen", F.lit(True)), "order_id", "left")
    per_customer = per_order.groupBy("customer_id").agg(
        *merge_parts("v"), F.count(F.when(F.col("_seen").isNull(), 1)).alias("orders")
    )
    per_customer = per_customer.join(seen_customers.withColumn("_known", F.lit(True)), "customer_id", "left")
    located = per_customer.join(states, "customer_id")
    return located.groupBy("customer_state").agg(
        *merge_parts("v"),
        F.sum("orders").alias("orders"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("customers"),
    )
