"""The corpus pipeline: from raw documents to a deduplicated, mixed and sharded training set.

Each stage takes the session, the documents that the stage before kept, and the
folder of the input tables. ``run`` writes every stage's documents as Parquet
into the shared folder and reads them back for the next, so a lost executor
never repeats more than one stage.

Every stage takes documents without a text or an id, repeated rows, and columns
of any names; an empty table passes all stages as an empty table. A document
without a text fails the quality rules, and of repeated rows one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import contamination, jaccard_join, mixing, quality_rules, slots
from starmart.sources.storage import fresh_folder


def reject_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the current quality policy rejects."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles are similar to 0.8 or more."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table."""
    return contamination.without_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents by their source's weight, in the mix's random order; one that is taken twice has two rows."""
    return mixing.shuffled_mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts every document into one of 16 shards of nearly equal size."""
    placed = slots.add_shard(docs)
    taken = {name.lower() for name in docs.columns}
    name = next(n for n in ("shard", *(f"shard_{i}" for i in range(len(taken) + 1))) if n not in taken)
    return placed.select("row.*", placed["shard"].alias(name))


STAGES = [
    ("quality", reject_poor_quality),
    ("near_copies", drop_near_copies),
    ("benchmark_items", drop_benchmark_items),
    ("mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
