"""Connected components of links between nodes, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.storage import fresh_folder


def _saved(frame: DataFrame, folder: str, step: int) -> DataFrame:
    path = f"{folder}/{step}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node`` and ``root``.

    ``links`` has the longs ``a`` and ``b``. Rounds alternate between moving a
    node's larger neighbours and its smaller ones to its least neighbour, until
    every component is a star. The number of rounds grows with the logarithm of
    the longest path. Each round is written to the shared folder, so that a
    lost executor costs one round at most.
    """
    folder = fresh_folder(links.sparkSession, "components")
    edges = _saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder, 0)
    step, before = 0, None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        small = large.groupBy("a").agg(F.min("b").alias("root"))
        moved = large.join(small, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        step += 1
        edges = _saved(moved.unionByName(small.select("a", F.col("root").alias("b"))).distinct(), folder, step)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
