"""Mixing sources to target weights.

Each source gets a target number of words from its weight. Its documents are
dealt into blocks by a hash, and blocks are taken in a permuted order until the
target is met; a source that is wanted more than once repeats its blocks. A
splitting tree then shares the taken blocks among the output shards: at every
node the blocks of all sources together are split in two by one draw from the
multivariate hypergeometric distribution, so that each shard gets an exact,
random quota of every source. Within a shard, records are read in the order of
a hash, which shuffles them locally.

The driver handles one number per source, block and shard. The number of blocks
is fixed by a parameter, not by the data. Texts stay where they are.

A NULL text has size 0, and a NULL source is a source of its own, last in
order. Reruns draw the same mix. Repeated rows count and are taken one by one. An
empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text_columns import word_count

WEIGHTS = (5, 2, 1)
BLOCKS = 4096
"""Blocks over all sources; each source has a share by its size, and one at least."""
MOST_REPEATS = 2


@dataclass(frozen=True)
class Block:
    """Some documents of a source, and how often the mix takes them."""

    source: int
    block: int
    words: int
    repeats: int = 0


def target_words(sizes: list[int], weights: list[float], share: float, most_repeats: float = MOST_REPEATS) -> list[float]:
    """Words wanted from each source: by weight, but at most ``most_repeats`` times its size.

    What a full source leaves over is shared again by weight among the others.
    """
    left = share * sum(sizes)
    targets = [0.0] * len(sizes)
    open_sources = list(range(len(sizes)))
    while open_sources:
        per_weight = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if weights[i] * per_weight > most_repeats * sizes[i]]
        if not full:
            for i in open_sources:
                targets[i] = weights[i] * per_weight
            break
        for i in full:
            targets[i] = float(most_repeats * sizes[i])
            left -= targets[i]
        open_sources = [i for i in open_sources if i not in set(full)]
    return targets


def split_quotas(units: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Units of each source per shard (sources x shards), by recursive hypergeometric splits.

    Shards end up with equal numbers of units, at most one apart.
    """
    if shards == 1:
        return units.reshape(-1, 1)
    left = shards // 2
    total = int(units.sum())
    take = total * left // shards
    drawn = rng.multivariate_hypergeometric(units, take, method="marginals") if total else units
    return np.hstack([split_quotas(drawn, left, rng), split_quotas(units - drawn, shards - left, rng)])


def choose_blocks(blocks: list[Block], target: float, size: int, rng: np.random.Generator) -> tuple[list[Block], Block | None, float]:
    """Repeats for every block of a source, the block to be taken in part, and the words wanted from it."""
    passes = int(min(MOST_REPEATS, target // size)) if size else 0
    left = target - passes * size
    taken, skipped = set(), []
    for i in rng.permutation(len(blocks)) if passes < MOST_REPEATS else ():
        if blocks[i].words <= left:
            taken.add(blocks[i].block)
            left -= blocks[i].words
        else:
            skipped.append(blocks[i])
    cut = min(skipped, key=lambda b: (b.words, b.block)) if skipped and left > 0 else None
    return [Block(b.source, b.block, b.words, passes + (b.block in taken)) for b in blocks], cut, left


def _fill(wanted: dict[int, float]):
    """Picks documents of a block, from the largest to the smallest, while they fit into what is wanted."""

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "draw", "doc_id", "copy"], ascending=[False, True, True, True], kind="stable")
        left, extra = wanted[int(rows["source_no"].iloc[0])], []
        for size in rows["size"]:
            fits = size <= left
            extra.append(int(fits))
            left -= size * fits
        rows["extra"] = extra
        return rows[["source_no", "doc_id", "draw", "copy", "extra"]]

    return fill


def plan_mix(docs: DataFrame, share: float = 1.5, shards: int = 16, seed: int = 7) -> DataFrame:
    """Each document with ``row`` (its columns), size, source size, target, and the output shards that take it.

    ``taken_by`` has a shard for each time the document is taken; it is empty for one that is left out.
    """
    spark = docs.sparkSession
    rng = np.random.default_rng(seed)
    # Two different texts under one id draw by themselves; rows equal in both share a block.
    draw = F.xxhash64("doc_id", "text", F.lit(seed))
    sized = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size"), draw.alias("draw"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    if not totals:
        return sized.select("row", "doc_id", "source", "size", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"), F.array().cast("array<int>").alias("taken_by"))
    sizes = [r["size"] for r in totals]
    targets = target_words(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))], share)
    counts = [max(1, BLOCKS * s // max(1, sum(sizes))) for s in sizes]
    sources = spark.createDataFrame(
        [(i, r["source"], s, t, c) for i, (r, s, t, c) in enumerate(zip(totals, sizes, targets, counts, strict=True))],
        "source_no int, name string, source_size long, target double, blocks int",
    )
    known = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).withColumn("block", F.pmod("draw", "blocks").cast("int"))
    by_source: dict[int, list[Block]] = {i: [] for i in range(len(sizes))}
    for r in known.groupBy("source_no", "block").agg(F.sum("size").alias("words")).orderBy("source_no", "block").collect():
        by_source[r["source_no"]].append(Block(r["source_no"], r["block"], r["words"]))
    chosen: list[Block] = []
    cuts: dict[int, tuple[Block, float]] = {}
    for i, blocks in by_source.items():
        taken, cut, wanted = choose_blocks(blocks, targets[i], sizes[i], rng)
        chosen += taken
        if cut:
            cuts[i] = (cut, wanted)
    # A block that is taken in part counts as a unit too; its picked documents go to that unit's shard.
    places = {(b.source, b.block): b.repeats + (b.source in cuts and cuts[b.source][0].block == b.block) for b in chosen}
    units = np.zeros(len(sizes), dtype=np.int64)
    np.add.at(units, [s for s, _ in places], list(places.values()))
    quotas = split_quotas(units, shards, rng)
    deal = {i: iter(rng.permutation(np.repeat(np.arange(shards), quotas[i])).tolist()) for i in range(len(sizes))}
    table = [(s, b, [next(deal[s]) for _ in range(n)], bool(s in cuts and cuts[s][0].block == b)) for (s, b), n in places.items()]
    plan = spark.createDataFrame(table, "source_no int, block int, shards array<int>, in_part boolean")
    dealt = known.join(F.broadcast(plan), ["source_no", "block"])
    columns = ["row", "doc_id", "source", "size", "source_size", "target"]
    whole = dealt.where("not in_part").select(*columns, F.col("shards").alias("taken_by"))
    if not cuts:
        return whole
    # Repeated rows are numbered, so that some of them can be taken; it does not matter which.
    copies = F.row_number().over(Window.partitionBy("doc_id", "draw", "source_no").orderBy("size"))
    part = dealt.where("in_part").withColumn("copy", copies)
    picked = part.select("source_no", "doc_id", "size", "draw", "copy").groupBy("source_no").applyInPandas(
        _fill({i: w for i, (_, w) in cuts.items()}), "source_no int, doc_id long, draw long, copy int, extra int")
    joined = part.join(picked.withColumnRenamed("doc_id", "picked_id"), ["source_no", "draw", "copy"]).where(F.col("doc_id").eqNullSafe(F.col("picked_id")))
    return whole.unionByName(joined.select(*columns, F.expr("slice(shards, 1, size(shards) - 1 + extra)").alias("taken_by")))


def mix_report(docs: DataFrame, share: float = 1.5) -> DataFrame:
    """Per document, how many of its words the mix takes (repeats counted), with its source's size and target."""
    planned = plan_mix(docs, share)
    return planned.select("doc_id", "size", "source_size", "target", (F.size("taken_by") * F.col("size")).cast("long").alias("taken"), "taken_by", "source")


def mixed_documents(docs: DataFrame, share: float = 1.5) -> DataFrame:
    """The mix itself: ``row`` once for each time it is taken, its ``mix_shard``, and ``mix_order`` to read a shard by."""
    planned = plan_mix(docs, share).select("row", "doc_id", F.posexplode("taken_by").alias("time", "mix_shard"))
    return planned.select("row", "mix_shard", F.xxhash64("doc_id", "time", F.lit("order")).alias("mix_order"))


def shuffled_mix(docs: DataFrame, share: float = 1.5) -> DataFrame:
    """The mixed documents with their own columns, shard after shard and in random order within each.

    Written as files, they can be read from first to last. The ranges of shard
    and order that tasks get have equal sizes, however few shards there are.
    """
    ordered = ["mix_shard", "mix_order"]
    return mixed_documents(docs, share).repartitionByRange(*ordered).sortWithinPartitions(*ordered).select("row.*")
