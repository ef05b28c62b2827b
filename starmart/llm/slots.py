"""Sharding by virtual slots.

Records hash into a fixed number of slots. A small versioned map says which
shard holds each slot. Balancing reads only the load of each slot, and growing
or rebalancing edits the map: records of slots that stay do not move.

Equal texts share a slot, so copies of a text meet in one shard. A slot whose
bytes exceed a shard's fair share is cut into parts by another hash of the text,
and each part is placed by itself. Only a text whose copies alone exceed that
share is spread over the parts, by document id.

NULL texts count as empty. Repeated rows are records of their own. An empty table
gives an empty result.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.text_columns import utf8_bytes
from starmart.sources.star_io import list_folders, path_exists

SLOTS = 8192
SLOT_MAP = "version int, slot int, parts int, part int, shard int, load_bytes long, load_rows long, spread array<long>"
NUMBERED_ROWS = 100_000
"""Records, about, that one task numbers."""


@dataclass(frozen=True)
class Slot:
    """A slot, or one part of a heavy slot, with its load and its shard."""

    slot: int
    parts: int
    part: int
    load_bytes: int
    load_rows: int
    shard: int = -1
    spread: tuple[int, ...] = ()
    """Keys of the slot's texts that are too large for one shard."""


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text and one byte for its end."""
    return utf8_bytes(text) + 1


def slot_column(text: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, by a hash of its text."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(slots)).cast("int")


def text_key(text: Column) -> Column:
    """What equal texts share, independent of their slot."""
    return F.xxhash64(F.coalesce(text, F.lit("")), F.lit("key"))


def part_column(slots: list[Slot]) -> Column:
    """The part of its slot that a record (doc_id, home, key) belongs to; 0 where the slot is whole."""
    cut = {s.slot: s for s in slots if s.parts > 1}
    if not cut:
        return F.lit(0)
    parts = F.element_at(F.create_map(*[F.lit(x) for s in cut.values() for x in (s.slot, s.parts)]), F.col("home"))
    spread = sorted({key for s in cut.values() for key in s.spread})
    by = F.when(F.col("key").isin(spread), F.xxhash64("doc_id", F.lit("part"))).otherwise(F.col("key")) if spread else F.col("key")
    return F.when(F.col("home").isin(list(cut)), F.pmod(by, parts)).otherwise(0).cast("int")


def slot_loads(records: DataFrame, shards: int) -> list[Slot]:
    """Bytes and rows of every slot of ``records`` (doc_id, size, home, key). At most a few thousand rows reach the driver."""
    total = F.sum("size").alias("b"), F.count("*").alias("n")
    loads = [Slot(r.home, 1, 0, r.b, r.n) for r in records.groupBy("home").agg(*total).collect()]
    fair = max(1, sum(s.load_bytes for s in loads) // shards)
    heavy = [s for s in loads if s.load_bytes > fair]
    if not heavy:
        return loads
    cut = records.where(F.col("home").isin([s.slot for s in heavy]))
    # Fewer texts than shards can each exceed a shard's share.
    large = cut.groupBy("home", "key").agg(*total).where(F.col("b") > fair).collect()
    spread = {s.slot: tuple(sorted(r.key for r in large if r.home == s.slot)) for s in heavy}
    plans = [replace(s, parts=4 * -(-s.load_bytes // fair), spread=spread[s.slot]) for s in heavy]
    found = cut.groupBy("home", part_column(plans).alias("part")).agg(*total).collect()
    plan = {s.slot: s for s in plans}
    return [s for s in loads if s.slot not in plan] + [replace(plan[r.home], part=r.part, load_bytes=r.b, load_rows=r.n) for r in found]


def balanced_map(loads: list[Slot], shards: int) -> list[Slot]:
    """Places slots from the heaviest to the lightest, each into the shard with the fewest bytes so far."""
    filled = [(0, shard) for shard in range(shards)]
    placed = []
    for slot in sorted(loads, key=lambda s: (-s.load_bytes, s.slot, s.part)):
        used, shard = heapq.heappop(filled)
        placed.append(replace(slot, shard=shard))
        heapq.heappush(filled, (used + slot.load_bytes, shard))
    return placed


def edited_map(current: list[Slot], loads: list[Slot], shards: int, slack: float = 0.02) -> list[Slot]:
    """The map after loads or the number of shards changed, moving few slots.

    Slots keep their shard unless it is gone or stands more than ``slack``
    above the mean; then its lightest sufficient slots go to the emptiest shards.
    """
    home = {(s.slot, s.parts, s.part): s.shard for s in current if s.shard < shards}
    held: dict[int, list[Slot]] = {shard: [] for shard in range(shards)}
    loose = []
    for slot in loads:
        shard = home.get((slot.slot, slot.parts, slot.part), -1)
        (held[shard] if shard >= 0 else loose).append(replace(slot, shard=shard))
    most = sum(s.load_bytes for s in loads) / shards * (1 + slack)
    for slots in held.values():
        slots.sort(key=lambda s: (s.load_bytes, s.slot, s.part))
        over = sum(s.load_bytes for s in slots) - most
        while over > 0 and len(slots) > 1:
            pick = next((i for i, s in enumerate(slots) if s.load_bytes >= over), len(slots) - 1)
            over -= slots[pick].load_bytes
            loose.append(slots.pop(pick))
    filled = [(sum(s.load_bytes for s in slots), shard) for shard, slots in held.items()]
    heapq.heapify(filled)
    for slot in sorted(loose, key=lambda s: (-s.load_bytes, s.slot, s.part)):
        used, shard = heapq.heappop(filled)
        held[shard].append(replace(slot, shard=shard))
        heapq.heappush(filled, (used + slot.load_bytes, shard))
    return [slot for slots in held.values() for slot in slots]


def map_frame(spark: SparkSession, slots: list[Slot], version: int = 1) -> DataFrame:
    """A version of the map as a table; its size is bounded by the number of slots."""
    return spark.createDataFrame([(version, s.slot, s.parts, s.part, s.shard, s.load_bytes, s.load_rows, list(s.spread)) for s in slots], SLOT_MAP)


def store_map(spark: SparkSession, slots: list[Slot], path: str, version: int) -> None:
    """Adds a version to the stored map; a version that is there already is an error."""
    map_frame(spark, slots, version).drop("version").coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> list[Slot]:
    """A stored version of the map."""
    rows = spark.read.parquet(f"{path}/version={version}").collect()
    return [Slot(r.slot, r.parts, r.part, r.load_bytes, r.load_rows, r.shard, tuple(r.spread)) for r in rows]


def place(records: DataFrame, slots: list[Slot]) -> DataFrame:
    """Adds ``part`` and ``shard`` to records (doc_id, home, key)."""
    table = records.sparkSession.createDataFrame([(s.slot, s.part, s.shard) for s in slots], "home int, part int, shard int")
    return records.withColumn("part", part_column(slots)).join(F.broadcast(table), ["home", "part"])


def number_records(placed: DataFrame, slots: list[Slot]) -> DataFrame:
    """Adds ``slot``, the number of each record within its shard, counted from 0 without gaps.

    Numbers run slot by slot, so they come from many small sorts and the counts
    in the map. Slots with very many records are numbered in pieces, which are
    counted first.
    """
    pieces = {(s.slot, s.part): -(-s.load_rows // NUMBERED_ROWS) for s in slots}
    long_slots = {at: n for at, n in pieces.items() if n > 1}
    counts = {(s.slot, s.part, 0): s.load_rows for s in slots if (s.slot, s.part) not in long_slots}
    piece = F.lit(0)
    if long_slots:
        at = F.struct("home", "part")
        among = F.element_at(F.create_map(*[x for (home, part), n in long_slots.items() for x in (F.struct(F.lit(home).alias("home"), F.lit(part).alias("part")), F.lit(n))]), at)
        piece = F.coalesce(F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit("piece")), among), F.lit(0)).cast("int")
    placed = placed.withColumn("piece", piece)
    if long_slots:
        homes = sorted({home for home, _ in long_slots})
        counted = placed.where(F.col("home").isin(homes)).groupBy("home", "part", "piece").count().collect()
        counts |= {(r["home"], r["part"], r["piece"]): r["count"] for r in counted if (r["home"], r["part"]) in long_slots}
    shard_of = {(s.slot, s.part): s.shard for s in slots}
    filled: dict[int, int] = {}
    starts = []
    for (home, part, piece_no), n in sorted(counts.items()):
        shard = shard_of[home, part]
        starts.append((home, part, piece_no, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + n
    table = placed.sparkSession.createDataFrame(starts, "home int, part int, piece int, slot_start long")
    nth = F.row_number().over(Window.partitionBy("home", "part", "piece").orderBy("doc_id", "text_crc32", "size"))
    return placed.join(F.broadcast(table), ["home", "part", "piece"]).withColumn("slot", F.col("slot_start") + nth - 1)


def latest_version(spark: SparkSession, path: str) -> int:
    """The newest version of the map stored at ``path``, 0 if there is none."""
    names = list_folders(spark, path) if path_exists(spark, path) else []
    return max((int(name.split("=")[1]) for name in names if name.startswith("version=")), default=0)


def current_map(records: DataFrame, shards: int, path: str | None = None) -> list[Slot]:
    """Which shard holds each slot of ``records``.

    With a ``path``, the newest map stored there is edited for today's loads, so
    that few slots move, and the edited one is stored as the next version.
    """
    loads = slot_loads(records, shards)
    if path is None:
        return balanced_map(loads, shards)
    spark = records.sparkSession
    version = latest_version(spark, path)
    slots = edited_map(read_map(spark, path, version), loads, shards) if version else balanced_map(loads, shards)
    store_map(spark, slots, path, version + 1)
    return slots


def shard_documents(docs: DataFrame, shards: int = 16, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Every document's place: its shard, and its number within the shard. Shards hold nearly equal bytes."""
    text = F.col("text")
    records = docs.select(
        F.col("doc_id"), record_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        slot_column(text, slots).alias("home"), text_key(text).alias("key"),
    )
    chosen = current_map(records, shards, map_path)
    return number_records(place(records, chosen), chosen).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), F.col("home").alias("virtual_slot"),
    )


def add_shard(docs: DataFrame, shards: int = 16, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """The documents with their own columns in ``row`` and their ``shard``; texts are not shuffled."""
    text = F.col("text")
    kept = docs.select(F.struct("*").alias("row"), F.col("doc_id"), record_size(text).alias("size"), slot_column(text, slots).alias("home"), text_key(text).alias("key"))
    return place(kept, current_map(kept.drop("row"), shards, map_path)).select("row", "shard")
