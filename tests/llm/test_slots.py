"""Slots, their map and its edits."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from starmart.llm import slots
from starmart.llm.slots import Slot


def test_numbers_have_no_gaps_and_copies_stay_together(odd_docs, odd_texts):
    rows = slots.shard_documents(odd_docs, shards=3).collect()
    assert len(rows) == len(odd_texts)
    numbers = defaultdict(list)
    for r in rows:
        numbers[r["shard"]].append(r["slot"])
    assert all(sorted(n) == list(range(len(n))) for n in numbers.values())
    assert sum(r["size"] for r in rows) == sum(len((t or "").encode()) + 1 for _, t in odd_texts)
    assert slots.shard_documents(odd_docs.limit(0)).count() == 0


def test_equal_texts_stay_together(spark, monkeypatch):
    monkeypatch.setattr(slots, "NUMBERED_ROWS", 50)
    # Two slots for all texts, so that both exceed a shard's share; 900 texts are empty.
    texts = [(i, f"text {i // 6} " * 5) for i in range(3000)] + [(i, None if i % 2 else "") for i in range(900)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = slots.shard_documents(docs, shards=8, slots=2).collect()
    shards = defaultdict(set)
    numbers, size = defaultdict(list), defaultdict(int)
    for r in rows:
        shards[r["text_crc32"]].add(r["shard"])
        numbers[r["shard"]].append(r["slot"])
        size[r["shard"]] += r["size"]
    assert len(shards) == 501 and all(len(s) == 1 for s in shards.values())
    assert all(sorted(n) == list(range(len(n))) for n in numbers.values())
    assert len(size) == 8 and max(size.values()) < 1.5 * min(size.values())


def test_a_second_run_edits_the_stored_map(spark, tmp_path):
    path = str(tmp_path / "map")
    texts = [(i, f"text number {i} " * 4) for i in range(4000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    first = {r["doc_id"]: r["shard"] for r in slots.shard_documents(docs, shards=8, map_path=path).collect()}
    again = {r["doc_id"]: r["shard"] for r in slots.shard_documents(docs.where("doc_id < 3900"), shards=8, map_path=path).collect()}
    assert all(first[i] == shard for i, shard in again.items())
    grown = {r["doc_id"]: r["shard"] for r in slots.shard_documents(docs, shards=9, map_path=path).collect()}
    moved = [i for i, shard in grown.items() if shard != first[i]]
    assert {grown[i] for i in moved if i < 3900} == {8} and len(moved) < 700
    assert slots.latest_version(spark, path) == 3


def test_a_text_that_fills_the_table_is_split(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "copy " * 20).otherwise(F.concat(F.lit("own text "), "id")).alias("text"))
    by_shard = {r["shard"]: r["b"] for r in slots.shard_documents(docs, shards=8).groupBy("shard").agg(F.sum("size").alias("b")).collect()}
    assert len(by_shard) == 8 and max(by_shard.values()) < 1.1 * min(by_shard.values())


def test_growing_moves_slots_only_into_the_new_shard():
    draw = random.Random(3)
    loads = [Slot(i, 1, 0, draw.randint(1, 1000), 1) for i in range(3000)]
    before = slots.balanced_map(loads, 8)
    after = {s.slot: s.shard for s in slots.edited_map(before, loads, 9)}
    moved = {after[s.slot] for s in before if after[s.slot] != s.shard}
    assert moved == {8}


def test_map_versions_are_kept(spark, tmp_path):
    first = slots.balanced_map([Slot(i, 1, 0, i, 1) for i in range(20)], 4)
    second = slots.edited_map(first, first, 5)
    slots.store_map(spark, first, str(tmp_path), 1)
    slots.store_map(spark, second, str(tmp_path), 2)
    assert set(slots.read_map(spark, str(tmp_path), 1)) == set(first)
    assert set(slots.read_map(spark, str(tmp_path), 2)) == set(second)
