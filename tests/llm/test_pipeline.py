"""The corpus pipeline and its stages on small tables with odd rows."""

import random

import corpus_pipeline
import pytest

from .conftest import words


def prose(seed, n):
    """Made-up text with short frequent words, as the quality rules expect of prose."""
    draw = random.Random(seed)
    return " ".join(draw.choice(["the", "of", "and", "to", "a", "in", words(draw.randrange(10**6), 1)]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus(spark, odd_texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i, 120) for i in range(100, 260)}
    rows = [(i, t, f"s{i % 4}") for i, t in texts.items()]
    # Exact and near copies, a copied benchmark item, repeated rows, and odd texts.
    rows += [(1000 + i, texts[i], "s1") for i in range(100, 120)]
    rows += [(2000 + i, texts[i].replace(texts[i].split()[60], "changed", 1), "s2") for i in range(120, 160)]
    rows += [(3000, prose(1, 80) + " " + words(5, 40) + " " + prose(2, 80), "s0"), *[(3001, prose(3, 100), None)] * 2]
    rows += [(i, t, "odd") for i, t in odd_texts]
    docs = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], "doc_id long, text string, source string, shard int, size int, row string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, words(5, 40)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, corpus)
        kept[name] = sorted((r["doc_id"] for r in after.collect()), key=str)
        assert name == "shards" or after.columns == docs.columns, name
    assert {4, 5, 6, 7, 12} & set(kept["quality"]) <= {4} and set(range(100, 260)) <= set(kept["quality"])
    copies = [i for i in kept["near_copies"] if i and 1100 <= i < 2160]
    assert len(copies) <= 4 and kept["near_copies"].count(3001) == 1
    assert 3000 not in kept["benchmark_items"] and set(range(100, 260)) <= set(kept["benchmark_items"])
    assert len(kept["mix"]) != docs.count() and len(kept["shards"]) == docs.count()


def test_run_keeps_clean_documents_and_adds_a_shard(spark, corpus):
    out = corpus_pipeline.run(spark, corpus)
    ids = {r["doc_id"] for r in out.collect()}
    assert out.columns == ["doc_id", "text", "source", "shard", "size", "row", "shard_0"]
    assert not ids & {3000, 5, 6, 7} and len(ids & set(range(100, 260))) > 80


def test_an_empty_table_passes_every_stage(spark, corpus, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
