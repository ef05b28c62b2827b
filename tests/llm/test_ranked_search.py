"""Ranked search against scores of all documents, computed term by term."""

import math
import random
import re
from collections import Counter

import pytest

from starmart.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, k=20):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    filled = sum(bool(b) for _, b in bags)
    total = sum(sum(b.values()) for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    rows = []
    for item_id, text in queries:
        scores = []
        for doc_id, bag in bags:
            score = 0
            for t in terms(text):
                if t in bag:
                    length = 75 + 25 * sum(bag.values()) * filled // total
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * held[t] + 1)))
                    score += weight * (10**9 * bag[t] // (1000 * bag[t] + 12 * length))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, rank, None if missing else doc_id, -score) for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("group", [1000, 24 << 20])
def test_ranks_match_all_scores(spark, odd_texts, monkeypatch, group):
    monkeypatch.setattr(ranked_search, "GROUP_BYTES", group)
    monkeypatch.setattr(ranked_search, "PART_BYTES", group)
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 2)
    draw = random.Random(5)
    vocabulary = [f"w{int(draw.paretovariate(0.5)) % 300}" for _ in range(2000)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 60))) for _ in range(400)]
    # Repeated texts tie; some rows have no id.
    docs = [*odd_texts, *((1000 + i if i % 50 else None, t) for i, t in enumerate(texts + texts[:40] * 3))]
    queries = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 30)))) for i in range(40)]
    queries += [(100, None), (101, ""), (102, "?!"), (103, "neverseen"), (104, texts[3].upper() + " é-" + "é" * 700), (105, "spam spam")]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, rank int").repartition(3)
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    found = ranked_search.rank_documents(table, asked).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == expected(docs, queries)


def test_empty_tables(spark, odd_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "spam")], "item_id long, text string")
    assert ranked_search.rank_documents(odd_docs, none).count() == 0
    assert ranked_search.rank_documents(odd_docs.limit(0), some).count() == 0
