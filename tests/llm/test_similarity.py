"""Near copies against all pairs, and benchmark items in edited copies."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from starmart.llm import contamination, jaccard_join, text_arrays
from starmart.llm.components import connected_components
from .conftest import words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width=4):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))) if found else frozenset()


def components(texts, percent):
    sets = [shingles(t) for _, t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((texts[i][0] for i, h in enumerate(group) if h == g and texts[i][0] is not None), default=None) for g in set(group)}
    return Counter((doc_id, len(s), least[g] if s else doc_id) for (doc_id, _), s, g in zip(texts, sets, group, strict=True))


def test_components_match_all_pairs(spark, odd_docs, odd_texts, monkeypatch):
    assert Counter(map(tuple, jaccard_join.similar_components(odd_docs).collect())) == components(odd_texts, 85)
    base = words(9, 120).split()
    chain = [(i, " ".join([f"x{k}" for k in range(i)] + base[i:])) for i in range(0, 60, 3)]
    monkeypatch.setattr(jaccard_join, "CELL", 4)
    found = jaccard_join.similar_components(spark.createDataFrame(chain, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == components(chain, 85)


def test_links_run_through_texts_without_an_id(spark):
    base = words(90, 100).split()
    chain = [(i, " ".join([f"x{k}" for k in range(n)] + base[n:])) for i, n in ((1, 0), (None, 7), (2, 11))]
    found = jaccard_join.similar_components(spark.createDataFrame(chain, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == components(chain, 85) == Counter([(1, 97, 1), (None, 97, 1), (2, 97, 1)])


def test_small_sets_that_link_share_a_key():
    draw = np.random.default_rng(5)
    for percent in (80, 85):
        for size in range(2, 31):
            for other in range(size, size * 100 // percent + 1):
                common = -(-percent * (size + other) // (100 + percent))
                if common > size or size > jaccard_join.SMALL:
                    continue
                for _ in range(40):
                    pool = draw.integers(1, 1 << 63, size + other - common).astype(np.uint64)
                    a, b = np.sort(pool[:size]), np.sort(pool[size - common :])
                    keys, owner = jaccard_join.sketch_keys(np.concatenate((a, b)), np.array([0, size, size + other]), percent)
                    assert (a.tolist() == b.tolist()) or np.intersect1d(keys[owner == 0], keys[owner == 1]).size, (percent, size, other)


def test_one_of_each_group_stays(odd_docs):
    kept = jaccard_join.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert 1 in ids and not {2, 3, 4, 9} & set(ids) and {5, 6, 7, 8, 13, None} <= set(ids)


def test_one_row_of_each_group_stays(spark):
    a, b = words(80, 60), words(81, 60)
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, b, "x"), (3, b + " end", "x"), (3, words(82, 60), "x"), (2, b + " more", "x"), (None, a, "x"), (4, "", "x"), (4, "", "x"), (5, "", "x")]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 2, 3, 4, 5]
    assert {r["text"] for r in kept if r["doc_id"] == 3} == {words(82, 60)}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_edited_benchmark_items_are_found(spark, odd_docs):
    item = words(20, 40)
    edited = item.split()
    edited[10], edited[25] = "other", "words"
    del edited[33]
    texts = [(1, words(21, 50) + " " + item.title() + " " + words(22, 50)), (2, words(23, 50) + " " + ", ".join(edited)), (3, words(24, 200)), (4, None)]
    bench = spark.createDataFrame([(7, item), (8, words(25, 30)), (9, None), (None, "x")], "item_id long, text string")
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contamination.find_benchmark_items(docs, bench).collect()} == {(1, 7), (2, 7)}
    assert {r["doc_id"] for r in contamination.without_benchmark_items(docs, bench).collect()} == {3, 4}
    assert contamination.find_benchmark_items(odd_docs, bench.limit(0)).count() == 0


def test_copies_with_an_edit_every_few_words_are_found(spark):
    # Made up for the test: each copy has every 7th to 10th word replaced, and is the only one of its item.
    items = [(step, words(30 + step, 40)) for step in range(7, 11)]
    texts = [(i, f"{words(50 + i, 60)} {' '.join('edited' if k % i == i // 2 else w for k, w in enumerate(t.split()))} {words(60 + i, 60)}") for i, t in items]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = contamination.find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(7, 11)}
    assert all(r["score"] > 0.75 for r in found)


def test_a_stray_hit_before_a_copy_does_not_cut_it(spark):
    # Made up for the test: every fifth word of the copy is replaced, and the item's first words also stand 39 words ahead.
    item = words(70, 40)
    copy = ["edited" if k % 5 == 4 else w for k, w in enumerate(item.split())]
    text = [*words(71, 80).split(), *item.split()[:3], *words(72, 36).split(), *copy, *words(73, 80).split()]
    docs = spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")
    found = contamination.find_benchmark_items(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    # 32 words are kept and 7 changed ones lie between them; the last changed word ends the alignment.
    assert [(r["item_id"], r["score"]) for r in found] == [(7, (2 * 32 - 7) / 80)]


def best_alignment(passage, item):
    """The same score by the plain table of all cells."""
    above, best = [0] * (len(item) + 1), 0
    for word in passage:
        row = [0]
        for k, other in enumerate(item):
            row.append(max(0, above[k] + (2 if word == other else -1), above[k + 1] - 1, row[k] - 1))
        above, best = row, max(best, *row)
    return best


def test_found_items_match_an_alignment_of_all_pairs(spark):
    # Made up for the test: 60 items share a phrase, some texts hold edited copies, all hold the phrase.
    draw = random.Random(9)
    phrase = "it is one of those things that".split()
    items = {i: [*words(500 + i, 12).split(), *phrase, *words(700 + i, 12).split()] for i in range(60)}
    texts = {}
    for i in range(80):
        copy = [w for w in items[i % 60] if draw.random() > 0.12] if i % 2 else []
        texts[i] = [*words(900 + i, 30).split(), *copy, *phrase, *words(1100 + i, 30).split()]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in contamination.find_benchmark_items(docs, bench).collect()}
    scores = {(d, i): best_alignment(t, item) / (2 * len(item)) for d, t in texts.items() for i, item in items.items()}
    assert found == {pair: score for pair, score in scores.items() if score >= 0.5} and len(found) == 40


def test_common_phrases_are_no_seeds():
    first_word = np.arange(0, 2020, 20)
    start = np.concatenate([first_word[:-1] + k for k in range(18)])
    # The first three n-grams of each stretch of six are the same in all items and texts.
    place = start % 20
    grams = np.where(place % 6 < 3, place, 100 + start).astype(np.uint64)
    count = np.where(place % 6 < 3, 10_000, np.where(place % 6 == 5, 0, 2))
    seeds = contamination.rare_seeds(first_word, grams, start, count)
    chosen = place[seeds]
    assert (np.isin([3, 4, 9, 10, 15, 16], chosen)).all() and not (chosen % 6 == 5).any() and (chosen % 6 < 3).sum() * 2 == (chosen % 6 >= 3).sum()


def test_alignment_allows_for_gaps():
    assert contamination.alignment_score(np.array([9, 1, 2, 5, 3, 4]), np.array([1, 2, 3, 4])) == 7


def test_hash_tables_do_not_travel_with_tasks():
    part = next(text_arrays.text_slices(pa.array(["one two three"])))
    expected = text_arrays.word_hashes(part, text_arrays.find_words(part))
    packed = cloudpickle.dumps(text_arrays.word_hashes)
    assert len(packed) < 100_000
    assert (cloudpickle.loads(packed)(part, text_arrays.find_words(part)) == expected).all()
