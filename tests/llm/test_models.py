"""Language model, source mix and URL filter: exact parts against plain code, learned ones on held-out rows."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starmart.llm import language_model, mixing, url_filter


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def held_out(doc_id):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 7 == 2


def test_text_scores(odd_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 100)
    seen = Counter(t for i, text in odd_texts if not held_out(i) for t in tokens(text))
    total, kinds = sum(seen.values()), len(seen)
    want = sorted(
        (str(i), held_out(i), len(tokens(t)), sum(x in seen for x in tokens(t)), total, round(sum(math.log10((seen[x] + 1) / (total + kinds + 1)) for x in tokens(t)), 4))
        for i, t in odd_texts)
    rows = language_model.score_texts(odd_docs).collect()
    assert sorted((str(r[0]), r[1], r[2], r[3], r[4], round(r[5], 4)) for r in rows) == want
    assert all(r["score"] < 0 for r in rows)
    assert language_model.score_texts(odd_docs.limit(0)).count() == 0


def test_probabilities_after_a_context_add_up_to_one():
    noise = np.arange(1, 41) / np.arange(1, 41).sum()
    model = language_model.Model.fresh(noise)
    trainer = language_model.Trainer(model, noise, 128, 0.1, 1)
    draw = np.random.default_rng(3)
    trainer.learn(*draw.integers(0, 40, (3, 5000)))
    two, one, total = language_model.Model(trainer.values).tables()
    chances = np.exp(two[:, None, :] + one[None, :, :] - total[:, :, None])
    assert np.allclose(chances.sum(axis=2), 1, atol=1e-3)


def test_the_model_grows_with_the_corpus():
    sizes = [language_model.unit_count(n) for n in (0, 10**6, 10**8, 10**9, 10**13)]
    assert sizes == sorted(sizes) and sizes[0] == language_model.LEAST_UNITS and sizes[1] < sizes[2] < sizes[3] <= sizes[4] == language_model.MOST_UNITS


def test_model_beats_word_counts_on_held_out_texts(spark):
    texts = [(i, " ".join(f"{a}{(i * 7 + k) % 5}" for k in range(60) for a in ("the", "cat", "sat"))) for i in range(300)]
    rows = [r for r in language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect() if r["held_out"]]
    assert rows and sum(r["score"] for r in rows) > 0.8 * sum(r["base_score"] for r in rows)


def test_targets_are_reshared():
    assert mixing.target_words([100, 10, 100], [5, 2, 1], 1.5) == [200.0, 20.0, 95.0]


def test_mix_meets_its_targets(odd_docs):
    rows = mixing.mix_report(odd_docs).collect()
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_report(odd_docs).collect()))
    assert mixing.mixed_documents(odd_docs).select("row.*").columns == odd_docs.columns
    assert mixing.mix_report(odd_docs.limit(0)).count() == 0


def test_repeated_rows_do_not_overshoot(spark):
    docs = spark.createDataFrame([(1, "w " * 10, "a")] * 1000, "doc_id long, text string, source string")
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == 1000 and sum(r["taken"] for r in rows) == rows[0]["target"] == 15_000


def test_urls(spark):
    urls = [None, "", "no scheme", "http://X.example.ORG/es/1?a#b", "https://org", "ftp://a.com/de/#x", "http://notorg/x", "http://com/fr/é"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in url_filter.judge_urls(pages).collect()}
    assert found == {
        0: ("", "", None), 1: ("", "", None), 2: ("", "", None), 3: ("x.example.org", "/es/1", "example.org/es/"), 4: ("org", "", None),
        5: ("a.com", "/de/", "com/de/"), 6: ("notorg", "/x", None), 7: ("com", "/fr/é", "com/fr/"),
    }


@pytest.mark.parametrize("word,verdict", [("cats", "allow"), ("casino", "block")])
def test_models_judge_urls_without_a_rule(spark, word, verdict):
    known = [f"http://a{i}.{site}/{kind}{i}" for i in range(200) for site, kind in (("org", "cats"), ("com", "de/casino"))]
    pages = spark.createDataFrame(list(enumerate([*known, f"http://b.net/{word}7"])), "page_id long, url string")
    assert {r["verdict"] for r in url_filter.judge_urls(pages).where("rule is null").collect()} == {verdict}
