"""Runs of words against a search over all starts and periods."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from starmart.llm import periodic_runs


def all_runs(words):
    """Every maximal stretch with its smallest period, by comparing each word with the one a period before."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(seed):
    """A text with repeated passages, some of them broken or nested."""
    draw = random.Random(seed)
    words = []
    for _ in range(draw.randint(1, 6)):
        root = [draw.choice("abcdefgh"[: draw.randint(1, 8)]) for _ in range(draw.randint(1, 7))]
        words += (root * draw.randint(1, 9))[: draw.randint(1, 40)]
    return words


@pytest.mark.parametrize("seed", range(0, 400, 40))
def test_trees_find_every_run(seed):
    for s in range(seed, seed + 40):
        words = made_up(s)
        found = periodic_runs.find_runs(np.array([ord(w) for w in words]))
        assert [tuple(r) for r in found] == all_runs(words), (s, words)


def expected(doc_id, text):
    words = (text or "").encode().split()
    runs = all_runs(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if runs else (None,) * 3
    kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    return (doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_reports_of_whole_texts(spark, odd_texts):
    extra = [(100 + s, "  ".join(made_up(s))) for s in range(300)]
    extra += [(1000, "x y " * 3000), (1001, " ".join(f"w{i % 700}" for i in range(4000))), (1002, "A a " * 5 + "é è " * 6)]
    rows = [(i, t, "x", 0) for i, t in [*odd_texts, *extra]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, length int")
    found = periodic_runs.run_report(docs).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str(expected(i, t)) for i, t, *_ in rows)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
