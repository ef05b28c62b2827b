"""Small corpora with odd rows: NULLs, blanks, repeats, shared ids, long texts and clashing columns."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, size long, shard int, failures string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    base = words(1, 200)
    near = base.split()
    near[100] = "changed"
    return [
        (1, base), (2, base), (3, " ".join(near)), (4, base.upper()), (5, None), (6, ""), (7, " \n\t"), (8, "one"), (9, "One"),
        (None, words(2, 60)), (10, words(3, 60)), (10, words(4, 60)), (11, words(5, 40)), (11, words(5, 40)),
        (12, "spam " * 300), (13, words(6, 6000)), (14, "é" * 700), (15, "line one here\n" * 30 + words(7, 30)), (16, "q" * 400), (17, "z" * 399),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i, t, None if n % 5 == 4 else f"s{n % 3}", n, 1, "x") for n, (i, t) in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA)
