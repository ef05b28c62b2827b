"""Repeated strings against a count of every window."""

import hashlib
from collections import Counter

import pyarrow as pa

from starmart.llm import repeats
from starmart.llm.task_groups import byte_groups, byte_slices


def expected(texts, length):
    data = [(t or "").encode() for _, t in texts]
    seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    rows = Counter()
    for (doc_id, _), b in zip(texts, data, strict=True):
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        rows[doc_id, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    return rows


def test_every_repeated_byte_goes(odd_docs, odd_texts):
    assert Counter(map(tuple, repeats.repeat_report(odd_docs).collect())) == expected(odd_texts, 400)


def test_common_contexts_are_counted_exactly(odd_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(repeats, "INDEX_BYTES", 300)
    monkeypatch.setattr(repeats, "MOST_INDEXED", 300)
    monkeypatch.setattr(repeats, "LONGEST_CONTEXT", 50)
    assert Counter(map(tuple, repeats.repeat_report(odd_docs, 100).collect())) == expected(odd_texts, 100)
    assert repeats.repeat_report(odd_docs.limit(0)).count() == 0


def test_an_index_stays_within_its_bound():
    keys = [k for k in range(300) for _ in range(1 + k % 7)]
    rows = pa.record_batch({"gram": pa.array(keys, pa.int64()), "bytes": pa.array([b"x" * 100] * len(keys))})
    batches = [rows.slice(at, 250) for at in range(0, len(keys), 250)]
    tables = list(byte_groups(iter(batches), "gram", "bytes", 1000))
    assert max(t.num_rows for t in tables) <= 10
    assert [k for t in tables for k in t.column("gram").to_pylist()] == keys
    assert sum(len(set(t.column("gram").to_pylist())) for t in tables) == 300
    assert [s.num_rows for s in byte_slices(rows.slice(0, 25), "bytes", 1050)] == [10, 10, 5]
