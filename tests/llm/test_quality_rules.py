"""The quality ledger against a plain count."""

import re
from collections import Counter

from starmart.llm import quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def measured(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measurements_match_plain_counts(odd_docs, odd_texts):
    found = Counter(tuple(r)[:6] for r in quality_rules.document_quality(odd_docs).collect())
    assert found == Counter((i, *measured(t)) for i, t in odd_texts)


def test_kept_documents_have_their_own_columns(odd_docs):
    kept = quality_rules.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {1, 3, 10, 13} <= ids and not ids & {5, 6, 7, 8, 12}


def test_ablation_counts_follow_the_bits(odd_docs):
    ledger = quality_rules.quality_ledger(odd_docs)
    bits = [r["failures"] for r in ledger.select("failures").collect()]
    mask = quality_rules.policy_mask(2)
    for row in quality_rules.rule_ablation(ledger, 2).collect():
        bit = quality_rules.rule_bit(row["rule"])
        assert row["n_failed"] == sum(b & bit > 0 for b in bits)
        assert row["n_failed_alone"] == sum(b & mask == bit for b in bits)


def test_empty_table(odd_docs):
    assert quality_rules.document_quality(odd_docs.limit(0)).count() == 0
