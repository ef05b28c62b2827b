"""Scanning for secrets through an index of trigrams.

Every rule is a pattern. From the pattern follows which trigrams a text must
hold to match it: a choice of sets, any one of which has to be there in full.
The index lists, for each such trigram, the documents that hold it; joining the
lists gives each rule's candidates, and only those are searched with the
pattern. A rule without such trigrams, such as a run of hex digits, searches
every document.

A NULL text counts as empty. Repeated rows are scanned alike.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_columns import SPANS, match_spans, span_text

Query = frozenset[frozenset[str]] | None
"""A choice of trigram sets; None asks for nothing, so every text is a candidate."""

_MOST = 64
"""Choices that a query may have before it is dropped for a full search."""


@dataclass(frozen=True)
class SecretRule:
    """A pattern, and the least length of its group ``part`` for a match to count."""

    kind: str
    pattern: str
    part: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]+", 0, 24),
)
#: Formats with a fixed mark of their own, which add spans to those of the base rules.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _either(left: Query, right: Query) -> Query:
    return None if left is None or right is None else _least(left | right)


def _least(sets: frozenset[frozenset[str]]) -> frozenset[frozenset[str]]:
    """Without the sets that ask for more than another one does."""
    return frozenset(s for s in sets if not any(other < s for other in sets))


def _both(left: Query, right: Query) -> Query:
    if left is None or right is None:
        return right if left is None else left
    joined = _least(frozenset(a | b for a in left for b in right))
    return joined if len(joined) <= _MOST else left


def _of_strings(strings: set[str]) -> Query:
    sets = frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)
    return None if frozenset() in sets else _least(sets)


def _strings(op: str, value) -> set[str] | None:
    """All texts that a small part of a pattern can match, or None if there are many."""
    if op == "LITERAL":
        return {chr(value).lower()}
    if op == "IN" and len(value) <= 4 and all(str(kind) == "LITERAL" for kind, _ in value):
        return {chr(code).lower() for _, code in value}
    if op == "SUBPATTERN":
        return _sequence_strings(value[-1])
    if op == "BRANCH":
        each = [_sequence_strings(items) for items in value[1]]
        return set().union(*each) if None not in each else None
    if op == "MAX_REPEAT" and value[:2] == (0, 1):
        once = _sequence_strings(value[2])
        return once and once | {""}
    return None


def _sequence_strings(items) -> set[str] | None:
    found = {""}
    for op, value in items:
        more = _strings(str(op), value)
        if more is None or len(found) * len(more) > _MOST:
            return None
        found = {a + b for a in found for b in more}
    return found


def _query(items) -> Query:
    """Runs of known text ask for their trigrams; what lies between them asks for what its parts do."""
    asked: Query = None
    run = {""}
    for op, value in items:
        more = _strings(str(op), value)
        if more is not None and len(run) * len(more) <= _MOST:
            run = {a + b for a in run for b in more}
            continue
        asked, run = _both(asked, _of_strings(run)), {""}
        if str(op) == "SUBPATTERN":
            asked = _both(asked, _query(value[-1]))
        elif str(op) == "BRANCH":
            each = [_query(items) for items in value[1]]
            either = each[0]
            for one in each[1:]:
                either = _either(either, one)
            asked = _both(asked, either)
        elif str(op) == "MAX_REPEAT" and value[0] > 0:
            asked = _both(asked, _query(value[2]))
    return _both(asked, _of_strings(run))


def trigram_query(pattern: str) -> Query:
    """What a text in lower case must hold so that the pattern can match."""
    return _query(re._parser.parse(pattern))


def build_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings of the given trigrams: ``trigram`` and the ``key`` of each document that holds it."""
    held = F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains(F.col("lowered"), t))
    return docs.select("key", F.lower("text").alias("lowered")).select("key", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Per document, the kinds of rules whose queries its postings meet.

    A document brings together no more postings than the queries have trigrams.
    """
    def meets(query: Query) -> Column:
        found = F.lit(False)
        for need in sorted(query, key=sorted):
            found = found | (F.size(F.array_intersect("held", F.array(*[F.lit(t) for t in sorted(need)]))) == len(need))
        return found

    held = index.groupBy("key").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*[F.when(meets(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("key", kinds.alias("to_search")).where(F.size("to_search") > 0)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Counts and places of secrets in every document.

    ``base_sha256`` is the digest of the base rules' spans as text; ``spans``
    lists those of all rules. A match that is too short is dropped, not retried.
    """
    rules = (*BASE_RULES, *MORE_RULES)
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern)) is not None}
    trigrams = sorted({t for q in queries.values() for need in q for t in need})
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    chosen = candidates(build_index(texts, trigrams), queries)
    joined = texts.join(chosen, "key", "left")

    def spans(rule: SecretRule) -> Column:
        # Runs of one class are long or short as a whole, so the least length can stand in the pattern.
        pattern = r"(?<![0-9a-f])[0-9a-f]{24,}+" if rule.kind == "hex" else rule.pattern
        long_enough = F.filter(match_spans(F.col("text"), pattern, rule.kind, rule.part), lambda s: F.length(s["value"]) >= rule.least)
        if rule.kind not in queries:
            return long_enough
        return F.when(F.array_contains("to_search", rule.kind), long_enough).otherwise(F.array().cast(SPANS))

    found = joined.select("doc_id", *[spans(r).alias(r.kind) for r in rules])
    base = F.concat(*[F.col(r.kind) for r in BASE_RULES])
    return found.select(
        "doc_id", *[F.size(r.kind).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.concat(*[F.col(r.kind) for r in rules])).alias("spans"),
    )
