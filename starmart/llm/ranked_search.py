"""Ranking all documents for each of a set of text queries, exactly.

Terms are runs of letters, digits and other non-ASCII characters, with A-Z in
lower case. A document's score adds up impacts of the query's terms: a term
weighs more the fewer documents hold it, and counts more the more often it
occurs, less so in long documents.

Each Spark task searches its own documents by NRA, an algorithm without random
access: every term has a list of its documents by falling impact, and all lists
of a query are read in step. What was read bounds a document's score from below,
and the next impacts of the lists that it was not yet seen in bound it from
above. Reading goes on until no other document can come up with the best ones,
ties included, and their scores are final. The tasks' best documents then meet
in two small rankings, so nothing else is shuffled.

Counts cover all documents. Queries travel to the tasks in blocks of bounded
size, and every block meets all documents.

NULL texts have no terms, so they are never found and find nothing. Every row of
the documents is one document; repeated rows of the queries count once, and
queries that share an id are ranked one by one. Empty tables give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text_arrays import TextSlice, Words, find_words, text_slices, word_hashes

BLOCK_BYTES = 8 << 20
"""Text of queries that tasks hold at once."""
PART_BYTES = 2 << 20
GROUP_BYTES = 24 << 20
"""Text of documents, about, whose lists are read together."""
FIRST_DEPTH = 64
"""Postings read of each list in the first step; every step reads as many again as all before."""
_TERM = np.full(256, 32, dtype=np.uint8)
_TERM[128:] = np.arange(128, 256)
for _first, _last in ("09", "AZ", "az"):
    _TERM[ord(_first) : ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)


def find_terms(part: TextSlice) -> tuple[Words, np.ndarray]:
    """Places and hashes of all terms of a slice."""
    plain = TextSlice(part.first, _TERM[part.data], part.offsets)
    terms = find_words(plain)
    return terms, word_hashes(plain, terms)


def _known_terms(part: TextSlice, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms per text; and text, term and occurrences of each pair with a term of the vocabulary."""
    terms, hashes = find_terms(part)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    hit = np.flatnonzero(vocabulary[at] == hashes)
    text = np.searchsorted(terms.first_word, hit, side="right") - 1
    pairs, n = np.unique(text * len(vocabulary) + at[hit], return_counts=True)
    return terms.per_text, pairs // len(vocabulary), pairs % len(vocabulary), n


def count_documents(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for each term of the vocabulary the documents that hold it."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        held, filled, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for part in text_slices(batch.column("text"), PART_BYTES):
                sizes, _, term, _ = _known_terms(part, vocabulary)
                held += np.bincount(term, minlength=len(vocabulary))
                filled, total = filled + int((sizes > 0).sum()), total + int(sizes.sum())
        found = np.flatnonzero(held)
        yield pa.record_batch({"term": np.append(found, [-1, -2]), "n": np.append(held[found], [filled, total])})

    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(sums.column("term").to_pylist(), sums.column("n").to_pylist(), strict=True))
    return counts.pop(-1, 0), counts.pop(-2, 0), np.array([counts.get(t, 0) for t in range(len(vocabulary))], np.int64)


class ImpactLists:
    """For each term, the documents that hold it by falling impact."""

    def __init__(self, text: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int, texts: int):
        order = np.lexsort((-impact, term))
        self.text, self.impact, self.texts = text[order], impact[order], texts
        self.first = np.searchsorted(term[order], np.arange(terms + 1))

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Texts that may be among the ``k`` best with a score of ``least`` or more, ties included, and their final scores."""
        low, size = self.first[terms], self.first[terms + 1] - self.first[terms]
        some = size > 0
        low, size, repeats = low[some], size[some], repeats[some]
        depth = FIRST_DEPTH
        while True:
            read = np.minimum(size, depth)
            at = np.repeat(low + read - np.cumsum(read), read) + np.arange(read.sum())
            texts = self.text[at]
            # The next impact of each list; 0 at its end.
            ahead = np.where(read < size, repeats * self.impact[np.minimum(low + read, len(self.impact) - 1)], 0)
            lower = np.bincount(texts, np.repeat(repeats, read) * self.impact[at], self.texts)
            upper = lower + ahead.sum() - np.bincount(texts, np.repeat(ahead, read), self.texts)
            limit = max(least, np.partition(lower, -k)[-k] if self.texts > k else 0)
            possible = np.flatnonzero(upper >= limit)
            if (lower[possible] == upper[possible]).all():
                return possible, lower[possible].astype(np.int64)
            depth *= 2


def _query_terms(queries: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """All different terms, sorted, and for each query its terms' numbers there, with repeats."""
    found = []
    for part in text_slices(queries.column("text")):
        terms, hashes = find_terms(part)
        found += [hashes[a:b] for a, b in zip(terms.first_word[:-1], terms.first_word[1:], strict=True)]
    vocabulary = np.unique(np.concatenate(found))
    return vocabulary, [np.searchsorted(vocabulary, f) for f in found]


def _search_block(docs: DataFrame, queries: pa.Table, k: int) -> DataFrame | None:
    """The best documents of every task for the queries of one block: ``query``, ``doc_id`` and ``score``."""
    vocabulary, query_terms = _query_terms(queries)
    if not len(vocabulary):
        return None
    filled, total, held = count_documents(docs, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    asked = [np.unique(t, return_counts=True) for t in query_terms]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights, asked))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, asked = shared.value
        # Per query, the best scores so far and their documents; a NULL id sorts last.
        best = [[] for _ in asked]
        waiting, ids, size = [], [], 0

        def read_lists() -> None:
            text, term, impact = (np.concatenate(column) for column in zip(*waiting, strict=True))
            lists = ImpactLists(text, term, impact, len(vocabulary), len(ids))
            for query, (terms, repeats) in enumerate(asked):
                least = -best[query][-1][0] if len(best[query]) == k else 1
                found = zip(*(x.tolist() for x in lists.best(terms, repeats, k, least)), strict=True)
                rows = best[query] + [(-score, ids[t] is None, ids[t] or 0) for t, score in found]
                best[query] = sorted(rows)[:k]
            waiting.clear()
            ids.clear()

        for batch in batches:
            for part in text_slices(batch.column("text"), PART_BYTES):
                sizes, text, term, n = _known_terms(part, vocabulary)
                length = 75 + 25 * sizes * filled // max(1, total)
                impact = weights[term] * (1_000_000_000 * n // (1000 * n + 12 * length[text]))
                useful = impact > 0
                waiting.append((text[useful] + len(ids), term[useful], impact[useful]))
                ids += batch.column("doc_id").slice(part.first, part.count).to_pylist()
                size += len(part.data)
                if size >= GROUP_BYTES:
                    read_lists()
                    size = 0
        if waiting:
            read_lists()
        rows = [(query, None if missing else doc_id, -score) for query, found in enumerate(best) for score, missing, doc_id in found]
        if rows:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["query", "doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(search, "query long, doc_id long, score long")
    item_ids = F.broadcast(docs.sparkSession.createDataFrame(list(enumerate(queries.column("item_id").to_pylist())), "query long, item_id long"))
    by_score = [F.desc("score"), F.col("doc_id").asc_nulls_last()]
    # Many tasks meet in up to 64 parts of each query first, and the best of those in one.
    part = Window.partitionBy("query", "part").orderBy(*by_score)
    found = found.withColumn("part", F.spark_partition_id() % 64).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*by_score))).where(F.col("rank") <= k)
    return found.join(item_ids, "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query (item_id, text), its ``k`` best documents with a score above 0: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Equal scores go by ascending ``doc_id``.
    """
    queries = queries.select("item_id", "text").where("text is not null").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        if chosen.num_rows and (some := _search_block(docs, chosen, k)) is not None:
            found = found.unionByName(some)
    return found
