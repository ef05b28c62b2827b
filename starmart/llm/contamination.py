"""Finding test items of a benchmark in training texts.

Words are compared in lower case and without punctuation. Rare word n-grams of
the items are seeds: the n-grams are counted in all training texts, and each
short stretch of an item keeps those of its n-grams that occur but bring the
fewest meetings of texts and items. So common phrases are no seeds, and an edited
copy is met wherever it kept a few words in a row. Where a text holds seeds, the
passage around them is aligned with the item by Smith-Waterman, word by word,
which forgives changed, added and missing words. The score is the alignment's
share of a perfect copy's.

The benchmark travels to the tasks in blocks of bounded size, and every block
meets all texts. NULL texts and items count as empty and match nothing. An item
shorter than a seed matches only texts that consist of it, as one or two words
in a row are no sign of a copy. Repeated rows are reported alike. Empty tables
give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_arrays import find_words, shingle_hashes, text_slices, without_marks, word_hashes

SEED_WORDS = 3
STRETCH = 6
"""Beginnings of n-grams in a row of which ``STRETCH_SEEDS`` become seeds."""
STRETCH_SEEDS = 3
LEAST_SCORE = 0.5
BLOCK_BYTES = 32 << 20
"""Text of benchmark items that tasks hold at once."""
ALIGNED_WORDS = 1 << 19
"""Words of passages, about, that are aligned at once."""


def _hashed(column: pa.Array):
    """For each slice: its first row, number of texts, word hashes and bounds, and n-gram hashes with their first words."""
    for part in text_slices(column):
        plain = without_marks(part)
        words = find_words(plain)
        hashes = word_hashes(plain, words)
        yield part, words.first_word, hashes, *shingle_hashes(hashes, words.first_word, SEED_WORDS)


def _found_in(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in a sorted table, and where."""
    if not len(table):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    hit = np.flatnonzero(table[at] == values)
    return hit, at[hit]


def alignment_score(passage: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Best local alignment of two word sequences: 2 for an equal word, -1 for a changed, added or missing one.

    Of two matrices, each row of the one is aligned with the same row of the other.
    """
    steps = np.arange(passage.shape[-1] + 1)
    row = np.zeros((*passage.shape[:-1], len(steps)), dtype=np.int64)
    best = row.max(axis=-1)
    for word in np.moveaxis(item, -1, 0):
        here = np.maximum(row - 1, 0)
        here[..., 1:] = np.maximum(here[..., 1:], row[..., :-1] + np.where(passage == word[..., None], 2, -1))
        row = np.maximum.accumulate(here + steps, axis=-1) - steps
        best = np.maximum(best, row.max(axis=-1))
    return best


def _rows(values: np.ndarray, low: np.ndarray, high: np.ndarray, filler: int) -> np.ndarray:
    """The ranges [low, high) of the values as rows of a matrix, filled up at their ends."""
    at = low[:, None] + np.arange((high - low).max())
    return np.where(at < high[:, None], values[np.minimum(at, len(values) - 1)], np.uint64(filler))


def count_grams(texts: DataFrame, grams: np.ndarray) -> np.ndarray:
    """How often each n-gram of a sorted list occurs in all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(grams)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = shared.value
        found = np.zeros(len(grams), np.int64)
        for batch in batches:
            for *_, hashes, _ in _hashed(batch.column("text")):
                found += np.bincount(_found_in(hashes, grams)[1], minlength=len(grams))
        seen = np.flatnonzero(found)
        yield pa.record_batch({"gram": seen, "n": found[seen]})

    sums = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(grams), np.int64)
    counts[sums.column("gram").to_numpy()] = sums.column("n").to_numpy()
    return counts


def rare_seeds(first_word: np.ndarray, grams: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which n-grams of the items become seeds, given how often each occurs in the texts."""
    _, kind, items = np.unique(grams, return_inverse=True, return_counts=True)
    meetings = count * items[kind]
    item = np.searchsorted(first_word, start, side="right") - 1
    place = start - first_word[item]
    occurring = np.flatnonzero(count)
    order = occurring[np.lexsort((place[occurring], meetings[occurring], place[occurring] // STRETCH, item[occurring]))]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (item[order][1:] != item[order][:-1]) | (place[order][1:] // STRETCH != place[order][:-1] // STRETCH)
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return np.sort(order[rank < STRETCH_SEEDS])


def _seeds(first_word: np.ndarray, grams: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The seeds of all items, sorted: hash, item, and its first and last place in the item."""
    item = np.searchsorted(first_word, start, side="right") - 1
    order = np.lexsort((start, item, grams))
    grams, item, place = grams[order], item[order], (start - first_word[item])[order]
    head = np.ones(len(order), dtype=bool)
    head[1:] = (grams[1:] != grams[:-1]) | (item[1:] != item[:-1])
    head = np.flatnonzero(head)
    return grams[head], item[head], place[head], place[np.append(head[1:], len(order)) - 1] if len(order) else place


def _block_matches(texts: DataFrame, items: pa.Table, least_score: float) -> DataFrame:
    """Matches of all texts with the items of one block."""
    parts = list(_hashed(items.column("text").combine_chunks()))
    words, grams, starts, first = [], [], [], [np.zeros(1, np.int64)]
    for _, first_word, hashes, found, start in parts:
        base = first[-1][-1]
        words.append(hashes)
        grams.append(found)
        starts.append(start + base)
        first.append(first_word[1:] + base)
    words, grams, starts, first_word = (np.concatenate(x) for x in (words, grams, starts, first))
    kinds, kind = np.unique(grams, return_inverse=True)
    chosen = rare_seeds(first_word, grams, starts, count_grams(texts, kinds)[kind])
    grams, starts = grams[chosen], starts[chosen]
    shared = texts.sparkSession.sparkContext.broadcast((*_seeds(first_word, grams, starts), words, first_word, items.column("item_id").to_numpy()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed, seed_item, seed_place, seed_last, item_words, item_first, item_id = shared.value
        for batch in batches:
            for part, text_first, hashes, found, start in _hashed(batch.column("text")):
                hit, at = _found_in(found, seed)
                if not len(hit):
                    continue
                # A seed may belong to several items; they stand side by side.
                copies = np.searchsorted(seed, seed[at], side="right") - at
                hit = np.repeat(hit, copies)
                at = np.repeat(at, copies) + np.arange(len(hit)) - np.repeat(np.cumsum(copies) - copies, copies)
                text = np.searchsorted(text_first, start[hit], side="right") - 1
                item, size = seed_item[at], np.diff(item_first)[seed_item[at]]
                begin = start[hit] - seed_place[at]
                # Seeds of one copy point to nearly the same beginning; one alignment serves all that do.
                spot = begin // np.maximum(size, 8)
                order = np.lexsort((spot, item, text))
                text, item, size, spot = text[order], item[order], size[order], spot[order]
                head = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (spot[1:] != spot[:-1])))
                text, item, size = text[head], item[head], size[head]
                # A copy with more added words than this scores too little.
                slack = np.ceil(2 * size * (1 - least_score)).astype(np.int64)
                low = np.maximum(text_first[text], np.minimum.reduceat((start[hit] - seed_last[at])[order], head) - slack)
                high = np.minimum(text_first[text + 1], np.maximum.reduceat(begin[order], head) + size + slack)
                score = np.zeros(len(head))
                by_size = np.argsort(size, kind="stable")
                done = 0
                while done < len(head):
                    some = by_size[done : done + max(1, ALIGNED_WORDS // (8 * int(size[by_size[done]])))]
                    some = some[size[some] <= 2 * size[some[0]]]
                    done += len(some)
                    items_here = _rows(item_words, item_first[item[some]], item_first[item[some] + 1], 1)
                    score[some] = alignment_score(_rows(hashes, low[some], high[some], 0), items_here) / (2 * size[some])
                good = np.flatnonzero(score >= least_score)
                if len(good):
                    pairs = np.flatnonzero(np.append(True, (text[good][1:] != text[good][:-1]) | (item[good][1:] != item[good][:-1])))
                    rows = pa.array(part.first + text[good][pairs], pa.int64())
                    yield pa.record_batch({
                        "doc_id": batch.column("doc_id").take(rows), "text_key": batch.column("text_key").take(rows),
                        "item_id": pa.array(item_id[item[good][pairs]], pa.int64()), "score": np.maximum.reduceat(score[good], pairs),
                    })

    return texts.mapInArrow(align, "doc_id long, text_key long, item_id long, score double")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Texts that hold a benchmark item, exactly or edited: ``doc_id``, ``text_key``, ``item_id`` and ``score`` up to 1."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    matches = texts.sparkSession.createDataFrame([], "doc_id long, text_key long, item_id long, score double")
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        if chosen.num_rows:
            matches = matches.unionByName(_block_matches(texts, chosen, least_score))
    return matches


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    found = find_benchmark_items(docs, benchmark).select("text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    return rows.join(found, "text_key", "left_anti").select("row.*")
