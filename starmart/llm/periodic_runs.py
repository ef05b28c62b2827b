"""Finding stretches of words that repeat with a fixed period, and keeping one period of each.

A run is a stretch whose words equal those one period before, that no
neighbouring word extends. Runs are found with suffix trees: Ukkonen trees of
the words and of their reversal answer how far two places agree to the right
and to the left, as the depth of the lowest common ancestor of two leaves. A
tour of the tree lists the leaves with the least depth between neighbours, so
that depth is a range minimum, read from a table in constant time. Every run
repeats a Lyndon word, which is the longest one at its place under the order of
words or the inverse order. So these two candidates per place, extended in both
directions, give all runs.

Most stretches of a text cannot hold a run and get no tree: in a run with at
least four periods, every three words but the first ones stand one period
earlier, too, so it lies in a stretch of such places that is long compared with
the distance. Everything happens within one text, so tasks need no shuffle and
memory for their longest text only.

A NULL text counts as empty and has no runs. Repeated rows are treated alike. An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_arrays import TextSlice, Words, find_words, mixed, prefix_hashes, range_hashes, shingle_hashes, text_slices

PART_BYTES = 1 << 20
LEAST_PERIODS = 4
LEAST_WORDS = 6
GRAM = 3


def suffix_tree(symbols: list[int], count: int) -> tuple[list[int], list[int], dict[int, int]]:
    """Ukkonen's tree of a text that closes with its only 0; symbols are below ``count``.

    Returns where each node's edge starts and ends in the text, and the
    children, by ``node * count + symbol``. Node 0 is the root.
    """
    size = len(symbols)
    starts, ends, links = [0], [0], [0]
    children: dict[int, int] = {}
    node = length = edge = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * count + symbols[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(starts)
                starts.append(i)
                ends.append(size)
                links.append(0)
                if unlinked:
                    links[unlinked] = node
                    unlinked = 0
            else:
                begin = starts[child]
                span = min(ends[child], i + 1) - begin
                if length >= span:
                    node, length, edge = child, length - span, edge + span
                    continue
                if symbols[begin + length] == symbol:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                inner = len(starts)
                children[key] = inner
                children[inner * count + symbols[begin + length]] = child
                children[inner * count + symbol] = inner + 1
                starts += (begin, i)
                ends += (begin + length, size)
                links += (0, 0)
                starts[child] = begin + length
                if unlinked:
                    links[unlinked] = inner
                unlinked = inner
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return starts, ends, children


def leaf_tour(starts: list[int], ends: list[int], children: dict[int, int], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in the order of the tree's leaves, and the least depth on the tour between each and the one before."""
    keys = np.fromiter(children.keys(), np.int64, len(children))
    order = np.argsort(keys)
    below = np.fromiter(children.values(), np.int64, len(children))[order].tolist()
    first = np.searchsorted(keys[order] // count, np.arange(len(starts) + 1)).tolist()
    suffixes, depths = [], []
    stack, least = [(0, 0, 0)], 0
    while stack:
        node, depth, returned = stack.pop()
        if returned:
            least = depth
        low, high = first[node], first[node + 1]
        if low == high and node:
            suffixes.append(starts[node] - depth)
            depths.append(least)
            continue
        depth += ends[node] - starts[node]
        stack.extend([(child, depth, 1) for child in below[high - 1 : low : -1]])
        stack.append((below[low], depth, 0))
    return np.array(suffixes), np.array(depths)


class CommonPrefixes:
    """How far the texts from two places on agree, in constant time for each pair."""

    def __init__(self, symbols: np.ndarray):
        count = int(symbols.max()) + 1
        suffixes, depths = leaf_tour(*suffix_tree(symbols.tolist(), count), count)
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [depths.astype(np.int32)]
        while 2 ** len(self.least) < len(depths):
            last, step = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        ranks = np.sort(np.stack((self.rank[one], self.rank[two])), axis=0)
        low, high = ranks[0] + 1, ranks[1] + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            some = level == k
            found[some] = np.minimum(self.least[k][low[some]], self.least[k][high[some] - 2**k])
        return found


def longest_lyndon_words(rank: list[int]) -> tuple[list[int], list[int]]:
    """For each place, the length of the longest Lyndon word there, under the order of words and its inverse.

    The end of the text comes before all words in the first order, and after
    them in the inverse one. There, a word that only the end bounds would have to
    include it, and counts as longer than the text.
    """
    size = len(rank)
    both = []
    for sign in (1, -1):
        lengths, open_places = [0] * size, []
        for i, value in enumerate(rank):
            while open_places and sign * rank[open_places[-1]] > sign * value:
                start = open_places.pop()
                lengths[start] = i - start
            open_places.append(i)
        for start in open_places:
            lengths[start] = size - start if sign > 0 else size + 1
        both.append(lengths)
    return both[0], both[1]


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs in a sequence of words (any numbers), as rows of start, length and period, by start and period."""
    size = len(words)
    symbols = np.unique(words, return_inverse=True)[1] + 1
    ahead = CommonPrefixes(np.append(symbols, 0))
    behind = CommonPrefixes(np.append(symbols[::-1], 0))
    period = np.concatenate(longest_lyndon_words(ahead.rank[:-1].tolist()))
    at = np.tile(np.arange(size), 2)
    some = period * LEAST_PERIODS <= size
    at, period = at[some], period[some]
    length = period + ahead(at, at + period)
    left = behind(size - at, size - at - period)
    runs = np.column_stack((at - left, length + left, period))
    return np.unique(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)], axis=0)


def run_regions(hashes: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """Ranges of words, within single texts, outside of which there is no run."""
    none = np.zeros((0, 2), np.int64)
    if len(hashes) < LEAST_WORDS:
        return none
    grams, at = shingle_hashes(hashes, first_word, GRAM)
    text = np.searchsorted(first_word, at, side="right") - 1
    keys = grams ^ mixed(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    place, distance = at[order[again + 1]], at[order[again + 1]] - at[order[again]]
    order = np.argsort(place)
    place, distance, text = place[order], distance[order], np.searchsorted(first_word, place[order], side="right") - 1
    while len(place):
        # A run with period q repeats in at least 3 * q - 2 places in a row, each at most q words after an equal one.
        head = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1] + 1) | (text[1:] != text[:-1]))))
        length = np.diff(np.append(head, len(place)))
        longest = (length + GRAM - 1) // (LEAST_PERIODS - 1)
        near = distance <= np.repeat(longest, length)
        if near.all():
            break
        place, distance, text = place[near], distance[near], text[near]
    if not len(place):
        return none
    low = np.maximum(first_word[text[head]], place[head] - longest)
    high = np.minimum(first_word[text[head] + 1], place[head] + length - 1 + GRAM)
    # Regions that overlap become one, so that none cuts a run of another. A long one may begin before its neighbours to the left.
    low = np.minimum.accumulate(low[::-1])[::-1]
    new = np.flatnonzero(np.concatenate(([True], low[1:] >= np.maximum.accumulate(high)[:-1])))
    return np.column_stack((low[new], np.maximum.reduceat(high, new)))


def text_runs(part: TextSlice, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All runs of a slice's texts: the text's number, and rows of start, length and period within the text."""
    hashes = range_hashes(prefix_hashes(part.data), words.starts, words.ends)
    texts, runs = [np.zeros(0, np.int64)], [np.zeros((0, 3), np.int64)]
    for low, high in run_regions(hashes, words.first_word):
        found = find_runs(hashes[low:high])
        text = int(np.searchsorted(words.first_word, low, side="right")) - 1
        texts.append(np.full(len(found), text))
        runs.append(found + np.array([low - words.first_word[text], 0, 0]))
    return np.concatenate(texts), np.concatenate(runs)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each document with its ``runs`` (start and length in words, and period) and its ``text`` without their repetitions.

    Of every run, the words after its first period go. The rest is joined by
    single spaces.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), PART_BYTES):
                found = find_words(part)
                text_of, runs = text_runs(part, found)
                edges = np.searchsorted(text_of, np.arange(part.count + 1))
                data, kept = part.data.tobytes(), []
                for text in range(part.count):
                    words = data[part.offsets[text] : part.offsets[text + 1]].split()
                    if edges[text] < edges[text + 1]:
                        keep = np.ones(len(words), bool)
                        for start, length, period in runs[edges[text] : edges[text + 1]].tolist():
                            keep[start + period : start + length] = False
                        words = [words[i] for i in np.flatnonzero(keep).tolist()]
                    kept.append(b" ".join(words))
                fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], ["start", "length", "period"])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(part.first, part.count), "text": pa.array(kept, pa.binary()).cast(pa.string()),
                    "runs": pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), fields),
                })

    runs = "array<struct<start:long,length:long,period:long>>"
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id long, text string, runs {runs}")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, the number of runs, the one with most periods, and digests of all runs and of the text without repetitions."""
    # Products compare length / period exactly; the first of equal ones stays.
    most = F.expr("""aggregate(runs, cast(null as struct<start:long,length:long,period:long>),
        (best, r) -> if(best is null or r.length * best.period > best.length * r.period, r, best))""")
    lines = F.array_join(F.expr("transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"), "")
    return collapse_runs(docs).select("*", most.alias("most")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
