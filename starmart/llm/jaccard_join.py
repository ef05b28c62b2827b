"""Joining texts by the Jaccard similarity of their word shingles.

A text's shingles are hashed into a sketch of many words: each shingle is
XORed into one of them. Two sets then differ in at most as many sketch words as
there are shingles in one set only. Similar sets of a size band differ in few
shingles, so with one sketch word more than that, some word is equal in both.
Texts that share a sketch word are compared exactly.

Texts with the same set count as one node. Nodes that share sketch words meet
in cells, where a text is compared with all members at once and no pair is
written out. A cell with very many members is split into blocks, and each two
blocks meet in a cell of their own, so no task grows with a group of copies.
Links found become connected components.

Sketch words with fewer than two shingles are left out, as they would bring
unrelated texts together. Short sketches are drawn several times over, so that
the chance to miss a link for it stays under one in ten million. Large sketches
have many equal words where one would do, so a hash picks about ``PICKED`` of
them, the same ones in every text; that leaves the same chance.

Small sets have too few sketch words for that. They are joined without a miss,
by pairs of their shingles: two similar sets have at least two shingles in
common among the first few of each, in the order of their hashes.

A text without words has an empty set and links with nothing; a shorter text
than a shingle is one shingle. Repeated rows and rows that share an id are
nodes by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.task_groups import group_edges, row_groups
from starmart.llm.text_arrays import TextSlice, find_words, mixed, shingle_hashes, text_slices, word_hashes
from starmart.sources.storage import fresh_folder

BAND = 1.6
"""Ratio of the largest to the smallest set size of a band."""
CELL = 2000
"""Nodes that are compared in one cell; more are split into blocks."""
PICKED = 48
"""Sketch words that are joined, on average. At the least similarity a third of them is equal."""
SMALL = 24
"""Shingles of the largest set that is joined by pairs of shingles."""


def shingle_sets(part: TextSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and where each text's begin."""
    words = find_words(part)
    hashes, at = shingle_hashes(word_hashes(part, words), words.first_word, width)
    text_of = np.searchsorted(words.first_word, at, side="right") - 1
    order = np.lexsort((hashes, text_of))
    hashes, text_of = hashes[order], text_of[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    hashes, text_of = hashes[new], text_of[new]
    return hashes, np.searchsorted(text_of, np.arange(part.count + 1))


def set_nodes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each set; equal sets have the same."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes))))
    return mixed(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _bands(sizes: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(sizes, 1) + 1e-9) / np.log(BAND)).astype(np.int64)


def _largest(bands: np.ndarray) -> np.ndarray:
    return np.ceil(BAND ** (bands + 1.0) + 1e-6)


def pair_keys(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Join keys of small sets, and of those that a small set can link to, and the text each belongs to.

    A set of n shingles shares at least ``percent`` hundredths of them with any
    it links to. So the first two in common are among its first
    n (100 - percent) / 100 + 2. ``percent`` has to be above 50.
    """
    sizes = np.diff(first)
    # Smaller sets link only with equal ones, which are one node.
    texts = np.flatnonzero((sizes * (100 - percent) >= percent) & (sizes * percent <= 100 * SMALL))
    leading = np.minimum(sizes[texts] * (100 - percent) // 100 + 2, sizes[texts])
    keys, owners = [], []
    for j in range(1, leading.max(initial=0)):
        inside = texts[leading > j]
        second = mixed(hashes[first[inside] + j] ^ np.uint64(0x5BD1E995))
        for i in range(j):
            keys.append(mixed(hashes[first[inside] + i] + second))
            owners.append(inside)
    return keys, owners


def sketch_keys(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys, and the text each belongs to: pairs of shingles for small sets, sketch words for larger ones.

    A set also takes part in the next band if a larger set there can link to it.
    """
    sizes = np.diff(first)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    own = _bands(sizes)
    keys, texts = pair_keys(hashes, first, percent)
    for step in (0, 1):
        bands = own + step
        takes_part = (sizes > SMALL) & ((step == 0) | (_bands(sizes * 100 / percent + 1e-6) > own))
        # Sets of a and b elements link only if they differ in at most (a + b) (100 - p) / (100 + p).
        words = (2 * _largest(bands) * (100 - percent) // (100 + percent)).astype(np.int64) + 1
        takes_part &= words > 1
        for draw in range(4):
            drawn = takes_part & (words < (1 << 62 if draw == 0 else 32 if draw == 1 else 12))
            inside = drawn[text_of]
            if not inside.any():
                continue
            values, owner = hashes[inside], text_of[inside]
            spread = mixed(values + np.uint64(draw + 1)) >> np.uint64(32)
            place = ((spread * words[owner].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            start = np.concatenate(([0], np.cumsum(np.where(drawn, words, 0))))
            cells = start[owner] + place
            order = np.argsort(cells, kind="stable")
            edges = group_edges(cells[order])
            full = np.flatnonzero(np.diff(edges) >= 2)
            xored = np.bitwise_xor.reduceat(mixed(values[order] ^ np.uint64(0x5BD1E995)), edges[:-1])[full]
            text = owner[order][edges[:-1]][full]
            word = place[order][edges[:-1]][full].astype(np.uint64)
            key = mixed(xored ^ mixed(word * np.uint64(1 << 16) + bands[text].astype(np.uint64) * np.uint64(8) + np.uint64(draw)))
            picked = (key >> np.uint64(32)) * words[text].astype(np.uint64) < np.uint64(PICKED << 32)
            keys.append(key[picked])
            texts.append(text[picked])
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    texts_all = np.concatenate(texts)
    order = np.argsort(texts_all, kind="stable")
    return np.concatenate(keys)[order].view(np.int64), texts_all[order]


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def local_links(values: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of the first set of its component, by exact comparison.

    A set is compared at once with all that no component has reached yet.
    """
    sizes = np.diff(first)
    root = np.arange(len(sizes))
    _, ids = np.unique(values, return_inverse=True)
    marked = np.zeros(ids.max(initial=0) + 1, dtype=np.int32)
    open_sets = np.arange(len(sizes))
    open_ids, open_first = ids, first
    reached = np.zeros(len(sizes), dtype=bool)
    for seed in range(len(sizes)):
        if reached[seed]:
            continue
        reached[seed] = True
        queue = [seed]
        while queue:
            at = queue.pop()
            if open_sets.size > 2 * (~reached[open_sets]).sum() + 8:
                left = ~reached[open_sets]
                keep = np.repeat(left, np.diff(open_first))
                open_first = np.concatenate(([0], np.cumsum(np.diff(open_first)[left])))
                open_sets, open_ids = open_sets[left], open_ids[keep]
            if not open_sets.size:
                break
            mine = ids[first[at] : first[at + 1]]
            marked[mine] = 1
            common = np.add.reduceat(marked[open_ids], open_first[:-1])
            marked[mine] = 0
            linked = 100 * common >= percent * (sizes[at] + sizes[open_sets] - common)
            for other in open_sets[linked & ~reached[open_sets]].tolist():
                reached[other] = True
                root[other] = seed
                queue.append(other)
    return root


def _meeting_cells(keyed: DataFrame) -> DataFrame:
    """Which nodes are to be compared: ``cell`` and ``node``, for nodes that share keys.

    The least node of a key names its cell; cells whose least nodes share keys
    join into one, so that a group of copies meets once and not for each key.
    """
    rows = keyed.select("node", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.min("node").alias("home"), F.max("node").alias("last")).where("home <> last").select("key", "home")
    homes = rows.join(shared, "key").select("home", "node").distinct()
    folder = fresh_folder(keyed.sparkSession, "homes")
    homes.write.parquet(folder)
    homes = keyed.sparkSession.read.parquet(folder)
    moved = homes.groupBy("node").agg(F.min("home").alias("cell"))
    return homes.join(moved.withColumnRenamed("node", "home"), "home").select("cell", "node").distinct()


def _row_key() -> Column:
    """A number for each pair of id and text, of which either may be NULL."""
    return F.xxhash64("doc_id", "text")


def _linked_rows(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each row's ``doc_id``, ``row_key`` and ``n_shingles``, with the ``root`` and least id of its component, if it has words."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", _row_key().alias("row_key"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                hashes, first = shingle_sets(part, width)
                keys, owner = sketch_keys(hashes, first, percent)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(part.first, part.count),
                    "row_key": batch.column("row_key").slice(part.first, part.count),
                    "n_shingles": np.diff(first).astype(np.int64),
                    "node": set_nodes(hashes, first),
                    "keys": _lists(keys, np.searchsorted(owner, np.arange(part.count + 1))),
                })

    folder = fresh_folder(spark, "sketches")
    texts.mapInArrow(sketch, "doc_id long, row_key long, n_shingles long, node long, keys array<long>").write.parquet(folder)
    sketched = spark.read.parquet(folder)
    nodes = sketched.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least_id"), F.min("row_key").alias("row_key"))
    cells_folder = fresh_folder(spark, "cells")
    _meeting_cells(sketched.where("n_shingles > 0")).write.parquet(cells_folder)
    cells = spark.read.parquet(cells_folder)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                hashes, first = shingle_sets(part, width)
                yield pa.record_batch({"node": set_nodes(hashes, first), "shingles": _lists(hashes.view(np.int64), first)})

    wanted = cells.select("node").distinct().join(nodes, "node").select("row_key")
    found = texts.join(wanted, "row_key", "left_semi").mapInArrow(sets, "node long, shingles array<long>")
    blocks = cells.groupBy("cell").agg(F.ceil(F.count("*") / CELL).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("cell", F.least("mine", other), F.greatest("mine", other)))
    dealt = cells.join(blocks, "cell").withColumn("mine", mine).select("node", F.explode(pairs).alias("cell"))
    members = dealt.join(found, "node").repartition("cell").sortWithinPartitions("cell", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in row_groups(batches, "cell"):
            table = table.combine_chunks()
            node = table.column("node").to_numpy()
            lists = table.column("shingles").combine_chunks()
            lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
            values, first = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy()))).astype(np.int64)
            edges = group_edges(table.column("cell").to_numpy())
            a, b = [], []
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if end - start > 1:
                    root = local_links(values[first[start] : first[end]], first[start : end + 1] - first[start], percent)
                    linked = np.flatnonzero(root != np.arange(end - start))
                    a.append(node[start + linked])
                    b.append(node[start + root[linked]])
            if a:
                yield pa.record_batch({"a": np.concatenate(a), "b": np.concatenate(b)})

    roots = connected_components(members.select("cell", "node", "shingles").mapInArrow(compare, "a long, b long"))
    rooted = nodes.drop("row_key").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    by_node = rooted.join(smallest, "root").select("node", "root", "component_id")
    return sketched.select("doc_id", "row_key", "n_shingles", "node").join(by_node, "node", "left").drop("node")


def similar_components(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Each document's number of shingles and the smallest ``doc_id`` that links lead to.

    Two documents link when the sets of their ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths.
    """
    empty = F.col("n_shingles") == 0
    return _linked_rows(docs, width, percent).select(
        "doc_id", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component one row stays, with the smallest id.

    Texts without words stay too, but of rows that repeat both id and text only one.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = _linked_rows(docs, width, percent).groupBy(F.coalesce("root", "row_key")).agg(first.alias("row_key")).select("row_key")
    others = [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns if name.lower() not in ("doc_id", "text")]
    tie = F.xxhash64(F.to_json(F.struct(*others))) if others else F.lit(0)
    rows = docs.select(F.struct("*").alias("row"), _row_key().alias("row_key"), tie.alias("tie"))
    return rows.join(kept, "row_key", "left_semi").groupBy("row_key").agg(F.min_by("row", "tie").alias("row")).select("row.*")
