"""Removing long byte strings that occur more than once in a corpus.

Every window of 400 bytes is filed under its least 32-byte hash; equal windows
share it. Consecutive windows with the same one form a context, so a text falls
into few contexts, and only contexts that share their hash with another need to
be compared. Those go through a run-length index: tasks build the suffix array
of their contexts, take the runs of its Burrows-Wheeler transform, and sample
the match with the neighbouring suffix at both ends of every run. Inside a run
the match shrinks by one with every byte, so streaming over the text with only
the samples at hand gives the longest match at each place. Where it reaches 400
bytes, the bytes are marked.

Equal contexts are counted first and indexed once, so copies cost little. A
hash with more bytes of contexts than an index may hold (the edges of a passage that a
third of all texts share) does not go to one task: its windows are hashed and
counted by a shuffle, exactly. So no task needs more memory than for its longest
text and one index, whose size is bounded in bytes.

Matches never cross texts. A NULL text counts as empty. Repeated rows are
copies of each other and lose their repeated strings like any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.task_groups import byte_groups, byte_slices
from starmart.llm.text_arrays import TextSlice, mixed, prefix_hashes, range_hashes, text_slices
from starmart.sources.storage import fresh_folder

GRAM = 32
INDEX_BYTES = 512 << 10
"""Bytes of contexts that share one index, unless those of one hash have more by themselves."""
MOST_INDEXED = 2 << 20
"""Bytes of different contexts under one hash that a task indexes; the windows of more are counted."""
PART_BYTES = 1 << 20
"""Bytes of texts whose windows a task files at once."""
LONGEST_CONTEXT = 4096
"""Windows in a context at most; a text that repeats itself for longer has several contexts with the same hash."""


def window_contexts(part: TextSlice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Contexts of a slice: text number, least hash, byte range within the slice, and whether the hash occurs twice.

    A context covers consecutive windows of ``length`` bytes with the same least
    hash of a gram. Only if that hash occurs twice can it repeat a window itself.
    """
    size = len(part.data)
    none = np.zeros(0, dtype=np.int64)
    if size < length:
        return none, none.view(np.uint64), none, none, none.astype(bool)
    sums = prefix_hashes(part.data)
    at = np.arange(size - GRAM + 1)
    grams = range_hashes(sums, at, at + GRAM)
    width = length - GRAM + 1
    padded = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(grams)] = grams
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = size - length + 1
    least = np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts])
    text_of = np.repeat(np.arange(part.count), np.diff(part.offsets))
    inside = text_of[:starts] == text_of[length - 1 :]
    change = np.ones(starts, dtype=bool)
    change[1:] = (least[1:] != least[:-1]) | (text_of[1:starts] != text_of[: starts - 1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(change)
    last = np.append(first[1:], starts) - 1
    keep = inside[first]
    first, last = first[keep], last[keep]
    pieces = (last - first) // LONGEST_CONTEXT + 1
    if (pieces > 1).any():
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first, last = np.repeat(first, pieces) + piece * LONGEST_CONTEXT, np.repeat(last, pieces)
        last = np.minimum(last, first + LONGEST_CONTEXT - 1)
    # In its block, every place of a context's least hash has no lesser one before it, or none after it.
    places = np.flatnonzero((grams == ahead[: len(grams)]) | (grams == behind[: len(grams)]))
    kinds, kind = np.unique(grams[places], return_inverse=True)
    filed = np.sort(kind * size + places)
    wanted = np.searchsorted(kinds, least[first]) * size
    twice = np.searchsorted(filed, wanted + last + width) - np.searchsorted(filed, wanted + first) > 1
    return text_of[first], least[first], first, last + length, twice


def suffix_order(symbols: np.ndarray, to_end: np.ndarray) -> np.ndarray:
    """The suffix array of texts that each close with a symbol 0, by prefix doubling.

    ``to_end`` has the distance to the closing symbol. Closing symbols differ
    from each other by their places, so no comparison runs into the next text.
    """
    size = len(symbols)
    depth = 7
    padded = np.concatenate((symbols.astype(np.int64), np.zeros(depth, np.int64)))
    key = np.zeros(size, dtype=np.int64)
    for k in range(depth):
        key = (key << 9) | np.where(to_end >= k, padded[k : k + size], 0)
    order = np.argsort(key, kind="stable")
    sorted_key = key[order]
    starts = np.ones(size + 1, dtype=bool)
    closed = to_end[order] < depth
    starts[1:-1] = (sorted_key[1:] != sorted_key[:-1]) | closed[1:] | closed[:-1]
    rank = np.empty(size, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts[:-1], np.arange(size), 0))
    while True:
        tied = np.flatnonzero(~(starts[:-1] & starts[1:]))
        if not len(tied):
            return order
        suffix = order[tied]
        pair = rank[suffix] * (size + 1) + rank[np.minimum(suffix + depth, size - 1)]
        again = np.argsort(pair, kind="stable")
        suffix, pair = suffix[again], pair[again]
        order[tied] = suffix
        fresh = np.ones(len(tied), dtype=bool)
        fresh[1:] = pair[1:] != pair[:-1]
        starts[tied] = fresh
        rank[suffix] = np.maximum.accumulate(np.where(fresh, tied, 0))
        depth *= 2


def repeated_windows(data: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """True at each byte of the texts ``data[first[i]:first[i + 1]]`` where a string of ``length`` starts that starts elsewhere too."""
    sizes = np.diff(first)
    count = len(sizes)
    text_of = np.repeat(np.arange(count), sizes)
    place = np.arange(len(data)) + text_of
    symbols = np.zeros(len(data) + count, dtype=np.int16)
    symbols[place] = data.astype(np.int16) + 1
    closing = first[1:] + np.arange(count)
    to_end = np.repeat(closing, sizes + 1) - np.arange(len(symbols))
    order = suffix_order(symbols, to_end)
    # The transform has the symbol before each suffix; closing symbols are all different, so they end runs.
    before = symbols[order - 1]
    borders = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0))
    left, right = order[borders], order[borders + 1]
    sums = prefix_hashes(symbols.astype(np.uint16))
    room = np.minimum(to_end[left], to_end[right])
    long_enough = room >= length
    left, right, room = left[long_enough], right[long_enough], room[long_enough]
    same = range_hashes(sums, left, left + length) == range_hashes(sums, right, right + length)
    left, right, room = left[same], right[same], room[same]
    low = np.full(len(left), length)
    while (low < room).any():
        middle = (low + room + 1) // 2
        equal = range_hashes(sums, left, left + middle) == range_hashes(sums, right, right + middle)
        low, room = np.where(equal, middle, low), np.where(equal, room, middle - 1)
    reach = np.zeros(len(symbols), dtype=np.int64)
    np.maximum.at(reach, left, left + low)
    np.maximum.at(reach, right, right + low)
    reach = np.maximum.accumulate(reach)
    return (reach - np.arange(len(symbols)) >= length)[place]


def _runs(starts: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Covered byte runs per text: text number, start and end within the text."""
    at = np.flatnonzero(starts)
    if not len(at):
        return at, at, at
    text = np.searchsorted(first, at, side="right") - 1
    new = np.ones(len(at), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (at[1:] > at[:-1] + length)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(at)) - 1
    return text[begin], at[begin] - first[text[begin]], at[end] + length - first[text[begin]]


def _context_bytes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table.column("bytes").cast(pa.large_binary()).combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    first = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[first[0] : first[-1]], first - first[0]


def _covered_runs(contexts: DataFrame, length: int) -> DataFrame:
    """Runs that the index finds in contexts (gram, context, bytes): ``start`` and ``end`` within the context.

    A context's hash stands for its bytes, so it also fixes the least hash it is filed under.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in byte_groups(batches, "gram", "bytes", INDEX_BYTES):
            data, first = _context_bytes(table)
            text, start, end = _runs(repeated_windows(data, first, length), first, length)
            if len(text):
                yield pa.record_batch({"context": table.column("context").to_numpy()[text], "start": start.astype(np.int32), "end": end.astype(np.int32)})

    ordered = contexts.repartition("gram").sortWithinPartitions("gram", "context")
    return ordered.mapInArrow(index, "context long, start int, end int")


def _counted_runs(contexts: DataFrame, length: int) -> DataFrame:
    """The same for contexts of very common hashes, by counting the hash of every window."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in byte_slices(batch, "bytes", INDEX_BYTES):
                table = pa.Table.from_batches([some])
                data, first = _context_bytes(table)
                at = np.arange(max(0, len(data) - length + 1))
                text = np.searchsorted(first, at, side="right") - 1
                inside = at + length <= first[text + 1]
                at, text = at[inside], text[inside]
                yield pa.record_batch({
                    "window": range_hashes(prefix_hashes(data), at, at + length).view(np.int64),
                    "context": table.column("context").to_numpy()[text], "start": (at - first[text]).astype(np.int32),
                })

    rows = contexts.mapInArrow(windows, "window long, context long, start int")
    repeated = rows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return rows.join(repeated, "window").select("context", "start", (F.col("start") + length).alias("end"))


def repeated_ranges(docs: DataFrame, length: int = 400) -> DataFrame:
    """Byte ranges to remove from each different text: ``text_key`` and ``ranges``, which may overlap.

    ``docs`` has ``doc_id`` and ``text``; the key is ``xxhash64(text)``.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where(F.octet_length("text") >= length)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), PART_BYTES):
                text, gram, first, end, twice = window_contexts(part, length)
                rows = pa.array(part.first + text)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(rows), "text_key": batch.column("text_key").take(rows),
                    "gram": gram.view(np.int64), "context": mixed(range_hashes(prefix_hashes(part.data), first, end)).view(np.int64),
                    "start": first - part.offsets[text], "end": end - part.offsets[text], "twice": twice,
                })

    folder = fresh_folder(spark, "contexts")
    texts.mapInArrow(contexts, "doc_id long, text_key long, gram long, context long, start long, end long, twice boolean").write.parquet(folder)
    filed = spark.read.parquet(folder)
    each = filed.groupBy("gram", "context").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "doc_id", "start", "end")).alias("at"))
    grams = filed.groupBy("gram").agg(F.count("*").alias("rows"), F.min("context").alias("low"), F.max("context").alias("high"), F.max("twice").alias("twice")).where("rows > 1 or twice")
    shared_folder = fresh_folder(spark, "shared-contexts")
    each.join(grams, "gram").select("gram", "context", "n", "at", F.expr("low <> high or twice").alias("differ")).write.parquet(shared_folder)
    shared = spark.read.parquet(shared_folder)

    asked = shared.where("differ").groupBy("at.text_key", "at.doc_id").agg(F.collect_list(F.struct("gram", "context", "at.start", "at.end")).alias("asked"))
    same_row = F.expr("doc_id <=> asked_id")
    taken = texts.join(asked.withColumnRenamed("doc_id", "asked_id"), "text_key").where(same_row).select(F.col("text").cast("binary").alias("bytes"), F.explode("asked").alias("c"))
    cut = taken.select("c.gram", "c.context", F.expr("substring(bytes, cast(c.start + 1 as int), cast(c.end - c.start as int))").alias("bytes")).dropDuplicates(["gram", "context"])
    common = shared.where("differ").groupBy("gram").agg(F.sum(F.col("at.end") - F.col("at.start")).alias("size")).where(F.col("size") > MOST_INDEXED).select("gram")
    runs = _covered_runs(cut.join(common, "gram", "left_anti"), length)
    if common.limit(1).count():
        runs = runs.unionByName(_counted_runs(cut.join(common, "gram", "left_semi"), length))
    runs = runs.groupBy("context").agg(F.collect_set(F.struct("start", "end")).alias("runs"))
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("at.end") - F.col("at.start")).cast("int").alias("end")))
    marks = shared.join(runs, "context", "left").select("gram", "context", F.when(F.col("n") > 1, whole).otherwise(F.col("runs")).alias("runs")).where("runs is not null")
    placed = filed.join(marks, ["gram", "context"]).select("text_key", F.expr("transform(runs, r -> struct(start + r.start as start, start + r.end as end))").alias("ranges"))
    return placed.groupBy("text_key").agg(F.flatten(F.collect_set("ranges")).alias("ranges"))


def cut_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document with its text's bytes after the cut (``kept``), and what was removed: ``n_bytes``, ``n_removed``, ``n_spans``."""
    ranges = repeated_ranges(docs, length)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_key")).join(ranges, "text_key", "left")
    marked = texts.select("doc_id", F.col("text").cast("binary").alias("bytes"), F.col("ranges.start").alias("starts"), F.col("ranges.end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for rows in batches for some in byte_slices(rows, "bytes", PART_BYTES)):
            kept, removed, spans = [], [], []
            for text, starts, ends in zip(batch.column("bytes"), batch.column("starts"), batch.column("ends"), strict=True):
                text = text.as_py()
                if not starts.is_valid:
                    kept.append(text)
                    removed.append(0)
                    spans.append(0)
                    continue
                steps = np.bincount(starts.values.to_numpy(), minlength=len(text) + 1) - np.bincount(ends.values.to_numpy(), minlength=len(text) + 1)
                gone = np.cumsum(steps)[:-1] > 0
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.concatenate(([False], gone[:-1]))).sum()))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array([len(k) + r for k, r in zip(kept, removed, strict=True)], pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary()),
            })

    return marked.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(docs: DataFrame, length: int = 400) -> DataFrame:
    """What the cut removes from each document, with the digest of the bytes that stay."""
    return cut_repeats(docs, length).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
