"""Walking through sorted rows of a Spark task group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def row_groups(batches: Iterator[pa.RecordBatch], key: str, least_rows: int = 1) -> Iterator[pa.Table]:
    """Tables that hold whole groups of rows with equal ``key``.

    The rows have to be sorted by the key, a long. A table closes at the first
    end of a group after ``least_rows`` rows, so that small groups share one.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < least_rows:
            continue
        keys = batch.column(key).to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if len(changes):
            cut = int(changes[-1])
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held, rows = [batch.slice(cut)], batch.num_rows - cut
        elif len(held) > 1 and held[-2].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held[:-1])
            held, rows = [batch], batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _bytes_before(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Bytes in the entries before each one, and at the end those in all."""
    return np.concatenate(([0], np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)))


def byte_slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows in order, in slices whose ``column`` has at most so many bytes (a longer entry makes its own slice)."""
    before = _bytes_before(batch.column(column))
    row = 0
    while row < batch.num_rows:
        last = max(row + 1, int(np.searchsorted(before, before[row] + most_bytes, side="right")) - 1)
        yield batch.slice(row, last - row)
        row = last


def byte_groups(batches: Iterator[pa.RecordBatch], key: str, column: str, most_bytes: int) -> Iterator[pa.Table]:
    """Tables that hold whole groups of rows with equal ``key``, with at most ``most_bytes`` in ``column``.

    The rows have to be sorted by the key, a long. Only a group that is larger
    by itself exceeds the bound.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        if not table.num_rows:
            continue
        edges = group_edges(table.column(key).to_numpy())
        before = _bytes_before(table.column(column))[edges]
        group, open_group = 0, len(edges) - 2
        while group < open_group:
            last = min(open_group, max(group + 1, int(np.searchsorted(before, before[group] + most_bytes, side="right")) - 1))
            yield table.slice(edges[group], edges[last] - edges[group])
            group = last
        held = table.slice(edges[open_group])
    if held is not None:
        yield held


def group_edges(keys: np.ndarray) -> np.ndarray:
    """Where groups of equal keys begin, and the number of rows at the end."""
    return np.concatenate((np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))), [len(keys)])) if len(keys) else np.zeros(1, np.int64)
