"""Deterministic keyed deduplication.

Raw dimension sources repeat ids, sometimes with conflicting versions. The
survivor of each key is the first row when ordered by the remaining
columns ascending, NULLs last, so a rebuild always keeps the same row.

It is an aggregation, not a window: ``min`` over an ordering struct is
combined map-side before the shuffle, so a key held by a third of all rows
still reaches the reducer as one partial row per map task instead of all
of its rows landing in one sorting task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``key``: the first by ``order_by`` ascending, NULLs last.

    Columns not in ``key`` or ``order_by`` are compared after them, in the
    frame's column order, so the choice never depends on partitioning.
    Returns the frame's columns in their original order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ranked = list(order_by) + rest
    parts = []
    for i, c in enumerate(ranked):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_best"))
    picked = {c: F.col(f"_best.v{i}") for i, c in enumerate(ranked)}
    return best.select(*[F.col(c) if c in keys else picked[c].alias(c) for c in df.columns])
