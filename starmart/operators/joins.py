"""Join helpers: broadcasts only after a size check, and hot keys kept off the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup replicated to every executor: small enough to hold on each
# of them many times over, while a growing dimension never qualifies.
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it proves to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large; a large side is left to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def hot_keys(df: DataFrame, key: str, share: float = 0.01, fraction: float = 0.01, seed: int = 7) -> list:
    """Keys estimated to hold at least ``share`` of the rows of ``df``.

    The estimate counts a Bernoulli sample, so it reads only the key column
    and returns at most ``1 / share`` keys: a bounded list, safe to collect.
    """
    sample = df.select(key).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).count()
    total = sample.count()
    if total == 0:
        return []
    threshold = max(1, int(share * total))
    rows = counts.filter(F.col("count") >= threshold).orderBy(F.col("count").desc()).limit(int(1 / share)).collect()
    return [r[key] for r in rows if r[key] is not None]


def join_splitting_hot_keys(
    left: DataFrame, right: DataFrame, key: str, hot: list, how: str = "inner", max_right_rows: int = 1_000_000
) -> DataFrame:
    """Equi-join where the rows of a few hot keys skip the shuffle.

    The right side's rows for the ``hot`` keys are replicated to every task
    (after checking they number at most ``max_right_rows``), and the left
    side's hot rows join them where they are, spread over all tasks. All
    other keys take the usual shuffle join. Inner and left joins only.
    """
    if not hot or how not in ("inner", "left"):
        return left.join(right, key, how)
    is_hot = F.col(key).isin(hot)
    hot_right = right.filter(is_hot)
    if hot_right.limit(max_right_rows + 1).count() > max_right_rows:
        return left.join(right, key, how)
    cold = left.filter(~is_hot | F.col(key).isNull()).join(right.filter(~is_hot), key, how)
    warm = left.filter(is_hot).join(F.broadcast(hot_right), key, how)
    return cold.unionByName(warm)


def join_salted(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, parts: int = 16) -> DataFrame:
    """Inner join of ``rows`` with a much smaller ``lookup``, with each key in up to ``parts`` tasks.

    A hash of ``spread_by`` picks the part of a row, and ``lookup`` is repeated for
    every part, so a key with a third of all rows does not end in one task.
    """
    repeated = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("_part", F.pmod(F.hash(spread_by), F.lit(parts))).join(repeated, [key, "_part"]).drop("_part")
