"""Exact sums that can be aggregated in stages.

Reports often aggregate twice: first to the order or customer grain, which
shrinks the data before it is shuffled or joined, then to the report's
groups. An exact sum survives that only if its parts are carried along:
the decimal total, the plain double total (used when the group holds a value
that the decimal cannot carry), the count of such values and the count of
non-NULL values (the divisor of a mean).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.money import EXACT_TYPE, beyond_exact


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_parts(c: Column | str, name: str) -> list[Column]:
    """First-stage aggregates of an exact sum of ``c``, named ``name__*``."""
    if isinstance(c, str):
        # Named columns build as SQL text: one call per aggregate.
        x = f"`{c}`"
        return [
            F.expr(f"sum(try_cast({x} AS {EXACT_TYPE})) AS `{name}__dec`"),
            F.expr(f"sum(CAST({x} AS double)) AS `{name}__dbl`"),
            F.expr(f"count(CASE WHEN {x} IS NOT NULL AND try_cast({x} AS {EXACT_TYPE}) IS NULL THEN 1 END) AS `{name}__bad`"),
            F.expr(f"count({x}) AS `{name}__n`"),
        ]
    x = _col(c)
    return [
        F.sum(x.try_cast(EXACT_TYPE)).alias(f"{name}__dec"),
        F.sum(x.cast("double")).alias(f"{name}__dbl"),
        F.count(F.when(beyond_exact(x), 1)).alias(f"{name}__bad"),
        F.count(x).alias(f"{name}__n"),
    ]


def merge_parts(name: str) -> list[Column]:
    """Later-stage aggregates combining the parts of ``name``."""
    return [F.expr(f"sum(`{name}__{part}`) AS `{name}__{part}`") for part in ("dec", "dbl", "bad", "n")]


def final_sum(name: str) -> Column:
    """The sum as a double, NULL when no value was present."""
    return F.expr(f"CASE WHEN `{name}__bad` > 0 THEN `{name}__dbl` ELSE CAST(`{name}__dec` AS double) END")


def final_decimal(name: str) -> Column:
    """The exact decimal sum, for comparisons and ranking."""
    return F.col(f"{name}__dec")


def sum_exceeds(name: str, limit: float) -> Column:
    """Whether the sum is above ``limit``: exactly, or as a double where the decimal cannot carry it."""
    return F.expr(f"CASE WHEN `{name}__bad` > 0 THEN `{name}__dbl` > {float(limit)}D ELSE `{name}__dec` > CAST('{limit}' AS {EXACT_TYPE}) END")


def final_avg(name: str) -> Column:
    """The mean of the non-NULL values, NULL when there were none."""
    return F.expr(
        f"CASE WHEN `{name}__bad` > 0 THEN `{name}__dbl` ELSE CAST(`{name}__dec` AS double) END / `{name}__n`"
    )

