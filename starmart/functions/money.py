"""Order-independent sums and means of double measures, and report rounding.

Money arrives as doubles. A plain double sum depends on the order in which
partitions add up, so the same report could differ in its last digits
between runs or cluster sizes. These aggregates add the values as decimals
(exact, associative) and convert the total to double once. A group holding a
value that no such decimal can carry (NaN, an infinity, or 1e28 and more) falls
back to the double sum, so no value is ever left out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact accumulator: 28 integer digits and 10 decimal places.
EXACT_TYPE = "decimal(38,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum_decimal(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of the non-NULL values (NULL if none).

    Use it where totals are compared or ranked, so that ties are exact.
    Values beyond the decimal's range are not in it; see :func:`exact_sum`.
    """
    return F.sum(_col(c).try_cast(EXACT_TYPE))


def beyond_exact(c: Column) -> Column:
    """True for a value that the exact accumulator cannot carry."""
    return c.isNotNull() & c.try_cast(EXACT_TYPE).isNull()


def exact_sum(c: Column | str) -> Column:
    """Aggregate: sum of the non-NULL doubles, as a double, NULL if none."""
    x = _col(c)
    return F.when(F.count(F.when(beyond_exact(x), 1)) > 0, F.sum(x)).otherwise(
        exact_sum_decimal(x).cast("double")
    )


def exact_avg(c: Column | str) -> Column:
    """Aggregate: mean of the non-NULL doubles, NULL if none."""
    x = _col(c)
    return exact_sum(x) / F.count(x)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero at the value's shortest decimal text.

    Spark's ``round`` on doubles reads the shortest decimal representation
    first, so 1.005 rounds to 1.01 (not 1.0 as binary arithmetic would).
    """
    return F.round(_col(c).cast("double"), places)
