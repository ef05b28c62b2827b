"""Calendar expressions used by the star schema and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """``yyyyMMdd`` of a date or timestamp as an int (20240131)."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``, counting date boundaries.

    23:59 on one day to 00:01 on the next is 1; may be negative.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def month_start(c: Column | str) -> Column:
    """Midnight on the first day of the month, as a zone-less timestamp."""
    return F.trunc(F.to_date(_col(c)), "month").cast("timestamp_ntz")


def month_offset(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed from ``start`` to ``end``.

    31 January to 1 February is 1; any two times in one month give 0.
    """
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")
