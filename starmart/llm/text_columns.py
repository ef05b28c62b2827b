"""Column expressions on text that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_list(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. NULL gives no words."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """The number of words; 0 for NULL."""
    return F.size(word_list(text)).cast("long")


def utf8_bytes(text: Column) -> Column:
    """The length in UTF-8 bytes; 0 for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


SPANS = "array<struct<start:long,end:long,kind:string,value:string>>"
_BLOCK = 512


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def sums_before(numbers: Column) -> Column:
    """At each place of an array, the sum of the entries before it.

    It adds up blocks first, so that an array of thousands of entries stays cheap.
    """
    starts = F.sequence(F.lit(0), F.floor(F.size(numbers) / _BLOCK).cast("int"))
    blocks = F.transform(starts, lambda b: _total(F.slice(numbers, b * _BLOCK + 1, _BLOCK)))
    before = let(blocks, lambda sums: F.transform(sums, lambda _, b: _total(F.slice(sums, F.lit(1), b))))
    return let(before, lambda done: F.transform(numbers, lambda _, i: F.get(done, F.floor(i / _BLOCK).cast("int")) + _total(F.slice(numbers, i - i % _BLOCK + 1, i % _BLOCK))))


def match_spans(text: Column, pattern: str, kind: str, part: int = 0) -> Column:
    """All leftmost, non-overlapping matches as an array of (start, end, kind, value), places in code points.

    Matches alternate with the gaps that a split by the same pattern leaves, so
    the lengths of both give the places. ``value`` is the pattern's group ``part``.
    """

    def placed(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        steps = F.zip_with(gaps, matches, lambda gap, m: F.length(gap) + F.length(m))
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(part)) if part else matches
        ends = let(steps, lambda n: F.zip_with(sums_before(n), n, lambda done, step: done + step))
        return F.zip_with(
            F.zip_with(ends, matches, lambda end, m: F.struct((end - F.length(m)).alias("start"), end.alias("end"))), values,
            lambda at, value: F.struct(at["start"].alias("start"), at["end"].alias("end"), F.lit(kind).alias("kind"), value.alias("value")))

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) > 0, placed(m)))
    return F.coalesce(found, F.array()).cast(SPANS)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined by their start and then in the order they are given in."""
    ranked = F.transform(spans, lambda s, i: F.struct(s["start"], i, s["kind"], s["end"]))
    named = F.transform(F.array_sort(ranked), lambda r: F.concat_ws(":", r["kind"], r["start"], r["end"]))
    return F.array_join(named, ",")
