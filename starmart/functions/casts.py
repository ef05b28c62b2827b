"""Lenient text-to-value conversions for raw marketplace extracts.

Raw exports deliver every column as text. Cleaning turns text into typed
values, and text that does not read as a value becomes NULL instead of
failing the job. Spark's own casts accept more spellings than the raw
exports allow (time zones, ``1.5d``, hex floats, year zero), so every
conversion here first checks the text against a strict pattern and only
then hands it to ``try_cast``. All of it stays inside JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space allowed around a value: ASCII control characters
# and spaces, which Spark's own number and date casts trim.
_WS = r"[\x00-\x20]*"

# Date with optional month and day, then an optional time of day with
# optional seconds and fraction, separated by a space or 'T'. Year 0000
# does not exist.
TIMESTAMP_PATTERN = (
    rf"^{_WS}(?!0000)[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}})?)?"
    rf"([ T][0-9]{{1,2}}:[0-9]{{1,2}}(:[0-9]{{1,2}}([.][0-9]+)?)?)?{_WS}$"
)

# A year, or a year and a month, directly followed by a time of day.
_YEAR_AND_TIME = rf"^({_WS}[0-9]{{4}})[ T]([0-9]{{1,2}}:)"
_MONTH_AND_TIME = rf"^({_WS}[0-9]{{4}}-[0-9]{{1,2}})[ T]([0-9]{{1,2}}:)"

# A decimal or exponent number, NaN or Infinity, with an optional sign.
NUMBER_PATTERN = rf"^{_WS}[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity){_WS}$"

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = rf"^{_WS}[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+){_WS}$"

# Characters other than digits that may precede the point of a plain decimal.
_SIGN_AND_SPACE = "+-" + "".join(chr(i) for i in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _raw_literal(text: str) -> str:
    """``text`` as a raw SQL string literal (backslashes kept as written)."""
    assert "'" not in text
    return f"r'{text}'"


def _checked_cast(c: Column | str, pattern: str, type_name: str) -> Column:
    # A named column becomes one SQL expression: a single call to build,
    # where the column API would take a dozen.
    if isinstance(c, str):
        name = f"`{c}`"
        return F.expr(f"CASE WHEN {name} RLIKE {_raw_literal(pattern)} THEN try_cast({name} AS {type_name}) END")
    return F.when(c.rlike(pattern), c.try_cast(type_name))


def trimmed(c: Column | str) -> Column:
    """The text with surrounding white space removed."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


# Each conversion below costs one pattern match and one cast per value:
# the pattern admits exactly the accepted spellings (surrounding white
# space included) and Spark's cast, which trims that space itself, turns
# the text into the value and rejects impossible dates.


def lenient_timestamp(c: Column | str) -> Column:
    """Read text as a time without zone; anything unreadable is NULL.

    Accepted: ``yyyy[-m[m][-d[d]]]`` optionally followed by a space or ``T``
    and ``h[h]:m[m][:s[s][.fraction]]``. A missing month or day is the first
    one. Impossible dates (February 30th, month 13, year 0000) are NULL.
    Fractions keep microseconds.
    """
    # The cast wants a whole date before a time; only text that it rejects is completed.
    if not isinstance(c, str):
        completed = F.regexp_replace(F.regexp_replace(c, _YEAR_AND_TIME, "$1-1-1 $2"), _MONTH_AND_TIME, "$1-1 $2")
        return F.when(c.rlike(TIMESTAMP_PATTERN), F.coalesce(c.try_cast("timestamp_ntz"), completed.try_cast("timestamp_ntz")))
    text = f"`{c}`"
    completed = f"regexp_replace(regexp_replace({text}, {_raw_literal(_YEAR_AND_TIME)}, '$1-1-1 $2'), {_raw_literal(_MONTH_AND_TIME)}, '$1-1 $2')"
    return F.expr(
        f"CASE WHEN {text} RLIKE {_raw_literal(TIMESTAMP_PATTERN)} "
        f"THEN coalesce(try_cast({text} AS timestamp_ntz), try_cast({completed} AS timestamp_ntz)) END"
    )


def number_text(c: Column | str) -> Column:
    """Read decimal, exponent, NaN or Infinity text as a double, else NULL."""
    return _checked_cast(c, NUMBER_PATTERN, "double")


def integer_text(c: Column | str) -> Column:
    """Read the whole part of a plain decimal number as an int, else NULL.

    ``2.0`` reads 2, ``3.7`` reads 3 and ``.5`` reads 0 (an empty whole part
    is zero). Exponents, words and values outside 32-bit range are NULL.
    """
    x = _col(c)
    whole = F.substring_index(x, ".", 1)
    no_digits = F.translate(whole, _SIGN_AND_SPACE, "") == ""
    value = F.when(no_digits, F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(x.rlike(PLAIN_DECIMAL_PATTERN), value)


def digits_only(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+\z"), F.lit(False))


def digits_and_dots(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits or dots and nothing else."""
    return F.coalesce(_col(c).rlike(r"^[0-9.]+\z"), F.lit(False))
