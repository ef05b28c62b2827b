"""Column expressions shared by the cleaning rules and the reports."""

from starmart.functions.calendar import date_key, day_diff, month_offset, month_start
from starmart.functions.casts import (
    digits_and_dots,
    digits_only,
    integer_text,
    lenient_timestamp,
    number_text,
    trimmed,
)
from starmart.functions.money import (
    exact_avg,
    exact_sum,
    exact_sum_decimal,
    round_half_up,
)

__all__ = [
    "date_key",
    "day_diff",
    "digits_and_dots",
    "digits_only",
    "exact_avg",
    "exact_sum",
    "exact_sum_decimal",
    "integer_text",
    "lenient_timestamp",
    "month_offset",
    "month_start",
    "number_text",
    "round_half_up",
    "trimmed",
]
