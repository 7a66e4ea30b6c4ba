"""Column expressions shared by the jobs: text decoding, dates, codes, colours."""

from tessera.functions.expressions import (
    as_number,
    blank_to_null,
    category_score,
    colour_between,
    colour_channels,
    digits_only,
    indicator,
    parse_month_day_year,
    parse_yyyymmdd,
    strip_chars,
    trailing_state,
    trim_space,
)

__all__ = [
    "as_number",
    "blank_to_null",
    "category_score",
    "colour_between",
    "colour_channels",
    "digits_only",
    "indicator",
    "parse_month_day_year",
    "parse_yyyymmdd",
    "strip_chars",
    "trailing_state",
    "trim_space",
]
