"""Column -> Column helpers. All are built-in Spark expressions, so they run
inside whole-stage code generation with no Python in the row path."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (blanks, tabs)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def blank_to_null(col: Column) -> Column:
    """NULL for empty or all-blank text, the text otherwise."""
    return F.when(trim_space(col) != "", col)


def trailing_state(text: Column) -> Column:
    """The state code in "Name County, ST": the text after the last comma,
    trimmed, first two characters; NULL when there is no comma."""
    after = F.trim(F.substring_index(text, ",", -1))
    return F.when(F.instr(text, ",") > 0, F.substring(after, 1, 2))


def digits_only(text: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(text.rlike(r"^[0-9]+$"), F.lit(False))


NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def as_number(text: Column) -> Column:
    """A double from a decimal number such as -12.5 or 1e3, white space around
    it left out; NULL for anything else, also for words such as NaN."""
    trimmed = trim_space(text)
    return F.when(trimmed.rlike(NUMBER), trimmed.try_cast("double"))


def strip_chars(text: Column, chars: str) -> Column:
    """Remove every occurrence of the given characters."""
    return F.translate(text, chars, "")


def parse_yyyymmdd(text: Column) -> Column:
    """A date from yyyyMMdd text; NULL when it does not parse."""
    return F.try_to_date(text, "yyyyMMdd")


MONTH_DAY_YEAR = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def parse_month_day_year(text: Column) -> Column:
    """A timestamp without time zone from "M/d/yyyy H:mm"; NULL for junk.

    The parts are cut out and assembled with ``try_make_timestamp_ntz``, so
    the result does not depend on the session time zone and impossible dates
    (such as 2/30) give NULL.
    """
    parts = [F.regexp_extract(text, MONTH_DAY_YEAR, i).try_cast("int") for i in range(1, 6)]
    month, day, year, hour, minute = parts
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return F.when(text.rlike(MONTH_DAY_YEAR), stamp)


def indicator(col: Column, value: str) -> Column:
    """1.0 when the trimmed text equals ``value``, else 0.0 (NULL included)."""
    return F.when(F.trim(col) == value, F.lit(1.0)).otherwise(F.lit(0.0))


def category_score(col: Column, scores: Mapping[str, float], default: float = 0.0) -> Column:
    """Map untrimmed category text to a score; anything else gets ``default``."""
    lookup = F.create_map(*[x for k, v in scores.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(lookup, col), F.lit(float(default)))


def colour_channels(value: Column, low: float, high: float) -> tuple[Column, Column, Column]:
    """Red, green and blue (0-255) on a blue-to-red ramp.

    t = (value - low) / (high - low), clipped to [0, 1]; red = round(255 t),
    blue = round(255 (1 - t)), green = 0. Rounding is half up.
    """
    t = F.least(F.greatest((value - F.lit(low)) / F.lit(high - low), F.lit(0.0)), F.lit(1.0))
    red = F.round(F.lit(255.0) * t, 0).cast("int")
    blue = F.round(F.lit(255.0) * (F.lit(1.0) - t), 0).cast("int")
    return red, F.lit(0).cast("int"), blue


def colour_between(value: Column, stops: Sequence[tuple[float, tuple[int, int, int]]]) -> list[Column]:
    """Red, green and blue of ``value`` on a scale of (value, colour) stops in
    rising order: linear between neighbouring stops, the end colours beyond."""
    channels = []
    for channel in range(3):
        colour = F.lit(float(stops[-1][1][channel]))
        for (low, left), (high, right) in reversed(list(pairwise(stops))):
            share = (value - low) / (high - low)
            colour = F.when(value < high, left[channel] + share * (right[channel] - left[channel])).otherwise(colour)
        colour = F.when(value <= stops[0][0], F.lit(float(stops[0][1][channel]))).otherwise(colour)
        channels.append(F.when(value.isNotNull(), colour))
    return channels
