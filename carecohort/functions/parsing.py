"""Lenient parsing of numbers and dates held as text.

Uploaded patient data carries numbers and dates as free text.  These helpers
turn text into typed values with JVM-side expressions only, so they stay
inside whole-stage code generation; anything that does not match the
accepted shapes becomes null instead of raising.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optionally signed decimal number: 57, -5, 57.0, .5, 57.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# An optionally signed whole number.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"

# Accepted date shapes: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss and M/d/yyyy.
DATE_SHAPES_PATTERN = (
    r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing space characters (only ' ')."""
    return F.regexp_replace(_col(c), r"^ +| +\z", "")


def lenient_double(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """Text trimmed of spaces to a double when it is a plain decimal number.

    Numeric input passes through with NaN turned into null.
    """
    if data_type is not None and isinstance(data_type, T.NumericType):
        x = _col(c).cast("double")
        return F.when(~F.isnan(x), x)
    s = trim_spaces(_col(c).cast("string"))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def lenient_long(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """Text trimmed of spaces to a bigint when it is a plain whole number."""
    if data_type is not None and isinstance(data_type, T.IntegralType):
        return _col(c).cast("bigint")
    s = trim_spaces(_col(c).cast("string"))
    return F.when(s.rlike(WHOLE_PATTERN), s.try_cast("bigint"))


def parse_datetime(c: Column | str) -> Column:
    """Parse date text to ``timestamp_ntz``; null unless the shape and date are real.

    Accepts exactly ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` and ``M/d/yyyy``
    (month and day of one or two digits).  Impossible dates such as
    ``2024-02-30`` or ``13/45/2023`` and times such as ``24:00:00`` give null.
    One pattern gates the shapes; ISO text is cut at fixed positions and
    ``M/d/yyyy`` split on ``/``; ``try_make_timestamp_ntz`` then rejects dates
    that do not exist, independent of the session time zone.
    """
    s = _col(c)
    gate = s.rlike(DATE_SHAPES_PATTERN)
    iso = gate & (F.substring(s, 5, 1) == "-")
    us = gate & (F.substring(s, 5, 1) != "-")
    slash = F.split(s, "/")
    timed = iso & (F.length(s) == 19)

    def num(text: Column) -> Column:
        return text.cast("int")

    year = F.when(iso, num(F.substring(s, 1, 4))).when(us, num(F.element_at(slash, 3)))
    month = F.when(iso, num(F.substring(s, 6, 2))).when(us, num(F.element_at(slash, 1)))
    day = F.when(iso, num(F.substring(s, 9, 2))).when(us, num(F.element_at(slash, 2)))
    hour = F.when(timed, num(F.substring(s, 12, 2))).otherwise(F.lit(0))
    minute = F.when(timed, num(F.substring(s, 15, 2))).otherwise(F.lit(0))
    second = F.when(timed, num(F.substring(s, 18, 2))).otherwise(F.lit(0))
    # make_timestamp rolls second 60 into the next minute; reject it here.
    in_range = (hour < 24) & (minute < 60) & (second < 60)
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)"))
    return F.when(gate & in_range, ts)


MICROS_PER_DAY = 86_400_000_000


def as_of_literal(as_of: _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal for the reference time of recency measures."""
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative when start is later)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    day = F.lit(MICROS_PER_DAY)
    # Exact floor division on integers: subtract the non-negative remainder first.
    return ((micros - F.pmod(micros, day)) / day).cast("bigint")


def one_decimal_text(x: Column) -> Column:
    """A double as text with one decimal, rounded half to even from its exact binary value.

    ``format_number`` formats with Java's ``DecimalFormat`` (half-even on the
    exact value, US locale); the grouping commas it adds are removed.
    """
    return F.translate(F.format_number(x, 1), ",", "")
