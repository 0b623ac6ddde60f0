"""Parsing for provider date and time formats.

Sampling times are wall-clock times, built from a date plus seconds with no time zone conversion.
This preserves 02:30 during a daylight saving transition and maps 24:00 to the next midnight.

Parsing dominates the cost of curation, so the most common format gets a cheap fast path.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    floor,
    lit,
    ltrim,
    make_date,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring,
    substring_index,
    timestamp_add,
    timestamp_diff,
    when,
)

from brackish.functions.cells import ColumnOrName, as_column

YMD = "y-m-d"
MDY = "m/d/y"
HM = "h:m"
HMS = "h:m:s"

_YEAR_PATTERN = r"(?!0000)\d{4}"
# Multipliers that convert each time component to seconds.
_SECONDS_PER_TIME_PART = {HM: (3600, 60), HMS: (3600, 60, 1)}

SECONDS_PER_DAY = 86_400
# Day zero for spreadsheet serial dates.
SPREADSHEET_EPOCH = date(1899, 12, 30)


def parse_date(text: ColumnOrName, layout: str) -> Column:
    """Parse a leading date in `YMD` or `MDY` layout, returning null if invalid.

    Month and day may have one digit. Trailing text is ignored unless it starts with a digit.
    """
    if layout == YMD:
        text = as_column(text)
        date_prefix = regexp_extract(text, rf"^ *{_YEAR_PATTERN}-\d\d?-\d\d?(?!\d)", 0)
        iso = when(text.rlike(r"^[12]\d\d\d-\d\d-\d\d\z"), text).otherwise(date_prefix)
    elif layout == MDY:
        iso = _mdy_to_ymd(text, separator="/", year=_YEAR_PATTERN)
    else:
        raise ValueError(f"unknown date layout {layout!r}")
    return iso.try_cast("date")


def parse_date_lenient(text: ColumnOrName) -> Column:
    """Parse month, day and year with any separators. Two-digit years map to 1969-2068."""
    iso = _mdy_to_ymd(text, separator="[^A-Za-z0-9]++", year=rf"{_YEAR_PATTERN}|\d\d")
    iso = regexp_replace(iso, r"^(69|[7-9]\d)-", "19$1-")
    return regexp_replace(iso, r"^(\d\d)-", "20$1-").try_cast("date")


def _mdy_to_ymd(text: ColumnOrName, separator: str, year: str) -> Column:
    """Rewrite a leading month, day and year as y-m-d in one regex pass, or '--' if no match."""
    pattern = rf"(?s)^(?: *(\d\d?){separator}(\d\d?){separator}({year})(?!\d))?.*"
    return regexp_replace(text, pattern, "$3-$1-$2")


def parse_time_of_day(text: ColumnOrName, layout: str) -> Column:
    """Parse a leading time in `HM` or `HMS` layout into seconds since midnight."""
    if layout not in _SECONDS_PER_TIME_PART:
        raise ValueError(f"unknown time layout {layout!r}")
    text, multipliers = as_column(text), _SECONDS_PER_TIME_PART[layout]
    num_colons = len(multipliers) - 1

    is_standard = text.rlike(r"^[01]?\d" + r":[0-5]\d" * num_colons + r"\z")
    parts = [substring_index(text, ":", 1)]
    parts += [
        substring(text, 1 - 3 * from_end, 2) for from_end in range(num_colons, 0, -1)
    ]
    fast_path = sum(
        part.cast("bigint") * factor for part, factor in zip(parts, multipliers)
    )

    is_end_of_day = text.rlike("^ *24" + ":00?" * num_colons + r"(?!\d)")
    pattern = r"^ *(?:[01]?\d|2[0-3])" + r":[0-5]?\d" * num_colons + r"(?!\d)"
    timestamp_text = concat(
        lit("1970-01-01 "), ltrim(regexp_substr(text, lit(pattern)))
    )
    midnight = wall_clock(datetime(1970, 1, 1))
    fallback = timestamp_diff("SECOND", midnight, timestamp_text.cast("timestamp_ntz"))
    return (
        when(is_standard, fast_path)
        .when(is_end_of_day, SECONDS_PER_DAY)
        .otherwise(fallback)
    )


def combine_date_time(day: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return `day` plus `seconds` as a wall-clock timestamp, or null if the time is missing."""
    return timestamp_add("SECOND", seconds, as_column(day).cast("timestamp_ntz"))


def sample_time(
    date_text: ColumnOrName, date_layout: str, time_text: ColumnOrName, time_layout: str
) -> tuple[Column, Column]:
    """Parse provider date and time strings into the canonical `date` and `timestamp` columns."""
    day = parse_date(date_text, date_layout)
    timestamp = combine_date_time(day, parse_time_of_day(time_text, time_layout))
    return day.alias("date"), timestamp.alias("timestamp")


def parse_spreadsheet_time(
    serial_date: Column, serial_time: Column
) -> tuple[Column, Column]:
    """Convert spreadsheet serial values to the canonical `date` and `timestamp` columns.

    Times are fractions of a day, rounded to the nearest second. Any date component in
    `serial_time` is ignored.
    """
    min_days, max_days = (
        (day - SPREADSHEET_EPOCH).days for day in (date.min, date.max)
    )
    days = when(serial_date.between(min_days, max_days), floor(serial_date).cast("int"))
    day = date_add(lit(SPREADSHEET_EPOCH), days)
    fraction = when(serial_time.between(0, 1), serial_time)
    fraction = fraction.when(serial_time.between(1, max_days), serial_time % 1)
    seconds = floor(fraction * SECONDS_PER_DAY + 0.5)
    return day.alias("date"), combine_date_time(day, seconds).alias("timestamp")


def wall_clock(moment: datetime) -> Column:
    """Return a `timestamp_ntz` literal. Plain `lit` would apply the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def half_year_start(moment: ColumnOrName) -> Column:
    """Truncate `moment` to the start of its half-year: 1 January or 1 July."""
    month = when(F.month(moment) < 7, 1).otherwise(7)
    return make_date(F.year(moment), month, lit(1))


def format_axis_label(day: ColumnOrName) -> Column:
    """Format a date as a dd/MM/yyyy axis label, such as 01/07/2019."""
    return date_format(day, "dd/MM/yyyy")
