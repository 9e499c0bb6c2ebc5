"""Mixed-format date parsing and calendar arithmetic.

Nothing here raises on malformed text or depends on the session's time zone, locale or ANSI mode.
"""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    floor,
    format_string,
    get,
    lit,
    octet_length,
    quarter,
    regexp_extract,
    substring,
    try_add,
    try_make_timestamp_ntz,
    weekday,
    when,
)

from tillroll.rules import DATE_FORMATS

CALENDAR_RULE = "calendar"

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Regex for each date format field, in ISO order.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
}


def parse_date_format(text: Column, fmt: str) -> Column:
    """Parse text that fully matches a date format of ``yyyy``, ``MM``, ``dd`` and separators.

    The pattern is checked before the cast because a failed parse throws an expensive JVM
    exception, and most attempts would fail in a feed with mixed formats.
    """
    if sorted(re.findall("y+|M+|d+|[A-Za-z]", fmt)) != sorted(_FIELD_PATTERNS):
        raise ValueError(
            f"date layout {fmt!r} must hold yyyy, MM and dd and no other letters"
        )
    pattern = re.sub(
        "yyyy|MM|dd", lambda match: _FIELD_PATTERNS[match[0]], re.escape(fmt)
    )
    fields = [
        substring(text, fmt.index(field) + 1, len(field)) for field in _FIELD_PATTERNS
    ]
    matches_format = (octet_length(text) == len(fmt.encode())) & text.rlike(
        rf"\A{pattern}\z"
    )
    return when(matches_format, concat_ws("-", *fields).try_cast("date"))


def parse_calendar_text(text: Column) -> Column:
    """Parse the date from Java ``Calendar.toString()`` output, where months are zero-based."""

    def extract_field(name: str) -> Column:
        # The lookbehind follows the name so that the regex engine can skip ahead to the literal.
        return regexp_extract(text, rf"{name}=(?<!\w{name}=)([0-9]+)", 1).try_cast(
            "int"
        )

    year = extract_field("YEAR")
    month = try_add(extract_field("MONTH"), lit(1))
    zero = lit(0)
    midnight = try_make_timestamp_ntz(
        year, month, extract_field("DAY_OF_MONTH"), zero, zero, zero
    )
    return when(
        text.contains("YEAR="), when(year.between(1, 9999), midnight.cast("date"))
    )


def parse_date_candidates(
    text: Column, layouts: Sequence[str] = DATE_FORMATS
) -> dict[str, Column]:
    """Return the date parsed by each rule, keyed by rule name in order of precedence."""
    candidates = {fmt: parse_date_format(text, fmt) for fmt in layouts}
    return candidates | {CALENDAR_RULE: parse_calendar_text(text)}


def resolve_date(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the first valid date parsed by a format or the Java calendar rule, or null if none."""
    return coalesce(*parse_date_candidates(text, layouts).values())


def calendar_columns(date_col: Column) -> dict[str, Column]:
    """Return the date dimension columns used by reports, with English month and day names."""
    return {
        "year": F.year(date_col),
        "month_num": F.month(date_col),
        "month_name": get(lit(list(MONTH_NAMES)), F.month(date_col) - 1),
        "quarter": quarter(date_col),
        "day_of_week": get(lit(list(DAY_NAMES)), weekday(date_col)),
    }


def month_label(year: Column, month: Column) -> Column:
    """Format a month as ``yyyy-MM``, or return null if the year is null."""
    return when(year.isNotNull(), format_string("%04d-%02d", year, month))


def month_index(date_col: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` alone would apply the local time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start``, rounded down to whole seconds."""
    return floor((end - start).cast("decimal(20,6)")).cast("bigint")


def tumbling_window_index(timestamp: Column, window_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return floor(
        seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)
        / window_seconds
    )
