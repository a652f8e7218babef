"""Strict string parsing and formatting. Malformed input returns null instead of raising.

Spark's built-in casts are too lenient for telemetry: they accept ``92.3F`` and ``NaN`` as numbers
and ``2026`` as a timestamp. Input is therefore validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    length,
    lit,
    make_dt_interval,
    regexp_extract,
    replace,
    rpad,
    substr,
    when,
)

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
_UTC_OFFSET_PATTERN = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"

# Event ids look like evt-100000 and machine ids like MCH-0001.
EVENT_ID_PREFIX = "evt-"
MACHINE_ID_PREFIX = "MCH-"
MACHINE_ID_WIDTH = 4


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_infinite(number: Column) -> Column:
    """Return the number, or null if it overflowed to infinity."""
    return when(F.abs(number) < float("inf"), number)


def parse_decimal(text: Column) -> Column:
    """Parse a double from ASCII digits with an optional sign, decimal point and exponent."""
    return when(
        matches(text, _DECIMAL_PATTERN), null_if_infinite(text.try_cast("double"))
    )


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    return when(matches(text, _INTEGER_PATTERN), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(matches(text, _DATE_PATTERN), text.try_cast("date"))


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp and convert it to UTC, truncated to microseconds.

    The date and time are separated by ``T`` or a space. UTC is assumed if there is no offset.
    """
    pattern = rf"\A({_DATE_PATTERN}[T ]{_TIME_PATTERN})(?:{_UTC_OFFSET_PATTERN})?\z"
    local_time = regexp_extract(text, pattern, 1)
    offset_text = replace(substr(text, length(local_time) + 1), lit(":"))
    hhmm = coalesce(rpad(offset_text, 5, "0").try_cast("int"), lit(0))
    utc_offset = make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)
    return local_time.try_cast("timestamp_ntz") - utc_offset


def format_id(prefix: str, number: Column, width: int = 1) -> Column:
    """Format an id as the prefix plus the number, zero-padded to ``width`` and never truncated."""
    int_id = number.try_cast("bigint")
    return when(
        int_id.isNotNull(), concat(lit(prefix), format_string(f"%0{width}d", int_id))
    )
