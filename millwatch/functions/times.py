"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

Built-ins such as ``date_trunc`` and ``unix_micros`` convert through the session time zone and shift
timestamps that fall into a daylight-saving gap. These helpers use only interval arithmetic, so
their results are independent of the session time zone and exact to the microsecond.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    dayofmonth,
    hour,
    lit,
    month,
    pmod,
    timestamp_micros,
    unix_micros,
    year,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

TimeLike = Column | str | datetime


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def floor_datetime(dt: datetime, interval: timedelta) -> datetime:
    """Round a datetime down to a multiple of ``interval`` in UTC."""
    return as_utc(dt) - (as_utc(dt) - EPOCH) % interval


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def to_time_column(ts: TimeLike) -> Column:
    """Convert a Column, column name or datetime literal to a Column."""
    if isinstance(ts, datetime):
        return lit(as_utc(ts).isoformat()).cast("timestamp_ntz")
    return col(ts) if isinstance(ts, str) else ts


def micros_between(start: TimeLike, end: TimeLike) -> Column:
    """Return the integer number of microseconds from ``start`` to ``end``."""
    return call_function(
        "div", to_time_column(end) - to_time_column(start), lit(MICROSECOND)
    )


def elapsed(start: TimeLike, end: TimeLike, unit: timedelta = SECOND) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of the given unit."""
    return micros_between(start, end) / to_micros(unit)


def epoch_micros(ts: TimeLike) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(EPOCH, ts)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to TIMESTAMP_NTZ; the inverse of :func:`epoch_micros`."""
    return to_time_column(EPOCH) + lit(MICROSECOND) * micros


def to_zoned_timestamp(ts: TimeLike) -> Column:
    """Convert a UTC timestamp to Spark's time-zone-aware TIMESTAMP, which watermarks require."""
    return timestamp_micros(epoch_micros(ts))


def from_zoned_timestamp(zoned_ts: Column | str) -> Column:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ; the inverse of :func:`to_zoned_timestamp`."""
    return from_epoch_micros(unix_micros(zoned_ts))


def floor_to_multiple(number: Column, step: Column | int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def floor_time(ts: TimeLike, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the epoch."""
    return from_epoch_micros(floor_to_multiple(epoch_micros(ts), to_micros(interval)))


def ceil_time(ts: TimeLike, interval: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``interval`` since the epoch."""
    return from_epoch_micros(-floor_to_multiple(-epoch_micros(ts), to_micros(interval)))


def hour_partition_columns(ts: TimeLike = "timestamp") -> dict[str, Column]:
    """Derive the year, month, day and hour partition columns from a timestamp."""
    ts = to_time_column(ts)
    return {
        "year": year(ts),
        "month": month(ts),
        "day": dayofmonth(ts),
        "hour": hour(ts),
    }
