"""Threshold rules that compare sensor readings with the catalogue's ``max_`` limit columns."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when

from millwatch.schemas import ALERT, FAILURE, OK, STATUS_SENSORS, STATUSES

# Reading-to-limit ratios above which a reading is an alert or implausible, respectively.
ALERT_RATIO = 0.9
PLAUSIBLE_RATIO = 1.3

OTHER_STATUS = "OTHER"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, treating null as false."""
    return coalesce(reduce(or_, conditions), lit(False))


def limit(sensor: str) -> Column:
    """Return the sensor's limit column."""
    return col(f"max_{sensor}")


def load(sensor: str, reading: Column | None = None) -> Column:
    """Return the reading-to-limit ratio, or null unless the limit is positive.

    ``reading`` defaults to the sensor's column.
    """
    reading = col(sensor) if reading is None else reading
    return when(limit(sensor) > 0, try_divide(reading, limit(sensor)))


def exceeds_limits(ratio: Column | float = 1.0) -> Column:
    """Check whether temperature or vibration is strictly above ``ratio`` times its limit."""
    return any_of(col(sensor) > limit(sensor) * ratio for sensor in STATUS_SENSORS)


def is_missing_status_inputs() -> Column:
    """Check whether temperature, vibration or either of their limits is null."""
    return any_of(
        col(sensor).isNull() | limit(sensor).isNull() for sensor in STATUS_SENSORS
    )


def derived_status(alert_ratio: float = ALERT_RATIO) -> Column:
    """Derive the status from the limits, or null if a missing input could mask a failure."""
    return (
        when(exceeds_limits(), FAILURE)
        .when(is_missing_status_inputs(), None)
        .when(exceeds_limits(alert_ratio), ALERT)
        .otherwise(OK)
    )


def clamp_reading(sensor: str, max_ratio: float = PLAUSIBLE_RATIO) -> Column:
    """Cap the reading at ``max_ratio`` times its limit, if any, then clamp negatives to 0."""
    clamped = greatest(least(col(sensor), limit(sensor) * max_ratio), lit(0.0))
    return when(col(sensor).isNotNull(), clamped)


def has_status(*statuses: str) -> Column:
    """Check whether the reported status is one of ``statuses``, using null-safe equality."""
    return reduce(or_, (col("status").eqNullSafe(status) for status in statuses))


def status_class() -> Column:
    """Return the reported status, mapping null and unknown values to ``OTHER``."""
    return when(has_status(*STATUSES), col("status")).otherwise(OTHER_STATUS)
