"""Row-level transforms for readings: catalogue lookup, status, clamping, rounding and casting."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from millwatch.functions import text
from millwatch.functions.limits import (
    ALERT_RATIO,
    PLAUSIBLE_RATIO,
    any_of,
    clamp_reading,
    derived_status,
    has_status,
    limit,
)
from millwatch.functions.times import from_zoned_timestamp
from millwatch.operators.cleaning import drop_incomplete
from millwatch.schemas import (
    ALERT,
    EVENT_SCHEMA,
    FAILURE,
    OK,
    READING_KEY,
    SENSORS,
    STATUS_SENSORS,
)

WIRE_DECIMALS = 2

_TEXT_PARSERS = {
    "timestamp": text.parse_event_time,
    **dict.fromkeys(SENSORS, text.parse_decimal),
    "production_count": text.parse_integer,
}


def join_catalogue(df: DataFrame, machines: DataFrame, how: str = "inner") -> DataFrame:
    """Join the machine catalogue, replacing any catalogue columns already in ``df``.

    The catalogue grows with the fleet, so there is no broadcast hint. Spark broadcasts it while
    its measured size is under ``spark.sql.autoBroadcastJoinThreshold``; beyond that it shuffles
    both sides and adaptive query execution splits partitions skewed by high-volume machines.
    """
    catalogue_cols = [name for name in machines.columns if name != "machine_id"]
    return df.drop(*catalogue_cols).join(machines, "machine_id", how)


def get_machine_locations(machines: DataFrame) -> DataFrame:
    """Return the ID and location of each machine with a non-null location."""
    return machines.filter(col("location").isNotNull()).select("machine_id", "location")


def unpivot_sensors(
    df: DataFrame,
    sensors: Sequence[str] = SENSORS,
    **column_builders: Callable[[str], Column]
) -> DataFrame:
    """Expand each row into one per sensor, adding ``sensor`` and columns built from its name."""
    entries = (
        struct(
            lit(sensor).alias("sensor"),
            *(build(sensor).alias(name) for name, build in column_builders.items()),
        )
        for sensor in sensors
    )
    return df.select("*", inline(array(*entries)))


def enrich_with_machines(events: DataFrame, machines: DataFrame) -> DataFrame:
    """Add catalogue metadata, limits and ``known_machine``. Unmatched events are kept."""
    enriched = join_catalogue(
        events, machines.withColumn("known_machine", lit(True)), "left"
    )
    return enriched.withColumn("known_machine", col("known_machine").isNotNull())


def classify_status(enriched: DataFrame, alert_ratio: float = ALERT_RATIO) -> DataFrame:
    """Add ``derived_status`` based on the sensor limits, keeping the reported status."""
    return enriched.withColumn("derived_status", derived_status(alert_ratio))


def clamp_sensors(enriched: DataFrame, max_ratio: float = PLAUSIBLE_RATIO) -> DataFrame:
    """Clamp sensor values to their plausible range; ``clamped`` flags rows that changed."""
    clamped_cols = {sensor: clamp_reading(sensor, max_ratio) for sensor in SENSORS}
    is_clamped = any_of(value != col(sensor) for sensor, value in clamped_cols.items())
    return enriched.withColumns({**clamped_cols, "clamped": is_clamped})


def round_sensors(events: DataFrame, decimals: int = WIRE_DECIMALS) -> DataFrame:
    """Round sensor values half to even, based on their shortest decimal representation."""
    return events.withColumns({sensor: bround(sensor, decimals) for sensor in SENSORS})


def zero_non_ok_production(
    events: DataFrame, into: str = "credited_count"
) -> DataFrame:
    """Set column ``into`` to the production count if the status is exactly OK, otherwise 0."""
    return events.withColumn(
        into, when(has_status(OK), col("production_count")).otherwise(0)
    )


def with_formatted_ids(readings: DataFrame) -> DataFrame:
    """Add ``event_id`` and ``machine_id`` from a logger's ``reading_no`` and ``machine_no``."""
    return readings.withColumns(
        {
            "event_id": text.format_id(text.EVENT_ID_PREFIX, col("reading_no")),
            "machine_id": text.format_id(
                text.MACHINE_ID_PREFIX, col("machine_no"), text.MACHINE_ID_WIDTH
            ),
        }
    )


def with_event_types(readings: DataFrame) -> DataFrame:
    """Cast the timestamp and measures to the event schema; unparseable values become null."""
    converted = {}
    for name, data_type in readings.dtypes:
        if name not in _TEXT_PARSERS or data_type == EVENT_SCHEMA[name]:
            continue
        if data_type == "string":
            converted[name] = _TEXT_PARSERS[name](trim(name))
        elif data_type == "timestamp":
            converted[name] = from_zoned_timestamp(name)
        else:
            converted[name] = col(name).try_cast(EVENT_SCHEMA[name])
    return readings.withColumns(converted)


def cast_measures(readings: DataFrame) -> DataFrame:
    """Apply :func:`with_event_types` and count the failed casts in ``unreadable_fields``."""
    non_null_count = sum(isnotnull(name).cast("int") for name in _TEXT_PARSERS)
    typed = with_event_types(readings.withColumn("unreadable_fields", non_null_count))
    return typed.withColumn(
        "unreadable_fields", col("unreadable_fields") - non_null_count
    )


def logger_readings_to_events(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Convert raw logger readings to standard events.

    A missing status is derived after clamping but before rounding, so that rounding never moves
    a reading across a limit.
    """
    typed = drop_incomplete(with_event_types(with_formatted_ids(readings)))
    clamped = clamp_sensors(enrich_with_machines(typed, machines))
    with_status = clamped.withColumn("status", coalesce("status", derived_status()))
    return zero_non_ok_production(
        round_sensors(with_status), into="production_count"
    ).select(*EVENT_SCHEMA)


def limit_notices(
    events: DataFrame, machines: DataFrame, alert_ratio: float = ALERT_RATIO
) -> DataFrame:
    """Return one notice per event and sensor that is near (ALERT) or over (FAILURE) its limit."""
    reading = col("reading")
    sensor_limit = col("sensor_limit")
    unpivoted = unpivot_sensors(
        join_catalogue(events, machines),
        STATUS_SENSORS,
        reading=col,
        sensor_limit=limit,
    )
    return unpivoted.filter(reading > sensor_limit * alert_ratio).select(
        *READING_KEY,
        "sensor",
        reading,
        sensor_limit,
        when(reading > sensor_limit, FAILURE).otherwise(ALERT).alias("severity"),
    )
