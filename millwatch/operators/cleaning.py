"""Clean raw deliveries into events: time filters, completeness checks and deduplication."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from millwatch.functions.limits import has_status
from millwatch.functions.times import (
    HOUR,
    as_utc,
    floor_datetime,
    hour_partition_columns,
    to_time_column,
)
from millwatch.operators.sieve import key_hash, split_by_key_hash
from millwatch.schemas import EVENT_KEY, FAILURE, HOUR_COLUMNS


def with_time_parts(rows: DataFrame, time: str = "timestamp") -> DataFrame:
    """Add or recompute the hour partition columns; they are null if the timestamp is null."""
    return rows.withColumns(hour_partition_columns(time))


def drop_incomplete(events: DataFrame) -> DataFrame:
    """Drop events with a null ``machine_id`` or ``timestamp``. Any other field may be null."""
    return events.filter(col("machine_id").isNotNull() & col("timestamp").isNotNull())


def keep_latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key, breaking ties by the greatest values in the other columns.

    Null keys are grouped like any other, and null values rank lowest. Partial aggregation reduces
    a hot key to one row per task before the shuffle. Also supports streaming DataFrames.
    """
    order_cols = [
        "timestamp",
        *(name for name in rows.columns if name not in (*keys, "timestamp")),
    ]
    # Spark sorts by the grouping columns, and a hash sorts faster than ids with a common prefix.
    latest_df = rows.groupBy(xxhash64(*keys).alias("key_hash"), *keys).agg(
        F.max(struct(*order_cols)).alias("newest")
    )
    return latest_df.select(
        *(
            name if name in keys else col("newest")[name].alias(name)
            for name in rows.columns
        )
    )


def clean_events(
    deliveries: DataFrame, keys: Sequence[str] = EVENT_KEY, in_place: bool = False
) -> DataFrame:
    """Deduplicate deliveries, keeping the latest complete version of each event.

    Incomplete rows are dropped first, so an invalid duplicate never replaces a valid row.

    ``in_place`` returns the same rows, but shuffles only the key hashes and potential duplicates.
    Use it when the result will be shuffled again on write. It scans the input three times, so the
    input must be deterministic and cannot be a stream.
    """
    complete_df = drop_incomplete(deliveries)
    if not in_place:
        return keep_latest_per_key(complete_df, keys)
    duplicate_hashes = (
        complete_df.groupBy(key_hash(keys)).count().filter(col("count") > 1)
    )
    duplicate_candidates, unique_df = split_by_key_hash(
        complete_df, duplicate_hashes, keys
    )
    return keep_latest_per_key(duplicate_candidates, keys).unionByName(unique_df)


def flag_failures(events: DataFrame) -> DataFrame:
    """Add ``is_failure``, which is never null."""
    return events.withColumn("is_failure", has_status(FAILURE))


def stamp_processed(rows: DataFrame, at: datetime) -> DataFrame:
    """Add ``processed_at`` from the run timestamp, not the wall clock, so reruns are identical."""
    return rows.withColumn("processed_at", to_time_column(at))


def filter_arrived_by(events: DataFrame, at: datetime) -> DataFrame:
    """Return events ingested at or before ``at``, plus any with no recorded ingestion time."""
    if "ingested_at" not in events.columns:
        return events
    return events.filter(
        col("ingested_at").isNull() | (col("ingested_at") <= to_time_column(at))
    )


def filter_period(
    events: DataFrame,
    start: datetime,
    end: datetime = datetime.max,
    time: str = "timestamp",
) -> DataFrame:
    """Return events from ``start`` to ``end``, both inclusive.

    Spark cannot infer that the hour columns derive from the timestamp. When present, they are
    filtered as well to enable partition pruning.
    """
    events = events.filter(
        col(time).between(to_time_column(start), to_time_column(end))
    )
    if not set(HOUR_COLUMNS) <= set(events.columns):
        return events
    start_key, end_key = (
        _hour_sort_key(*as_utc(bound).timetuple()[:4]) for bound in (start, end)
    )
    partition_key = _hour_sort_key(*(col(name).cast("bigint") for name in HOUR_COLUMNS))
    return events.filter(partition_key.between(start_key, end_key))


def filter_lookback(
    events: DataFrame, at: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Return events since ``at - lookback``, including those after ``at`` due to clock skew."""
    return filter_period(events, at - lookback)


def filter_time_range(
    events: DataFrame,
    at: datetime,
    lookback: timedelta = HOUR,
    whole_hours: bool = True,
) -> DataFrame:
    """Return events in ``[at - lookback, at]``; ``whole_hours`` floors the start to the hour."""
    start = at - lookback
    return filter_period(
        events, floor_datetime(start, HOUR) if whole_hours else start, at
    )


def _hour_sort_key(
    year: Column | int, month: Column | int, day: Column | int, hour: Column | int
) -> Column | int:
    """Build a sortable YYYYMMDDHH key, since per-column bounds would break across midnight."""
    return ((year * 100 + month) * 100 + day) * 100 + hour
