"""Streaming activity sessions and machine inactivity notices."""

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit

from millwatch.functions.times import HOUR, floor_datetime, to_time_column
from millwatch.operators.activity import (
    SESSION_GAP,
    SESSION_KEY,
    merge_sessions,
    reporting_gaps,
    build_partial_sessions,
)
from millwatch.operators.cleaning import filter_period, with_time_parts
from millwatch.operators.merge import anti_join
from millwatch.plans.lake import Lake
from millwatch.session import cached
from millwatch.sources.tables import MicroBatchId, Table
from millwatch.streaming.runner import ArrivalWatermark, LiveTable, for_each_batch

_ARRIVALS_TABLE = "live/arrivals"
_NOTICES_TABLE = "live/silent_machines"
_WATERMARK_TABLE = "live/silent_machines_clock"


def activity_sessions(
    deliveries: DataFrame, lake: Lake, every: timedelta | None = None
) -> LiveTable:
    """Maintain a table of all sessions, including open ones, partitioned by end hour.

    Spark's ``session_window`` would either drop late rows or re-emit every session in every batch.
    """
    sessions = lake.table("live/activity_sessions")

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        if sessions.holds(batch_id):
            return
        partial_sessions = build_partial_sessions(batch_df)
        if sessions.exists():
            with cached(partial_sessions):
                _upsert_sessions(sessions, partial_sessions, batch_id)
        else:
            sessions.append(_build_session_rows(partial_sessions), batch_id)

    query = for_each_batch(
        deliveries, process_batch, lake.checkpoint("activity_sessions"), every
    )
    return LiveTable(sessions, [query])


def silent_machines(
    deliveries: DataFrame, lake: Lake, every: timedelta | None = None
) -> LiveTable:
    """Record an inactivity notice when no data arrives from a machine for over 30 minutes.

    The watermark is the latest arrival time across the stream; :func:`refresh_inactivity_notices`
    advances it when the stream is idle. A notice is retracted if an out-of-order row invalidates it.
    """
    arrivals = lake.table(_ARRIVALS_TABLE)
    notices = lake.table(_NOTICES_TABLE)

    def process_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        # Only partial session boundaries are needed, and duplicates do not affect the result.
        partial_sessions = build_partial_sessions(
            batch_df.withColumn("timestamp", col("ingested_at"))
        )
        boundaries = explode(array_distinct(array("started_at", "ended_at"))).alias(
            "timestamp"
        )
        with cached(
            with_time_parts(partial_sessions.select("machine_id", boundaries))
        ) as arrivals_df:
            first_arrival, last_arrival = arrivals_df.agg(
                F.min("timestamp"), F.max("timestamp")
            ).first()
            arrivals.append(arrivals_df)
            notices.create(_find_inactivity_gaps(arrivals_df, datetime.min).schema)
        if last_arrival:
            refresh_inactivity_notices(lake, last_arrival, changed_from=first_arrival)

    query = for_each_batch(
        deliveries, process_batch, lake.checkpoint("silent_machines"), every
    )
    return LiveTable(notices, [query])


def refresh_inactivity_notices(
    lake: Lake, at: datetime, changed_from: datetime | None = None
) -> None:
    """Refresh the :func:`silent_machines` notices as of ``at``, between its micro-batches.

    Pass the wall-clock time to detect a plant-wide outage. Only the hourly partitions since the
    last refresh, or since ``changed_from``, are read.
    """
    arrivals = lake.table(_ARRIVALS_TABLE)
    notices = lake.table(_NOTICES_TABLE)
    watermark = ArrivalWatermark(lake.table(_WATERMARK_TABLE, partition_by=()))
    if not (
        known_times := [
            timestamp for timestamp in (watermark.time(), changed_from) if timestamp
        ]
    ):
        return
    since = floor_datetime(min(known_times) - SESSION_GAP, HOUR)
    as_of = max(at, *known_times)
    existing_df = filter_period(notices.read(since), since, time="last_heard_at")
    refreshed_df = _find_inactivity_gaps(
        filter_period(arrivals.read(since), since), as_of
    )
    notices.replace_partitions(refreshed_df, notices.partitions_of(existing_df))
    watermark.advance(as_of)


def _find_inactivity_gaps(arrivals_df: DataFrame, at: datetime) -> DataFrame:
    readings_df = arrivals_df.withColumns(
        {"status": lit(None), "production_count": lit(0)}
    )
    last_arrival = col("silent_from").alias("last_heard_at")
    gaps_df = reporting_gaps(readings_df, at).select("machine_id", last_arrival)
    return with_time_parts(gaps_df, "last_heard_at")


def _build_session_rows(partial_sessions: DataFrame) -> DataFrame:
    return with_time_parts(merge_sessions(partial_sessions), "ended_at")


def _upsert_sessions(
    sessions: Table, partial_sessions: DataFrame, batch_id: MicroBatchId
) -> None:
    """Upsert new partial sessions, merging them with stored sessions within the session gap.

    One range predicate per day of new data enables data skipping on file statistics, so a single
    reading from a reset clock does not trigger a scan of the years in between.
    """
    merge_ranges = merge_sessions(partial_sessions).select(
        col("machine_id").alias("sender"),
        (col("started_at") - lit(SESSION_GAP)).alias("reach_from"),
        (col("ended_at") + lit(SESSION_GAP)).alias("reach_until"),
    )
    by_day = merge_ranges.groupBy(col("reach_from").cast("date"))
    daily_ranges = sorted(
        by_day.agg(F.min("reach_from"), F.max("reach_until")).collect()
    )
    if not daily_ranges:
        return

    def overlaps(start: datetime | str, end: datetime | str) -> Column:
        return (col("ended_at") >= to_time_column(start)) & (
            col("started_at") <= to_time_column(end)
        )

    candidates_df = sessions.read(since=daily_ranges[0][1]).filter(
        reduce(or_, (overlaps(*x[1:]) for x in daily_ranges))
    )
    join_condition = (col("machine_id") == col("sender")) & overlaps(
        "reach_from", "reach_until"
    )
    matched_df = candidates_df.join(merge_ranges, join_condition, "left_semi")
    merged_df = _build_session_rows(
        matched_df.select(partial_sessions.columns).union(partial_sessions)
    )
    with cached(matched_df), cached(merged_df):
        partitions = sessions.partitions_of(
            matched_df.select(merged_df.columns).union(merged_df)
        )
        unchanged_df = anti_join(
            sessions.read_partitions(partitions), matched_df, SESSION_KEY
        )
        sessions.replace_partitions(
            unchanged_df.unionByName(merged_df), partitions, batch_id
        )
