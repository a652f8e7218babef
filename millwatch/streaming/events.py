"""Streaming event tables: deduplicated readings, latest event versions and machine state."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millwatch.operators.cleaning import clean_events, flag_failures, with_time_parts
from millwatch.operators.fleet import latest_machine_state
from millwatch.operators.merge import join_null_safe, anti_join, upsert_newest
from millwatch.plans.lake import Lake
from millwatch.schemas import EVENT_SCHEMA, EVENT_KEY, READING_KEY
from millwatch.sources.tables import MicroBatchId, Table
from millwatch.streaming.runner import LiveTable, for_each_batch


def machine_state(
    deliveries: DataFrame, lake: Lake, every: timedelta | None = None
) -> LiveTable:
    """Maintain the latest reading per machine, ignoring older readings that arrive late."""
    state_table = lake.table("live/machine_state", partition_by=())

    def process_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        state_table.upsert(batch_df, ["machine_id"])

    latest = latest_machine_state(deliveries)
    checkpoint = lake.checkpoint("machine_state")
    return LiveTable(
        state_table,
        [for_each_batch(latest, process_batch, checkpoint, every, "update")],
    )


def unique_readings(
    deliveries: DataFrame, lake: Lake, every: timedelta | None = None
) -> LiveTable:
    """Append deduplicated readings, with no limit on how late a duplicate can arrive.

    The timestamp is part of the key, so each duplicate check needs only one hourly partition.
    """
    readings = lake.table("live/unique_readings")

    def process_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        deduplicated = clean_events(batch_df.select(*EVENT_SCHEMA), READING_KEY)
        readings.insert_missing(with_time_parts(deduplicated), READING_KEY)

    query = for_each_batch(
        deliveries, process_batch, lake.checkpoint("unique_readings"), every
    )
    return LiveTable(readings, [query])


def newest_events(
    deliveries: DataFrame, lake: Lake, every: timedelta | None = None
) -> LiveTable:
    """Upsert the latest version of each event into a silver table, regardless of arrival order."""
    silver = lake.table("live/newest_events")

    def process_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        events = flag_failures(
            with_time_parts(clean_events(batch_df.select(*EVENT_SCHEMA)))
        )
        silver.upsert(_filter_new_or_updated(events, silver), EVENT_KEY, upsert_newest)

    query = for_each_batch(
        deliveries, process_batch, lake.checkpoint("newest_events"), every
    )
    return LiveTable(silver, [query])


def _filter_new_or_updated(events: DataFrame, silver: Table) -> DataFrame:
    """Drop duplicates and stale versions to avoid unnecessary partition rewrites."""
    if not silver.exists():
        return events
    partition_rows = silver.read_partitions(silver.partitions_of(events))
    stored_versions = silver.read().select(
        *EVENT_KEY, col("timestamp").alias("stored_at")
    )
    stale_events = join_null_safe(stored_versions, events, EVENT_KEY).filter(
        "timestamp < stored_at"
    )
    return anti_join(
        anti_join(events, partition_rows, list(EVENT_SCHEMA)), stale_events, EVENT_KEY
    )
