"""Streaming KPIs: hourly aggregates updated by late events, finalized hours and sliding windows."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millwatch.functions.kpis import TOTALS, event_totals, kpis
from millwatch.functions.times import HOUR, to_time_column
from millwatch.operators.cleaning import drop_incomplete, filter_period, with_time_parts
from millwatch.operators.fleet import (
    HEALTH_KEY,
    merge_partial_health,
    compute_sliding_health,
)
from millwatch.operators.kpis import hour_start, hourly_kpis
from millwatch.operators.merge import semi_join
from millwatch.plans.lake import Lake
from millwatch.schemas import EVENT_SCHEMA, HOUR_COLUMNS, KPI_KEY
from millwatch.session import cached
from millwatch.sources.tables import MicroBatchId
from millwatch.streaming.runner import ArrivalWatermark, LiveTable, for_each_batch


def current_hours(
    deliveries: DataFrame, lake: Lake, every: timedelta | None = None
) -> LiveTable:
    """Maintain a gold table of hourly KPIs, dropping exact duplicates and including late events.

    Distinct events are stored in a state table. Each batch recomputes its affected machine-hours
    from that table, so replaying a batch is idempotent.
    """
    gold = lake.table("live/current_hours")
    state_table = lake.table("live/counted_events")

    def process_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        with cached(
            with_time_parts(drop_incomplete(batch_df).select(*EVENT_SCHEMA).distinct())
        ) as events:
            state_table.insert_missing(events, list(EVENT_SCHEMA))
            affected_keys = events.select(*KPI_KEY).distinct()
            partition_rows = state_table.read_partitions(
                state_table.partitions_of(events)
            )
            gold.upsert(
                semi_join(hourly_kpis(partition_rows), affected_keys, KPI_KEY), KPI_KEY
            )

    query = for_each_batch(
        deliveries, process_batch, lake.checkpoint("current_hours"), every
    )
    return LiveTable(gold, [query])


def closed_hours(
    deliveries: DataFrame,
    lake: Lake,
    every: timedelta | None = None,
    grace: timedelta = HOUR,
) -> LiveTable:
    """Publish each machine-hour once, ``grace`` after it ends; route late rows to a separate table.

    The watermark uses arrival time so that one machine's clock skew cannot close windows for all
    machines. Every row is either aggregated into its hour or treated as late. If micro-batches are
    processed out of arrival order, rows for an already published hour are also treated as late.
    """
    output_table = lake.table("live/closed_hours")
    late_table = lake.table("live/late_events")
    totals_table = lake.table("live/hour_totals")
    watermark = ArrivalWatermark(lake.table("live/closed_hours_clock", partition_by=()))
    close_time = col("hour_start") + lit(HOUR + grace)

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        events = drop_incomplete(batch_df).select("*", hour_start())
        latest_arrival = events.agg(F.max("ingested_at")).first()[0]
        if latest_arrival is None or watermark.has_passed(batch_id):
            output_table.create(
                _compute_final_kpis(_aggregate_hourly_totals(events)).schema
            )
            return
        prev_watermark = watermark.time() or datetime.min + HOUR + grace
        new_watermark = max(prev_watermark, latest_arrival)
        open_since = prev_watermark - HOUR - grace
        is_late = (col("ingested_at") >= close_time) | (
            close_time < to_time_column(prev_watermark)
        )
        if not late_table.holds(batch_id):
            late_events = events.filter(is_late).drop("hour_start")
            late_table.append(with_time_parts(late_events, "ingested_at"), batch_id)
        if not totals_table.holds(batch_id):
            totals_table.append(
                _aggregate_hourly_totals(events.filter(~is_late)), batch_id
            )
        if not output_table.holds(batch_id):
            open_totals = filter_period(
                totals_table.read(since=open_since), open_since, time="hour_start"
            )
            output_table.append(
                _compute_final_kpis(
                    open_totals.filter(close_time < to_time_column(new_watermark))
                ),
                batch_id,
            )
        watermark.advance(new_watermark, batch_id)

    query = for_each_batch(
        deliveries, process_batch, lake.checkpoint("closed_hours"), every
    )
    return LiveTable(output_table, [query])


def location_health(
    deliveries: DataFrame,
    read_machines: Callable[[], DataFrame],
    lake: Lake,
    every: timedelta | None = None,
) -> LiveTable:
    """Maintain sliding-window health metrics per location, merging each batch exactly once.

    The machine catalogue is reloaded for each batch so that updates apply without a restart.
    """
    health_table = lake.table("live/location_health")

    def merge_totals(
        target: DataFrame, source: DataFrame, _: Sequence[str]
    ) -> DataFrame:
        return with_time_parts(
            merge_partial_health(target.unionByName(source)), "window_start"
        )

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        if not health_table.holds(batch_id):
            totals = with_time_parts(
                compute_sliding_health(batch_df, read_machines()), "window_start"
            )
            health_table.upsert(
                totals, [*HEALTH_KEY, *HOUR_COLUMNS], merge_totals, batch_id
            )

    query = for_each_batch(
        deliveries, process_batch, lake.checkpoint("location_health"), every
    )
    return LiveTable(health_table, [query])


def _aggregate_hourly_totals(events: DataFrame) -> DataFrame:
    totals = events.groupBy("machine_id", "hour_start").agg(*event_totals())
    return with_time_parts(totals, "hour_start")


def _compute_final_kpis(totals: DataFrame) -> DataFrame:
    """Compute KPIs per machine-hour by summing the partial totals from each micro-batch."""
    sums = totals.groupBy("machine_id", "hour_start").agg(
        *(F.sum(x).alias(x) for x in TOTALS)
    )
    final_kpis = sums.select("machine_id", "hour_start", "readings", *kpis())
    return with_time_parts(final_kpis, "hour_start")
