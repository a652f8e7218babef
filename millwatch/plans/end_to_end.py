"""Run bronze, silver and gold in one process: as a full rebuild, a single refresh or continuously."""

import time
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.times import DAY, HOUR, MINUTE, floor_datetime, utc_now
from millwatch.plans import layers
from millwatch.plans.compaction import compact
from millwatch.plans.lake import Lake
from millwatch.sources.topics import Topic
from millwatch.streaming.bronze import start_bronze


class LayerCounts(NamedTuple):
    """Input row counts for a pipeline run, and each table's row count after the run."""

    run_at: datetime
    bronze_rows: int
    silver_input_rows: int
    silver_rows: int
    gold_input_rows: int
    gold_rows: int


def rebuild_layers(lake: Lake, topic: Topic, at: datetime) -> None:
    """Ingest new messages, then rebuild silver and gold from the full history."""
    start_bronze(lake, topic).awaitTermination()
    if lake.bronze.exists():
        layers.rebuild_silver(lake.bronze.read(), lake.silver, at)
        layers.rebuild_gold(lake.silver.read(), lake.gold)


def refresh_layers(
    lake: Lake, topic: Topic, at: datetime, lookback: timedelta
) -> LayerCounts:
    """Ingest new messages, then refresh silver and gold over the lookback window."""
    start_bronze(lake, topic).awaitTermination()
    silver_report = layers.refresh_silver(lake.bronze, lake.silver, at, lookback)
    gold_report = layers.refresh_gold(lake.silver, lake.gold, at, lookback)
    return LayerCounts(
        run_at=at,
        bronze_rows=lake.bronze.count(),
        silver_input_rows=silver_report.input_rows,
        silver_rows=lake.silver.count(),
        gold_input_rows=gold_report.input_rows,
        gold_rows=gold_report.table_rows,
    )


def refresh_layers_on_schedule(
    lake: Lake,
    ingest_query: StreamingQuery,
    ticks: Iterable[datetime],
    gold_every: timedelta = 5 * MINUTE,
    lookback: timedelta = HOUR,
    compact_every: timedelta | None = None,
) -> Iterator[layers.RunReport]:
    """Refresh silver on every tick and gold once per ``gold_every`` while ingestion is running.

    Silver reads a snapshot of bronze files containing only complete micro-batches. Silver, gold
    and bronze compaction run sequentially, so none reads partially rewritten input. Ingestion
    errors are re-raised here. If slow or skipped runs leave ticks more than a minute apart, the
    lookback is extended by the delay so that no events are missed.
    """
    last_run_at = last_gold_run_at = None
    for run_at in ticks:
        if error := ingest_query.exception():
            raise error
        effective_lookback = lookback + _get_overdue_time(MINUTE, last_run_at, run_at)
        yield layers.refresh_silver(
            lake.bronze, lake.silver, run_at, effective_lookback
        )
        if _is_due(gold_every, last_run_at, run_at):
            effective_lookback = lookback + _get_overdue_time(
                gold_every, last_gold_run_at, run_at
            )
            last_gold_run_at = run_at
            yield layers.refresh_gold(
                lake.silver, lake.gold, run_at, effective_lookback
            )
        if (
            compact_every
            and _is_due(compact_every, last_run_at, run_at)
            and lake.bronze.exists()
        ):
            compact(lake.bronze, since=run_at - DAY)
        last_run_at = run_at


def clock_ticks(every: timedelta = MINUTE) -> Iterator[datetime]:
    """Wait for and yield each multiple of ``every``, skipping any missed while the caller is busy."""
    while True:
        now = utc_now()
        next_tick = floor_datetime(now, every) + every
        time.sleep((next_tick - now).total_seconds())
        yield next_tick


def _get_overdue_time(
    every: timedelta, before: datetime | None, at: datetime
) -> timedelta:
    return max(at - (before or at) - every, timedelta(0))


def _is_due(every: timedelta, before: datetime | None, at: datetime) -> bool:
    """Return whether ``at`` is the first tick overall or the first in a new ``every`` interval."""
    return before is None or floor_datetime(before, every) < floor_datetime(at, every)
