"""Silver and gold jobs. Each is idempotent and safe to rerun after a crash."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from millwatch.functions.times import HOUR
from millwatch.operators import cleaning
from millwatch.operators.kpis import hourly_kpis
from millwatch.operators.merge import (
    semi_join,
    anti_join,
    upsert_evolving,
    upsert_fixed,
)
from millwatch.operators.readings import enrich_with_machines, with_event_types
from millwatch.operators.sieve import key_hash, split_by_key_hash
from millwatch.schemas import (
    EVENT_SCHEMA,
    EVENT_KEY,
    HOUR_COLUMNS,
    KPI_KEY,
    MESSAGE_KEY,
)
from millwatch.session import cached
from millwatch.sources.tables import Table

log = logging.getLogger(__name__)


class RunReport(NamedTuple):
    """Row counts for one run. Only gold sets ``table_rows``; silver is too large to count.

    Input rows are counted during the scan, so rows reread after an executor loss count again.
    """

    layer: str
    run_at: datetime
    input_rows: int
    table_rows: int | None = None


def to_silver(
    deliveries: DataFrame, at: datetime, machines: DataFrame | None = None
) -> DataFrame:
    """Cast, clean and deduplicate events, adding hour columns and optional catalogue attributes."""
    events = (
        deliveries.drop(*MESSAGE_KEY, *HOUR_COLUMNS)
        .transform(with_event_types)
        .transform(cleaning.clean_events, in_place=True)
        .transform(cleaning.with_time_parts)
        .transform(cleaning.flag_failures)
        .transform(cleaning.stamp_processed, at)
    )
    return events if machines is None else enrich_with_machines(events, machines)


def refresh_silver(
    bronze: Table,
    silver: Table,
    at: datetime,
    lookback: timedelta = HOUR,
    machines: DataFrame | None = None,
) -> RunReport:
    """Clean the recent bronze rows ingested by ``at`` and upsert them by event id.

    Events that arrive after the lookback window are missed; :func:`rebuild_silver` recovers them.
    """
    input_rows = 0
    if bronze.exists():
        recent = _read_recent_deliveries(bronze, at, lookback)
        clean = partial(to_silver, at=at, machines=machines)
        input_rows = _run_refresh(recent, clean, partial(silver.upsert, keys=EVENT_KEY))
    return _log_report(RunReport("silver", at, input_rows))


def refresh_gold(
    silver: Table,
    gold: Table,
    at: datetime,
    lookback: timedelta = HOUR,
    whole_hours: bool = True,
) -> RunReport:
    """Aggregate the recent silver events up to ``at`` and upsert the KPIs by machine and hour.

    KPIs are overwritten, not accumulated. Without ``whole_hours`` the window can start partway
    through a completed hour, whose rows are then overwritten with partial aggregates.
    """
    input_rows = 0
    if silver.exists():
        ingested = cleaning.filter_arrived_by(silver.read(since=at - lookback), at)
        recent = cleaning.filter_time_range(ingested, at, lookback, whole_hours)
        upsert = partial(gold.upsert, keys=KPI_KEY, merge=upsert_fixed)
        input_rows = _run_refresh(recent, hourly_kpis, upsert)
    return _log_report(RunReport("gold", at, input_rows, gold.count()))


def refresh_silver_and_gold(
    bronze: Table,
    silver: Table,
    gold: Table,
    at: datetime,
    lookback: timedelta = HOUR,
    machines: DataFrame | None = None,
) -> None:
    """Like :func:`refresh_silver`, but also keep gold equal to a full rebuild from silver.

    Every machine-hour that gains or loses events is recomputed, even outside the lookback window.
    """
    if bronze.exists():
        apply_corrections(
            _read_recent_deliveries(bronze, at, lookback), silver, gold, at, machines
        )


def rebuild_silver(
    deliveries: DataFrame,
    silver: Table,
    at: datetime,
    machines: DataFrame | None = None,
) -> None:
    """Overwrite silver with the cleaned events from the full history."""
    silver.overwrite(to_silver(deliveries, at, machines))


def rebuild_gold(events: DataFrame, gold: Table) -> None:
    """Overwrite gold with KPIs for the full history, which also removes stale machine-hours."""
    gold.overwrite(hourly_kpis(events))


def apply_corrections(
    corrections: DataFrame,
    silver: Table,
    gold: Table,
    at: datetime,
    machines: DataFrame | None = None,
) -> None:
    """Upsert corrected events into silver and recompute their old and new machine-hours in gold.

    Gold is written first. If the job fails between the two writes, a retry still finds the old
    machine-hours in silver, so no stale KPIs remain.
    """
    silver.recover()
    gold.recover()
    with cached(
        to_silver(corrections, at, machines)
    ) as changes, silver.working_tables() as stage:
        silver.create(changes.schema)
        # Stage the matches: caching would repeat the full lookup plan at every downstream use.
        replaced = stage(silver.matches(changes, EVENT_KEY, *EVENT_KEY, *KPI_KEY))
        affected_keys = changes.select(*KPI_KEY).union(replaced.select(*KPI_KEY))
        hours = silver.partitions_of(affected_keys)
        candidates, unchanged = split_by_key_hash(
            silver.read_partitions(hours), replaced, EVENT_KEY
        )

        retained = anti_join(candidates, replaced, EVENT_KEY).unionByName(unchanged)
        existing_hours = sorted({*silver.existing(hours), *gold.existing(hours)})
        _recompute_machine_hours(
            gold, changes, retained, affected_keys, hours, existing_hours
        )

        upserts, inserts = split_by_key_hash(changes, replaced, EVENT_KEY)
        merged = upsert_evolving(candidates, upserts, EVENT_KEY)
        rows = merged.unionByName(inserts, allowMissingColumns=True)
        silver.replace_partitions(rows, hours, carried_over=unchanged)


def _recompute_machine_hours(
    gold: Table,
    changes: DataFrame,
    retained: DataFrame,
    affected_keys: DataFrame,
    hours: Sequence[str],
    existing_hours: Sequence[str],
) -> None:
    """Recompute KPIs for the affected machine-hours from the changed and retained events.

    Only ``existing_hours`` can contain rows for other machines, so new partitions need no join.
    """
    in_existing_hour = gold.is_in(existing_hours)
    new_kpis = hourly_kpis(changes.filter(~in_existing_hour))
    gold.create(new_kpis.schema)
    if not existing_hours:
        gold.append(new_kpis)
        return
    with gold.working_tables() as stage:
        stale_keys = stage(affected_keys.filter(in_existing_hour).distinct())
        hashes = stale_keys.select(key_hash(KPI_KEY))
        candidate_events, _ = split_by_key_hash(
            cleaning.with_time_parts(retained), hashes, KPI_KEY
        )
        events = candidate_events.select(*EVENT_SCHEMA).union(
            changes.filter(in_existing_hour).select(*EVENT_SCHEMA)
        )
        recomputed = semi_join(hourly_kpis(events), stale_keys, KPI_KEY)
        candidates, unchanged = split_by_key_hash(
            gold.read_partitions(hours), hashes, KPI_KEY
        )
        rows = (
            anti_join(candidates, stale_keys, KPI_KEY)
            .unionByName(recomputed)
            .unionByName(new_kpis)
        )
        gold.replace_partitions(rows, hours, carried_over=unchanged)


def _read_recent_deliveries(
    bronze: Table, at: datetime, lookback: timedelta
) -> DataFrame:
    ingested = cleaning.filter_arrived_by(bronze.read(since=at - lookback), at)
    return cleaning.filter_lookback(ingested, at, lookback)


def _run_refresh(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame], None],
) -> int:
    """Transform ``df``, write the result if non-empty, and count input rows in the same scan."""
    observation = Observation()
    with cached(transform(df.observe(observation, count("*").alias("rows")))) as result:
        if not result.count():
            # Spark drops the observation when it optimises away an empty plan.
            return df.count()
        write(result)
    return observation.get["rows"]


def _log_report(report: RunReport) -> RunReport:
    log.info("%s", report)
    return report
