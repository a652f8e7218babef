"""Streaming alerts for sensor limits, predicted failures and alert-to-failure escalations."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from millwatch.models import failures
from millwatch.operators.cleaning import clean_events, with_time_parts
from millwatch.operators.early_warning import (
    ESCALATION_WINDOW,
    SIGNAL_COLUMNS,
    alert_escalations,
    extract_fault_signals,
)
from millwatch.operators.merge import semi_join
from millwatch.operators.readings import limit_notices
from millwatch.plans.lake import Lake
from millwatch.schemas import KPI_KEY, READING_KEY
from millwatch.session import cached
from millwatch.sources.tables import MicroBatchId
from millwatch.streaming.runner import LiveTable, for_each_batch

MIN_RISK = 0.25


def limit_alerts(
    deliveries: DataFrame,
    read_machines: Callable[[], DataFrame],
    lake: Lake,
    every: timedelta | None = None,
) -> LiveTable:
    """Append an alert for every reading that is near or over its limit.

    The machine catalogue is reloaded for each batch so that new limits apply without a restart.
    """
    return _append_each_batch(
        deliveries,
        lambda df: limit_notices(df, read_machines()),
        lake,
        "limit_alerts",
        every,
    )


def risk_warnings(
    deliveries: DataFrame,
    read_machines: Callable[[], DataFrame],
    model: failures.Model,
    lake: Lake,
    every: timedelta | None = None,
    min_risk: float = MIN_RISK,
) -> LiveTable:
    """Append a warning for every reading with a predicted failure risk of at least ``min_risk``.

    Redelivered readings do not produce duplicate warnings.
    """
    warnings = lake.table("live/risk_warnings")

    def process_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        features = failures.running_conditions(
            clean_events(batch_df, READING_KEY), read_machines()
        )
        high_risk = failures.score_risk(model, features).filter(col("risk") >= min_risk)
        new_warnings = with_time_parts(high_risk.select(*READING_KEY, "status", "risk"))
        warnings.insert_missing(new_warnings, READING_KEY)

    query = for_each_batch(
        deliveries, process_batch, lake.checkpoint("risk_warnings"), every
    )
    return LiveTable(warnings, [query])


def escalations(
    deliveries: DataFrame, lake: Lake, every: timedelta | None = None
) -> LiveTable:
    """Match each alert to the first failure in its escalation window, regardless of arrival order.

    All alerts and failures are stored in a state table. Each batch recomputes only machine-hours
    within ``ESCALATION_WINDOW`` of its signals. A late-arriving failure with an earlier event time
    updates the stored match.
    """
    matches = lake.table("live/escalations")
    signals = lake.table("live/trouble_signals")
    offsets = (-ESCALATION_WINDOW, timedelta(0), ESCALATION_WINDOW)
    lookup_time = explode(
        array(*(col("timestamp") + lit(offset) for offset in offsets))
    )

    def process_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        with cached(with_time_parts(extract_fault_signals(batch_df))) as new_signals:
            signals.insert_missing(new_signals, SIGNAL_COLUMNS)
            exploded = with_time_parts(
                new_signals.withColumn("reached", lookup_time), "reached"
            )
            hours = exploded.select(*KPI_KEY).distinct()
            candidates = semi_join(
                signals.read_partitions(signals.partitions_of(hours)), hours, KPI_KEY
            )
            updates = with_time_parts(alert_escalations(candidates), "alert_at")
            matches.upsert(updates, [*KPI_KEY, "alert_at"])

    query = for_each_batch(
        deliveries, process_batch, lake.checkpoint("escalations"), every
    )
    return LiveTable(matches, [query])


def _append_each_batch(
    deliveries: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    lake: Lake,
    name: str,
    every: timedelta | None,
) -> LiveTable:
    table = lake.table(f"live/{name}")

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        if not table.holds(batch_id):
            table.append(with_time_parts(transform(batch_df)), batch_id)

    return LiveTable(
        table, [for_each_batch(deliveries, process_batch, lake.checkpoint(name), every)]
    )
