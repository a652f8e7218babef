"""Build reports from lake tables and publish them for dashboards."""

import inspect
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from millwatch.models import energy, regimes
from millwatch.operators import (
    activity,
    baselines,
    change_points,
    cofailures,
    early_warning,
    effectiveness,
    feed_quality,
    fleet,
    kpis,
    maintenance,
    reliability,
    sensors,
    sketches,
    smoothing,
    usage,
)
from millwatch.operators.cleaning import filter_period, filter_arrived_by
from millwatch.plans.lake import Lake
from millwatch.schemas import DELIVERED_EVENT_SCHEMA
from millwatch.sources.tables import Table

# Report inputs are injected by parameter name: ``deliveries``, ``events``, ``machines``, ``at``,
# and the log tables ``shifts``, ``orders`` and ``rejects``.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        activity.reporting_gaps,
        baselines.robust_sensor_baselines,
        change_points.sensor_change_points,
        cofailures.cofailure_groups,
        early_warning.alert_ratio_sweep,
        early_warning.chattering_alerts,
        early_warning.pre_failure_profile,
        effectiveness.equipment_effectiveness,
        effectiveness.rejects_by_condition,
        energy.energy_baseline_model,
        feed_quality.arrival_delays,
        feed_quality.clock_faults,
        feed_quality.event_id_collisions,
        feed_quality.event_rule_violations,
        feed_quality.layer_reconciliation,
        feed_quality.lookback_missed_events,
        feed_quality.lookback_sweep,
        fleet.catalogue_coverage,
        fleet.fleet_status_board,
        fleet.latest_machine_state,
        fleet.status_agreement,
        kpis.least_efficient_machines,
        kpis.plant_kpi_rollup,
        kpis.rolling_machine_kpis,
        kpis.shift_kpis,
        maintenance.incident_work_orders,
        maintenance.repair_effects,
        regimes.operating_regimes,
        reliability.concurrent_failures,
        reliability.failure_causes,
        reliability.failure_episodes,
        reliability.failure_rate_by_age,
        reliability.failure_survival,
        reliability.reliability_by_maker,
        reliability.status_transitions,
        sensors.peer_outliers,
        sensors.sensor_anomalies,
        sensors.sensor_correlations,
        sensors.sensor_drift,
        sensors.stuck_sensors,
        sensors.trend_to_limit,
        sketches.approx_chatty_machines,
        sketches.approx_sensor_quantiles,
        smoothing.smoothed_sensors,
        usage.downtime_costs,
        usage.energy_consumption,
        usage.machine_availability,
        usage.peak_power_demand,
        usage.sensor_resample,
    )
}


def build_report(
    lake: Lake, name: str, at: datetime, since: datetime | None = None
) -> DataFrame:
    """Build a report on data ingested by ``at``, from ``since`` or over the full history."""

    def read_events(table: Table) -> DataFrame:
        df = table.read() if since is None else filter_period(table.read(since), since)
        return filter_arrived_by(df, at).select(*DELIVERED_EVENT_SCHEMA)

    loaders = {
        "deliveries": lambda: read_events(lake.bronze),
        "events": lambda: read_events(lake.silver),
        "machines": lake.catalogue.read,
        "at": lambda: at,
        **{log_name: table.read for log_name, table in lake.logs.items()},
    }
    parameters = inspect.signature(REPORTS[name]).parameters
    return REPORTS[name](
        **{key: load() for key, load in loaders.items() if key in parameters}
    )


def publish_report(
    lake: Lake, name: str, at: datetime, since: datetime | None = None
) -> Table:
    """Write a report under ``reports/``, overwriting the previous version."""
    table = lake.table(f"reports/{name}", partition_by=())
    table.overwrite(build_report(lake, name, at, since))
    return table
