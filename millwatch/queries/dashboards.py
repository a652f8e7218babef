"""Dashboard queries: fleet state, KPI views, energy and availability."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.times import HOUR
from millwatch.operators import activity, fleet, kpis, usage
from millwatch.queries.common import (
    CLEAN_EVENTS,
    END_OF_RECORDING,
    FIRST_DAY,
    EVENT_SPANS,
    IS_COMPLETE,
    KPIS,
    SECOND_DAY,
    STATUS_CLASS,
    latest_per_key_sql,
)
from millwatch.sources.datasets import Dataset

BOARD_TIME = SECOND_DAY + 12 * HOUR


def latest_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each machine."""
    return fleet.latest_machine_state(Dataset(spark, data_dir).deliveries())


LATEST_MACHINE_STATE_SQL = f"""
SELECT machine_id, event_id, timestamp, temperature, vibration, energy_kw, status
FROM {latest_per_key_sql("machine_events", "machine_id")}"""


def fleet_status_board(
    spark: SparkSession, data_dir: str, *, at: datetime = BOARD_TIME
) -> DataFrame:
    """Count the OK, alerting, failed and silent machines per location as of ``at``."""
    data = Dataset(spark, data_dir)
    return fleet.fleet_status_board(data.deliveries(), data.machines(), at)


FLEET_STATUS_BOARD_SQL = f"""
WITH recent AS (
    FROM machine_events WHERE ingested_at <= '{BOARD_TIME}'
     AND timestamp BETWEEN '{BOARD_TIME - HOUR}' AND '{BOARD_TIME}')
SELECT location, count(*) AS machine_count, count(*) FILTER (status = 'OK') AS ok_machines,
       count(*) FILTER (status = 'ALERT') AS alert_machines,
       count(*) FILTER (status = 'FAILURE') AS failed_machines,
       count(timestamp) FILTER ({STATUS_CLASS} = 'OTHER') AS other_machines,
       count(*) FILTER (timestamp IS NULL) AS silent_machines
FROM machines LEFT JOIN {latest_per_key_sql("recent", "machine_id")} USING (machine_id) GROUP BY ALL"""


def reporting_gaps(
    spark: SparkSession, data_dir: str, *, at: datetime = END_OF_RECORDING
) -> DataFrame:
    """Find gaps longer than 30 minutes in each machine's telemetry."""
    return activity.reporting_gaps(Dataset(spark, data_dir).deliveries(), at)


REPORTING_GAPS_SQL = f"""
SELECT machine_id, timestamp AS silent_from,
       lead(timestamp) OVER (PARTITION BY machine_id ORDER BY timestamp) AS silent_until,
       date_diff('microsecond', timestamp, coalesce(silent_until, '{END_OF_RECORDING}')) / 1e6
           AS gap_seconds
FROM machine_events WHERE {IS_COMPLETE} QUALIFY gap_seconds > 1800"""


def plant_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily KPIs at the machine, type, location and fleet levels."""
    data = Dataset(spark, data_dir)
    return kpis.plant_kpi_rollup(data.events(), data.machines())


PLANT_KPI_ROLLUP_SQL = f"""
SELECT timestamp::DATE AS event_date,
       CASE grouping(location, type, machine_id) WHEN 0 THEN 'machine' WHEN 1 THEN 'type'
            WHEN 3 THEN 'location' ELSE 'fleet' END AS level,
       location, type, machine_id, count(*) AS readings, {KPIS}
FROM {CLEAN_EVENTS} LEFT JOIN machines USING (machine_id)
GROUP BY event_date, ROLLUP (location, type, machine_id)"""


def shift_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per location for the shifts starting at 06:00, 14:00 and 22:00."""
    data = Dataset(spark, data_dir)
    return kpis.shift_kpis(data.events(), data.machines())


SHIFT_KPIS_SQL = f"""
SELECT location,
       time_bucket(INTERVAL 8 HOUR, timestamp, TIMESTAMP '1970-01-01 06:00:00') AS shift_start,
       count(DISTINCT machine_id) AS active_machines, count(*) AS readings, {KPIS}
FROM {CLEAN_EVENTS} LEFT JOIN machines USING (machine_id) GROUP BY ALL"""


def kpi_hour_grid(
    spark: SparkSession, data_dir: str, *, start: datetime = FIRST_DAY, hours: int = 48
) -> DataFrame:
    """Build a gap-filled hourly KPI series for every catalogued machine."""
    data = Dataset(spark, data_dir)
    return kpis.kpi_hour_grid(data.events(since=start), data.machines(), start, hours)


KPI_HOUR_GRID_SQL = f"""
WITH grid AS (
    SELECT machine_id, TIMESTAMP '{FIRST_DAY}' + to_hours(unnest(range(48))) AS hour_start
    FROM machines),
hourly AS (
    SELECT machine_id, hour_start, count(timestamp) AS readings,
           count(*) FILTER (status = 'FAILURE') AS failures,
           coalesce(sum(production_count), 0)::BIGINT AS units, avg(temperature) AS avg_temperature
    FROM grid LEFT JOIN (SELECT *, date_trunc('hour', timestamp) AS hour_start FROM {CLEAN_EVENTS})
         USING (machine_id, hour_start)
    GROUP BY ALL)
SELECT *, last_value(avg_temperature IGNORE NULLS)
              OVER (PARTITION BY machine_id ORDER BY hour_start) AS carried_temperature
FROM hourly"""


def rolling_machine_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's rolling 24-hour KPIs for every hour in which it reported."""
    return kpis.rolling_machine_kpis(Dataset(spark, data_dir).events())


ROLLING_MACHINE_KPIS_SQL = f"""
WITH clean AS (SELECT *, date_trunc('hour', timestamp) AS event_hour FROM {CLEAN_EVENTS})
SELECT machine_id, hour_start, count(DISTINCT event_hour) AS active_hours, {KPIS}
FROM (SELECT DISTINCT machine_id, event_hour AS hour_start FROM clean) JOIN clean USING (machine_id)
WHERE event_hour BETWEEN hour_start - INTERVAL 23 HOUR AND hour_start GROUP BY ALL"""


def least_efficient_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five least efficient machines per location and day."""
    data = Dataset(spark, data_dir)
    return kpis.least_efficient_machines(data.events(), data.machines())


LEAST_EFFICIENT_MACHINES_SQL = f"""
SELECT location, event_date,
       row_number() OVER (PARTITION BY location, event_date ORDER BY efficiency, machine_id)::INT
           AS place,
       machine_id, total_production_count, failures, alerts, efficiency
FROM (SELECT location, machine_id, timestamp::DATE AS event_date, {KPIS}
      FROM {CLEAN_EVENTS} JOIN machines USING (machine_id) GROUP BY ALL)
WHERE location IS NOT NULL AND total_production_count IS NOT NULL QUALIFY place <= 5"""


def _split_spans_sql(period: str) -> str:
    return f"""(
    SELECT *, date_diff('microsecond', greatest(timestamp, period_start),
                        least(held_until, period_start + INTERVAL 1 {period})) / 1e6 AS held
    FROM (SELECT *, date_trunc('{period}', timestamp) + unnest([0, 1]) * INTERVAL 1 {period}
                        AS period_start
          FROM {EVENT_SPANS})
    WHERE held > 0)"""


def energy_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy use (kWh) and time-weighted mean power per machine and hour."""
    return usage.energy_consumption(Dataset(spark, data_dir).event_series())


ENERGY_CONSUMPTION_SQL = f"""
SELECT machine_id, period_start AS hour_start, sum(held) AS covered_seconds,
       sum(energy_kw * held) / 3600 AS energy_kwh,
       sum(energy_kw * held) / sum(held) AS mean_power_kw
FROM {_split_spans_sql("hour")} WHERE energy_kw IS NOT NULL GROUP BY ALL"""


def machine_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time in each status and the resulting availability per machine and day."""
    return usage.machine_availability(Dataset(spark, data_dir).event_series())


MACHINE_AVAILABILITY_SQL = f"""
SELECT machine_id, period_start::DATE AS event_date, sum(if(status = 'OK', held, 0)) AS ok_seconds,
       sum(if(status = 'ALERT', held, 0)) AS alert_seconds,
       sum(if(status = 'FAILURE', held, 0)) AS failure_seconds,
       sum(if({STATUS_CLASS} = 'OTHER', held, 0)) AS other_seconds,
       (ok_seconds + alert_seconds) / nullif(ok_seconds + alert_seconds + failure_seconds, 0)
           AS availability
FROM {_split_spans_sql("day")} GROUP BY machine_id, event_date"""


def downtime_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate production and energy (kWh) lost to alerts and failures per machine and day."""
    return usage.downtime_costs(Dataset(spark, data_dir).event_series())


DOWNTIME_COSTS_SQL = f"""
SELECT machine_id, timestamp::DATE AS event_date,
       sum(if(status = 'OK' AND production_count BETWEEN 1 AND 5, production_count, 0))::BIGINT
           AS units,
       sum(if(status = 'OK', held, 0)) AS productive_hours,
       sum(if(status IN ('ALERT', 'FAILURE'), held, 0)) AS troubled_hours,
       sum(if(status IN ('ALERT', 'FAILURE'), held * greatest(energy_kw, 0), 0)) AS wasted_kwh,
       units * troubled_hours / nullif(productive_hours, 0) AS lost_units
FROM (SELECT *, date_diff('microsecond', timestamp, held_until) / 3.6e9 AS held FROM {EVENT_SPANS})
GROUP BY machine_id, event_date"""


def peak_power_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak 15-minute power demand per location and day."""
    data = Dataset(spark, data_dir)
    return usage.peak_power_demand(data.events(), data.machines())


PEAK_POWER_DEMAND_SQL = f"""
WITH machine_power AS (
    SELECT location, machine_id, time_bucket(INTERVAL 15 MINUTE, timestamp) AS slot,
           avg(energy_kw) AS kw
    FROM {CLEAN_EVENTS} JOIN machines USING (machine_id)
    WHERE location IS NOT NULL AND energy_kw IS NOT NULL GROUP BY ALL)
SELECT location, slot::DATE AS event_date, slot AS peak_start, sum(kw) AS peak_kw,
       count(*) AS machines_at_peak,
       avg(peak_kw) OVER (PARTITION BY location, event_date) AS mean_kw
FROM machine_power GROUP BY location, slot
QUALIFY row_number() OVER (
    PARTITION BY location, event_date ORDER BY round(peak_kw, 6) DESC, slot) = 1"""
