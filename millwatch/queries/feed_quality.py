"""Data quality checks on deliveries: id collisions, late data, dropped rows and rule violations."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators import feed_quality, fleet
from millwatch.queries.common import (
    CLEAN_EVENTS,
    DERIVED_STATUS,
    IS_COMPLETE,
    STATUS_CLASS,
)
from millwatch.sources.datasets import Dataset


def event_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids shared by distinct readings, which overwrite each other in silver."""
    return feed_quality.event_id_collisions(Dataset(spark, data_dir).deliveries())


EVENT_ID_COLLISIONS_SQL = f"""
SELECT event_id, count(DISTINCT (machine_id, timestamp)) AS readings,
       count(DISTINCT machine_id) AS machine_count, count(*) AS deliveries,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM machine_events WHERE {IS_COMPLETE} GROUP BY ALL HAVING readings > 1"""


def lookback_missed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late readings missed by a silver job that runs every minute with a one-hour lookback."""
    return feed_quality.lookback_missed_events(Dataset(spark, data_dir).deliveries())


LOOKBACK_MISSED_EVENTS_SQL = f"""
SELECT event_id, machine_id, timestamp, min(ingested_at) AS first_ingested_at,
       date_diff('microsecond', timestamp, min(ingested_at)) / 1e6 AS delay_seconds,
       count(*) AS deliveries
FROM machine_events WHERE {IS_COMPLETE} GROUP BY event_id, machine_id, timestamp
HAVING bool_and(ingested_at > date_trunc('minute', timestamp + INTERVAL 1 HOUR))"""


def lookback_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of readings silver would miss with lookbacks from five minutes to a day."""
    return feed_quality.lookback_sweep(Dataset(spark, data_dir).deliveries())


LOOKBACK_SWEEP_SQL = f"""
SELECT lookback_minutes, count(*) AS readings, count(*) FILTER (missed) AS missed_readings,
       missed_readings / readings AS missed_share
FROM (SELECT lookback_minutes, bool_and(
                 ingested_at > date_trunc('minute', timestamp + to_minutes(lookback_minutes))
             ) AS missed
      FROM (SELECT *, unnest({list(feed_quality.LOOKBACK_MINUTES)}) AS lookback_minutes
            FROM machine_events WHERE {IS_COMPLETE})
      GROUP BY lookback_minutes, event_id, machine_id, timestamp)
GROUP BY lookback_minutes"""


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines whose clocks run ahead or have been reset."""
    return feed_quality.clock_faults(Dataset(spark, data_dir).deliveries())


CLOCK_FAULTS_SQL = f"""
SELECT machine_id, count(*) AS deliveries, count(*) FILTER (is_early) AS early_rows,
       count(*) FILTER (is_reset) AS reset_rows, max(ahead) FILTER (is_early) AS max_lead_seconds,
       min(ingested_at) FILTER (is_early OR is_reset) AS first_noticed,
       max(ingested_at) FILTER (is_early OR is_reset) AS last_noticed
FROM (SELECT *, date_diff('microsecond', ingested_at, timestamp) / 1e6 AS ahead,
             ahead > 60 AS is_early, ahead < -365 * 86400 AS is_reset
      FROM machine_events WHERE {IS_COMPLETE})
GROUP BY machine_id HAVING early_rows + reset_rows > 0"""


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay distribution per ingestion hour, for sizing lookback windows."""
    return feed_quality.arrival_delays(Dataset(spark, data_dir).deliveries())


ARRIVAL_DELAYS_SQL = """
WITH delays AS (
    SELECT date_trunc('hour', ingested_at) AS hour_start,
           date_diff('microsecond', timestamp, ingested_at) / 1e6 AS delay,
           100 * count(*) OVER (PARTITION BY hour_start ORDER BY delay)
               // count(*) OVER (PARTITION BY hour_start) AS reached
    FROM machine_events WHERE timestamp IS NOT NULL)
SELECT hour_start, count(*) AS deliveries, count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (delay > 3600) AS late_rows,
       min(delay) FILTER (reached >= 50) AS p50_seconds,
       min(delay) FILTER (reached >= 95) AS p95_seconds,
       min(delay) FILTER (reached >= 99) AS p99_seconds, max(delay) AS max_seconds
FROM delays GROUP BY ALL"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across bronze, silver and gold for each event hour."""
    return feed_quality.layer_reconciliation(Dataset(spark, data_dir).deliveries())


LAYER_RECONCILIATION_SQL = f"""
SELECT date_trunc('hour', timestamp) AS hour_start, count(*) FILTER (NOT clean) AS bronze_rows,
       count(*) FILTER (NOT ({IS_COMPLETE})) AS incomplete_rows,
       bronze_rows - incomplete_rows - count(*) FILTER (clean) AS superseded_rows,
       count(*) FILTER (clean) AS silver_rows,
       count(DISTINCT machine_id) FILTER (clean) AS gold_rows,
       count(*) FILTER (clean AND {STATUS_CLASS} = 'OTHER') AS uncounted_events
FROM (SELECT *, false AS clean FROM machine_events UNION ALL SELECT *, true FROM {CLEAN_EVENTS})
GROUP BY hour_start"""


def event_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each documented validation rule per machine."""
    data = Dataset(spark, data_dir)
    return feed_quality.event_rule_violations(data.deliveries(), data.machines())


EVENT_RULE_VIOLATIONS_SQL = f"""
WITH checked AS (
    SELECT machine_id,
           NOT regexp_full_match(coalesce(event_id, ''), 'evt-[0-9]+') AS bad_event_id,
           machines.machine_id IS NULL AS unknown_machine,
           timestamp IS NULL AS no_timestamp,
           temperature + vibration + energy_kw + production_count IS NULL AS missing_measure,
           least(temperature, vibration, energy_kw) < 0
               OR temperature > 1.3::DOUBLE * max_temperature
               OR vibration > 1.3::DOUBLE * max_vibration
               OR energy_kw > 1.3::DOUBLE * max_energy_kw AS sensor_out_of_range,
           {STATUS_CLASS} = 'OTHER' AS unknown_status,
           status = 'OK' AND production_count NOT BETWEEN 1 AND 5
               OR status IN ('ALERT', 'FAILURE') AND production_count <> 0 AS bad_production
    FROM machine_events LEFT JOIN machines USING (machine_id))
SELECT machine_id, rule_name, count(*) FILTER (broken) AS violations, count(*) AS checked_rows
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (machine_id))))
GROUP BY ALL HAVING violations > 0"""


def status_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and derived statuses per machine type."""
    data = Dataset(spark, data_dir)
    return fleet.status_agreement(data.events(), data.machines())


STATUS_AGREEMENT_SQL = f"""
SELECT *, readings / sum(readings) OVER (PARTITION BY type, derived_status) AS share
FROM (SELECT type, {STATUS_CLASS} AS reported_status,
             coalesce({DERIVED_STATUS}, 'UNDECIDED') AS derived_status, count(*) AS readings
      FROM {CLEAN_EVENTS} LEFT JOIN machines USING (machine_id) GROUP BY ALL)"""
