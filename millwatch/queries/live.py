"""Queries that run a streaming job over a full dataset and return its output table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators.messages import to_deliveries
from millwatch.plans.lake import Lake
from millwatch.plans.playback import StreamReplayer
from millwatch.queries.common import (
    EVENT_FIELDS,
    HOUR_PARTS,
    IS_COMPLETE,
    IS_FAILURE,
    KPIS,
    PARSED_MESSAGES,
    SECOND_DAY,
    hourly_kpis_sql,
    latest_per_key_sql,
)
from millwatch.queries.dashboards import LATEST_MACHINE_STATE_SQL
from millwatch.schemas import DELIVERED_EVENT_SCHEMA, HOUR_COLUMNS
from millwatch.sources.datasets import Dataset
from millwatch.sources.topics import stream_parquet
from millwatch.streaming import alerts, events, kpis, sessions


def stream_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each machine from the event stream."""
    deliveries = Dataset(spark, data_dir).delivery_stream()
    return events.machine_state(deliveries, Lake.in_scratch_space(spark)).result()


STREAM_MACHINE_STATE_SQL = LATEST_MACHINE_STATE_SQL


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated readings from the event stream."""
    deliveries = Dataset(spark, data_dir).delivery_stream()
    job = events.unique_readings(deliveries, Lake.in_scratch_space(spark))
    return job.result().drop(*HOUR_COLUMNS)


STREAM_DEDUPE_READINGS_SQL = f"""
SELECT {EVENT_FIELDS} FROM {latest_per_key_sql("machine_events", "event_id, machine_id, timestamp")}"""


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the message stream directly into silver, keeping the latest version of each event."""
    deliveries = to_deliveries(Dataset(spark, data_dir).topic().stream(spark))
    return events.newest_events(deliveries, Lake.in_scratch_space(spark)).result()


STREAM_SILVER_UPSERT_SQL = f"""
SELECT {EVENT_FIELDS}, {HOUR_PARTS}, {IS_FAILURE} AS is_failure
FROM {latest_per_key_sql(PARSED_MESSAGES)}"""


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event stream into gold, updating completed hours when late events arrive."""
    deliveries = Dataset(spark, data_dir).delivery_stream()
    return kpis.current_hours(deliveries, Lake.in_scratch_space(spark)).result()


STREAM_HOURLY_KPIS_SQL = hourly_kpis_sql(
    f"(SELECT DISTINCT {EVENT_FIELDS} FROM machine_events WHERE {IS_COMPLETE})"
)


def stream_closed_hours(
    spark: SparkSession, data_dir: str, *, stops: Sequence[datetime] = (SECOND_DAY,)
) -> DataFrame:
    """Return the final hourly KPIs per machine, emitted one hour after each window ends.

    Deliveries are replayed in arrival order, and the job is restarted after each time in ``stops``.
    """
    lake = Lake.in_scratch_space(spark)
    replayer = StreamReplayer(
        Dataset(spark, data_dir).deliveries(), lake.path("feed"), "ingested_at"
    )
    for stop_at in (*stops, datetime.max):
        replayer.release(stop_at)
        job = kpis.closed_hours(
            stream_parquet(spark, lake.path("feed"), DELIVERED_EVENT_SCHEMA, {}), lake
        )
        job.wait()
    return job.result().drop(*HOUR_COLUMNS)


STREAM_CLOSED_HOURS_SQL = f"""
WITH complete AS (FROM machine_events WHERE {IS_COMPLETE})
SELECT machine_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS readings, {KPIS}
FROM complete
WHERE ingested_at < hour_start + INTERVAL 2 HOUR
  AND hour_start + INTERVAL 2 HOUR < (SELECT max(ingested_at) FROM complete)
GROUP BY ALL"""


def stream_sliding_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health metrics per location over one-hour windows that slide every five minutes."""
    data = Dataset(spark, data_dir)
    job = kpis.location_health(
        data.delivery_stream(), data.machines, Lake.in_scratch_space(spark)
    )
    metrics = ("readings", "failures", "alerts", "avg_temperature", "peak_vibration")
    return job.result().select("location", "window_start", *metrics)


STREAM_SLIDING_HEALTH_SQL = f"""
SELECT location, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(age) AS window_start,
       count(*) AS readings, count(*) FILTER (status = 'FAILURE') AS failures,
       count(*) FILTER (status = 'ALERT') AS alerts, avg(temperature) AS avg_temperature,
       max(vibration) AS peak_vibration
FROM machine_events LEFT JOIN machines USING (machine_id), range(0, 60, 5) AS ages(age)
WHERE {IS_COMPLETE} GROUP BY ALL"""


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for readings that approach or exceed their machine's sensor limits."""
    data = Dataset(spark, data_dir)
    job = alerts.limit_alerts(
        data.delivery_stream(), data.machines, Lake.in_scratch_space(spark)
    )
    return job.result().drop(*HOUR_COLUMNS)


STREAM_LIMIT_ALERTS_SQL = """
SELECT event_id, machine_id, timestamp, sensor, reading,
       if(sensor = 'temperature', max_temperature, max_vibration) AS sensor_limit,
       if(reading > sensor_limit, 'FAILURE', 'ALERT') AS severity
FROM (FROM machine_events UNPIVOT (reading FOR sensor IN (temperature, vibration)))
JOIN machines USING (machine_id)
WHERE reading > 0.9::DOUBLE * sensor_limit"""


def stream_alert_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts followed by a failure on the same machine within 30 minutes."""
    deliveries = Dataset(spark, data_dir).delivery_stream()
    return (
        alerts.escalations(deliveries, Lake.in_scratch_space(spark))
        .result()
        .drop(*HOUR_COLUMNS)
    )


STREAM_ALERT_ESCALATIONS_SQL = """
SELECT a.machine_id, a.timestamp AS alert_at, min(f.timestamp) AS failure_at,
       date_diff('microsecond', alert_at, failure_at) / 1e6 AS lead_seconds
FROM machine_events a JOIN machine_events f USING (machine_id)
WHERE a.status = 'ALERT' AND f.status = 'FAILURE'
  AND f.timestamp > a.timestamp AND f.timestamp <= a.timestamp + INTERVAL 30 MINUTE
GROUP BY a.machine_id, a.timestamp"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each machine's events into activity sessions, split at gaps of over 30 minutes."""
    deliveries = Dataset(spark, data_dir).delivery_stream()
    job = sessions.activity_sessions(deliveries, Lake.in_scratch_space(spark))
    return job.result().drop(*HOUR_COLUMNS)


STREAM_ACTIVITY_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY machine_id ORDER BY timestamp)
                          + INTERVAL 30 MINUTE AS opens
    FROM machine_events WHERE {IS_COMPLETE})
SELECT machine_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings,
       count(*) FILTER (status = 'FAILURE') AS failures,
       sum(production_count)::BIGINT AS total_production_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY machine_id ORDER BY timestamp) AS run
      FROM marked)
GROUP BY machine_id, run"""


def stream_silent_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactivity alerts for machines with no events ingested for over 30 minutes."""
    deliveries = Dataset(spark, data_dir).delivery_stream()
    job = sessions.silent_machines(deliveries, Lake.in_scratch_space(spark))
    return job.result().drop(*HOUR_COLUMNS)


STREAM_SILENT_MACHINES_SQL = """
SELECT machine_id, ingested_at AS last_heard_at FROM machine_events WHERE machine_id IS NOT NULL
QUALIFY coalesce(lead(ingested_at) OVER (PARTITION BY machine_id ORDER BY ingested_at),
                 max(ingested_at) OVER ()) > ingested_at + INTERVAL 30 MINUTE"""
