"""Reliability queries: incidents, failure rates, survival, early warnings and co-failures."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators import cofailures, early_warning, reliability
from millwatch.queries.common import (
    CLEAN_EVENTS,
    EVENT_SPANS,
    MACHINE_EVENT_WINDOW,
    IS_FAILURE,
    STATUS_CLASS,
)
from millwatch.sources.datasets import Dataset

# Event spans with their duration, a flag for the start of each failure or non-failure run, and
# the next event's failure flag and timestamp.
_MARKED_EVENTS = f"""(
    SELECT *, {IS_FAILURE} AS failing, date_diff('microsecond', timestamp, held_until) AS held,
           failing IS DISTINCT FROM lag(failing) OVER {MACHINE_EVENT_WINDOW} AS opens,
           lead(failing) OVER {MACHINE_EVENT_WINDOW} AS next_failing,
           lead(timestamp) OVER {MACHINE_EVENT_WINDOW} AS next_time
    FROM {EVENT_SPANS})"""


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run of consecutive failure readings into one incident."""
    return reliability.failure_episodes(Dataset(spark, data_dir).event_series())


FAILURE_EPISODES_SQL = f"""
SELECT machine_id, episode_no, min(timestamp) AS started_at, max(timestamp) AS last_failure_at,
       max(next_time) FILTER (NOT next_failing) AS recovered_at, count(*) AS readings,
       max(temperature) AS peak_temperature, max(vibration) AS peak_vibration
FROM (SELECT *, count(*) FILTER (opens) OVER {MACHINE_EVENT_WINDOW} AS episode_no
      FROM {_MARKED_EVENTS} WHERE failing)
GROUP BY ALL"""


def reliability_by_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time between failures (MTBF) and to repair (MTTR) by manufacturer and type."""
    dataset = Dataset(spark, data_dir)
    return reliability.reliability_by_maker(dataset.event_series(), dataset.machines())


RELIABILITY_BY_MAKER_SQL = f"""
SELECT manufacturer, type, count(DISTINCT machine_id) AS machine_count,
       count(*) FILTER (failing AND opens) AS incidents,
       sum(if(status IN ('OK', 'ALERT'), held, 0)) / 3.6e9 AS up_hours,
       sum(if(failing, held, 0)) / 3.6e9 AS down_hours,
       up_hours / nullif(incidents, 0) AS mtbf_hours,
       down_hours / nullif(incidents, 0) AS mttr_hours
FROM machines LEFT JOIN {_MARKED_EVENTS} USING (machine_id) GROUP BY manufacturer, type"""


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by machine type and cause: temperature, vibration, both or unexplained."""
    dataset = Dataset(spark, data_dir)
    return reliability.failure_causes(dataset.event_series(), dataset.machines())


FAILURE_CAUSES_SQL = f"""
SELECT type,
       CASE WHEN temperature > max_temperature
            THEN if(vibration > max_vibration, 'both', 'temperature')
            ELSE if(vibration > max_vibration, 'vibration', 'unexplained') END AS cause,
       count(*) AS incidents, count(DISTINCT machine_id) AS machine_count,
       incidents / sum(incidents) OVER (PARTITION BY type) AS share
FROM {_MARKED_EVENTS} JOIN machines USING (machine_id)
WHERE failing AND opens GROUP BY type, cause"""


def failure_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure and alert rates by machine type and age."""
    dataset = Dataset(spark, data_dir)
    return reliability.failure_rate_by_age(dataset.events(), dataset.machines())


FAILURE_RATE_BY_AGE_SQL = f"""
SELECT type,
       if(timestamp >= install_date, (timestamp::DATE - install_date) // 365, NULL)::INT
           AS age_years,
       count(DISTINCT machine_id) AS machine_count, count(*) AS readings,
       count(*) FILTER (status = 'FAILURE') / count(*) AS failure_rate,
       count(*) FILTER (status = 'ALERT') / count(*) AS alert_rate
FROM {CLEAN_EVENTS} JOIN machines USING (machine_id) GROUP BY ALL"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status transition counts and probabilities per machine type."""
    dataset = Dataset(spark, data_dir)
    return reliability.status_transitions(dataset.event_series(), dataset.machines())


STATUS_TRANSITIONS_SQL = f"""
SELECT type, from_status, to_status, count(*) AS transitions,
       transitions / sum(transitions) OVER (PARTITION BY type, from_status) AS probability
FROM (SELECT *, {STATUS_CLASS} AS to_status, lag(to_status) OVER {MACHINE_EVENT_WINDOW} AS from_status
      FROM {CLEAN_EVENTS})
LEFT JOIN machines USING (machine_id)
WHERE from_status IS NOT NULL GROUP BY type, from_status, to_status"""


def failure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of hours to failure per machine type."""
    dataset = Dataset(spark, data_dir)
    return reliability.failure_survival(dataset.event_series(), dataset.machines())


FAILURE_SURVIVAL_SQL = f"""
WITH spells AS (
    SELECT type, (sum(held) // 3600000000)::BIGINT AS run_hours,
           bool_or(next_failing) IS TRUE AS ended
    FROM (SELECT *, count(*) FILTER (opens) OVER {MACHINE_EVENT_WINDOW} AS spell
          FROM {_MARKED_EVENTS} WHERE NOT failing)
    JOIN machines USING (machine_id) GROUP BY type, machine_id, spell),
lengths AS (
    SELECT type, run_hours,
           sum(count(*)) OVER (PARTITION BY type ORDER BY run_hours DESC)::BIGINT AS at_risk,
           count(*) FILTER (ended) AS failed, count(*) FILTER (NOT ended) AS censored
    FROM spells GROUP BY type, run_hours)
SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY type ORDER BY run_hours) AS survival
FROM lengths"""


def concurrent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when at least two machines at the same location were down."""
    dataset = Dataset(spark, data_dir)
    return reliability.concurrent_failures(dataset.event_series(), dataset.machines())


CONCURRENT_FAILURES_SQL = f"""
WITH outages AS (
    FROM {EVENT_SPANS} JOIN machines USING (machine_id)
    WHERE status = 'FAILURE' AND location IS NOT NULL),
moments AS (SELECT DISTINCT location, unnest([timestamp, held_until]) AS moment FROM outages),
levels AS (
    SELECT location, moment, count(*) FILTER (timestamp <= moment AND moment < held_until) AS down
    FROM moments JOIN outages USING (location) GROUP BY ALL),
stretches AS (
    SELECT *, lead(moment) OVER w AS next_moment, count(*) FILTER (down < 2) OVER w AS period
    FROM levels WINDOW w AS (PARTITION BY location ORDER BY moment))
SELECT location, min(moment) AS started_at, max(next_moment) AS ended_at, max(down) AS peak_machines
FROM stretches WHERE down >= 2 GROUP BY location, period"""


def alert_ratio_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at several alert thresholds per machine type."""
    dataset = Dataset(spark, data_dir)
    return early_warning.alert_ratio_sweep(dataset.event_series(), dataset.machines())


ALERT_RATIO_SWEEP_SQL = f"""
WITH clean AS {CLEAN_EVENTS},
cases AS (
    SELECT type, alert_percent,
           e.temperature > alert_percent / 100 * max_temperature
               OR e.vibration > alert_percent / 100 * max_vibration AS warned,
           (f.timestamp <= e.timestamp + INTERVAL 1 HOUR) IS TRUE AS fails
    FROM clean e JOIN machines m USING (machine_id)
    ASOF LEFT JOIN (FROM clean WHERE status = 'FAILURE') f
      ON e.machine_id = f.machine_id AND e.timestamp < f.timestamp,
    unnest([80, 85, 90, 95]) AS thresholds(alert_percent)
    WHERE e.status IN ('OK', 'ALERT')
      AND e.temperature + e.vibration + max_temperature + max_vibration IS NOT NULL)
SELECT type, alert_percent, count(*) FILTER (warned AND fails) AS hits,
       count(*) FILTER (warned AND NOT fails) AS false_alarms,
       count(*) FILTER (NOT warned AND fails) AS misses,
       count(*) FILTER (NOT warned AND NOT fails) AS quiet,
       hits / nullif(hits + false_alarms, 0) AS alert_precision,
       hits / nullif(hits + misses, 0) AS alert_recall
FROM cases GROUP BY type, alert_percent"""


def chattering_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines with chattering alerts (repeated OK-ALERT-OK transitions) per day."""
    return early_warning.chattering_alerts(Dataset(spark, data_dir).event_series())


CHATTERING_ALERTS_SQL = f"""
SELECT machine_id, timestamp::DATE AS event_date, count(*) AS alerts,
       count(*) FILTER (fleeting) AS fleeting_alerts, fleeting_alerts / alerts AS fleeting_share
FROM (SELECT *, lag(status) OVER w = 'OK' AND lead(status) OVER w = 'OK' AS fleeting
      FROM {CLEAN_EVENTS} WINDOW w AS {MACHINE_EVENT_WINDOW})
WHERE status = 'ALERT' GROUP BY machine_id, event_date HAVING fleeting_alerts >= 3"""


def pre_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the readings in the hour before each failure onset."""
    return early_warning.pre_failure_profile(Dataset(spark, data_dir).event_series())


PRE_FAILURE_PROFILE_SQL = f"""
SELECT event_id, machine_id, timestamp, count(*) OVER w AS readings,
       count(*) FILTER (status = 'ALERT') OVER w AS alerts,
       avg(temperature) OVER w AS avg_temperature, avg(vibration) OVER w AS avg_vibration,
       avg(energy_kw) OVER w AS avg_energy_kw,
       date_diff('microsecond', min(timestamp) FILTER (status = 'ALERT') OVER w, timestamp) / 1e6
           AS warning_seconds
FROM {_MARKED_EVENTS}
WINDOW w AS (PARTITION BY machine_id ORDER BY timestamp
             RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY failing AND opens"""


def cofailure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines that repeatedly fail together into connected components."""
    dataset = Dataset(spark, data_dir)
    return cofailures.cofailure_groups(dataset.deliveries(), dataset.machines())


COFAILURE_GROUPS_SQL = """
WITH RECURSIVE slots AS (
    SELECT DISTINCT machine_id, location, time_bucket(INTERVAL 15 MINUTE, timestamp) AS slot
    FROM machine_events JOIN machines USING (machine_id)
    WHERE status = 'FAILURE' AND timestamp IS NOT NULL AND location IS NOT NULL),
linked AS (
    SELECT a.machine_id, b.machine_id AS partner FROM slots a JOIN slots b USING (location, slot)
    WHERE a.machine_id <> b.machine_id GROUP BY ALL HAVING count(*) >= 4),
reached(machine_id, location, member) AS (
    SELECT DISTINCT machine_id, location, machine_id FROM slots
    UNION
    SELECT r.machine_id, location, partner FROM reached r JOIN linked l ON l.machine_id = member)
SELECT machine_id, location, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM linked l WHERE l.machine_id = reached.machine_id) AS links
FROM reached GROUP BY machine_id, location"""
