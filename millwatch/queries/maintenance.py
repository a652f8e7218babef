"""Queries that join telemetry with the production plan, inspection log and maintenance log."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators import effectiveness, maintenance
from millwatch.queries.common import CLEAN_EVENTS, EVENT_SPANS
from millwatch.queries.reliability import FAILURE_EPISODES_SQL
from millwatch.sources.datasets import Dataset


def equipment_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OEE (availability * performance * quality) for each planned shift."""
    data = Dataset(spark, data_dir)
    plant_logs = data.shifts(), data.rejects(), data.work_orders()
    return effectiveness.equipment_effectiveness(data.event_series(), *plant_logs)


EQUIPMENT_EFFECTIVENESS_SQL = f"""
WITH shifts AS (FROM planned_shifts WHERE machine_id IS NOT NULL AND starts_at < ends_at),
stops AS (FROM work_orders WHERE kind = 'PLANNED' AND starts_at < ends_at),
events AS MATERIALIZED {EVENT_SPANS},
cuts AS (
    SELECT DISTINCT shift_no, machine_id, cut
    FROM (SELECT s.*, unnest([s.starts_at, s.ends_at, o.starts_at, o.ends_at]) AS cut
          FROM shifts s LEFT JOIN stops o USING (machine_id))
    WHERE cut BETWEEN starts_at AND ends_at),
pieces AS (
    SELECT p.* FROM (SELECT *, lead(cut) OVER (PARTITION BY shift_no ORDER BY cut) AS next_cut
                     FROM cuts) p
    ANTI JOIN stops o ON o.machine_id = p.machine_id AND cut >= starts_at AND cut < ends_at),
totals AS (
    SELECT shift_no, machine_id, starts_at, ends_at, ideal_cycle_seconds AS cycle,
        (SELECT coalesce(sum(date_diff('microsecond', cut, next_cut)), 0) / 1e6
         FROM pieces p WHERE p.shift_no = s.shift_no) AS planned_seconds,
        (SELECT coalesce(sum(date_diff(
                    'microsecond', greatest(cut, timestamp), least(next_cut, held_until))), 0) / 1e6
         FROM pieces p JOIN events USING (machine_id)
         WHERE p.shift_no = s.shift_no AND status IN ('OK', 'ALERT')
           AND timestamp < next_cut AND held_until > cut) AS run_seconds,
        (SELECT coalesce(sum(production_count), 0)::BIGINT FROM events e
         WHERE e.machine_id = s.machine_id AND production_count > 0
           AND timestamp >= starts_at AND timestamp < ends_at) AS units,
        (SELECT coalesce(sum(r.rejected_units), 0)::BIGINT FROM quality_rejects r
         WHERE r.machine_id = s.machine_id AND r.rejected_units > 0
           AND made_at >= starts_at AND made_at < ends_at) AS rejected_units
    FROM shifts s)
SELECT * EXCLUDE (cycle), run_seconds / nullif(planned_seconds, 0) AS availability,
       if(cycle > 0, cycle * units / nullif(run_seconds, 0), NULL) AS performance,
       greatest(units - rejected_units, 0) / nullif(units, 0) AS quality,
       if(0 IN (availability, performance, quality), 0, availability * performance * quality)
           AS effectiveness
FROM totals"""


def incident_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match failure episodes to work orders and classify as planned, repaired or unattended."""
    data = Dataset(spark, data_dir)
    return maintenance.incident_work_orders(data.event_series(), data.work_orders())


INCIDENT_WORK_ORDERS_SQL = f"""
SELECT e.machine_id, episode_no, started_at, last_failure_at,
       CASE kind WHEN 'PLANNED' THEN 'planned' WHEN 'REPAIR' THEN 'repaired'
                 ELSE 'unattended' END AS handling,
       order_no,
       CASE WHEN kind = 'REPAIR'
            THEN greatest(date_diff('microsecond', started_at, starts_at), 0) / 1e6
       END AS response_seconds
FROM ({FAILURE_EPISODES_SQL}) e
LEFT JOIN (FROM work_orders WHERE starts_at < ends_at AND kind IN ('PLANNED', 'REPAIR')) o
  ON o.machine_id = e.machine_id AND ends_at > started_at
 AND starts_at <= if(kind = 'PLANNED', started_at, last_failure_at + INTERVAL 30 MINUTE)
QUALIFY row_number() OVER (
    PARTITION BY e.machine_id, episode_no ORDER BY kind, starts_at, order_no) = 1"""


def repair_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repair's before and after sensor levels, vibration drop and next failure."""
    data = Dataset(spark, data_dir)
    return maintenance.repair_effects(
        data.events(), data.machines(), data.work_orders()
    )


def rejects_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reject rate per machine type and temperature or vibration load band."""
    data = Dataset(spark, data_dir)
    return effectiveness.rejects_by_condition(
        data.events(), data.machines(), data.rejects()
    )


REJECTS_BY_CONDITION_SQL = f"""
WITH readings AS (
    SELECT *, CASE WHEN max_temperature > 0 AND max_vibration > 0
                    AND temperature + vibration IS NOT NULL
                   THEN least(greatest(floor(10 * greatest(temperature / max_temperature,
                                                           vibration / max_vibration)), 0), 13)::INT
              END AS load_band
    FROM {CLEAN_EVENTS} JOIN machines USING (machine_id)),
traced AS (
    SELECT m.type, load_band, rejected_units
    FROM quality_rejects q JOIN machines m USING (machine_id)
    LEFT JOIN readings r
      ON r.machine_id = q.machine_id AND timestamp BETWEEN made_at - INTERVAL 30 MINUTE AND made_at
    WHERE rejected_units > 0
    QUALIFY row_number() OVER (PARTITION BY reject_no ORDER BY timestamp DESC, event_id DESC) = 1)
SELECT *, rejected_units / nullif(units, 0) AS reject_rate
FROM (SELECT type, load_band, count(timestamp) AS readings,
             sum(greatest(production_count, 0))::BIGINT AS units,
             coalesce(sum(rejected_units), 0)::BIGINT AS rejected_units
      FROM (FROM readings UNION ALL BY NAME FROM traced) GROUP BY ALL)"""
