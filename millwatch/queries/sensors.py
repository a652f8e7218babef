"""Condition monitoring queries over each machine's sensor time series."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.times import HOUR
from millwatch.operators import baselines, change_points, sensors, smoothing, usage
from millwatch.queries.common import (
    CLEAN_EVENTS,
    END_OF_RECORDING,
    MACHINE_EVENT_WINDOW,
    SENSOR_LIMIT,
    SENSOR_READINGS,
)
from millwatch.sources.datasets import Dataset


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative sensor changes between consecutive events and flag any above 3%."""
    return sensors.sensor_drift(Dataset(spark, data_dir).event_series())


SENSOR_DRIFT_SQL = f"""
SELECT event_id, machine_id, timestamp,
       (temperature - lag(temperature) OVER w) / nullif(lag(temperature) OVER w, 0)
           AS temperature_change,
       (vibration - lag(vibration) OVER w) / nullif(lag(vibration) OVER w, 0) AS vibration_change,
       (energy_kw - lag(energy_kw) OVER w) / nullif(lag(energy_kw) OVER w, 0) AS energy_kw_change,
       greatest(abs(temperature_change), abs(vibration_change), abs(energy_kw_change), 0)
           > 0.03::DOUBLE AS drifted
FROM {CLEAN_EVENTS} WINDOW w AS {MACHINE_EVENT_WINDOW}"""


def sensor_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each machine's sensor values to five-minute intervals by linear interpolation."""
    return usage.sensor_resample(Dataset(spark, data_dir).event_series())


SENSOR_RESAMPLE_SQL = f"""
WITH pairs AS (SELECT a, lead(a) OVER {MACHINE_EVENT_WINDOW} AS b FROM {CLEAN_EVENTS} AS a),
ticks AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, a.timestamp) + to_minutes(unnest(range(0, 35, 5)))
                  AS grid_time
    FROM pairs WHERE b.timestamp <= a.timestamp + INTERVAL 30 MINUTE),
shares AS (
    SELECT *, date_diff('microsecond', a.timestamp, grid_time)
              / date_diff('microsecond', a.timestamp, b.timestamp) AS share
    FROM ticks WHERE a.timestamp <= grid_time AND grid_time < b.timestamp)
SELECT a.machine_id, grid_time, (1 - share) * a.temperature + share * b.temperature AS temperature,
       (1 - share) * a.vibration + share * b.vibration AS vibration,
       (1 - share) * a.energy_kw + share * b.energy_kw AS energy_kw
FROM shares"""


def sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings over three standard deviations from the sensor's trailing six-hour mean."""
    return sensors.sensor_anomalies(Dataset(spark, data_dir).event_series())


SENSOR_ANOMALIES_SQL = f"""
SELECT event_id, machine_id, timestamp, sensor, reading, avg(reading) OVER w AS baseline_mean,
       stddev_samp(reading) OVER w AS baseline_stddev,
       (reading - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM {SENSOR_READINGS} WHERE reading IS NOT NULL
WINDOW w AS (PARTITION BY machine_id, sensor ORDER BY timestamp
             RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY count(*) OVER w >= 10 AND min(reading) OVER w < max(reading) OVER w
    AND round(abs(z_score), 9) > 3"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a sensor was stuck at a constant value."""
    return sensors.stuck_sensors(Dataset(spark, data_dir).event_series())


STUCK_SENSORS_SQL = f"""
SELECT machine_id, sensor, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       reading AS stuck_value, count(*) AS readings
FROM (SELECT *, row_number() OVER (PARTITION BY machine_id, sensor
                                   ORDER BY timestamp, event_id NULLS FIRST)
              - row_number() OVER (PARTITION BY machine_id, sensor, reading
                                   ORDER BY timestamp, event_id NULLS FIRST) AS run
      FROM {SENSOR_READINGS})
WHERE reading IS NOT NULL GROUP BY machine_id, sensor, reading, run
HAVING readings >= 6 AND ended_at >= started_at + INTERVAL 1 HOUR"""


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each machine's three sensors."""
    return sensors.sensor_correlations(Dataset(spark, data_dir).events())


def _correlation_sql(first: str, second: str) -> str:
    both_vary = f"count(DISTINCT {first}) > 1 AND count(DISTINCT {second}) > 1"
    return f"if({both_vary}, corr({first}, {second}), NULL)"


SENSOR_CORRELATIONS_SQL = f"""
SELECT machine_id, count(*) AS readings,
       {_correlation_sql("temperature", "vibration")} AS temperature_vibration,
       {_correlation_sql("temperature", "energy_kw")} AS temperature_energy,
       {_correlation_sql("vibration", "energy_kw")} AS vibration_energy
FROM {CLEAN_EVENTS} WHERE temperature + vibration + energy_kw IS NOT NULL GROUP BY machine_id"""


def smoothed_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponentially smoothed sensor values for each event."""
    return smoothing.smoothed_sensors(Dataset(spark, data_dir).event_series())


def trend_to_limit(
    spark: SparkSession,
    data_dir: str,
    *,
    at: datetime = END_OF_RECORDING,
    history: timedelta = 3 * HOUR,
) -> DataFrame:
    """Linearly extrapolate when each machine's temperature and vibration will reach their limits."""
    dataset = Dataset(spark, data_dir)
    return sensors.trend_to_limit(
        dataset.events(since=at - history), dataset.machines(), at, history
    )


TREND_TO_LIMIT_SQL = f"""
WITH points AS (
    SELECT *, date_diff('microsecond', TIMESTAMP '{END_OF_RECORDING}', timestamp) / 3.6e9 AS x,
           {SENSOR_LIMIT} AS sensor_limit
    FROM {SENSOR_READINGS} JOIN machines USING (machine_id)
    WHERE sensor <> 'energy_kw' AND reading IS NOT NULL AND x BETWEEN -3 AND 0)
SELECT machine_id, sensor, count(*) AS readings,
       if(count(DISTINCT reading) = 1, 0, regr_slope(reading, x)) AS slope_per_hour,
       if(count(DISTINCT reading) = 1, min(reading), regr_intercept(reading, x)) AS level_now,
       CASE WHEN level_now >= sensor_limit THEN 0
            WHEN level_now + 168 * slope_per_hour >= sensor_limit
            THEN (sensor_limit - level_now) / slope_per_hour END AS hours_to_limit
FROM points GROUP BY machine_id, sensor, sensor_limit HAVING count(DISTINCT timestamp) >= 3"""


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine's mean load with the median for its type and flag outliers."""
    dataset = Dataset(spark, data_dir)
    return sensors.peer_outliers(dataset.events(), dataset.machines())


PEER_OUTLIERS_SQL = f"""
WITH loads AS (
    SELECT machine_id, sensor, type, avg(reading) / min({SENSOR_LIMIT}) AS mean_load,
           median(mean_load) OVER (PARTITION BY type, sensor) AS peer_median
    FROM {SENSOR_READINGS} JOIN machines USING (machine_id)
    WHERE reading IS NOT NULL AND {SENSOR_LIMIT} > 0 GROUP BY machine_id, sensor, type)
SELECT *, median(abs(mean_load - peer_median)) OVER (PARTITION BY type, sensor) AS peer_mad,
       peer_mad > 0 AND 0.6745 * abs(mean_load - peer_median) > 3.5 * peer_mad AS is_outlier
FROM loads"""


def robust_sensor_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the baseline level and dispersion per machine and sensor, excluding outliers."""
    return baselines.robust_sensor_baselines(Dataset(spark, data_dir).events())


def sensor_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each machine's vibration history at change points into constant-level segments."""
    dataset = Dataset(spark, data_dir)
    return change_points.sensor_change_points(dataset.events(), dataset.machines())
