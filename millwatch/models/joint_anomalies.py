"""Multivariate sensor anomaly detection by Mahalanobis distance from a machine's normal state."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, ifnull, lit

from millwatch.functions.limits import has_status
from millwatch.functions.linear_algebra import covariance_matrix, inverse_bilinear_form
from millwatch.functions.times import to_time_column
from millwatch.schemas import OK, READING_KEY, SENSORS

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27

# Added to each variance, so that a stuck sensor does not give every change an infinite score.
VARIANCE_FLOOR = 0.0001


def fit_normal_states(
    events: DataFrame, until: datetime, min_events: int = 30
) -> DataFrame:
    """Estimate sensor means and covariances from OK events for each machine with enough history."""
    return (
        events.filter(has_status(OK) & (col("timestamp") < to_time_column(until)))
        .dropna(subset=SENSORS)
        .groupBy("machine_id")
        .agg(
            count("*").alias("training_events"),
            array(*(avg(sensor) for sensor in SENSORS)).alias("means"),
            covariance_matrix(SENSORS).alias("covariances"),
        )
        .filter(col("training_events") >= min_events)
    )


def score_joint_anomalies(
    events: DataFrame, normal_states: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score events with all three sensor values; ``score`` is null if the machine has no model."""
    axes = range(len(SENSORS))
    deviations = [
        col(sensor) - col("means")[axis] for axis, sensor in enumerate(SENSORS)
    ]
    covariance = [[col("covariances")[row][column] for column in axes] for row in axes]
    for axis in axes:
        covariance[axis][axis] += VARIANCE_FLOOR
    return (
        events.dropna(subset=SENSORS)
        .join(normal_states, "machine_id", "left")
        .select(
            *READING_KEY,
            inverse_bilinear_form(deviations, covariance, deviations).alias("score")
        )
        .withColumn("is_anomaly", ifnull(col("score") > threshold, lit(False)))
    )
