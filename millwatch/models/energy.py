"""Expected power draw: a least-squares fit per machine type, solved from aggregated moments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count

from millwatch.functions.limits import has_status, limit
from millwatch.functions.linear_algebra import covariance_matrix, inverse_bilinear_form
from millwatch.models.loads import with_plausible_loads
from millwatch.operators.merge import join_null_safe
from millwatch.schemas import OK, UNITS_PER_READING

_FEATURES = ("production_count", "temperature_load", "vibration_load")
_VARIABLES = (*_FEATURES, "energy_load")


def energy_baseline_model(
    events: DataFrame, machines: DataFrame, min_events: int = 30
) -> DataFrame:
    """Return each machine's actual and expected mean power draw in normal operation.

    One model per machine type regresses energy load on production count, temperature load and
    vibration load. Because it is linear, its mean prediction for a machine equals its prediction
    for the machine's mean features.
    """
    normal_events = events.filter(
        has_status(OK) & col("production_count").between(*UNITS_PER_READING)
    )
    samples = with_plausible_loads(normal_events, machines)
    means = array(*(avg(name) for name in _VARIABLES))
    type_stats = (
        samples.groupBy("type")
        .agg(
            count("*").alias("type_events"),
            means.alias("type_means"),
            covariance_matrix(_VARIABLES).alias("covariances"),
        )
        .filter(col("type_events") >= min_events)
    )
    machine_stats = samples.groupBy("machine_id", "type", limit("energy_kw")).agg(
        count("*").alias("readings"),
        avg("energy_kw").alias("actual_kw"),
        means.alias("means"),
    )

    feature_indices = range(len(_FEATURES))
    target_index = len(_FEATURES)
    covariance = col("covariances")
    type_means = col("type_means")
    expected_load = type_means[target_index] + inverse_bilinear_form(
        [col("means")[row] - type_means[row] for row in feature_indices],
        [
            [covariance[row][column] for column in feature_indices]
            for row in feature_indices
        ],
        [covariance[row][target_index] for row in feature_indices],
    )
    return join_null_safe(machine_stats, type_stats, ["type"]).select(
        "machine_id",
        "type",
        "readings",
        "actual_kw",
        (expected_load * limit("energy_kw")).alias("expected_kw"),
    )
