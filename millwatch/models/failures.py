"""Predictive maintenance models for a running machine's failure risk and remaining useful life.

Wear shows as a high temperature or vibration load, especially when the machine's power draw does
not explain it. Both models are linear in a few such features. The features depend only on the
catalogue and the current event, so a saved model can score a live stream statelessly.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, greatest, least, lit, when

from millwatch.functions.limits import PLAUSIBLE_RATIO, has_status, load
from millwatch.functions.times import HOUR, MINUTE, elapsed, to_time_column
from millwatch.models.loads import LOADS, grid_cell
from millwatch.operators import series
from millwatch.operators.early_warning import fails_within, next_failure
from millwatch.operators.readings import join_catalogue
from millwatch.schemas import ALERT, OK, READING_KEY, SENSORS
from millwatch.session import materialized

Model = GeneralizedLinearRegressionModel

RISK_HORIZON = HOUR
LIFETIME_HORIZON = 4 * HOUR

_CONDITION_COLUMNS = (*LOADS, "in_alert")
_TYPICAL_LOAD = 0.6
# Peak loads at which the slope of the piecewise linear predictor may change.
_HINGE_KNOTS = (0.7, 0.8, 0.9)
_MAX_MINUTES = LIFETIME_HORIZON / MINUTE
_GRID_STEP = 0.02
_RIDGE_PENALTY = 1e-3


def running_conditions(events: DataFrame, machines: DataFrame) -> DataFrame:
    """Return the events of running, catalogued machines with the model input columns added."""
    loads = {
        name: _imputed_load(sensor) for name, sensor in zip(LOADS, SENSORS, strict=True)
    }
    running_events = join_catalogue(events.filter(has_status(OK, ALERT)), machines)
    return running_events.withColumns(
        {**loads, "in_alert": has_status(ALERT).cast("double")}
    )


def label_failure_cases(events: DataFrame, machines: DataFrame) -> DataFrame:
    """Label the running conditions with the failure outcomes observed in the clean ``events``."""
    cases = running_conditions(
        series.apply_window_functions(events, failure_at=next_failure()), machines
    )
    minutes_to_failure = least(
        elapsed("timestamp", "failure_at", MINUTE), lit(_MAX_MINUTES)
    )
    return cases.select(
        *READING_KEY,
        *_CONDITION_COLUMNS,
        fails_within(RISK_HORIZON).alias("fails_soon"),
        minutes_to_failure.alias("actual_minutes"),
    )


def train_risk_model(cases: DataFrame, known_until: datetime) -> Model:
    """Fit the probability of failure within an hour, using labels final by ``known_until``."""
    training_cases = cases.filter(
        col("timestamp") < to_time_column(known_until - RISK_HORIZON)
    )
    return _fit(training_cases, col("fails_soon").cast("double"))


def score_risk(model: Model, conditions: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of failure within an hour."""
    return _predict(model, conditions, "risk", scale=1.0)


def train_lifetime_model(cases: DataFrame, known_until: datetime) -> Model:
    """Fit time to failure as a fraction of the horizon, using labels final by ``known_until``."""
    training_cases = cases.filter(
        col("timestamp") < to_time_column(known_until - LIFETIME_HORIZON)
    )
    return _fit(training_cases, col("actual_minutes") / _MAX_MINUTES)


def score_lifetime(model: Model, conditions: DataFrame) -> DataFrame:
    """Add ``predicted_minutes``, the time until the next failure, capped at the horizon."""
    return _predict(model, conditions, "predicted_minutes", scale=_MAX_MINUTES)


def _fit(cases: DataFrame, label: Column) -> Model:
    """Fit a weighted logistic regression for a label in [0, 1] on the means per grid cell."""
    cells = cases.groupBy(*grid_cell(_GRID_STEP), "in_alert").agg(
        *(avg(name).alias(name) for name in LOADS),
        avg(label).alias("label"),
        count("*").alias("cases"),
    )
    # A neutral pseudo-observation keeps the fit defined for a fleet with no history or no failures.
    prior = {
        **dict.fromkeys(LOADS, _TYPICAL_LOAD),
        "in_alert": 0.0,
        "label": 0.5,
        "cases": 1,
    }
    prior_df = cases.sparkSession.range(0, 1, numPartitions=1).select(
        *map(lit, prior.values())
    )
    training_df = materialized(cells.select(*prior).union(prior_df))
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="cases", regParam=_RIDGE_PENALTY, tol=1e-2
    )
    return estimator.fit(training_df.withColumn("features", _feature_vector()))


def _predict(
    model: Model, conditions: DataFrame, output_col: str, scale: float
) -> DataFrame:
    scored = model.transform(conditions.withColumn("features", _feature_vector()))
    return scored.select(
        *conditions.columns, (col("prediction") * scale).alias(output_col)
    )


def _feature_vector() -> Column:
    peak = greatest("temperature_load", "vibration_load")
    hinges = (
        greatest(peak - knot, lit(0.0)) for knot in (*_HINGE_KNOTS, col("energy_load"))
    )
    return array_to_vector(array(*_CONDITION_COLUMNS, peak, *hinges))


def _imputed_load(sensor: str) -> Column:
    """Return the sensor's load, imputing a typical value for nulls, dead sensors and spikes."""
    measured = load(sensor)
    return when((measured > 0) & (measured <= PLAUSIBLE_RATIO), measured).otherwise(
        _TYPICAL_LOAD
    )
