"""Hour-ahead production forecasts per location.

Production follows the most recent rate but reverts to the location's baseline. A single linear
model for the whole fleet learns weights for the last quarter hour, the last hour and the last
day. It has no intercept, so it applies to locations of any size.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    greatest,
    lit,
    minute,
    when,
    zeroifnull,
)

from millwatch.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    elapsed,
    floor_time,
    to_time_column,
)
from millwatch.operators.cleaning import filter_period
from millwatch.operators.kpis import expand_to_hourly_grid, hour_start
from millwatch.operators.readings import join_catalogue, get_machine_locations
from millwatch.schemas import UNITS_PER_READING
from millwatch.session import materialized

_FEATURES = ("last_quarter", "last_hour", "usual_hour")
_BASELINE_HOURS = 24


def forecast_production(
    events: DataFrame, machines: DataFrame, start: datetime, hours: int
) -> DataFrame:
    """Return hourly forecast and actual units per location for ``hours`` hours from ``start``.

    ``start`` must be on an hour boundary. The model is fitted to all hours before ``start``, and
    each forecast uses only earlier events.
    """
    features = _hourly_features(events, machines, start, hours)
    is_training = col("hour_start") < to_time_column(start)
    weights = _fit(features.filter(is_training))
    forecast = sum(col(name) * weight for name, weight in weights.items())
    return features.filter(~is_training).select(
        "location",
        "hour_start",
        "actual_units",
        greatest(forecast, lit(0.0)).alias("forecast_units"),
    )


def _hourly_features(
    events: DataFrame, machines: DataFrame, start: datetime, hours: int
) -> DataFrame:
    # Counter glitches count towards the actuals but are not predictive, so features exclude them.
    count = col("production_count")
    valid_count = when(count.between(*UNITS_PER_READING), count)
    period_events = filter_period(
        events, datetime.min, start + hours * HOUR - MICROSECOND
    )
    hourly = materialized(
        join_catalogue(period_events, get_machine_locations(machines))
        .groupBy("location", hour_start())
        .agg(
            F.sum(count).alias("actual_units"),
            F.sum(valid_count).alias("units"),
            F.sum(when(minute("timestamp") >= 45, valid_count)).alias("closing_units"),
        )
    )
    # Zero-fill missing hours only on days a location reported, so a clock reset adds just one day.
    days = hourly.select(
        "location", floor_time("hour_start", DAY).alias("day")
    ).distinct()
    day_hours = array(*(col("day") + lit(hour * HOUR) for hour in range(DAY // HOUR)))
    history_grid = days.select("location", explode(day_hours).alias("hour_start"))
    forecast_grid = expand_to_hourly_grid(
        get_machine_locations(machines).select("location").distinct(), start, hours
    )
    grid = history_grid.filter(col("hour_start") < to_time_column(start)).union(
        forecast_grid
    )
    window = Window.partitionBy("location").orderBy(elapsed(start, "hour_start", HOUR))

    def trailing_mean(column: str, lookback_hours: int) -> Column:
        return zeroifnull(avg(column).over(window.rangeBetween(-lookback_hours, -1)))

    features = {
        "last_quarter": trailing_mean("closing_units", 1),
        "last_hour": trailing_mean("units", 1),
        "usual_hour": trailing_mean("units", _BASELINE_HOURS),
    }
    return (
        grid.join(hourly, ["location", "hour_start"], "left")
        .fillna(0)
        .withColumns(features)
    )


def _fit(training_df: DataFrame) -> dict[str, float]:
    """Fit by weighted least squares, down-weighting high baselines for their higher variance."""

    def weighted_sum(left_col: str, right_col: str) -> Column:
        return zeroifnull(
            F.sum(col(left_col) / (col("usual_hour") + 1) * col(right_col))
        )

    sums = (
        array(*(weighted_sum(row, column) for column in (*_FEATURES, "units")))
        for row in _FEATURES
    )
    normal_equations = np.array(
        training_df.filter(col("usual_hour") > 0).agg(*sums).first()
    )
    gram = normal_equations[:, :-1]
    target = normal_equations[:, -1]
    # Where the system is underdetermined, fall back to a naive forecast that repeats the last hour.
    naive_weights = np.array([name == "last_hour" for name in _FEATURES], dtype=float)
    solution = (
        naive_weights
        + np.linalg.lstsq(gram, target - gram @ naive_weights, rcond=None)[0]
    )
    return dict(zip(_FEATURES, solution.tolist(), strict=True))
