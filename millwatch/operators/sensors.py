"""Condition monitoring on clean events: drift, anomalies, stuck sensors, trends and outliers."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from millwatch.functions.folds import MOMENTS
from millwatch.functions.limits import any_of, limit, load
from millwatch.functions.times import HOUR, elapsed
from millwatch.operators import series
from millwatch.operators.cleaning import filter_period
from millwatch.operators.merge import join_null_safe
from millwatch.operators.quantiles import exact_median
from millwatch.operators.readings import join_catalogue, unpivot_sensors
from millwatch.schemas import READING_KEY, SENSORS, STATUS_SENSORS
from millwatch.session import materialized

# Maximum relative change between consecutive readings of a healthy sensor.
DRIFT_TOLERANCE = 0.03

# Scales a distance in median absolute deviations to a z-score of the normal distribution.
MAD_TO_Z = 0.6745

_SENSOR_PAIRS = {
    "temperature_vibration": ("temperature", "vibration"),
    "temperature_energy": ("temperature", "energy_kw"),
    "vibration_energy": ("vibration", "energy_kw"),
}


def sensor_drift(events: DataFrame, tolerance: float = DRIFT_TOLERANCE) -> DataFrame:
    """Compute relative sensor changes from a machine's previous event; flag any over tolerance."""
    previous = col("before")
    changes = {
        f"{sensor}_change": try_divide(col(sensor) - previous[sensor], previous[sensor])
        for sensor in SENSORS
    }
    has_drifted = any_of(F.abs(name) > tolerance for name in changes)
    return (
        series.apply_window_functions(events, before=series.lag_row(*SENSORS))
        .withColumns(changes)
        .select(*READING_KEY, *changes, has_drifted.alias("drifted"))
    )


def sensor_anomalies(
    events: DataFrame,
    baseline: timedelta = 6 * HOUR,
    min_readings: int = 10,
    max_z_score: float = 3.0,
) -> DataFrame:
    """Find readings whose absolute z-score against a trailing baseline exceeds ``max_z_score``."""
    with_baselines = series.with_trailing_aggregates(
        events,
        baseline,
        **{f"{sensor}_past": (MOMENTS, col(sensor)) for sensor in SENSORS},
    )
    stats = col("past")
    stddev = sqrt(stats["variance"] * try_divide(stats["count"], stats["count"] - 1))
    return (
        unpivot_sensors(
            with_baselines, reading=col, past=lambda sensor: col(f"{sensor}_past")
        )
        .filter((stats["least"] < stats["greatest"]) & (stats["count"] >= min_readings))
        .select(
            *READING_KEY,
            "sensor",
            "reading",
            stats["mean"].alias("baseline_mean"),
            stddev.alias("baseline_stddev"),
            try_divide(col("reading") - stats["mean"], stddev).alias("z_score"),
        )
        # Round before comparing so floating-point error cannot push a score over the threshold.
        .filter(F.round(F.abs("z_score"), 9) > max_z_score)
    )


def stuck_sensors(
    events: DataFrame, min_readings: int = 6, min_duration: timedelta = HOUR
) -> DataFrame:
    """Find long runs of consecutive events in which a sensor reported exactly the same value."""
    with_run_ids = series.apply_window_functions(
        events,
        before=series.lag_row("timestamp", *SENSORS),
        **{f"{sensor}_run": series.run_number(col(sensor)) for sensor in SENSORS},
    )
    # Aggregate only repeated values, which are rare; a run starts one event before its first repeat.
    repeats = unpivot_sensors(
        with_run_ids,
        run=lambda sensor: col(f"{sensor}_run"),
        value=col,
        value_before=lambda sensor: col("before")[sensor],
    ).filter(col("value") == col("value_before"))
    runs = repeats.groupBy("machine_id", "sensor", "run").agg(
        F.min("before.timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.max("value").alias("stuck_value"),
        (count("*") + 1).alias("readings"),
    )
    meets_min_duration = col("ended_at") - col("started_at") >= lit(min_duration)
    return runs.filter(meets_min_duration & (col("readings") >= min_readings)).drop(
        "run"
    )


def sensor_correlations(events: DataFrame) -> DataFrame:
    """Compute each sensor pair's Pearson correlation per machine; null if either is constant."""

    def correlate(x: str, y: str) -> Column:
        stddev_product = stddev_pop(x) * stddev_pop(y)
        return when(
            _has_multiple_values(x) & _has_multiple_values(y),
            try_divide(covar_pop(x, y), stddev_product),
        )

    return (
        events.dropna(subset=SENSORS)
        .groupBy("machine_id")
        .agg(
            count("*").alias("readings"),
            *(correlate(*pair).alias(name) for name, pair in _SENSOR_PAIRS.items()),
        )
    )


def trend_to_limit(
    events: DataFrame,
    machines: DataFrame,
    at: datetime,
    history: timedelta = 3 * HOUR,
    horizon: timedelta = 168 * HOUR,
    min_times: int = 3,
) -> DataFrame:
    """Fit linear trends to recent temperature and vibration and estimate hours to each limit."""
    recent = filter_period(events, at - history, at).withColumn(
        "hours", elapsed(at, "timestamp", HOUR)
    )
    slope = when(
        _has_multiple_values("reading"), regr_slope("reading", "hours")
    ).otherwise(0.0)
    intercept = when(
        _has_multiple_values("reading"), regr_intercept("reading", "hours")
    )
    trends = (
        unpivot_sensors(recent, STATUS_SENSORS, reading=col)
        .dropna(subset="reading")
        .groupBy("machine_id", "sensor")
        .agg(
            count("*").alias("readings"),
            slope.alias("slope_per_hour"),
            intercept.otherwise(F.max("reading")).alias("level_now"),
            count_distinct("timestamp").alias("times"),
        )
        .filter(col("times") >= min_times)
        .drop("times")
    )
    limits = unpivot_sensors(machines, STATUS_SENSORS, sensor_limit=limit)
    headroom = col("sensor_limit") - col("level_now")
    hours_left = try_divide(headroom, "slope_per_hour")
    hours_to_limit = when(headroom <= 0, 0.0).when(
        hours_left.between(0, horizon / HOUR), hours_left
    )
    return trends.join(limits, ["machine_id", "sensor"]).select(
        *trends.columns, hours_to_limit.alias("hours_to_limit")
    )


def peer_outliers(
    events: DataFrame, machines: DataFrame, max_z_score: float = 3.5
) -> DataFrame:
    """Flag outliers in mean sensor load among machines of the same type, by modified z-score."""
    means = events.groupBy("machine_id").agg(
        *(avg(sensor).alias(sensor) for sensor in SENSORS)
    )
    loads = materialized(
        unpivot_sensors(join_catalogue(means, machines), mean_load=load)
        .dropna(subset="mean_load")
        .select("machine_id", "sensor", "type", "mean_load")
    )
    peer_keys = ["type", "sensor"]
    medians = materialized(exact_median(loads, peer_keys, "mean_load", "peer_median"))
    deviations = join_null_safe(loads, medians, peer_keys).withColumn(
        "distance", F.abs(col("mean_load") - col("peer_median"))
    )
    peer_mads = exact_median(deviations, peer_keys, "distance", "peer_mad")
    mad = col("peer_mad")
    is_outlier = (mad > 0) & (MAD_TO_Z * col("distance") > max_z_score * mad)
    scored = join_null_safe(deviations, peer_mads, peer_keys).withColumn(
        "is_outlier", is_outlier
    )
    return scored.drop("distance")


def _has_multiple_values(column: str) -> Column:
    """Check whether a group's values differ. Min/max avoids the rounding error of a variance."""
    return F.min(column) < F.max(column)
