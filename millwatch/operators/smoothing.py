"""Exponential smoothing of each machine's sensor readings over its full history.

The recurrence has no built-in window function, so it runs vectorised over sorted Arrow batches.
Large series are split into time slices, as in ``series``. Each slice is aggregated to its effect
on the smoothed level, and applying those effects in order gives each slice's initial level.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    min_by,
    row_number,
    struct,
    when,
)

from millwatch.functions.times import epoch_micros, floor_to_multiple
from millwatch.operators import series
from millwatch.schemas import READING_KEY, SENSORS
from millwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SLICE_KEY = ["machine_id", "slice"]
_ORDER_COLUMNS = ["timestamp", "event_id"]


def smoothed_sensors(events: DataFrame, weight: float = 0.2) -> DataFrame:
    """Compute each sensor's exponentially weighted moving average for every clean event.

    The level is ``weight * reading + (1 - weight) * previous_level``. It starts at the sensor's
    first reading, and a null reading carries the previous level forward.
    """
    if series.SLICE_WIDTH_COL not in events.columns:
        events = series.with_slice_widths(events)
    sliced_df = events.select(
        *READING_KEY,
        *SENSORS,
        floor_to_multiple(epoch_micros("timestamp"), col(series.SLICE_WIDTH_COL)).alias(
            "slice"
        ),
    )
    # Seed each slice with its initial level, as a row with a null timestamp so that it sorts first.
    seeded_df = sliced_df.unionByName(
        _compute_initial_levels(sliced_df, weight), allowMissingColumns=True
    )
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy(*_ORDER_COLUMNS)
    sorted_df = (
        seeded_df.withColumn("opens", row_number().over(slice_window) == 1)
        .sortWithinPartitions(*_SLICE_KEY, *_ORDER_COLUMNS)
        .drop("slice")
    )
    smoothed_df = sorted_df.mapInArrow(
        partial(_smooth_batches, weight=weight), sorted_df.schema
    )
    return smoothed_df.where(col("timestamp").isNotNull()).select(
        *READING_KEY, *(col(sensor).alias(f"smooth_{sensor}") for sensor in SENSORS)
    )


def _compute_initial_levels(sliced_df: DataFrame, weight: float) -> DataFrame:
    """Compute each sensor's smoothed level just before each slice of a large series."""
    descending_window = Window.partitionBy(*_SLICE_KEY).orderBy(
        *map(desc, _ORDER_COLUMNS)
    )
    later_rows_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    decayed_readings = {
        f"{sensor}_faded": col(sensor)
        * weight
        * F.pow(1 - weight, count(sensor).over(later_rows_window))
        for sensor in SENSORS
    }
    effect_exprs = (
        expr.alias(f"{sensor}_{name}")
        for sensor in SENSORS
        for name, expr in {
            "first": min_by(sensor, when(isnotnull(sensor), struct(*_ORDER_COLUMNS))),
            "kept": F.pow(1 - weight, count(sensor)),
            "added": F.sum(f"{sensor}_faded"),
        }.items()
    )
    return (
        sliced_df.where(col("slice").isNotNull())
        .withColumns(decayed_readings)
        .groupBy(*_SLICE_KEY)
        .agg(*effect_exprs)
        .groupBy("machine_id")
        .applyInPandas(
            _propagate_slice_levels, sliced_df.select(*_SLICE_KEY, *SENSORS).schema
        )
    )


def _propagate_slice_levels(effects: pd.DataFrame) -> pd.DataFrame:
    effects = effects.sort_values("slice")
    initial_levels = effects[_SLICE_KEY].copy()
    for sensor in SENSORS:
        level, levels = np.nan, []
        sensor_effects = effects[
            [f"{sensor}_first", f"{sensor}_kept", f"{sensor}_added"]
        ]
        for first_reading, decay_factor, weighted_sum in sensor_effects.to_numpy():
            levels.append(level)
            if not np.isnan(first_reading):
                level = (
                    decay_factor * (first_reading if np.isnan(level) else level)
                    + weighted_sum
                )
        initial_levels[sensor] = levels
    return initial_levels


def _smooth_batches(
    batches: Iterator[pa.RecordBatch], weight: float
) -> Iterator[pa.RecordBatch]:
    last_levels = np.full(len(SENSORS), np.nan)
    for batch in batches:
        readings = np.column_stack(
            [batch[name].to_numpy(zero_copy_only=False) for name in SENSORS]
        )
        slice_ids = np.cumsum(batch["opens"].to_numpy(zero_copy_only=False))
        # Prepend the previous batch's last levels in case a slice spans the batch boundary.
        levels = (
            pd.DataFrame(np.vstack([last_levels, readings]))
            .groupby(np.concatenate([[0], slice_ids]))
            .ewm(alpha=weight, adjust=False, ignore_na=True)
            .mean()
            .to_numpy()
        )
        last_levels = levels[-1]
        for sensor, values in zip(SENSORS, levels[1:].T, strict=True):
            index = batch.schema.get_field_index(sensor)
            batch = batch.set_column(index, sensor, pa.array(values, from_pandas=True))
        yield batch
