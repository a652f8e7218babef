"""Baseline mean and standard deviation per machine and sensor, computed by sigma clipping.

Clipping repeats until no outliers remain, and only ever trims the tails of the sorted values.
Spark therefore aggregates each sensor's readings into a fine-grained histogram, from which a task
drops whole buckets. Another pass over that sensor's readings is needed only when a clipping bound
falls inside a bucket, so the result is exact regardless of the number of readings.

A histogram saves nothing for a machine with no more events than buckets. Such a machine's readings
are collected into arrays and clipped in a single pass.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    isnan,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    var_pop,
    when,
    width_bucket,
)

from millwatch.operators.readings import unpivot_sensors
from millwatch.operators.series import get_rows_per_slice
from millwatch.schemas import SENSORS, to_ddl
from millwatch.session import (
    Materializer,
    materialized,
    register_pickle_by_value,
    working_tables,
)

register_pickle_by_value(__name__)

HISTOGRAM_BUCKETS = 1 << 15

_SLICES_PER_TASK = 10
_KEY_COLUMNS = ["machine_id", "sensor"]
_PASSTHROUGH_COLUMNS = [*_KEY_COLUMNS, "readings", "rounds"]
_BASELINE_FIELDS = {
    "machine_id": "string",
    "sensor": "string",
    "readings": "bigint",
    "kept": "bigint",
    "rounds": "int",
    "baseline_mean": "double",
    "baseline_stddev": "double",
}
# Until a baseline converges, ``low`` and ``high`` bound the readings that have not been clipped.
_CLIP_STATE_FIELDS = {**_BASELINE_FIELDS, "low": "double", "high": "double"}


def robust_sensor_baselines(
    events: DataFrame, sigmas: float = 3.0, buckets: int = HISTOGRAM_BUCKETS
) -> DataFrame:
    """Return the mean and standard deviation of the readings after iterative outlier removal.

    ``rounds`` counts the iterations that removed at least one reading.
    """
    with working_tables(events.sparkSession) as materialize:
        values = materialize(
            events.select("machine_id", *SENSORS).dropna(subset="machine_id")
        )
        event_counts = values.groupBy("machine_id").agg(count("*").alias("events"))
        hot_keys = materialize(event_counts.where(col("events") > buckets))
        hot_key_row_count = hot_keys.agg(F.sum("events")).first()[0] or 0

        low_volume_rows = values.join(hot_keys, "machine_id", "left_anti")
        num_partitions = _task_count(values, values.count() - hot_key_row_count)
        baselines = [
            _clip_in_memory(
                low_volume_rows.repartition(num_partitions, "machine_id"), sigmas
            )
        ]
        if hot_key_row_count:
            # Salt hot keys so a task gets few slices: at worst it holds about a bucket per reading.
            num_slices = ceil(col("events") / get_rows_per_slice(values))
            salted = (
                values.withColumn(
                    "position", F.hash("_metadata.file_name", "_metadata.row_index")
                )
                .join(hot_keys, "machine_id")
                .repartition(
                    _task_count(values, hot_key_row_count),
                    "machine_id",
                    pmod("position", num_slices),
                )
            )
            baselines += _clip_with_histograms(salted, sigmas, buckets, materialize)
        return materialized(reduce(DataFrame.union, baselines))


def _task_count(values: DataFrame, events: int) -> int:
    """Return a task count that scales with ``events`` to keep the rows per task bounded."""
    required_tasks = math.ceil(events / (_SLICES_PER_TASK * get_rows_per_slice(values)))
    return max(required_tasks, values.sparkSession.sparkContext.defaultParallelism)


def _clip_in_memory(values: DataFrame, sigmas: float) -> DataFrame:
    """Compute baselines for low-volume machines by collecting their readings into arrays."""
    reading_arrays = values.groupBy("machine_id").agg(
        *(collect_list(when(~isnan(name), col(name))).alias(name) for name in SENSORS)
    )
    return (
        unpivot_sensors(reading_arrays, numbers=col)
        .select(
            *_KEY_COLUMNS,
            size("numbers").alias("readings"),
            lit(0).alias("rounds"),
            "numbers"
        )
        .where(col("readings") > 0)
        .mapInPandas(
            partial(_clip_batches, to_buckets=_buckets_from_readings, sigmas=sigmas),
            to_ddl(_CLIP_STATE_FIELDS),
        )
        .select(*_BASELINE_FIELDS)
    )


def _clip_with_histograms(
    values: DataFrame, sigmas: float, buckets: int, materialize: Materializer
) -> list[DataFrame]:
    """Clip histograms of the readings and return the baselines that converged in each pass."""
    agg_functions = (count, avg, var_pop, F.min, F.max)
    summary = array(*(agg_fn("reading") for agg_fn in agg_functions)).alias("summary")
    readings = (
        unpivot_sensors(values, reading=col).select(*_KEY_COLUMNS, "reading").dropna()
    )
    unconverged = materialize(
        readings.groupBy(*_KEY_COLUMNS).agg(
            count("*").alias("readings"),
            lit(0).alias("rounds"),
            F.min("reading").alias("low"),
            F.max("reading").alias("high"),
        )
    )
    baselines = []
    while not unconverged.isEmpty():
        bucket = width_bucket("reading", "low", "high", buckets).alias("bucket")
        clipped = materialize(
            readings.join(unconverged, _KEY_COLUMNS)
            .where(col("reading").between(col("low"), col("high")))
            .groupBy(*_PASSTHROUGH_COLUMNS, bucket)
            .agg(summary)
            .groupBy(*_PASSTHROUGH_COLUMNS)
            .agg(flatten(collect_list("summary")).alias("numbers"))
            .mapInPandas(
                partial(
                    _clip_batches, to_buckets=_buckets_from_summaries, sigmas=sigmas
                ),
                to_ddl(_CLIP_STATE_FIELDS),
            )
        )
        baselines.append(clipped.where(isnull("low")).select(*_BASELINE_FIELDS))
        unconverged = clipped.where(isnotnull("low"))
    return baselines


def _buckets_from_readings(readings: np.ndarray) -> np.ndarray:
    """Build one bucket per distinct reading, so no clipping bound can split a bucket."""
    values, counts = np.unique(readings, return_counts=True)
    return np.array([counts, values, np.zeros_like(values), values, values])


def _buckets_from_summaries(summaries: np.ndarray) -> np.ndarray:
    return summaries.reshape(-1, 5).T


def _clip_batches(
    batches: Iterator[pd.DataFrame],
    to_buckets: Callable[[np.ndarray], np.ndarray],
    sigmas: float,
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        results = [
            row | _sigma_clip(to_buckets(values), sigmas, row["rounds"])
            for row, values in zip(
                batch[_PASSTHROUGH_COLUMNS].to_dict("records"),
                batch["numbers"],
                strict=True,
            )
        ]
        yield pd.DataFrame(results, columns=list(_CLIP_STATE_FIELDS))


def _sigma_clip(buckets: np.ndarray, sigmas: float, completed_rounds: int) -> dict:
    """Drop outlier buckets (array columns) until none remain or a bound would split a bucket."""
    for rounds in itertools.count(completed_rounds):
        counts, means, variances, mins, maxs = buckets
        kept_count = int(counts.sum())
        min_value = mins.min()
        max_value = maxs.max()
        result = {"kept": kept_count, "rounds": rounds}
        if min_value == max_value:
            return result | {
                "baseline_mean": min_value,
                "baseline_stddev": 0.0 if kept_count > 1 else None,
            }
        mean = counts @ means / kept_count
        stddev = np.sqrt(counts @ (variances + (means - mean) ** 2) / (kept_count - 1))
        low = mean - sigmas * stddev
        high = mean + sigmas * stddev
        in_bounds = (mins >= low) & (maxs <= high)
        if in_bounds.all():
            return result | {"baseline_mean": mean, "baseline_stddev": stddev}
        if (~in_bounds & (maxs >= low) & (mins <= high)).any():
            bounds = {"low": max(low, min_value), "high": min(high, max_value)}
            return result | bounds | {"rounds": rounds + 1}
        buckets = buckets[:, in_bounds]
