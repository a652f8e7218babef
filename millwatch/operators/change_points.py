"""Change point detection on each machine's vibration, using binary segmentation.

Spark aggregates the events to one point per machine and hour, so the length of the series that a
task segments is bounded by the time range rather than by event volume.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    explode,
    lit,
    pandas_udf,
    sort_array,
    struct,
    transform,
)

from millwatch.functions.limits import limit
from millwatch.operators.kpis import hour_start
from millwatch.operators.readings import join_catalogue
from millwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_SEGMENT_POINTS = 2

# Round gains before comparing them, so that floating-point error cannot break a tie.
_GAIN_DECIMALS = 9


def sensor_change_points(
    events: DataFrame, machines: DataFrame, min_gain: float = 0.03
) -> DataFrame:
    """Split each machine's hourly vibration load at level shifts and return one row per segment.

    A split must reduce the within-segment sum of squared deviations by more than ``min_gain``.
    """

    @pandas_udf("array<array<int>>")
    def find_segments(series: pd.Series) -> pd.Series:
        return series.map(lambda loads: _binary_segmentation(loads, min_gain))

    hourly_series = (
        events.dropna(subset="vibration")
        .groupBy("machine_id", hour_start())
        .agg(avg("vibration").alias("level"))
        .groupBy("machine_id")
        .agg(sort_array(collect_list(struct("hour_start", "level"))).alias("history"))
    )
    segments = (
        join_catalogue(hourly_series, machines.where(limit("vibration") > 0))
        .withColumn(
            "loads",
            transform("history.level", lambda level: level / limit("vibration")),
        )
        .withColumn("segment", explode(find_segments("loads")))
    )
    start = col("segment")[0]
    stop = col("segment")[1]
    total = aggregate(
        F.slice("loads", start + 1, stop - start), lit(0.0), lambda acc, x: acc + x
    )
    return segments.select(
        "machine_id",
        col("history")[start]["hour_start"].alias("first_hour"),
        col("history")[stop - 1]["hour_start"].alias("last_hour"),
        (stop - start).cast("bigint").alias("points"),
        (total / (stop - start)).alias("mean_load"),
    )


def _binary_segmentation(points: np.ndarray, min_gain: float) -> list[list[int]]:
    """Return the start and exclusive stop index of each final segment."""
    pending, segments = [(0, len(points))], []
    while pending:
        start, stop = pending.pop()
        split = _find_best_split(points[start:stop], min_gain)
        if split is None:
            segments.append([start, stop])
        else:
            pending += [(start, start + split), (start + split, stop)]
    return segments


def _find_best_split(points: np.ndarray, min_gain: float) -> int | None:
    size = len(points)
    splits = np.arange(MIN_SEGMENT_POINTS, size - MIN_SEGMENT_POINTS + 1)
    if len(splits) == 0:
        return None
    cusum = np.cumsum(points - points.mean())[splits - 1]
    gains = np.round(cusum**2 * size / (splits * (size - splits)), _GAIN_DECIMALS)
    return int(splits[gains.argmax()]) if gains.max() > min_gain else None
