"""Operating regimes: k-means clusters of sensor values relative to each machine's limits.

Initial centroids are computed on a grid of binned loads, which has under 20,000 cells regardless
of the event count. Lloyd iterations over all events then refine them, usually in one pass.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, array_min, array_position, avg, col, count, lit

from millwatch.models.loads import LOADS, grid_cell, with_plausible_loads
from millwatch.schemas import READING_KEY
from millwatch.session import working_tables

Centroid = list[float]

_CENTROID_COLUMNS = ("centre_temperature", "centre_vibration", "centre_energy")
_GRID_STEP = 0.05
_NUM_RESTARTS = 12
_ITERATIONS_PER_RESTART = 20
_TOLERANCE = 0.005


def operating_regimes(
    events: DataFrame, machines: DataFrame, regimes: int = 3, seed: int = 1
) -> DataFrame:
    """Return the regime and centroid of each event with plausible loads.

    Regimes are numbered from 1 in ascending order of energy load.
    """
    valid_events = with_plausible_loads(events, machines)
    with working_tables(events.sparkSession) as materialize:
        points = materialize(valid_events.select(*LOADS))
        centroids = _refine_centroids(
            points, _init_centroids(points, regimes, seed), regimes
        )
    centroid = lit(centroids)[col("regime") - 1]
    return valid_events.withColumn("regime", _nearest_centroid(centroids)).select(
        *READING_KEY,
        "regime",
        *(centroid[axis].alias(name) for axis, name in enumerate(_CENTROID_COLUMNS)),
    )


def _init_centroids(points: DataFrame, regimes: int, seed: int) -> list[Centroid]:
    """Return the best centroids from several random restarts, to avoid a poor local optimum."""
    aggregates = (
        count("*").alias("events"),
        *(avg(name).alias(name) for name in LOADS),
    )
    cells = points.groupBy(*grid_cell(_GRID_STEP)).agg(*aggregates).collect()
    if not cells:
        return [[0.0] * len(LOADS)]
    grid = np.array(sorted(cells))
    rng = np.random.default_rng(seed)
    weights = grid[:, len(LOADS)]
    means = grid[:, -len(LOADS) :]
    candidates = (
        rng.choice(
            means, min(regimes, len(means)), replace=False, p=weights / weights.sum()
        )
        for _ in range(_NUM_RESTARTS)
    )
    _, centroids = min(
        _run_weighted_k_means(means, weights, candidate) for candidate in candidates
    )
    return centroids


def _run_weighted_k_means(
    means: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, list[Centroid]]:
    """Run Lloyd iterations on grid cells; return the sum of squared distances and the centroids."""
    for _ in range(_ITERATIONS_PER_RESTART):
        distances = ((means[:, None] - centroids) ** 2).sum(axis=2)
        assignments = distances.argmin(axis=1)
        member_weights = (assignments == np.unique(assignments)[:, None]) * weights
        centroids = member_weights @ means / member_weights.sum(axis=1, keepdims=True)
    return distances.min(axis=1) @ weights, centroids.tolist()


def _refine_centroids(
    points: DataFrame, centroids: list[Centroid], regimes: int
) -> list[Centroid]:
    """Run Lloyd iterations over all events until the centroids converge.

    An empty cluster is reseeded at the event farthest from its nearest centroid.
    """
    while True:
        centroids = sorted(centroids, key=lambda centroid: centroid[::-1])
        means = dict(
            sorted(
                points.groupBy(_nearest_centroid(centroids))
                .agg(_mean_point())
                .collect()
            )
        )
        non_empty = [centroids[regime - 1] for regime in means] or centroids
        if any(
            shift > _TOLERANCE for shift in map(math.dist, non_empty, means.values())
        ):
            centroids = list(means.values())
        elif len(non_empty) < regimes and (
            outlier := _find_farthest_point(points, non_empty)
        ):
            centroids = [*non_empty, list(outlier)]
        else:
            return non_empty


def _find_farthest_point(
    points: DataFrame, centroids: Sequence[Centroid]
) -> Row | None:
    distance = array_min(_squared_distances(centroids))
    return (
        points.select(*LOADS)
        .filter(distance > 0)
        .orderBy(distance.desc(), *LOADS)
        .first()
    )


def _mean_point() -> Column:
    return array(*(avg(name) for name in LOADS))


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int")


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    def squared_distance(centroid: Centroid) -> Column:
        deltas = [
            col(name) - value for name, value in zip(LOADS, centroid, strict=True)
        ]
        return sum(delta * delta for delta in deltas)

    return array(*map(squared_distance, centroids))
