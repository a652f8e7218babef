"""Tests comparing iterative and approximate statistics with brute-force implementations."""

import bisect
import math
import random
from collections import Counter, defaultdict
from statistics import fmean, median, pvariance, stdev

import pytest
from pyspark.sql.functions import col, when

from millwatch.operators import baselines, change_points, quantiles, sketches
from millwatch.operators.sensors import sensor_anomalies
from millwatch.queries import estimates, sensors
from millwatch.schemas import SENSORS
from millwatch.session import create_local_dataframe
from millwatch.sources.datasets import Dataset
from tests.awkward import MACHINES
from tests.comparing import approx_or_null
from tests.rows import (
    at,
    make_event,
    make_events_df,
    collect_sorted,
    machine,
    make_machines_df,
)


@pytest.fixture(scope="module")
def histories(spark, awkward):
    """Return clean events grouped by machine and sorted by timestamp and event ID."""
    by_machine = defaultdict(list)
    for row in (
        Dataset(spark, awkward).events().orderBy("timestamp", "event_id").collect()
    ):
        by_machine[row.machine_id].append(row)
    return by_machine


@pytest.mark.parametrize("batch_size", [7, 10_000])
def test_smoothing_matches_ewma_across_slices_and_batches(
    spark, awkward, histories, small_slices, configure, batch_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    actual = {
        row.event_id: row for row in sensors.smoothed_sensors(spark, awkward).collect()
    }
    assert len(actual) == sum(map(len, histories.values()))
    for history in histories.values():
        for sensor in SENSORS:
            ewma = None
            for row in history:
                if row[sensor] is not None:
                    ewma = (
                        row[sensor] if ewma is None else 0.2 * row[sensor] + 0.8 * ewma
                    )
                assert actual[row.event_id][f"smooth_{sensor}"] == approx_or_null(
                    ewma, rel=1e-10
                )


def compute_clipped_stats(values):
    num_readings, iterations = len(values), 0
    while len(set(values)) > 1:
        mean, stddev = fmean(values), stdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
        if inliers == values:
            break
        values, iterations = inliers, iterations + 1
    stddev = stdev(values) if len(values) > 1 else None
    return num_readings, len(values), iterations, fmean(values), stddev


@pytest.mark.parametrize(
    "task_size", [10, 60, 100_000], ids=["coarse", "fine", "in one task"]
)
def test_sigma_clipping_matches_reference_implementation(spark, histories, task_size):
    rows = [row.asDict() for history in histories.values() for row in history]
    edge_cases = {
        "frozen": [0.1] * 70,
        "frozen but for a spike": [0.1] * 70 + [9.0],
        "single": [5.0],
        "blind": [None] * 70,
        "heavy tail": [1.0, 2.0] * 35 + [4.0**power for power in range(2, 7)],
    }
    rows += [
        make_event("e", 0, name, temperature=x)
        for name, xs in edge_cases.items()
        for x in xs
    ]
    readings = defaultdict(list)
    for row in rows:
        for sensor in SENSORS:
            if row[sensor] is not None:
                readings[row["machine_id"], sensor].append(row[sensor])

    actual = baselines.robust_sensor_baselines(
        make_events_df(spark, *rows), 3.0, task_size
    ).collect()
    assert sorted(row[:2] for row in actual) == sorted(readings)
    for row in actual:
        assert row[2:] == tuple(
            approx_or_null(x, rel=1e-10)
            for x in compute_clipped_stats(readings[row[:2]])
        )


def split_into_segments(points):
    def compute_sse(segment):
        return pvariance([load for _, load in segment]) * len(segment)

    gains = {
        split: round(
            compute_sse(points)
            - compute_sse(points[:split])
            - compute_sse(points[split:]),
            9,
        )
        for split in range(2, len(points) - 1)
    }
    best_split = max(gains, key=gains.get, default=None)
    if best_split is None or gains[best_split] <= 0.03:
        return [points]
    return split_into_segments(points[:best_split]) + split_into_segments(
        points[best_split:]
    )


def test_change_points_match_recursive_binary_segmentation(spark, awkward, histories):
    expected = []
    for machine_row in MACHINES:
        loads_by_hour = defaultdict(list)
        for row in histories.get(machine_row["machine_id"], []):
            if row.vibration is not None and machine_row["max_vibration"] > 0:
                hour = row.timestamp.replace(minute=0, second=0, microsecond=0)
                loads_by_hour[hour].append(row.vibration / machine_row["max_vibration"])
        for segment in filter(
            None,
            split_into_segments(
                [(hour, fmean(x)) for hour, x in loads_by_hour.items()]
            ),
        ):
            mean = pytest.approx(fmean(load for _, load in segment))
            expected.append(
                (
                    machine_row["machine_id"],
                    segment[0][0],
                    segment[-1][0],
                    len(segment),
                    mean,
                )
            )
    actual_df = sensors.sensor_change_points(spark, awkward)
    assert len(expected) > len(MACHINES)
    assert collect_sorted(actual_df, *actual_df.columns) == expected


def test_vibration_step_change_is_detected_across_missing_hours(spark):
    vibration_by_hour = {0: 1.0, 1: 1.0, 2: None, 5: 1.0, 6: 3.0, 9: 3.0}
    events_df = make_events_df(
        spark,
        *(make_event("e", 60 * h, vibration=x) for h, x in vibration_by_hour.items()),
    )
    actual_df = change_points.sensor_change_points(
        events_df, make_machines_df(spark, machine("A"))
    )
    assert collect_sorted(
        actual_df, "first_hour", "last_hour", "points", "mean_load"
    ) == [
        (at(0), at(300), 3, 0.25),
        (at(360), at(540), 2, 0.75),
    ]


def test_quantiles_are_exact_for_groups_much_larger_than_sketch(spark):
    rng = random.Random(3)
    groups = {
        "large": sorted(rng.lognormvariate(0, 3) for _ in range(100_000)),
        "ties": sorted(float(rng.randrange(3)) for _ in range(30_001)),
        "single": [4.0],
        None: [1.0, 2.0],
    }
    pairs = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    rng.shuffle(pairs)
    df = create_local_dataframe(spark, pairs, {"group": "string", "value": "double"})

    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    actual = quantiles.exact_quantiles(df, ["group"], "value", percentiles).collect()
    assert {name: values for name, *values in actual} == {
        name: [
            values[math.ceil(len(values) * p / 100) - 1] for p in percentiles.values()
        ]
        for name, values in groups.items()
    }
    medians = dict(quantiles.exact_median(df, ["group"], "value", "median").collect())
    assert medians == {name: median(values) for name, values in groups.items()}


@pytest.fixture(params=["odd rows", "recording"])
def data_dir(request, awkward, recordings):
    return awkward if request.param == "odd rows" else str(recordings / "sf0.01")


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    groups = defaultdict(list)
    machine_types = dict(collect_sorted(dataset.machines(), "machine_id", "type"))
    for row in dataset.deliveries().dropna(subset="timestamp").collect():
        for sensor in SENSORS:
            if row[sensor] is not None:
                groups[
                    machine_types.get(row.machine_id), row.timestamp.date(), sensor
                ].append(row[sensor])
    actual = estimates.approx_sensor_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.readings for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        values = sorted(groups[row[:3]])
        tolerance = 0.005 * row.readings + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:], strict=True):
            min_rank = values.index(estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            assert (
                min_rank - tolerance <= quantile * row.readings <= max_rank + tolerance
            )


def test_distinct_counts_from_merged_sketches_are_within_five_percent(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in (
        Dataset(spark, data_dir).deliveries().dropna(subset="timestamp").collect()
    ):
        hour = row.timestamp.replace(minute=0, second=0, microsecond=0)
        for period in (("hour", hour), ("day", hour.replace(hour=0)), ("all", None)):
            rows_by_period[period].append(row)
    actual = estimates.approx_distinct_counts(spark, data_dir).collect()
    assert {row[:2]: row.deliveries for row in actual} == {
        k: len(v) for k, v in rows_by_period.items()
    }
    for row in actual:
        for estimate, column in zip(row[3:], ("machine_id", "event_id"), strict=True):
            exact_count = len(
                {delivery[column] for delivery in rows_by_period[row[:2]]} - {None}
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_heavy_hitters_are_detected_when_cardinality_far_exceeds_sketch_size(spark):
    row_id = col("id")
    machine_id_col = (
        when(row_id % 3 == 0, "flood")
        .when(row_id % 3000 % 1499 == 1, "at the threshold")
        .when(row_id % 3000 == 2, "at the threshold")
        .when(row_id % 3000 == 4, "quiet")
        .otherwise(row_id.cast("string"))
    )
    deliveries_df = spark.range(300_000, numPartitions=5).select(
        machine_id_col.alias("machine_id")
    )
    exact_counts = Counter(collect_sorted(deliveries_df, "machine_id"))
    assert exact_counts["at the threshold"] == 300
    actual = sketches.approx_chatty_machines(
        deliveries_df.union(spark.sql("SELECT NULL"))
    ).collect()
    assert {row.machine_id for row in actual} == {"flood", "at the threshold"}
    for machine_id, estimate, total in actual:
        assert total == 300_000 and 0 <= estimate - exact_counts[machine_id] <= 75


def test_no_heavy_hitters_when_all_machine_ids_are_null(spark):
    null_ids_df = spark.range(10).select(when(col("id") < 0, "A").alias("machine_id"))
    assert sketches.approx_chatty_machines(null_ids_df).collect() == []


def test_reading_at_exactly_three_sigma_is_not_an_anomaly(spark):
    # The baseline has a mean of ``level`` and a standard deviation of 0.01.
    offsets = [-0.01, 0.01] * 5 + [0.0]
    rows = [
        make_event(
            f"{name} {level}",
            minute,
            f"{name} {level}",
            vibration=round(level + offset, 2),
        )
        for level in (1.37, 2.2, 2.91, 3.3)
        for name, last_offset in (("tie", 0.03), ("low tie", -0.03), ("beyond", 0.04))
        for minute, offset in enumerate([*offsets, last_offset])
    ]
    actual = collect_sorted(
        sensor_anomalies(make_events_df(spark, *rows)), "machine_id"
    )
    assert [machine_id.split()[0] for machine_id in actual] == ["beyond"] * 4
