"""Tests that sliced window functions match plain Python loops and keep slice sizes bounded."""

import itertools
import random
from statistics import fmean, pvariance

import pytest
from pyspark.sql.functions import col, lit, when

from millwatch.functions.folds import MAX, MIN, MOMENTS, SUM
from millwatch.functions.times import (
    HOUR,
    epoch_micros,
    floor_to_multiple,
    from_epoch_micros,
    to_micros,
)
from millwatch.operators import series
from tests.rows import make_event, make_events_df


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    return [
        make_event(
            f"e{i:03}",
            rng.choice([rng.randrange(-200, 200, 10), rng.uniform(0, 3), 5000]),
            rng.choice("AAAABC"),
            temperature=rng.choice([None, 1e9, 1e9 + rng.random(), 1e9 + rng.random()]),
            status=rng.choice([None, "OK", "OK", "OK", "ALERT"]),
            production_count=rng.choice([None, -1, 2, 5]),
        )
        for i in range(300)
    ]


@pytest.fixture(
    params=[4, 40, 10_000], ids=["tiny slices", "few slices", "whole series"]
)
def events(request, spark, configure, rows):
    configure(series.ROWS_PER_SLICE_KEY, request.param)
    return make_events_df(spark, *rows)


def get_machine_series(rows, machine_id):
    machine_rows = (row for row in rows if row["machine_id"] == machine_id)
    return sorted(machine_rows, key=lambda row: (row["timestamp"], row["event_id"]))


def values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def test_lag_lead_and_run_numbers_span_slice_boundaries(events, rows):
    windowed_df = series.apply_window_functions(
        events,
        before=series.lag_row("event_id"),
        after=series.lead_row("event_id"),
        run=series.run_number(col("status")),
    )
    actual = {row.event_id: row for row in windowed_df.collect()}
    assert len(actual) == len(rows)
    for machine_id in "ABC":
        machine_rows = get_machine_series(rows, machine_id)
        ids = [(row["event_id"],) for row in machine_rows]
        assert [actual[event_id].before for (event_id,) in ids] == [None, *ids[:-1]]
        assert [actual[event_id].after for (event_id,) in ids] == [*ids[1:], None]
        runs = (
            run
            for status, run in itertools.groupby(machine_rows, lambda x: x["status"])
            if status
        )
        for run_number, run in enumerate(runs, start=1):
            assert {actual[row["event_id"]].run for row in run} == {run_number}


def test_cumulative_aggregates_treat_tied_timestamps_as_peers(events, rows):
    count_col = col("production_count")
    windowed_df = series.apply_window_functions(
        events,
        total=series.cumulative_agg(SUM, count_col),
        record=series.cumulative_agg(MAX, count_col, strictly=True),
        next_time=series.reverse_cumulative_agg(MIN, col("timestamp"), strictly=True),
    )
    for row in windowed_df.collect():
        machine_rows = get_machine_series(rows, row.machine_id)
        inclusive_counts = values(
            [x for x in machine_rows if x["timestamp"] <= row.timestamp],
            "production_count",
        )
        prior_counts = values(
            [x for x in machine_rows if x["timestamp"] < row.timestamp],
            "production_count",
        )
        later_times = [
            ts for ts in values(machine_rows, "timestamp") if ts > row.timestamp
        ]
        assert row.total == (sum(inclusive_counts) if inclusive_counts else None)
        assert (row.record, row.next_time) == (
            max(prior_counts, default=None),
            min(later_times, default=None),
        )


def test_trailing_moments_are_numerically_stable_for_large_mean_and_small_variance(
    events, rows
):
    actual = series.with_trailing_aggregates(
        events, 2 * HOUR, past=(MOMENTS, col("temperature"))
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        machine_rows, start = (
            get_machine_series(rows, row.machine_id),
            row.timestamp - 2 * HOUR,
        )
        window_values = values(
            [x for x in machine_rows if start <= x["timestamp"] < row.timestamp],
            "temperature",
        )
        assert row.past["count"] == len(window_values)
        if window_values:
            assert (row.past.least, row.past.greatest) == (
                min(window_values),
                max(window_values),
            )
            assert row.past.mean == pytest.approx(fmean(window_values), rel=1e-14)
            assert row.past.variance == pytest.approx(
                pvariance(window_values), abs=1e-6
            )


def compute_slice_sizes(spark, micros_col):
    """Return the row count of each slice for a single machine with 60,000 events.

    ``micros_col`` derives each event's time, in epoch microseconds, from its ``id``.
    """
    events_df = spark.range(60_000).select(
        lit("busy").alias("machine_id"),
        from_epoch_micros(micros_col).alias("timestamp"),
    )
    slice_start = floor_to_multiple(
        epoch_micros("timestamp"), col(series.SLICE_WIDTH_COL)
    )
    return [
        size
        for _, size in series.with_slice_widths(events_df)
        .groupBy(slice_start)
        .count()
        .collect()
    ]


def test_burst_in_sparse_series_is_split_into_small_slices(spark, configure):
    configure(series.ROWS_PER_SLICE_KEY, 1000)
    row_id = col("id")
    micros_col = when(row_id < 23, (row_id + 1) * to_micros(HOUR)).otherwise(
        row_id * 1000
    )
    assert max(compute_slice_sizes(spark, micros_col)) <= 2000


def test_slice_count_stays_bounded_with_many_identical_timestamps(spark, configure):
    configure(series.ROWS_PER_SLICE_KEY, 1000)
    row_id = col("id")
    micros_col = when(row_id < 5000, -to_micros(HOUR)).otherwise(row_id * 1_000_000)
    assert len(compute_slice_sizes(spark, micros_col)) <= 1100
