"""Tests for shifts, work orders, rejects and catalogue history against manual or brute-force results."""

from collections import defaultdict
from itertools import pairwise
from statistics import fmean

import pytest

from millwatch import schemas
from millwatch.functions.times import HOUR
from millwatch.operators import effectiveness, history, maintenance
from millwatch.operators.change_points import sensor_change_points
from millwatch.session import create_local_dataframe
from millwatch.sources.datasets import Dataset
from tests.comparing import approx_or_null
from tests.rows import (
    at,
    make_event,
    make_events_df,
    make_df,
    collect_sorted,
    machine,
    make_machines_df,
)


def make_intervals_df(spark, schema, *rows):
    """Build numbered shifts or work orders for machine A from (start, end, value) tuples."""
    numbered_rows = (
        (n, "A", at(start), at(end), value)
        for n, (start, end, value) in enumerate(rows)
    )
    return create_local_dataframe(spark, numbered_rows, schema)


def rejects(spark, *rows):
    numbered_rows = (
        (n, "A", at(minute), units) for n, (minute, units) in enumerate(rows)
    )
    return create_local_dataframe(spark, numbered_rows, schemas.QUALITY_REJECT_SCHEMA)


def test_oee_uses_half_open_shift_intervals_and_excludes_planned_downtime(spark):
    readings = [
        make_event("before", -10, production_count=50),
        make_event("first", 0, production_count=4),
        make_event("down", 40, status="FAILURE", production_count=6),
        make_event("at the end", 60, production_count=50),
    ]
    result_df = effectiveness.equipment_effectiveness(
        make_events_df(spark, *readings),
        make_intervals_df(
            spark,
            schemas.PLANNED_SHIFT_SCHEMA,
            (0, 60, 60.0),
            (20, 30, 60.0),
            (100, 110, None),
        ),
        rejects(spark, (0, 2), (5, -1), (60, 9)),
        make_intervals_df(
            spark,
            schemas.WORK_ORDER_SCHEMA,
            (20, 35, "PLANNED"),
            (25, 40, "PLANNED"),
            (0, 9, "X"),
        ),
    )
    assert collect_sorted(result_df, "shift_no", *result_df.columns[4:]) == [
        (0, 2400.0, 1200.0, 10, 2, 0.5, 0.5, 0.8, 0.2),
        (1, 0.0, 0.0, 0, 0, None, None, None, None),
        (2, 600.0, 0.0, 0, 0, 0.0, None, None, 0.0),
    ]


def test_oee_drops_zero_length_shifts_and_nulls_performance_for_zero_cycle_time(spark):
    result_df = effectiveness.equipment_effectiveness(
        make_events_df(spark, make_event("first", 0), make_event("last", 30)),
        make_intervals_df(
            spark, schemas.PLANNED_SHIFT_SCHEMA, (0, 30, 0.0), (10, 10, 60.0)
        ),
        rejects(spark),
        make_intervals_df(spark, schemas.WORK_ORDER_SCHEMA),
    )
    assert collect_sorted(result_df, "shift_no", *result_df.columns[-4:]) == [
        (0, 1.0, None, 1.0, None)
    ]


def test_load_drop_matches_repairs_ending_within_two_hours(spark):
    readings = (
        make_event("e", 60 * n, vibration=3.5 if n < 12 else 1.0) for n in range(24)
    )
    orders = ((0, end, "REPAIR") for end in (599.99, 600, 840, 840.01))
    result_df = maintenance.repair_effects(
        make_events_df(spark, *readings),
        make_machines_df(spark, machine("A")),
        make_intervals_df(spark, schemas.WORK_ORDER_SCHEMA, *orders),
    )
    expected = [None, at(720), at(720), None]
    assert collect_sorted(result_df, "order_no", "drop_at") == list(enumerate(expected))


def test_incident_matches_earliest_work_order_within_time_window(spark):
    start_minutes = range(0, 1000, 200)
    readings = [make_event(f"f{x}", x, status="FAILURE") for x in start_minutes]
    readings += [make_event(f"ok{x}", x + 1) for x in start_minutes]
    orders = [
        *((0, 5, "PLANNED"), (-9, 5, "REPAIR")),
        *((190, 200, "PLANNED"), (230, 240, "REPAIR")),
        *((390, 400, "REPAIR"), (430.01, 440, "REPAIR")),
        *((605, 610, "REPAIR"), (590, 601, "REPAIR"), (590, 700, "REPAIR")),
        (790, 810, "repair"),
    ]
    result_df = maintenance.incident_work_orders(
        make_events_df(spark, *readings),
        make_intervals_df(spark, schemas.WORK_ORDER_SCHEMA, *orders),
    )
    assert collect_sorted(
        result_df, "episode_no", "handling", "order_no", "response_seconds"
    ) == [
        (1, "planned", 0, None),
        (2, "repaired", 3, 1800.0),
        (3, "unattended", None, None),
        (4, "repaired", 7, 0.0),
        (5, "unattended", None, None),
    ]


def test_reject_uses_load_band_of_reading_at_most_30_minutes_old(spark):
    readings = make_event(None, 0, temperature=20.0), make_event(
        "last", 0, temperature=900.0
    )
    result_df = effectiveness.rejects_by_condition(
        make_events_df(spark, *readings),
        make_machines_df(spark, machine("A")),
        rejects(spark, (-1, 100), (0, 1), (30, 2), (30.01, 10)),
    )
    assert collect_sorted(
        result_df, "load_band", "readings", "rejected_units", "reject_rate"
    ) == [
        (None, 0, 110, None),
        (5, 1, 0, 0.0),
        (13, 1, 3, 3.0),
    ]


def test_valid_from_is_inclusive_and_unchanged_revisions_add_no_version(spark):
    lines = [
        (1, 10, 10.0),
        (2, 10, 50.0),
        (3, 30, 100.0),
        (4, 20, 50.0),
        (5, None, 1.0),
    ]
    rows = [
        machine("A", line_no=line_no, max_temperature=limit)
        for line_no, _, limit in lines
    ]
    revision_dates = [(line_no, minute and at(minute)) for line_no, minute, _ in lines]
    revisions_df = history.get_dated_revisions(
        make_df(spark, rows, {"line_no": "bigint", **schemas.MACHINE_SCHEMA}),
        create_local_dataframe(spark, revision_dates, schemas.REVISION_DATE_SCHEMA),
    )
    machines_df = make_machines_df(spark, machine("A"))
    versions_df = history.build_catalogue_history(machines_df, revisions_df)
    assert collect_sorted(
        versions_df, "version_no", "valid_from", "valid_to", "max_temperature"
    ) == [
        (1, None, at(10), 100.0),
        (2, at(10), at(30), 50.0),
        (3, at(30), None, 100.0),
    ]
    readings_df = make_events_df(
        spark, make_event("a", None), make_event("b", 9.99), make_event("c", 10)
    )
    joined_df = history.join_limits_as_of(readings_df, machines_df, revisions_df)
    assert collect_sorted(joined_df, "event_id", "line_no", "derived_status") == [
        ("a", None, None),
        ("b", None, "OK"),
        ("c", 2, "FAILURE"),
    ]


@pytest.mark.parametrize("is_recorded", [False, True], ids=["odd rows", "recording"])
def test_repair_effects_match_brute_force(
    spark, awkward, recordings, small_slices, is_recorded
):
    dataset = Dataset(spark, str(recordings / "sf0.01") if is_recorded else awkward)
    readings_by_machine = defaultdict(list)
    for row in dataset.events().collect():
        readings_by_machine[row.machine_id].append(row)
    segments = sorted(
        sensor_change_points(dataset.events(), dataset.machines()).collect()
    )
    load_drops = [
        curr
        for prev, curr in pairwise(segments)
        if prev[0] == curr[0] and curr.mean_load < prev.mean_load
    ]

    def compute_expected_effects(order):
        readings = readings_by_machine[order.machine_id]
        end = order.ends_at
        means = []
        for sensor in schemas.STATUS_SENSORS:
            for start in (order.starts_at - HOUR, end):
                values = [
                    row[sensor]
                    for row in readings
                    if start <= row.timestamp < start + HOUR
                ]
                non_null_values = [value for value in values if value is not None]
                means.append(
                    approx_or_null(fmean(non_null_values) if non_null_values else None)
                )
        failure_times = [
            x.timestamp
            for x in readings
            if x.status == "FAILURE" and x.timestamp >= end
        ]
        drop_hours = [
            drop.first_hour
            for drop in load_drops
            if drop.machine_id == order.machine_id
        ]
        nearby_drops = sorted(
            (abs(hour - end), hour)
            for hour in drop_hours
            if abs(hour - end) <= 2 * HOUR
        )
        return (
            *order[:4],
            *means,
            min(failure_times, default=None),
            nearby_drops[0][1] if nearby_drops else None,
        )

    repair_filter = "kind = 'REPAIR' AND machine_id IS NOT NULL AND starts_at < ends_at"
    expected = list(
        map(
            compute_expected_effects,
            sorted(dataset.work_orders().filter(repair_filter).collect()),
        )
    )
    result_df = maintenance.repair_effects(
        dataset.events(), dataset.machines(), dataset.work_orders()
    )
    assert collect_sorted(result_df, *result_df.columns) == expected
    assert any(row[-1] for row in expected) or not is_recorded
