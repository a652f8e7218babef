"""Tests for row-level transformations and for cleaning deliveries into deduplicated events."""

from millwatch.functions.times import HOUR
from millwatch.operators import cleaning, readings
from millwatch.schemas import LOGGER_READING_SCHEMA
from millwatch.sources.datasets import Dataset
from tests.comparing import assert_same_table
from tests.rows import (
    at,
    make_event,
    make_events_df,
    make_df,
    collect_sorted,
    machine,
    make_machines_df,
)


def make_enriched_df(spark, rows, *extra_machines):
    machines_df = make_machines_df(spark, machine("A"), *extra_machines)
    return readings.enrich_with_machines(make_events_df(spark, *rows), machines_df)


def test_enrichment_joins_on_exact_machine_id_and_keeps_unmatched_events(spark):
    machine_ids = [None, " A", "A", "a"]
    enriched_df = make_enriched_df(
        spark, [make_event("e", 0, machine_id) for machine_id in machine_ids]
    )
    assert collect_sorted(enriched_df, "machine_id", "known_machine", "location") == [
        (None, False, None),
        (" A", False, None),
        ("A", True, "hall"),
        ("a", False, None),
    ]


def test_status_thresholds_are_exclusive(spark):
    expected = [
        (None, 1.0, None),
        (None, 4.5, "FAILURE"),
        (50.0, 3.7, "ALERT"),
        (90.0, 1.0, "OK"),
        (90.01, 1.0, "ALERT"),
        (95.0, None, None),
        (95.0, 4.01, "FAILURE"),
        (100.0, 1.0, "ALERT"),
        (100.01, 1.0, "FAILURE"),
    ]
    rows = [
        make_event("e", 0, temperature=t, vibration=v, energy_kw=99.0)
        for t, v, _ in expected
    ]
    classified_df = readings.classify_status(make_enriched_df(spark, rows))
    assert (
        collect_sorted(classified_df, "temperature", "vibration", "derived_status")
        == expected
    )


def test_clamping_preserves_nulls_and_applies_lower_bound_without_machine_limit(spark):
    rows = [
        make_event("high", 0, temperature=500.0),
        make_event("low", 0, "unknown", temperature=-1.0),
        make_event("negative limit", 0, "B"),
        make_event("null", 0, temperature=None),
        make_event("unlimited", 0, "unknown", temperature=500.0),
    ]
    clamped_df = readings.clamp_sensors(
        make_enriched_df(spark, rows, machine("B", max_temperature=-5.0))
    )
    assert collect_sorted(clamped_df, "event_id", "temperature", "clamped") == [
        ("high", 130.0, True),
        ("low", 0.0, True),
        ("negative limit", 0.0, True),
        ("null", None, False),
        ("unlimited", 500.0, False),
    ]
    assert not any(collect_sorted(readings.clamp_sensors(clamped_df), "clamped"))


def test_rounds_half_to_even_using_decimal_representation(spark):
    values = [None, -2.665, 0.125, 2.665, 2.675, 1e300]
    rounded_df = readings.round_sensors(
        make_events_df(spark, *({"temperature": x} for x in values))
    )
    assert collect_sorted(rounded_df, "temperature") == [
        None,
        -2.66,
        0.12,
        2.66,
        2.68,
        1e300,
    ]


def test_production_is_zeroed_unless_status_is_exactly_ok(spark):
    rows = [
        make_event("e", 0, status=status, production_count=3)
        for status in (None, "OK", "ok")
    ]
    credited_df = readings.zero_non_ok_production(
        make_events_df(spark, *rows, make_event("e", 0, production_count=None))
    )
    actual = collect_sorted(credited_df, "status", "credited_count")
    assert actual == [(None, 0), ("OK", None), ("OK", 3), ("ok", 0)]


def test_logger_reading_status_is_derived_before_rounding(spark):
    values = (9, 7, "2026-01-01T01:00:00+01:00", "100.004", " 1 ", "99", None, "4")
    logger_df = make_df(
        spark,
        [dict(zip(LOGGER_READING_SCHEMA, values, strict=True))],
        LOGGER_READING_SCHEMA,
    )
    events_df = readings.logger_readings_to_events(
        logger_df, make_machines_df(spark, machine("MCH-0007"))
    )
    assert tuple(events_df.first()) == (
        "evt-9",
        "MCH-0007",
        at(0),
        100.0,
        1.0,
        10.4,
        "FAILURE",
        0,
    )


def test_incomplete_duplicate_never_replaces_complete_record(spark):
    duplicates_df = make_events_df(
        spark, make_event("e", 0), make_event("e", 5, None), make_event("e", None)
    )
    assert collect_sorted(
        cleaning.clean_events(duplicates_df), "machine_id", "timestamp"
    ) == [("A", at(0))]


def test_deduplication_keeps_entire_latest_record_and_breaks_ties_by_greatest_row(
    spark,
):
    versions_df = make_events_df(
        spark,
        make_event("late", 0, "Z"),
        make_event("late", 1, temperature=None),
        make_event("tied", 0, temperature=None),
        make_event("tied", 0, temperature=-5.0),
        make_event(None, 0),
        make_event(None, 2, "B"),
        make_event("", 0),
    )
    assert collect_sorted(
        cleaning.clean_events(versions_df), "event_id", "machine_id", "temperature"
    ) == [
        (None, "B", 60.0),
        ("", "A", 60.0),
        ("late", "A", None),
        ("tied", "A", -5.0),
    ]


def test_cleaning_is_invariant_to_order_partitioning_and_duplicates(spark, awkward):
    deliveries_df = Dataset(spark, awkward).deliveries()
    shuffled_df = (
        deliveries_df.union(deliveries_df)
        .repartition(7)
        .sortWithinPartitions("vibration")
    )
    assert_same_table(
        cleaning.clean_events(shuffled_df), cleaning.clean_events(deliveries_df)
    )


def test_time_filter_bounds_are_inclusive_across_year_boundary(spark):
    minutes = [-61, -60, -31, -30, 30, 31, None]
    events_df = cleaning.with_time_parts(
        make_events_df(spark, *(make_event("e", minute) for minute in minutes))
    )

    def collect_minutes(df):
        return [
            (ts - at(0)).total_seconds() / 60 for ts in collect_sorted(df, "timestamp")
        ]

    assert collect_minutes(cleaning.filter_lookback(events_df, at(30), HOUR)) == [
        -30,
        30,
        31,
    ]
    assert collect_minutes(
        cleaning.filter_time_range(events_df, at(30), HOUR, whole_hours=False)
    ) == [-30, 30]
    assert collect_minutes(cleaning.filter_time_range(events_df, at(30), HOUR)) == [
        -60,
        -31,
        -30,
        30,
    ]
