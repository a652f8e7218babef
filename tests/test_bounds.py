"""Test report boundary conditions against hand-computed results rather than reference SQL."""

from datetime import date

import pytest

from millwatch.operators import (
    activity,
    early_warning,
    feed_quality,
    fleet,
    kpis,
    reliability,
    sensors,
    usage,
)
from tests.comparing import approx_or_null
from tests.rows import (
    at,
    make_event,
    make_events_df,
    collect_sorted,
    machine,
    make_machines_df,
    make_messages_df,
)

MICROSECOND_IN_MINUTES = 1 / 60_000_000


@pytest.fixture
def series(spark):
    """Return a factory for events with unique IDs from (minute, status[, machine_id]) tuples."""

    def build_events_df(*entries):
        rows = (
            make_event(f"{i:02}", entry[0], *entry[2:], status=entry[1])
            for i, entry in enumerate(entries)
        )
        return make_events_df(spark, *rows)

    return build_events_df


@pytest.fixture
def hall(spark):
    return make_machines_df(
        spark, *(machine(x, install_date=date(2025, 1, 1)) for x in "ABC")
    )


def test_reporting_gap_must_exceed_30_minutes(series):
    events_df = series(
        (0, "OK"), (30, "OK"), (60 + MICROSECOND_IN_MINUTES, "OK"), (70, "OK", "B")
    )
    assert collect_sorted(
        activity.reporting_gaps(events_df, at(100)), "silent_from", "silent_until"
    ) == [
        (at(30), at(60 + MICROSECOND_IN_MINUTES)),
        (at(60 + MICROSECOND_IN_MINUTES), None),
    ]


def test_span_is_split_at_midnight_and_capped_at_30_minutes(series):
    events_df = series((-10, "OK"), (50, "FAILURE"), (70, None), (71, "ALERT"))
    availability_df = usage.machine_availability(events_df)
    assert collect_sorted(availability_df, *availability_df.columns[1:]) == [
        (date(2025, 12, 31), 600.0, 0.0, 0.0, 0.0, 1.0),
        (date(2026, 1, 1), 1200.0, 0.0, 1200.0, 60.0, 0.5),
    ]
    hourly_rows = collect_sorted(
        usage.energy_consumption(events_df), "hour_start", "covered_seconds"
    )
    assert hourly_rows == [(at(-60), 600.0), (at(0), 1800.0), (at(60), 660.0)]


def test_drift_sorts_null_id_first_and_skips_zero_previous_value(spark):
    readings = [("a", 0, 100.0), (None, 0, 0.0), ("b", 1, 103.0), ("c", 999, 206.0)]
    events_df = make_events_df(
        spark, *(make_event(x, minute, temperature=t) for x, minute, t in readings)
    )
    assert collect_sorted(
        sensors.sensor_drift(events_df), "event_id", "temperature_change", "drifted"
    ) == [
        (None, None, False),
        ("a", None, False),
        ("b", 0.03, False),
        ("c", 1.0, True),
    ]


def test_concurrent_failures_merge_adjacent_periods_and_require_strict_overlap(
    series, hall
):
    downtimes = [("A", 0, 30), ("B", 10, 20), ("C", 20, 40), ("B", 40, 50)]
    entries = [
        x
        for machine_id, start, end in downtimes
        for x in ((start, "FAILURE", machine_id), (end, "OK", machine_id))
    ]
    result_df = reliability.concurrent_failures(series(*entries), hall)
    assert collect_sorted(result_df, "started_at", "ended_at", "peak_machines") == [
        (at(10), at(30), 2)
    ]


def test_censored_interval_counts_as_at_risk_but_not_failed(series, hall):
    failed = [(0, "OK"), (30, "OK"), (60 - MICROSECOND_IN_MINUTES, "FAILURE")]
    censored = [(0, "OK", "B"), (30, None, "B"), (500, "OK", "B")]
    result_df = reliability.failure_survival(series(*failed, *censored), hall)
    assert collect_sorted(result_df, *result_df.columns[1:]) == [
        (0, 2, 1, 0, 0.5),
        (1, 1, 0, 1, 0.5),
    ]


def test_failure_episode_spans_gaps_and_ends_on_status_change(series, hall):
    events_df = series((0, "FAILURE"), (500, "FAILURE"), (501, None), (502, "FAILURE"))
    episodes_df = reliability.failure_episodes(events_df)
    assert collect_sorted(episodes_df, "readings", "recovered_at") == [
        (1, None),
        (2, at(501)),
    ]
    transitions_df = reliability.status_transitions(events_df, hall)
    assert collect_sorted(
        transitions_df, "from_status", "to_status", "probability"
    ) == [
        ("FAILURE", "FAILURE", 0.5),
        ("FAILURE", "OTHER", 0.5),
        ("OTHER", "FAILURE", 1.0),
    ]


def test_machine_age_increments_after_365_days(series, hall):
    minutes = (
        -365 * 1440 - MICROSECOND_IN_MINUTES,
        -365 * 1440,
        -MICROSECOND_IN_MINUTES,
        0,
    )
    result_df = reliability.failure_rate_by_age(
        series(*((x, "OK") for x in minutes)), hall
    )
    assert collect_sorted(result_df, "age_years", "readings") == [
        (None, 1),
        (0, 2),
        (1, 1),
    ]


def test_stuck_sensor_requires_six_readings_spanning_one_hour(series):
    runs = {
        "A": [0, 1, 2, 3, 4, 60],
        "B": [0, 1, 2, 3, 4, 60 - MICROSECOND_IN_MINUTES],
        "C": [0, 1, 2, 3, 600],
    }
    events_df = series(
        *(
            (minute, "OK", machine_id)
            for machine_id in runs
            for minute in runs[machine_id]
        )
    )
    assert collect_sorted(sensors.stuck_sensors(events_df), "machine_id") == ["A"] * 3


def test_pre_failure_window_includes_start_and_excludes_failure_time(series):
    events_df = series(
        (-MICROSECOND_IN_MINUTES, "ALERT"), (0, "ALERT"), (60, "ALERT"), (60, "FAILURE")
    )
    result_df = early_warning.pre_failure_profile(events_df)
    assert collect_sorted(result_df, "readings", "alerts", "warning_seconds") == [
        (1, 1, 3600.0)
    ]


def test_one_hour_failure_lookahead_is_inclusive(series, hall):
    events_df = series(
        (-MICROSECOND_IN_MINUTES, "OK"), (0, "OK"), (60, "OK"), (60, "FAILURE")
    )
    result_df = early_warning.alert_ratio_sweep(events_df, hall)
    assert collect_sorted(result_df, "misses", "quiet") == [(1, 2)] * 4


def test_resample_fills_gaps_of_at_most_30_minutes(series):
    result_df = usage.sensor_resample(
        series((0, "OK"), (30, "OK"), (60 + MICROSECOND_IN_MINUTES, "OK"))
    )
    assert collect_sorted(result_df, "grid_time") == [
        at(minute) for minute in range(0, 30, 5)
    ]


def test_resample_span_includes_start_and_excludes_end(series):
    result_df = usage.sensor_resample(series((1, "OK"), (5, "OK"), (10, "OK")))
    assert collect_sorted(result_df, "grid_time") == [at(5)]


def test_peak_demand_breaks_ties_by_earliest_window(series, hall):
    events_df = series(
        (15 - MICROSECOND_IN_MINUTES, "OK"),
        *((x, "OK", machine_id) for x in (15, 30) for machine_id in "AB"),
    )
    result_df = usage.peak_power_demand(events_df, hall)
    assert collect_sorted(result_df, "peak_start", "peak_kw", "machines_at_peak") == [
        (at(15), 8.0, 2)
    ]


def test_rolling_window_covers_current_and_previous_23_hours(series):
    result_df = kpis.rolling_machine_kpis(
        series((0, "OK"), (1440 - MICROSECOND_IN_MINUTES, "OK"), (1440, "OK"))
    )
    assert collect_sorted(result_df, "hour_start", "ok_events") == [
        (at(0), 1),
        (at(1380), 2),
        (at(1440), 2),
    ]


def test_status_board_covers_last_hour_with_inclusive_bounds(series, hall):
    events_df = series(
        (0, "OK"),
        (60 + MICROSECOND_IN_MINUTES, "FAILURE"),
        (60, "ALERT", "B"),
        (-MICROSECOND_IN_MINUTES, "OK", "C"),
    )
    result_df = fleet.fleet_status_board(events_df, hall, at(60))
    assert collect_sorted(result_df, *result_df.columns[1:]) == [(3, 1, 1, 0, 0, 1)]


def test_event_delayed_exactly_one_hour_is_not_late_or_missed(spark):
    event_minutes = {
        "just in time": 0,
        "late": -MICROSECOND_IN_MINUTES,
        "at once": 60,
        "early": 60 + MICROSECOND_IN_MINUTES,
    }
    events_df = make_events_df(
        spark,
        *(make_event(x, event_minutes[x], ingested_at=at(60)) for x in event_minutes),
    )
    assert collect_sorted(
        feed_quality.lookback_missed_events(events_df), "event_id"
    ) == ["late"]
    delays_df = feed_quality.arrival_delays(events_df)
    assert collect_sorted(delays_df, "early_rows", "late_rows", "p50_seconds") == [
        (1, 1, 0.0)
    ]


def test_validation_ranges_are_inclusive(spark, hall):
    valid = [{"temperature": 0.0}, {"temperature": 130.0}, {"production_count": 5}]
    invalid = [
        {"temperature": 130.01},
        {"production_count": 0},
        {"production_count": 6},
    ]
    events_df = make_events_df(
        spark, *(make_event("evt-1", 0, **fields) for fields in valid + invalid)
    )
    result_df = feed_quality.event_rule_violations(events_df, hall)
    assert collect_sorted(result_df, "rule_name", "violations") == [
        ("bad_production", 2),
        ("sensor_out_of_range", 1),
    ]


def test_superseded_row_is_counted_in_its_own_hour(spark):
    rows = (
        make_event("e", 60 - MICROSECOND_IN_MINUTES),
        make_event("e", 60),
        make_event("e", 60),
        make_event("f", 60, None),
    )
    result_df = feed_quality.layer_reconciliation(make_events_df(spark, *rows))
    assert collect_sorted(result_df, *result_df.columns[:5]) == [
        (at(0), 1, 0, 1, 0),
        (at(60), 3, 1, 1, 1),
    ]


def test_energy_consumption_ignores_zero_duration_spans(series):
    assert usage.energy_consumption(series((5, "OK"), (5, "OK"))).isEmpty()


def test_consecutive_failures_are_one_incident_and_uptime_excludes_gaps(series, hall):
    events_df = series(
        (0, "OK"), (30, "FAILURE"), (45, "FAILURE"), (60, "ALERT"), (500, "FAILURE")
    )
    result_df = reliability.reliability_by_maker(events_df, hall)
    assert collect_sorted(result_df, *result_df.columns[2:]) == [
        (3, 2, 1.0, 0.5, 0.5, 0.25)
    ]


def test_failure_cause_requires_reading_above_limit(spark, hall):
    readings = [
        (0, "A", 100.0, 4.0),
        (0, "B", 100.5, 4.0),
        (0, "C", 101.0, 5.0),
        (1, "C", 60.0, 5.0),
    ]
    rows = (
        make_event("e", *x[:2], status="FAILURE", temperature=x[2], vibration=x[3])
        for x in readings
    )
    result_df = reliability.failure_causes(make_events_df(spark, *rows), hall)
    assert collect_sorted(result_df, "cause") == ["both", "temperature", "unexplained"]


def test_downtime_costs_use_valid_production_counts_and_positive_power(spark):
    ok_events = [
        make_event("e", minute, production_count=n)
        for minute, n in ((0, 5), (15, 6), (60, 1))
    ]
    fault_events = make_event("e", 30, status="ALERT"), make_event(
        "e", 45, status="FAILURE", energy_kw=-1.0
    )
    result_df = usage.downtime_costs(make_events_df(spark, *ok_events, *fault_events))
    assert collect_sorted(result_df, *result_df.columns[2:]) == [
        (6, 0.5, 0.5, 1.0, 6.0)
    ]


def test_duplicate_delivery_is_not_an_id_collision(spark):
    rows = (
        make_event("resent", 0),
        make_event("resent", 0),
        make_event("shared", 0),
        make_event("shared", 0, "B"),
    )
    result_df = feed_quality.event_id_collisions(
        make_events_df(spark, *rows, make_event("resent", None))
    )
    assert collect_sorted(result_df, *result_df.columns[:4]) == [("shared", 2, 2, 2)]


def test_lookback_boundary_is_inclusive(spark):
    events_df = make_events_df(
        spark,
        *(
            make_event("e", x, ingested_at=at(4.5))
            for x in (0, -MICROSECOND_IN_MINUTES)
        ),
    )
    result_df = feed_quality.lookback_sweep(events_df, minutes=(5, 15))
    assert collect_sorted(result_df, *result_df.columns) == [
        (5, 2, 1, 0.5),
        (15, 2, 0, 0.0),
    ]
    assert feed_quality.lookback_sweep(make_events_df(spark)).isEmpty()


def test_clock_skew_tolerance_is_one_minute_ahead_and_one_year_behind(spark):
    skew_minutes = {
        "A": 1,
        "B": 1 + MICROSECOND_IN_MINUTES,
        "C": -365 * 1440,
        "D": -365 * 1440 - MICROSECOND_IN_MINUTES,
    }
    rows = (
        make_event("e", skew, machine_id, ingested_at=at(0))
        for machine_id, skew in skew_minutes.items()
    )
    result_df = feed_quality.clock_faults(make_events_df(spark, *rows))
    assert collect_sorted(result_df, "machine_id", "early_rows", "reset_rows") == [
        ("B", 1, 0),
        ("D", 0, 1),
    ]


def test_single_missing_offset_is_reported_as_gap(spark):
    messages_df = make_messages_df(spark, ["", ""]).union(
        make_messages_df(spark, [""], first=3)
    )
    gaps_df = feed_quality.topic_offset_gaps(messages_df)
    assert collect_sorted(
        gaps_df, "first_missing", "last_missing", "missing_messages"
    ) == [(2, 2, 1)]
    assert collect_sorted(
        feed_quality.offset_coverage(messages_df), "lost_messages"
    ) == [1]


def test_anomaly_requires_ten_prior_readings_and_z_score_above_three(spark):
    baseline = [58.5, 58.5, 61.5, 61.5, *[60.0] * 6]
    temperatures = {
        "A": [*baseline, 63.0],
        "B": [*baseline, 63.5],
        "C": [*baseline[1:], 99.0],
    }
    rows = (
        make_event("e", n, machine_id, temperature=t)
        for machine_id in temperatures
        for n, t in enumerate(temperatures[machine_id])
    )
    result_df = sensors.sensor_anomalies(make_events_df(spark, *rows))
    assert collect_sorted(result_df, "machine_id", "z_score") == [
        ("B", approx_or_null(3.5))
    ]


def test_trend_requires_three_timestamps_and_returns_zero_hours_at_limit(spark, hall):
    temperatures = {"A": [70.0, 80.0, 90.0], "B": [100.0] * 3, "C": [70.0, 80.0]}
    rows = (
        make_event("e", 60 * n, machine_id, temperature=t)
        for machine_id in temperatures
        for n, t in enumerate(temperatures[machine_id])
    )
    result_df = sensors.trend_to_limit(make_events_df(spark, *rows), hall, at(120))
    result_df = result_df.filter("sensor = 'temperature'")
    assert collect_sorted(result_df, "machine_id", "hours_to_limit") == [
        ("A", approx_or_null(1.0)),
        ("B", 0.0),
    ]


def test_constant_sensor_has_null_correlations(spark):
    rows = (
        make_event("e", x, temperature=x, vibration=4 - x, energy_kw=0.1)
        for x in (1.0, 2.0, 3.0)
    )
    result_df = sensors.sensor_correlations(make_events_df(spark, *rows))
    assert collect_sorted(result_df, *result_df.columns[2:]) == [
        (approx_or_null(-1.0), None, None)
    ]


def test_peer_outliers_are_not_flagged_at_threshold_or_with_zero_mad(spark, hall):
    readings = [("A", 60.0, 2.0, 2.0), ("B", 60.0, 2.125, 4.0), ("C", 90.0, 4.0, 8.0)]
    rows = (
        make_event("e", 0, machine_id, temperature=t, vibration=v, energy_kw=e)
        for machine_id, t, v, e in readings
    )
    result_df = sensors.peer_outliers(
        make_events_df(spark, *rows), hall, max_z_score=2 * sensors.MAD_TO_Z
    )
    assert collect_sorted(result_df.filter("is_outlier"), "machine_id", "sensor") == [
        ("C", "vibration")
    ]


def test_chattering_requires_three_single_reading_alerts(series):
    alert_minutes = {"A": (1, 3, 5), "B": (1, 3, 5, 6)}
    entries = (
        (n, "ALERT" if n in alert_minutes[machine_id] else "OK", machine_id)
        for machine_id in alert_minutes
        for n in range(8)
    )
    result_df = early_warning.chattering_alerts(series(*entries))
    assert collect_sorted(result_df, "machine_id", "alerts", "fleeting_alerts") == [
        ("A", 3, 3)
    ]


def test_escalation_includes_30_minute_lead_and_excludes_simultaneous_failure(series):
    events_df = series(
        (-MICROSECOND_IN_MINUTES, "ALERT"),
        (0, "ALERT"),
        (0, "ALERT"),
        (30, "ALERT"),
        (30, "FAILURE"),
    )
    result_df = early_warning.alert_escalations(
        early_warning.extract_fault_signals(events_df)
    )
    assert collect_sorted(result_df, "alert_at", "lead_seconds") == [(at(0), 1800.0)]


def test_session_splits_only_when_gap_exceeds_30_minutes(series):
    partial_sessions_df = activity.build_partial_sessions(
        series((0, "OK"), (30, "OK"), (60 + MICROSECOND_IN_MINUTES, "OK"))
    )
    result_df = activity.merge_sessions(partial_sessions_df)
    assert collect_sorted(result_df, "ended_at", "readings") == [
        (at(30), 2),
        (at(60 + MICROSECOND_IN_MINUTES), 1),
    ]


def test_sliding_window_includes_start_and_excludes_end(series, hall):
    result_df = fleet.compute_sliding_health(
        series((0, "OK"), (60 - MICROSECOND_IN_MINUTES, "OK")), hall
    )
    expected = [(at(minute), 2 if minute == 0 else 1) for minute in range(-55, 60, 5)]
    assert collect_sorted(result_df, "window_start", "readings") == expected


def test_derived_status_thresholds_are_exclusive(spark, hall):
    events_df = make_events_df(
        spark, *(make_event("e", 0, temperature=x) for x in (90.0, 100.0, None))
    )
    result_df = fleet.status_agreement(events_df, hall)
    assert collect_sorted(result_df, "derived_status") == ["ALERT", "OK", "UNDECIDED"]


def test_latest_state_prefers_non_null_id_and_timestamp(spark):
    rows = (
        make_event(None, 5, temperature=99.0),
        make_event("a", 5),
        make_event("b", 5 - MICROSECOND_IN_MINUTES),
        make_event("c", None),
    )
    assert collect_sorted(
        fleet.latest_machine_state(make_events_df(spark, *rows)), "event_id"
    ) == ["a"]


def test_machine_with_null_timestamp_counts_as_reporting(series, hall):
    result_df = fleet.catalogue_coverage(
        series((None, "OK"), (0, "OK", "a"), (0, "OK", None)), hall
    )
    assert collect_sorted(result_df, "coverage") == [
        "reporting",
        "silent",
        "silent",
        "unregistered",
    ]


def test_night_shift_includes_10pm_and_excludes_6am(series, hall):
    minutes = (-120 - MICROSECOND_IN_MINUTES, -120, 360 - MICROSECOND_IN_MINUTES, 360)
    result_df = kpis.shift_kpis(series(*((x, "OK") for x in minutes)), hall)
    assert collect_sorted(result_df, "shift_start", "readings") == [
        (at(-600), 1),
        (at(-120), 2),
        (at(360), 1),
    ]


def test_hour_grid_does_not_forward_fill_from_outside_range(series, hall):
    result_df = kpis.kpi_hour_grid(
        series((-MICROSECOND_IN_MINUTES, "OK"), (60, "OK"), (180, "OK")),
        hall,
        at(0),
        hours=3,
    )
    hourly_rows = collect_sorted(
        result_df.filter("machine_id = 'A'"),
        "hour_start",
        "readings",
        "carried_temperature",
    )
    assert hourly_rows == [(at(0), 0, None), (at(60), 1, 60.0), (at(120), 0, 60.0)]


def test_efficiency_ranking_breaks_ties_by_machine_id(series, hall):
    events_df = series(*((0, "OK", machine_id) for machine_id in "AACB"))
    result_df = kpis.least_efficient_machines(events_df, hall, places=2)
    assert collect_sorted(result_df, "place", "machine_id") == [(1, "B"), (2, "C")]


def test_rollup_distinguishes_null_location_from_fleet_total(series, hall):
    result_df = kpis.plant_kpi_rollup(series((0, "OK"), (0, "OK", "Z")), hall).filter(
        "location IS NULL"
    )
    readings_by_level = dict(collect_sorted(result_df, "level", "readings"))
    assert readings_by_level == {"fleet": 2, "location": 1, "type": 1, "machine": 1}
