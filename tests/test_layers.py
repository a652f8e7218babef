"""Tests for the bronze, silver and gold jobs, using 12 messages with hand-computed results."""

import itertools
import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millwatch.functions.times import HOUR, MINUTE, SECOND, utc_now
from millwatch.operators.cleaning import with_time_parts
from millwatch.operators.kpis import hourly_kpis
from millwatch.plans import end_to_end, layers
from millwatch.plans.intake import validate_and_route_messages
from millwatch.plans.lake import Lake
from millwatch.schemas import MESSAGE_KEY
from millwatch.sources.datasets import Dataset
from millwatch.sources.topics import ArchiveTopic, TextTopic
from millwatch.streaming.bronze import start_bronze
from tests.comparing import assert_same_table
from tests.crashes import inject_crash_after
from tests.dozen import MESSAGES, make_message
from tests.rows import (
    at,
    make_event,
    make_events_df,
    collect_sorted,
    machine,
    make_machines_df,
    make_messages_df,
)

KPI_COLUMNS = (
    "machine_id",
    "hour",
    "avg_temperature",
    "total_production_count",
    "failures",
    "efficiency",
)


@pytest.fixture
def topic(spark, tmp_path):
    archive_topic = ArchiveTopic(str(tmp_path / "topic"))
    archive_topic.record(make_messages_df(spark, MESSAGES))
    return archive_topic


@pytest.fixture
def after_first_run(lake, topic):
    return end_to_end.refresh_layers(lake, topic, at(0), HOUR)


def test_refresh_processes_last_hour_through_all_layers(lake, after_first_run):
    assert after_first_run == (at(0), 12, 9, 7, 6, 3)
    assert collect_sorted(lake.bronze.read(), "hour") == [
        None,
        None,
        0,
        0,
        22,
        *[23] * 7,
    ]
    assert collect_sorted(lake.silver.read().filter("is_failure"), "event_id") == [
        "failure"
    ]
    assert set(collect_sorted(lake.silver.read(), "processed_at")) == {at(0)}
    assert collect_sorted(lake.gold.read(), *KPI_COLUMNS) == [
        ("A", 23, 87.5, 8, 1, 8 / 3),
        ("B", 0, 60.0, 2, 0, 2.0),
        ("B", 23, None, None, 0, None),
    ]


def test_refresh_is_idempotent(lake, topic, after_first_run):
    snapshots = [table.read().toArrow() for table in (lake.silver, lake.gold)]
    assert end_to_end.refresh_layers(lake, topic, at(0), HOUR) == after_first_run
    assert_same_table(lake.silver.read(), snapshots[0])
    assert_same_table(lake.gold.read(), snapshots[1])


def test_only_hour_aligned_windows_preserve_completed_hour_kpis(lake, after_first_run):
    def refresh_completed_hour_kpis(whole_hours):
        layers.refresh_gold(lake.silver, lake.gold, at(55), whole_hours=whole_hours)
        return collect_sorted(lake.gold.read(), *KPI_COLUMNS)[0]

    assert refresh_completed_hour_kpis(whole_hours=True) == ("A", 23, 87.5, 8, 1, 8 / 3)
    assert refresh_completed_hour_kpis(whole_hours=False) == ("A", 23, 80.0, 5, 0, 5.0)


def test_empty_window_succeeds_without_writing_silver_or_gold(lake, topic):
    counts = end_to_end.refresh_layers(lake, topic, at(10_000), HOUR)
    assert counts == (at(10_000), 12, 0, 0, 0, 0)
    assert (
        not Path(lake.path("silver")).exists() and not Path(lake.path("gold")).exists()
    )


def test_incomplete_rows_are_counted_but_not_written(spark, lake):
    lake.bronze.append(
        with_time_parts(
            make_events_df(spark, make_event("a", 0, None), make_event("b", 1, None))
        )
    )
    assert layers.refresh_silver(lake.bronze, lake.silver, at(30)).input_rows == 2
    assert not lake.silver.exists()


def test_input_rows_are_counted_when_no_existing_event_matches(spark, lake):
    deliveries_df = make_events_df(
        spark, make_event("early", 0), make_event("late", 120), make_event("late", 121)
    )
    lake.bronze.append(with_time_parts(deliveries_df))
    runs = [
        layers.refresh_silver(lake.bronze, lake.silver, at(minute))
        for minute in (30, 150)
    ]
    assert [run.input_rows for run in runs] == [1, 2]
    assert collect_sorted(lake.silver.read(), "event_id") == ["early", "late"]


def test_rebuild_and_refresh_handle_empty_topic(lake, tmp_path):
    (tmp_path / "quiet").mkdir()
    empty_topic = TextTopic(str(tmp_path / "quiet"))
    end_to_end.rebuild_layers(lake, empty_topic, at(0))
    assert end_to_end.refresh_layers(lake, empty_topic, at(0), HOUR) == (
        at(0),
        0,
        0,
        0,
        0,
        0,
    )


def test_rebuild_recovers_late_events_and_is_idempotent(lake, topic, after_first_run):
    for _ in range(2):
        end_to_end.rebuild_layers(lake, topic, at(60))
    assert [table.count() for table in (lake.bronze, lake.silver, lake.gold)] == [
        12,
        8,
        4,
    ]


def test_silver_is_enriched_when_catalogue_is_provided(spark, lake, after_first_run):
    machines_df = make_machines_df(spark, machine("B"))
    layers.refresh_silver(lake.bronze, lake.silver, at(60), machines=machines_df)
    enriched_df = lake.silver.read().filter("location = 'hall'")
    assert collect_sorted(enriched_df, "event_id") == ["future", "midnight"]
    assert lake.silver.count() == 7


def test_gold_matches_full_rebuild_after_retrying_crashed_corrections(
    spark, lake, tmp_path
):
    events_df = make_events_df(
        spark,
        make_event("stays", 0),
        make_event("moves", 60),
        make_event("relabelled", 0, "B"),
    )
    corrections_df = make_events_df(
        spark, make_event("moves", 10), make_event("relabelled", 0, "C")
    )
    layers.rebuild_silver(events_df, lake.silver, at(90))
    layers.rebuild_gold(lake.silver.read(), lake.gold)
    for write_count in itertools.count(2, step=2):
        lake_copy = Lake(
            spark, shutil.copytree(lake.base_path, str(tmp_path / str(write_count)))
        )
        run_corrections = partial(
            layers.apply_corrections,
            corrections_df,
            lake_copy.silver,
            lake_copy.gold,
            at(99),
        )
        crashed = inject_crash_after(write_count, run_corrections)
        run_corrections()
        assert collect_sorted(lake_copy.gold.read(), "machine_id", "ok_events") == [
            ("A", 2),
            ("C", 1),
        ]
        assert_same_table(lake_copy.gold.read(), hourly_kpis(lake_copy.silver.read()))
        if not crashed:
            break


def test_silver_refreshes_every_tick_and_gold_every_five_minutes(spark, lake, topic):
    ingest_query = start_bronze(lake, topic, every=SECOND / 10)

    def generate_ticks():
        for minute in (3, 4, 5):
            message = make_message(f"new {minute}", "C", at(minute).isoformat())
            topic.record(make_messages_df(spark, [message], first=100 + minute))
            ingest_query.processAllAvailable()
            yield at(minute)

    try:
        reports = list(
            end_to_end.refresh_layers_on_schedule(
                lake, ingest_query, generate_ticks(), compact_every=MINUTE
            )
        )
    finally:
        ingest_query.stop()
    assert [
        (report.layer, report.run_at.minute, report.input_rows) for report in reports
    ] == [
        ("silver", 3, 8),
        ("gold", 3, 6),
        ("silver", 4, 9),
        ("silver", 5, 10),
        ("gold", 5, 8),
    ]
    assert (lake.bronze.count(), len(lake.bronze.read().inputFiles())) == (15, 4)


def test_ingest_failure_stops_downstream_layers(lake, topic):
    # Synthetic corrupt input: the file is not valid Parquet.
    Path(topic.path, "broken.parquet").write_text("no messages here")
    ingest_query = start_bronze(lake, topic)
    with pytest.raises(StreamingQueryException):
        ingest_query.awaitTermination()
    with pytest.raises(StreamingQueryException):
        next(end_to_end.refresh_layers_on_schedule(lake, ingest_query, [at(0)]))


def test_clock_ticks_align_to_interval_boundaries():
    first, second = itertools.islice(end_to_end.clock_ticks(SECOND / 10), 2)
    assert first < second <= utc_now() + SECOND / 10
    assert first.microsecond % 100_000 == second.microsecond % 100_000 == 0


def test_validation_routes_each_message_to_exactly_one_table(spark, lake, awkward):
    messages_df = Dataset(spark, awkward).messages()
    validate_and_route_messages(messages_df, lake.screened_events, lake.quarantine)
    accepted_df = lake.screened_events.read()
    rejected_df = lake.quarantine.read()
    routed_keys_df = accepted_df.select(*MESSAGE_KEY).union(
        rejected_df.select(*MESSAGE_KEY)
    )
    assert_same_table(routed_keys_df, messages_df.select(*MESSAGE_KEY))
    originals_df = messages_df.join(rejected_df, list(MESSAGE_KEY), "left_semi")
    assert_same_table(rejected_df.drop("reason"), originals_df)
