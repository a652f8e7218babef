"""Streaming output is consistent across micro-batch boundaries, failures and restarts."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millwatch.operators.messages import to_deliveries
from millwatch.plans.compaction import get_partition_file_stats
from millwatch.queries import ingest, live
from millwatch.schemas import DELIVERED_EVENT_SCHEMA
from millwatch.sources.datasets import Dataset
from millwatch.sources.topics import ArchiveTopic, stream_parquet
from millwatch.streaming import alerts, events, kpis, sessions
from millwatch.streaming.bronze import (
    backfill_bronze,
    start_bronze,
    with_starting_offsets,
)
from millwatch.streaming.runner import run_with_retries
from tests.awkward import generate_edge_case_tables, write_table
from tests.comparing import assert_same_table, connect_duckdb
from tests.rows import (
    at,
    make_event,
    collect_sorted,
    machine,
    make_machines_df,
    make_messages_df,
)

ZERO_INTERVAL = timedelta(0)


class FileStreamSource:
    """A directory-backed streaming source that tests append files to."""

    def __init__(self, spark, folder: Path, table: str = "machine_events"):
        self._spark = spark
        self._table = table
        self._files = 0
        self.folder = folder

    def add(self, *rows: dict) -> None:
        self._files += 1
        write_table(self.folder, self._table, list(rows), file=f"part-{self._files}")

    def stream(self, **options: str):
        if self._table == "machine_messages":
            return to_deliveries(ArchiveTopic(str(self.folder)).stream(self._spark))
        return stream_parquet(
            self._spark, str(self.folder), DELIVERED_EVENT_SCHEMA, options
        )


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed")


def remove_last_commit(lake) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after the batch write."""
    for commits_dir in Path(lake.path("checkpoints")).glob("*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


def assert_equals_sql(df, sql, data_dir):
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert_same_table(df.select(expected.column_names), expected)


JOB_SQL_PAIRS = [
    (events.machine_state, live.STREAM_MACHINE_STATE_SQL),
    (events.unique_readings, live.STREAM_DEDUPE_READINGS_SQL),
    (events.newest_events, live.STREAM_SILVER_UPSERT_SQL),
    (kpis.current_hours, live.STREAM_HOURLY_KPIS_SQL),
    (kpis.closed_hours, live.STREAM_CLOSED_HOURS_SQL),
    (kpis.location_health, live.STREAM_SLIDING_HEALTH_SQL),
    (alerts.limit_alerts, live.STREAM_LIMIT_ALERTS_SQL),
    (alerts.escalations, live.STREAM_ALERT_ESCALATIONS_SQL),
    (sessions.activity_sessions, live.STREAM_ACTIVITY_SESSIONS_SQL),
    (sessions.silent_machines, live.STREAM_SILENT_MACHINES_SQL),
]


@pytest.mark.parametrize(
    ("job", "sql"), JOB_SQL_PAIRS, ids=[job.__name__ for job, _ in JOB_SQL_PAIRS]
)
def test_restarts_and_batch_replay_match_single_run(
    spark, lake, tmp_path, awkward, job, sql
):
    table = "machine_messages" if job is events.newest_events else "machine_events"
    rows = generate_edge_case_tables()[table]
    feed = FileStreamSource(spark, tmp_path / "feed", table)
    if job is kpis.closed_hours:
        rows.sort(key=lambda row: row["ingested_at"])
    if job is events.unique_readings:
        sql = f"SELECT event_id, machine_id, timestamp FROM ({sql})"
    needs_catalogue = job in (kpis.location_health, alerts.limit_alerts)
    catalogue_args = [Dataset(spark, awkward).machines] if needs_catalogue else []

    feed.add(*rows[:500])
    job(feed.stream(), *catalogue_args, lake).wait()
    feed.add(*rows[500:1100])
    job(feed.stream(), *catalogue_args, lake).wait()
    remove_last_commit(lake)
    feed.add(*rows[1100:])
    job(feed.stream(), *catalogue_args, lake).wait()
    feed.add()
    assert_equals_sql(job(feed.stream(), *catalogue_args, lake).result(), sql, awkward)


def test_bronze_ingests_exactly_once_and_auto_compacts(spark, lake, tmp_path, awkward):
    rows = generate_edge_case_tables()["machine_messages"]
    feed = FileStreamSource(spark, tmp_path / "topic", "machine_messages")
    for batch_rows in (rows[:700], rows[700:], []):
        feed.add(*batch_rows)
        start_bronze(
            lake, ArchiveTopic(str(feed.folder)), compact_after=2
        ).awaitTermination()
        remove_last_commit(lake)
    assert_equals_sql(lake.bronze.read(), ingest.BRONZE_INGEST_SQL, awkward)
    assert set(collect_sorted(get_partition_file_stats(lake.bronze), "files")) == {1}


def test_deduplication_keeps_first_delivery_unchanged(lake, feed):
    for row in (
        make_event("e", 0, temperature=None),
        make_event("e", 0, vibration=None),
        make_event("e", 1),
    ):
        feed.add(row)
        deduplicated_df = events.unique_readings(feed.stream(), lake).result()
    assert collect_sorted(deduplicated_df, "timestamp", "temperature", "vibration") == [
        (at(0), None, 2.0),
        (at(1), 60.0, 2.0),
    ]


def test_hourly_window_is_published_when_event_arrives_after_close(lake, feed):
    def ingest_and_collect(*rows):
        feed.add(*rows)
        return collect_sorted(
            kpis.closed_hours(feed.stream(), lake).result(), "hour_start", "readings"
        )

    on_time = make_event("on time", 10, ingested_at=at(119.99))
    clock_skewed = make_event("fast clock", 900, ingested_at=at(119.99))
    assert (
        ingest_and_collect(
            on_time, clock_skewed, make_event("late", 20, ingested_at=at(120))
        )
        == []
    )
    assert (
        ingest_and_collect(make_event("ignored", 20, None, ingested_at=at(121))) == []
    )
    assert ingest_and_collect(make_event("later", 30, ingested_at=at(121))) == [
        (at(0), 1)
    ]
    assert collect_sorted(lake.table("live/late_events").read(), "event_id") == [
        "late",
        "later",
    ]


def test_out_of_order_batches_cause_no_data_loss_or_duplicate_windows(lake, feed):
    rows = [
        make_event(str(n), 7 * n, ingested_at=at(7 * n + n % 5 * 25)) for n in range(90)
    ]
    for start in range(3):
        feed.add(*rows[start::3])
    kpis.closed_hours(feed.stream(maxFilesPerTrigger="1"), lake).wait()
    feed.add(make_event("closes all other hours", 5000))
    published_df = kpis.closed_hours(feed.stream(), lake).result()
    late_ids = collect_sorted(lake.table("live/late_events").read(), "event_id")
    assert sum(collect_sorted(published_df, "readings")) + len(set(late_ids)) == len(
        rows
    )
    assert len(set(collect_sorted(published_df, "hour_start"))) == published_df.count()


def test_inactivity_notices_are_raised_without_new_batch_and_retracted_by_late_events(
    lake, feed
):
    feed.add(
        make_event("a", 0),
        make_event("b", 30),
        make_event("c", 90),
        make_event("d", 89, "B"),
    )
    job = sessions.silent_machines(feed.stream(), lake)
    assert collect_sorted(job.result(), "last_heard_at") == [at(30)]
    sessions.refresh_inactivity_notices(lake, at(120))
    assert collect_sorted(job.result(), "last_heard_at") == [at(30), at(89)]
    feed.add(make_event("overtaken", 60))
    notices_df = sessions.silent_machines(feed.stream(), lake).result()
    assert collect_sorted(notices_df, "machine_id", "last_heard_at") == [("B", at(89))]


def test_clock_reset_does_not_rewrite_intervening_session_partitions(lake, feed):
    feed.add(*(make_event(str(hour), 60 * hour) for hour in range(0, 10, 2)))
    files_before = set(
        sessions.activity_sessions(feed.stream(), lake).result().inputFiles()
    )
    feed.add(make_event("current", 490), make_event("reset clock", -26 * 365 * 1440))
    sessions_df = sessions.activity_sessions(feed.stream(), lake).result()
    assert [
        Path(file).parent.name for file in files_before - set(sessions_df.inputFiles())
    ] == ["hour=8"]
    assert collect_sorted(sessions_df, "readings") == [1, 1, 1, 1, 1, 2]


def test_duplicate_and_stale_events_do_not_rewrite_files(lake, feed):
    feed.add(make_event("repeated", 0), make_event("newer", 120))
    files_before = events.newest_events(feed.stream(), lake).result().inputFiles()
    feed.add(make_event("repeated", 0), make_event("newer", 60))
    assert sorted(
        events.newest_events(feed.stream(), lake).result().inputFiles()
    ) == sorted(files_before)


def test_ingest_persists_starting_offsets_and_backfill_is_idempotent(
    spark, lake, tmp_path
):
    topic = ArchiveTopic(str(tmp_path / "topic"))
    for load_no, expected_offsets in enumerate([[], [2, 3], [2, 3, 4, 5]]):
        topic.record(make_messages_df(spark, ["{}", "{}"], first=2 * load_no))
        start_bronze(
            lake, with_starting_offsets(lake, topic), load_no=load_no
        ).awaitTermination()
        assert collect_sorted(lake.bronze.read(), "topic_offset") == expected_offsets
    for _ in range(2):
        backfill_bronze(lake, with_starting_offsets(lake, topic), load_no=9)
        start_bronze(lake, with_starting_offsets(lake, topic)).awaitTermination()
    loads = collect_sorted(lake.bronze.read(), "topic_offset", "load_no")
    assert loads == list(enumerate([9, 9, 1, 1, 2, 2]))


def test_late_event_merges_adjacent_sessions(lake, feed):
    feed.add(make_event("a", -30), make_event("b", 30), make_event("apart", 60.01))
    assert sessions.activity_sessions(feed.stream(), lake).result().count() == 3
    feed.add(make_event("bridge", 0))
    merged_df = sessions.activity_sessions(feed.stream(), lake).result()
    assert collect_sorted(merged_df, "started_at", "readings") == [
        (at(-30), 3),
        (at(60.01), 1),
    ]


def test_late_failure_with_earlier_event_time_updates_escalation(lake, feed):
    def make_failure(minutes):
        return make_event("f", minutes, status="FAILURE")

    feed.add(make_event("a", -10, status="ALERT"), make_failure(-10), make_failure(20))
    assert collect_sorted(
        alerts.escalations(feed.stream(), lake).result(), "failure_at"
    ) == [at(20)]
    feed.add(make_failure(5))
    assert collect_sorted(
        alerts.escalations(feed.stream(), lake).result(), "failure_at"
    ) == [at(5)]


def test_updated_limit_applies_from_next_batch(spark, lake, feed):
    feed.add(make_event("before", 0))
    lake.catalogue.overwrite(make_machines_df(spark, machine("A")))
    job = alerts.limit_alerts(
        feed.stream(), lake.catalogue.read, lake, every=ZERO_INTERVAL
    )
    [query] = job.queries
    try:
        query.processAllAvailable()
        lake.catalogue.overwrite(
            make_machines_df(spark, machine("A", max_temperature=50.0))
        )
        feed.add(make_event("after", 1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.result(), "event_id", "severity") == [
        ("after", "FAILURE")
    ]


@pytest.fixture
def failing_ingest(spark, lake, tmp_path, monkeypatch):
    """Return a callable that ingests two messages and fails on its first two attempts."""
    topic = ArchiveTopic(str(tmp_path / "topic"))
    topic.record(make_messages_df(spark, ["{}", "{}"]))
    pending_errors = [OSError("connection lost")] * 2
    original_append = lake.bronze.append

    def flaky_append(*args):
        if pending_errors:
            raise pending_errors.pop()
        original_append(*args)

    monkeypatch.setattr(lake.bronze, "append", flaky_append)
    return lambda: start_bronze(lake, topic).awaitTermination()


def test_retry_resumes_failed_stream(lake, failing_ingest):
    run_with_retries(failing_ingest, first_pause=ZERO_INTERVAL)
    assert collect_sorted(lake.bronze.read(), "topic_offset") == [0, 1]


def test_retry_raises_after_max_failures(failing_ingest):
    with pytest.raises(StreamingQueryException, match="connection lost"):
        run_with_retries(failing_ingest, max_failures=2, first_pause=ZERO_INTERVAL)
