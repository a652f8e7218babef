"""Tests for the CLI, run in the shared test Spark session against a small lake."""

import inspect
from datetime import datetime, timedelta

import pytest

from millwatch import cli
from millwatch.cli import arguments, commands
from millwatch.plans import end_to_end, reports
from millwatch.plans.lake import Lake
from millwatch.schemas import MACHINE_SCHEMA
from millwatch.sources.catalogue import read_machines
from tests.awkward import write_table
from tests.dozen import MESSAGES
from tests.rows import at, make_event, collect_sorted, make_messages_df


@pytest.fixture
def millwatch(spark, lake: Lake, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    monkeypatch.setenv(arguments.LAKE_ENV_VAR, lake.base_path)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def archive(spark, tmp_path):
    make_messages_df(spark, MESSAGES).write.parquet(str(tmp_path / "archive"))
    return "--archive", tmp_path / "archive"


@pytest.fixture
def catalogue(millwatch, tmp_path):
    lines = [
        ",".join(MACHINE_SCHEMA),
        "A,lathe,,,hall,,100,4,8",
        "MCH-0007,oven,,,yard,,50,4,8",
        "B,cut",
    ]
    (tmp_path / "machines.csv").write_text("\n".join(lines))
    millwatch("load-catalogue", tmp_path / "machines.csv")


def test_layer_commands_run_individually(millwatch, lake, archive, catalogue):
    millwatch("ingest", *archive, "--start", "earliest")
    millwatch("silver", "--at", "2026-01-01T01:00+01:00", "--enrich")
    millwatch("gold", "--at", at(0), "--lookback", "5m", "--exact-window")
    assert collect_sorted(lake.silver.read(), "type") == [None] * 3 + ["lathe"] * 4
    assert collect_sorted(lake.gold.read(), "machine_id", "ok_events") == [
        ("A", 1),
        ("B", 1),
    ]
    millwatch("silver", "--at", at(0), "--rebuild")
    millwatch("gold", "--rebuild")
    assert (lake.silver.count(), lake.gold.count()) == (8, 4)


def test_backfill_migrate_refresh_and_expire(spark, millwatch, lake, archive):
    millwatch("ingest", *archive)
    assert lake.bronze.count() == 0
    millwatch("backfill", archive[1])
    orc_lake = Lake(spark, f"{lake.base_path}-orc", "orc")
    millwatch("migrate", orc_lake.base_path, "orc")
    orc_args = "--lake", orc_lake.base_path, "--table-format", "orc"
    millwatch("refresh", *orc_args, "--at", at(0))
    millwatch("expire", *orc_args, at(10_000))
    assert (orc_lake.bronze.count(), orc_lake.archive.count()) == (0, len(MESSAGES))
    assert orc_lake.silver.count() == 7 and lake.bronze.count() == len(MESSAGES)


def test_as_of_time_excludes_events_ingested_later(millwatch, lake, archive):
    millwatch("run", *archive, "--rebuild")
    assert reports.build_report(lake, "sensor_drift", at(0)).count() == 8
    assert reports.build_report(lake, "sensor_drift", at(-1)).count() == 0
    millwatch("silver", "--rebuild", "--at", at(-1))
    assert lake.silver.count() == 0


def test_reloading_work_orders_does_not_duplicate_report_rows(
    millwatch, lake, archive, catalogue, tmp_path
):
    order = {"order_no": 1, "machine_id": "A", "starts_at": at(-9), "ends_at": at(0)}
    write_table(tmp_path, "work_orders", [order | {"kind": "REPAIR"}])
    millwatch("run", *archive, "--rebuild")
    for _ in range(2):
        millwatch("load-log", tmp_path / "work_orders.parquet", "orders")
    millwatch("report", "repair_effects")
    assert collect_sorted(
        lake.table("reports/repair_effects", ()).read(), "order_no"
    ) == [1]


def test_follow_refreshes_layers_on_each_tick(
    spark, millwatch, lake, archive, monkeypatch
):
    def fake_clock_ticks(_):
        spark.streams.active[0].processAllAvailable()
        yield at(0)

    monkeypatch.setattr(end_to_end, "clock_ticks", fake_clock_ticks)
    millwatch("follow", *archive, "--every", "1s")
    assert lake.gold.count() == 3 and not spark.streams.active


def test_corrections_propagate_to_gold_and_reports(
    millwatch, lake, archive, catalogue, tmp_path
):
    write_table(
        tmp_path, "event_updates", [make_event("failure", -20, production_count=4)]
    )
    millwatch("run", *archive, "--at", at(0))
    millwatch("correct", tmp_path / "event_updates.parquet")
    millwatch("report", "shift_kpis", "--since", at(-30))
    assert sum(collect_sorted(lake.gold.read(), "failures")) == 0
    report_df = lake.table("reports/shift_kpis", partition_by=()).read()
    assert collect_sorted(report_df, "location", "total_production_count") == [
        (None, 6),
        ("hall", 9),
    ]


def test_published_events_can_be_replayed(spark, millwatch, tmp_path):
    write_table(tmp_path, "machine_events", [make_event("e", 0)])
    topic_args = ("--text-folder", tmp_path / "topic")
    millwatch("publish", tmp_path / "machine_events.parquet", *topic_args)
    millwatch("replay", *topic_args, "--output", tmp_path / "replayed")
    replayed_df = spark.read.parquet(str(tmp_path / "replayed"))
    assert collect_sorted(replayed_df, "event_id", "timestamp") == [("e", at(0))]


def test_logger_files_are_imported_and_compacted(millwatch, lake, catalogue, tmp_path):
    (tmp_path / "log.csv").write_text(
        "reading_no,machine_no,timestamp,temperature,vibration,energy_kw,status,production_count\n"
        "1,7,2026-01-01T00:00:00Z,70,1,n/a,,3\n"
    )
    csv_args = ("--format", "csv", "--read-option", "header=true")
    for _ in range(2):
        millwatch("import-events", tmp_path / "log.csv", "--logger", *csv_args)
    millwatch("compact", "bronze")
    bronze_df = lake.bronze.read()
    expected = ("MCH-0007", 65.0, "FAILURE")
    assert collect_sorted(bronze_df, "machine_id", "temperature", "status") == [
        expected,
        expected,
    ]
    assert len(bronze_df.inputFiles()) == 1


def test_trained_model_scores_live_stream(millwatch, lake, archive, catalogue):
    millwatch("run", *archive, "--at", at(0), "--rebuild")
    millwatch("train", "--at", at(600))
    for table in ("risk_warnings", "limit_alerts", "machine_state"):
        millwatch("live", table, *archive)
    assert collect_sorted(lake.table("live/risk_warnings").read(), "event_id") == [
        "first",
        "offset",
    ]
    assert lake.table("live/limit_alerts").count() == 3
    assert lake.table("live/machine_state", partition_by=()).count() == 2


def test_screen_prints_rejection_reasons(millwatch, archive, capsys):
    millwatch("screen", *archive)
    assert "not_json_object|    1" in capsys.readouterr().out


def test_catalogue_can_be_exported(spark, millwatch, catalogue, tmp_path):
    millwatch("export-catalogue", tmp_path / "export")
    assert collect_sorted(read_machines(spark, str(tmp_path / "export")), "type") == [
        "lathe",
        "oven",
    ]


def test_query_prints_first_rows(millwatch, awkward, capsys):
    millwatch("query", "catalogue_coverage", awkward)
    assert "unregistered" in capsys.readouterr().out


def test_reports_require_only_inputs_available_in_lake(lake):
    for report in reports.REPORTS.values():
        parameters = inspect.signature(report).parameters.values()
        required = {param.name for param in parameters if param.default is param.empty}
        assert required <= {"deliveries", "events", "machines", "at", *lake.logs}


def test_parses_timestamps_and_durations():
    options = arguments.build_parser().parse_args(
        ["gold", "--lake", "x", "--at", "2026-01-01T05:30+05:30", "--lookback", "2d"]
    )
    assert (options.at, options.lookback) == (datetime(2026, 1, 1), timedelta(days=2))
    assert options.run is commands.gold


@pytest.mark.parametrize(
    "words",
    [
        "gold --lookback 0h",
        "gold --at soon",
        "gold --conf x",
        "ingest",
        "report nothing",
    ],
)
def test_parser_rejects_invalid_arguments(words):
    with pytest.raises(SystemExit):
        arguments.build_parser().parse_args([*words.split(), "--lake", "x"])
