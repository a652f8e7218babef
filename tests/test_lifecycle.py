"""Tests that expiry, migration and combined silver/gold refresh lose no data, even if interrupted."""

import itertools
import shutil
from functools import partial

import pytest

from millwatch.operators.cleaning import with_time_parts
from millwatch.plans import layers, lifecycle
from millwatch.plans.lake import Lake
from tests.crashes import inject_crash_after
from tests.rows import at, make_event, make_events_df, collect_sorted


def test_expiry_can_be_retried_after_crash(spark, lake, tmp_path):
    rows = [
        *[make_event("twice", -90)] * 2,
        make_event("old", -10),
        make_event("timeless", None, ingested_at=at(-1)),
        make_event("arrived at the cutoff", -20, ingested_at=at(0)),
        make_event("fast clock", 0, ingested_at=at(-5)),
    ]
    lake.bronze.overwrite(with_time_parts(make_events_df(spark, *rows)))
    for write_count in itertools.count(1, step=3):
        lake_copy = Lake(
            spark, shutil.copytree(lake.base_path, str(tmp_path / str(write_count)))
        )
        [unaffected_file] = [
            file for file in lake_copy.bronze.read().inputFiles() if "year=2026" in file
        ]
        run_expiry = partial(
            lifecycle.expire, lake_copy.bronze, lake_copy.archive, at(0)
        )
        crashed = inject_crash_after(write_count, run_expiry)
        run_expiry()
        assert collect_sorted(lake_copy.archive.read(), "event_id") == [
            "old",
            "timeless",
            "twice",
            "twice",
        ]
        retained_df = spark.read.parquet(lake_copy.bronze.path)
        assert collect_sorted(retained_df, "event_id") == [
            "arrived at the cutoff",
            "fast clock",
        ]
        assert (
            unaffected_file in retained_df.inputFiles()
            and len(retained_df.inputFiles()) == 2
        )
        if not crashed:
            break


def test_migration_raises_when_values_change(spark, lake, tmp_path):
    lake.bronze.overwrite(
        with_time_parts(make_events_df(spark, make_event("e", 1 / 60_000_000)))
    )
    # Spark's JSON writer truncates timestamps to millisecond precision.
    with pytest.raises(lifecycle.MigrationError):
        lifecycle.migrate(lake, Lake(spark, str(tmp_path / "json"), "json"))


def test_gold_is_updated_when_event_moves_from_hour_outside_lookback(spark, lake):
    rows = (
        make_event("stays", 0),
        make_event("reused", 60),
        make_event("reused", 600, "B"),
    )
    lake.bronze.overwrite(with_time_parts(make_events_df(spark, *rows)))
    layers.refresh_silver_and_gold(lake.bronze, lake.silver, lake.gold, at(60))
    [unaffected_file] = [
        file for file in lake.gold.read().inputFiles() if "hour=0" in file
    ]
    layers.refresh_silver_and_gold(lake.bronze, lake.silver, lake.gold, at(600))
    assert collect_sorted(lake.gold.read(), "machine_id", "hour") == [
        ("A", 0),
        ("B", 10),
    ]
    assert unaffected_file in lake.gold.read().inputFiles()
