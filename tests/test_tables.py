"""Tests for table upserts, schema evolution, compaction and crash recovery."""

import itertools
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, rand

from millwatch.operators.cleaning import with_time_parts
from millwatch.operators.merge import upsert_fixed, upsert_newest
from millwatch.plans.compaction import compact, get_partition_file_stats
from millwatch.plans.drills import inject_write_failure
from millwatch.schemas import EVENT_KEY
from millwatch.sources.tables import MicroBatchId, ConcurrentWriteError, Table
from tests.comparing import assert_same_table
from tests.crashes import inject_crash_after
from tests.rows import at, make_event, make_events_df, collect_sorted

DAY_PARTITION_PATH = "year=2026/month=1/day=1"


@pytest.fixture
def load(spark):
    return lambda *rows, **columns: with_time_parts(
        make_events_df(spark, *rows, **columns)
    )


@pytest.fixture
def table(lake):
    return lake.silver


def list_parquet_files(table, subdir=""):
    return sorted(Path(table.path, subdir).rglob("*.parquet"))


def test_upsert_updates_inserts_and_preserves_unmatched_rows(table, load):
    table.upsert(load(make_event("kept", 0), make_event("replaced", 30)), EVENT_KEY)
    table.upsert(
        load(make_event("replaced", 10, temperature=None), make_event("new", 20)),
        EVENT_KEY,
    )
    assert collect_sorted(table.read(), "event_id", "timestamp", "temperature") == [
        ("kept", at(0), 60.0),
        ("new", at(20), 60.0),
        ("replaced", at(10), None),
    ]


def test_upsert_key_matching_is_null_safe(table, load):
    for _ in range(2):
        table.upsert(load(make_event(None, 0), make_event("", 0)), EVENT_KEY)
    assert collect_sorted(table.read(), "event_id") == [None, ""]


def test_upsert_across_partitions_leaves_no_duplicate_in_parquet_files(
    spark, table, load
):
    table.upsert(load(make_event("e", -10)), EVENT_KEY)
    table.upsert(load(make_event("e", 70)), EVENT_KEY)
    assert collect_sorted(
        spark.read.parquet(table.path), "event_id", "year", "hour"
    ) == [("e", 2026, 1)]


def test_upsert_rewrites_only_partitions_with_matching_keys(table, load):
    table.upsert(
        load(make_event("a", 0), make_event("b", 60), make_event("c", 120)), EVENT_KEY
    )
    files_before = list_parquet_files(table)
    table.upsert(load(make_event("a", 1), make_event("new", 61)), EVENT_KEY)
    assert [file.parent.name for file in files_before if not file.exists()] == [
        "hour=0"
    ]
    assert collect_sorted(table.read(), "event_id") == ["a", "b", "c", "new"]


def test_upsert_adds_new_columns_and_preserves_columns_missing_from_source(table, load):
    table.upsert(load(make_event("old", 0), make_event("revised", 60)), EVENT_KEY)
    rows = [make_event(event_id, 70, humidity=40.0) for event_id in ("new", "revised")]
    table.upsert(load(*rows, humidity="double").drop("ingested_at"), EVENT_KEY)
    assert collect_sorted(table.read(), "event_id", "humidity", "ingested_at") == [
        ("new", 40.0, None),
        ("old", None, at(0)),
        ("revised", 40.0, at(60)),
    ]


def test_upsert_fixed_ignores_new_columns(table, load):
    table.upsert(load(make_event("e", 0)), EVENT_KEY)
    table.upsert(
        load(make_event("e", 1, humidity=40.0), humidity="double"),
        EVENT_KEY,
        upsert_fixed,
    )
    assert "humidity" not in table.read().columns
    assert collect_sorted(table.read(), "timestamp") == [at(1)]


def test_upsert_newest_ignores_stale_updates(table, load):
    for minutes in (0, 70, 30):
        table.upsert(load(make_event("e", minutes)), EVENT_KEY, upsert_newest)
    assert collect_sorted(table.read(), "timestamp") == [at(70)]


def test_append_with_new_column_preserves_existing_files(table, load):
    table.append(load(make_event("e", 0), make_event("timeless", None)))
    files_before = list_parquet_files(table)
    table.append(load(make_event("e", 0, humidity=40.0), humidity="double"))
    assert all(file.exists() for file in files_before)
    assert collect_sorted(table.read(), "event_id", "humidity", "hour") == [
        ("e", None, 0),
        ("e", 40.0, 0),
        ("timeless", None, None),
    ]


def test_append_rejects_column_type_change(table, load):
    table.append(load(make_event("e", 0)))
    with pytest.raises(ValueError, match="temperature is stored as double"):
        table.append(load(make_event("f", 0)).withColumn("temperature", lit("hot")))
    assert table.count() == 1


def test_empty_table_supports_read_and_upsert(table, load):
    assert not table.exists() and table.count() == 0
    table.overwrite(load())
    assert table.read().columns == load().columns
    table.upsert(load(), EVENT_KEY)
    table.upsert(load(make_event("e", 0)), EVENT_KEY)
    assert table.count() == 1


def test_overwrite_removes_old_partitions_even_in_dynamic_mode(table, load, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.overwrite(load(make_event("old", 0)))
    table.overwrite(load(make_event("new", 60)))
    assert collect_sorted(table.read(), "event_id") == ["new"]


@pytest.mark.parametrize("partition_by", [("year", "month", "day", "hour"), ()])
def test_failed_overwrite_preserves_existing_rows(spark, tmp_path, load, partition_by):
    table = Table(spark, str(tmp_path / "table"), partition_by)
    table.overwrite(load(make_event("old", 0), make_event("older", -60)))
    assert inject_write_failure(
        lambda failing_table: failing_table.overwrite(load(make_event("new", 0))), table
    )
    for df in (table.read(), spark.read.parquet(table.path)):
        assert collect_sorted(df, "event_id") == ["old", "older"]
    table.overwrite(load(make_event("new", 0)).drop("status"))
    assert collect_sorted(spark.read.parquet(table.path), "event_id") == ["new"]
    assert "status" not in table.read().columns


def test_orc_table_supports_upsert_and_compaction(spark, tmp_path, load):
    table = Table(spark, str(tmp_path / "table"), file_format="orc")
    table.append(load(make_event("kept", 1 / 60_000_000), make_event("moved", 60)))
    table.upsert(
        load(make_event("moved", 5, humidity=40.0), humidity="double"), EVENT_KEY
    )
    assert len(compact(table)) == 1
    assert collect_sorted(spark.read.orc(table.path), "timestamp", "humidity") == [
        (at(1 / 60_000_000), None),
        (at(5), 40.0),
    ]


def test_overwrite_rejects_non_table_directory(spark, tmp_path, load):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        Table(spark, str(tmp_path)).overwrite(load(make_event("e", 0)))
    assert (tmp_path / "notes.txt").exists()


def test_upsert_supports_externally_written_table(table, load):
    load(make_event("a", 0), make_event("b", 0)).write.partitionBy(
        *table.partition_by
    ).parquet(table.path)
    table.upsert(load(make_event("b", 60)), EVENT_KEY)
    assert collect_sorted(table.read(), "event_id", "hour") == [("a", 0), ("b", 1)]


def test_table_tracks_committed_batches_per_stream(table, load):
    table.append(load(make_event("e", 0)), MicroBatchId("first", 3))
    table.upsert(load(make_event("e", 1)), EVENT_KEY)
    assert table.holds(MicroBatchId("first", 3))
    assert not table.holds(MicroBatchId("first", 4))
    assert not table.holds(MicroBatchId("second", 0))


def test_read_since_prunes_earlier_day_partitions(table, load):
    days = [-400, -32, -2, -1, 0, 9, 40]
    table.append(
        load(
            make_event("timeless", None),
            *(make_event(str(day), day * 1440) for day in days),
        )
    )
    recent_df = table.read(since=at(-5))
    assert len(recent_df.inputFiles()) == 4
    assert collect_sorted(recent_df, "event_id") == ["-1", "0", "40", "9"]
    assert table.read(since=at(10**6)).count() == 0


@pytest.mark.parametrize("partition_by", [("year", "month", "day", "hour"), ()])
def test_upsert_can_be_retried_after_crash_at_any_write(
    spark, tmp_path, load, partition_by
):
    old_rows = [("kept", 0), ("lonely", 1), ("moved", 0), ("other", 2)]
    new_rows = [("kept", 0), ("lonely", 3), ("moved", 2), ("other", 2)]
    updates_df = load(make_event("lonely", 180), make_event("moved", 120))
    for writes in itertools.count(1):
        table = Table(spark, str(tmp_path / str(writes)), partition_by)
        table.overwrite(
            load(*(make_event(event_id, 60 * hour) for event_id, hour in old_rows))
        )
        if not inject_crash_after(
            writes, lambda table=table: table.upsert(updates_df, EVENT_KEY)
        ):
            break
        assert collect_sorted(table.read(), "event_id", "hour") in (old_rows, new_rows)
        table.upsert(updates_df, EVENT_KEY)
        assert (
            collect_sorted(spark.read.parquet(table.path), "event_id", "hour")
            == new_rows
        )
    assert writes > 4


def test_recovery_restores_partition_lost_during_swap(spark, table, load):
    table.overwrite(load(make_event("bystander", 0), make_event("e", 0)))
    assert inject_crash_after(
        2, lambda: table.upsert(load(make_event("e", 5)), EVENT_KEY)
    )
    shutil.rmtree(Path(table.path, DAY_PARTITION_PATH, "hour=0"))
    expected = [("bystander", at(0)), ("e", at(5))]
    assert collect_sorted(table.read(), "event_id", "timestamp") == expected
    table.recover()
    assert (
        collect_sorted(spark.read.parquet(table.path), "event_id", "timestamp")
        == expected
    )


def test_recovery_does_not_overwrite_later_commits(table, load):
    table.overwrite(load(make_event("e", 0)))
    assert inject_crash_after(
        2, lambda: table.upsert(load(make_event("e", 5)), EVENT_KEY)
    )
    table.upsert(load(make_event("e", 10)), EVENT_KEY)
    table.recover()
    assert collect_sorted(table.read(), "timestamp") == [at(10)]


@pytest.mark.parametrize("step", ["partitions_of", "_write"])
def test_concurrent_write_conflict_aborts_upsert(spark, table, load, monkeypatch, step):
    table.overwrite(load(make_event("e", 0)))
    original_step = getattr(table, step)

    def inject_concurrent_write(*args):
        result = original_step(*args)
        Table(spark, table.path).upsert(
            load(make_event("from the other run", 1)), EVENT_KEY
        )
        return result

    monkeypatch.setattr(table, step, inject_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        table.upsert(load(make_event("e", 5)), EVENT_KEY)
    assert collect_sorted(table.read(), "timestamp") == [at(0), at(1)]


def test_batch_is_appended_exactly_once_after_crash_at_any_write(spark, tmp_path, load):
    batch_df = load(make_event("a", 0), make_event("a", 0), make_event("b", 60))
    batch_id = MicroBatchId("stream", 0)
    for writes in itertools.count(1):
        table = Table(spark, str(tmp_path / str(writes)))
        table.overwrite(load(make_event("earlier", 0)))
        if not inject_crash_after(
            writes, lambda table=table: table.append(batch_df, batch_id)
        ):
            break
        if not table.holds(batch_id):
            table.append(batch_df, batch_id)
        assert collect_sorted(table.read(), "event_id") == ["a", "a", "b", "earlier"]
    assert writes > 4


@pytest.fixture
def fragmented(table, load):
    table.append(load(make_event("alone", 60)))
    for _ in range(3):
        table.append(load(make_event("repeat", 0), make_event("timeless", None)))
    return table


def test_compaction_preserves_rows_and_skips_compact_partitions(fragmented):
    expected = fragmented.read().toArrow()
    compact_files = list_parquet_files(fragmented, f"{DAY_PARTITION_PATH}/hour=1")
    assert len(compact(fragmented)) == 2
    assert_same_table(fragmented.read(), expected)
    assert len(list_parquet_files(fragmented)) == 3 and compact_files[0].exists()
    assert compact(fragmented) == []


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_compaction_can_be_retried_after_crash(fragmented, writes):
    expected = fragmented.read().toArrow()
    assert inject_crash_after(writes, lambda: compact(fragmented))
    compact(fragmented)
    assert_same_table(fragmented.read(), expected)
    assert len(list_parquet_files(fragmented)) == 3


def test_compaction_splits_large_partition_by_target_file_size(spark, table):
    random_df = spark.range(60_000, numPartitions=12).select(rand(1).alias("noise"))
    random_df.write.parquet(f"{table.path}/{DAY_PARTITION_PATH}/hour=0")
    compact(table, target_bytes=200_000)
    assert collect_sorted(get_partition_file_stats(table), "files") == [3]
    assert table.count() == 60_000
    table.append(table.read().limit(1))
    assert compact(table, target_bytes=200_000) == []
