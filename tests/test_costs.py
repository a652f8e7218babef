"""Tests that jobs avoid unnecessary shuffles and keep the data per task bounded."""

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    make_timestamp_ntz,
    nullif,
    sha2,
    when,
)

from millwatch.functions.times import DAY
from millwatch.operators import sieve
from millwatch.operators.cleaning import clean_events, with_time_parts
from millwatch.operators.kpis import hourly_kpis
from millwatch.plans import layers, lifecycle
from millwatch.plans.lake import Lake
from millwatch.schemas import EVENT_KEY
from millwatch.sources.datasets import Dataset
from millwatch.sources.tables import SMALL_FILE_BYTES_KEY
from tests.comparing import assert_same_table
from tests.costs import collect_job_metrics
from tests.crashes import inject_crash_after
from tests.rows import at, make_event, make_events_df, collect_sorted

EVENT_COUNT = 4000
NOTE_BYTES = 1024
NOTE_PARTS = NOTE_BYTES // 128
TOTAL_NOTE_BYTES = EVENT_COUNT * NOTE_BYTES


def generate_events_df(spark, row_count, machines, **overrides):
    columns = {name: lit(value) for name, value in make_event("e", 0).items()}
    timestamp = make_timestamp_ntz(*map(lit, (2026, 1, 1, col("id") % 2, 0, 0)))
    columns |= {
        "event_id": col("id").cast("string"),
        "machine_id": (col("id") % machines).cast("string"),
        "timestamp": timestamp,
        "ingested_at": timestamp,
    }
    return (
        spark.range(row_count, numPartitions=1)
        .withColumns(columns | overrides)
        .drop("id")
    )


def make_incompressible_text():
    """Return a column of synthetic, incompressible text that is unique per row."""
    return concat(*(sha2(concat_ws("+", "id", lit(n)), 512) for n in range(NOTE_PARTS)))


@pytest.fixture
def large_plans(configure):
    """Force large-table query plans by disabling broadcast joins and small-file handling."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(SMALL_FILE_BYTES_KEY, 0)


@pytest.fixture
def bulky(spark, configure):
    """Return two hours of events whose size is dominated by a synthetic, incompressible status."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(SMALL_FILE_BYTES_KEY, TOTAL_NOTE_BYTES // 100)
    parts = (sha2(concat_ws("-", "id", lit(n)), 512) for n in range(NOTE_BYTES // 128))
    return generate_events_df(spark, EVENT_COUNT, 5, status=concat(*parts))


@pytest.mark.parametrize("word_bits", [1, 4, 20], ids=["full", "crowded", "roomy"])
def test_split_by_key_hash_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(sieve, "_WORD_BITS", word_bits)
    df = spark.range(2000).select(nullif(col("id") % 1000, lit(0)).alias("key"))
    is_target_key = isnull("key") | (col("key") < 300)
    hashes_df = df.filter(is_target_key).select(sieve.key_hash(["key"]))
    candidates_df, unmatched_df = sieve.split_by_key_hash(df, hashes_df, ["key"])
    assert unmatched_df.filter(is_target_key).isEmpty()
    assert collect_sorted(candidates_df.union(unmatched_df), "key") == collect_sorted(
        df, "key"
    )


def test_corrections_do_not_shuffle_unchanged_events(spark, lake, bulky):
    layers.rebuild_silver(bulky, lake.silver, at(90))
    layers.rebuild_gold(lake.silver.read(), lake.gold)
    corrections_df = make_events_df(
        spark, make_event("0", 70), make_event("1", 130), make_event("new", 0)
    )
    metrics = collect_job_metrics(
        spark,
        lambda: layers.apply_corrections(
            corrections_df, lake.silver, lake.gold, at(200)
        ),
    )
    assert metrics.shuffled_bytes < TOTAL_NOTE_BYTES / 10
    assert lake.silver.count() == EVENT_COUNT + 1
    assert_same_table(lake.gold.read(), hourly_kpis(lake.silver.read()))


def test_rebuild_shuffles_single_version_events_once(spark, lake, bulky):
    deliveries_df = bulky.unionByName(make_events_df(spark, make_event("0", 130)))
    metrics = collect_job_metrics(
        spark, lambda: layers.rebuild_silver(deliveries_df, lake.silver, at(200))
    )
    assert metrics.shuffled_bytes < 1.3 * TOTAL_NOTE_BYTES
    assert lake.silver.count() == EVENT_COUNT
    assert collect_sorted(lake.silver.read().filter("event_id = '0'"), "hour") == [2]


@pytest.mark.parametrize("word_bits", [1, 20], ids=["full", "roomy"])
def test_in_place_cleaning_matches_default_cleaning(
    spark, awkward, monkeypatch, word_bits
):
    monkeypatch.setattr(sieve, "_WORD_BITS", word_bits)
    deliveries_df = Dataset(spark, awkward).deliveries()
    assert_same_table(
        clean_events(deliveries_df, in_place=True), clean_events(deliveries_df)
    )


def test_upsert_does_not_shuffle_unchanged_rows(spark, lake, bulky):
    lake.silver.upsert(with_time_parts(bulky), EVENT_KEY)
    rows = [make_event(event_id, 130, humidity=40.0) for event_id in ("0", "1", "new")]
    updates_df = with_time_parts(make_events_df(spark, *rows, humidity="double")).drop(
        "ingested_at"
    )
    metrics = collect_job_metrics(
        spark, lambda: lake.silver.upsert(updates_df, EVENT_KEY)
    )
    assert metrics.shuffled_bytes < TOTAL_NOTE_BYTES / 10
    assert lake.silver.count() == EVENT_COUNT + 1
    upserted_df = lake.silver.read().filter("humidity IS NOT NULL")
    assert collect_sorted(upserted_df, "event_id", "hour", "ingested_at") == [
        ("0", 2, at(0)),
        ("1", 2, at(60)),
        ("new", 2, None),
    ]


def test_repeated_upserts_do_not_accumulate_small_files(spark, lake):
    lake.silver.overwrite(
        with_time_parts(
            make_events_df(spark, *(make_event(event_id, 0) for event_id in "abc"))
        )
    )
    for event_id in "ab":
        lake.silver.upsert(
            with_time_parts(make_events_df(spark, make_event(event_id, 1))), EVENT_KEY
        )
    assert len(lake.silver.read().inputFiles()) == 1
    assert collect_sorted(lake.silver.read(), "timestamp") == [at(0), at(1), at(1)]


def test_migration_does_not_shuffle_large_files(spark, lake, bulky, tmp_path):
    lake.bronze.overwrite(
        with_time_parts(bulky.unionByName(make_events_df(spark, make_event("e", None))))
    )
    orc_lake = Lake(spark, str(tmp_path / "orc"), "orc")
    metrics = collect_job_metrics(spark, lambda: lifecycle.migrate(lake, orc_lake))
    assert metrics.shuffled_bytes < TOTAL_NOTE_BYTES / 10
    assert_same_table(orc_lake.bronze.read(), lake.bronze.read())


def test_migration_includes_staged_changes(spark, lake, tmp_path):
    original_df, updates_df = (
        with_time_parts(make_events_df(spark, make_event("e", x))) for x in (0, 5)
    )
    lake.silver.overwrite(original_df)
    assert inject_crash_after(2, lambda: lake.silver.upsert(updates_df, EVENT_KEY))
    orc_lake = Lake(spark, str(tmp_path / "orc"), "orc")
    lifecycle.migrate(lake, orc_lake)
    assert collect_sorted(orc_lake.silver.read(), "timestamp") == [at(5)]


def test_combined_refresh_shuffles_only_new_events_once(spark, lake, bulky):
    next_day_columns = {name: col(name) + DAY for name in ("timestamp", "ingested_at")}
    is_reused = col("event_id").isin("0", "1")
    new_id = when(is_reused, col("event_id")).otherwise(
        concat(lit("next "), "event_id")
    )
    deliveries_df = bulky.union(
        bulky.withColumns({**next_day_columns, "event_id": new_id})
    )
    lake.bronze.overwrite(with_time_parts(deliveries_df))
    tables = lake.bronze, lake.silver, lake.gold
    layers.refresh_silver_and_gold(*tables, at(120), DAY)
    metrics = collect_job_metrics(
        spark, lambda: layers.refresh_silver_and_gold(*tables, at(120) + DAY, DAY)
    )
    assert metrics.shuffled_bytes < 1.3 * TOTAL_NOTE_BYTES
    assert lake.silver.count() == 2 * EVENT_COUNT - 2
    assert_same_table(lake.gold.read(), hourly_kpis(lake.silver.read()))


def test_initial_load_shuffles_ids_once_and_incremental_load_does_not_reshuffle(
    spark, lake, large_plans
):
    tables = lake.silver, lake.gold
    initial_df = generate_events_df(
        spark, EVENT_COUNT, 5, event_id=make_incompressible_text()
    )
    initial_metrics = collect_job_metrics(
        spark, lambda: layers.apply_corrections(initial_df, *tables, at(90))
    )
    corrections_df = make_events_df(
        spark, make_event(initial_df.first().event_id, 130), make_event("new", 0)
    )
    incremental_metrics = collect_job_metrics(
        spark, lambda: layers.apply_corrections(corrections_df, *tables, at(200))
    )
    assert initial_metrics.shuffled_bytes < 1.3 * TOTAL_NOTE_BYTES
    assert incremental_metrics.shuffled_bytes < TOTAL_NOTE_BYTES / 10
    assert lake.silver.count() == EVENT_COUNT + 1
    assert_same_table(lake.gold.read(), hourly_kpis(lake.silver.read()))


def test_corrections_do_not_shuffle_unchanged_gold_rows(spark, lake, large_plans):
    events_df = generate_events_df(
        spark, EVENT_COUNT, EVENT_COUNT, machine_id=make_incompressible_text()
    )
    layers.rebuild_silver(events_df, lake.silver, at(90))
    layers.rebuild_gold(lake.silver.read(), lake.gold)
    corrections_df = make_events_df(spark, make_event("0", 70), make_event("1", 130))
    metrics = collect_job_metrics(
        spark,
        lambda: layers.apply_corrections(
            corrections_df, lake.silver, lake.gold, at(200)
        ),
    )
    assert metrics.shuffled_bytes < TOTAL_NOTE_BYTES / 10
    assert_same_table(lake.gold.read(), hourly_kpis(lake.silver.read()))


def test_unaffected_gold_rows_are_preserved_when_hash_filter_is_saturated(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORD_BITS", 1)
    layers.rebuild_silver(generate_events_df(spark, 400, 400), lake.silver, at(90))
    lake.gold.overwrite(
        hourly_kpis(lake.silver.read()).withColumn("alerts", col("alerts") + 7)
    )
    corrections_df = generate_events_df(spark, 300, 400, status=lit("ALERT"))
    layers.apply_corrections(corrections_df, lake.silver, lake.gold, at(200))
    assert collect_sorted(lake.gold.read(), "alerts") == [1] * 300 + [7] * 100
    assert lake.silver.count() == 400


def test_join_prefilter_keeps_matches_when_key_types_differ(spark):
    large_df = spark.range(100)
    small_df = spark.range(3).select(col("id").cast("int"))
    left_df, right_df = sieve.prefilter_join_sides(large_df, small_df, ["id"])
    assert collect_sorted(left_df.join(right_df, "id"), "id") == [0, 1, 2]
