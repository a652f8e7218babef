"""Queries that run the bronze, silver and gold jobs over a dataset, starting from empty tables."""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.times import DAY, MINUTE, SECOND, floor_time, to_time_column
from millwatch.operators import kpis
from millwatch.operators.cleaning import clean_events, with_time_parts
from millwatch.operators.merge import preview_upsert
from millwatch.plans import end_to_end, layers
from millwatch.plans.lake import Lake
from millwatch.plans.playback import StreamReplayer
from millwatch.queries.common import (
    CLEAN_EVENTS,
    EVENT_FIELDS,
    HOUR_PARTS,
    IS_FAILURE,
    KPIS,
    PARSED_MESSAGES,
    REBUILD_TIME,
    SECOND_DAY,
    hourly_kpis_sql,
    latest_per_key_sql,
)
from millwatch.schemas import EVENT_SCHEMA, EVENT_KEY, HOUR_COLUMNS
from millwatch.session import materialized, create_local_dataframe
from millwatch.sources.datasets import Dataset
from millwatch.sources.tables import Table
from millwatch.streaming.bronze import start_bronze

SILVER_RUNS = tuple(SECOND_DAY + minutes * MINUTE for minutes in (-30, 5, 55))
GOLD_RUNS = tuple(SECOND_DAY + minutes * MINUTE for minutes in (0, 55))
WHOLE_HOUR_RUNS = tuple(SECOND_DAY + minutes * MINUTE for minutes in (0, 55, 65))
MIDNIGHT_RUNS = tuple(SECOND_DAY + days * DAY for days in (0, 1, 2))
DAILY_RUNS = tuple(SECOND_DAY + days * DAY for days in (0, 1, 3))
PLAYBACK_STRIDE = DAY / 2

_SILVER_COLUMNS = (*EVENT_SCHEMA, *HOUR_COLUMNS, "is_failure", "processed_at")
_CORRECTABLE = [name for name in EVENT_SCHEMA if name not in EVENT_KEY]


def _runs_sql(run_times: Sequence[datetime]) -> str:
    values_sql = ", ".join(f"(TIMESTAMP '{run_at}')" for run_at in run_times)
    return f"runs(run_at) AS (VALUES {values_sql})"


def silver_refresh(
    spark: SparkSession, data_dir: str, *, run_times: Sequence[datetime] = SILVER_RUNS
) -> DataFrame:
    """Return silver after an incremental refresh at each run time, with a one-hour lookback."""
    lake = Lake.in_scratch_space(spark)
    deliveries = Dataset(spark, data_dir).delivery_table()
    for run_at in run_times:
        layers.refresh_silver(deliveries, lake.silver, run_at)
    silver_df = _stored(
        lake.silver, lambda: layers.to_silver(deliveries.read(), REBUILD_TIME)
    )
    return silver_df.select(*_SILVER_COLUMNS)


SILVER_REFRESH_SQL = f"""
WITH {_runs_sql(SILVER_RUNS)},
taken AS (FROM machine_events JOIN runs
          ON ingested_at <= run_at AND timestamp >= run_at - INTERVAL 1 HOUR)
SELECT {EVENT_FIELDS}, {HOUR_PARTS}, {IS_FAILURE} AS is_failure, run_at AS processed_at
FROM {latest_per_key_sql("taken", "event_id, run_at")}
QUALIFY run_at = max(run_at) OVER (PARTITION BY event_id)"""


def silver_backfill(
    spark: SparkSession, data_dir: str, *, at: datetime = REBUILD_TIME
) -> DataFrame:
    """Rebuild silver from all deliveries, including late arrivals that scheduled runs miss."""
    lake = Lake.in_scratch_space(spark)
    layers.rebuild_silver(Dataset(spark, data_dir).deliveries(), lake.silver, at)
    return lake.silver.read().select(*_SILVER_COLUMNS)


SILVER_BACKFILL_SQL = f"""
SELECT {EVENT_FIELDS}, {HOUR_PARTS}, {IS_FAILURE} AS is_failure,
       TIMESTAMP '{REBUILD_TIME}' AS processed_at
FROM {CLEAN_EVENTS}"""


def _run_gold_refreshes(
    data: Dataset, run_times: Sequence[datetime], whole_hours: bool
) -> DataFrame:
    lake = Lake.in_scratch_space(data.spark)
    layers.rebuild_silver(data.deliveries(), lake.silver, REBUILD_TIME)
    for run_at in run_times:
        layers.refresh_gold(lake.silver, lake.gold, run_at, whole_hours=whole_hours)
    return _stored(lake.gold, lambda: kpis.hourly_kpis(lake.silver.read()))


def _gold_refreshes_sql(run_times: Sequence[datetime], window_start: str) -> str:
    return f"""
    WITH {_runs_sql(run_times)},
    written AS (
        SELECT run_at, machine_id, {HOUR_PARTS}, {KPIS}
        FROM {CLEAN_EVENTS} JOIN runs
          ON ingested_at <= run_at AND timestamp BETWEEN {window_start} AND run_at
        GROUP BY ALL)
    SELECT * EXCLUDE (run_at) FROM written
    QUALIFY run_at = max(run_at) OVER (PARTITION BY machine_id, year, month, day, hour)"""


def gold_refresh(
    spark: SparkSession, data_dir: str, *, run_times: Sequence[datetime] = GOLD_RUNS
) -> DataFrame:
    """Refresh gold with an exact 60-minute lookback, which can leave partial hourly aggregates."""
    return _run_gold_refreshes(Dataset(spark, data_dir), run_times, whole_hours=False)


GOLD_REFRESH_SQL = _gold_refreshes_sql(GOLD_RUNS, "run_at - INTERVAL 1 HOUR")


def gold_refresh_whole_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    run_times: Sequence[datetime] = WHOLE_HOUR_RUNS,
) -> DataFrame:
    """Refresh gold with windows that start on the hour, so completed hours are fully aggregated."""
    return _run_gold_refreshes(Dataset(spark, data_dir), run_times, whole_hours=True)


GOLD_REFRESH_WHOLE_HOURS_SQL = _gold_refreshes_sql(
    WHOLE_HOUR_RUNS, "date_trunc('hour', run_at) - INTERVAL 1 HOUR"
)


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from the full history and return the KPIs per machine and hour."""
    lake = Lake.in_scratch_space(spark)
    layers.rebuild_gold(Dataset(spark, data_dir).events(), lake.gold)
    return lake.gold.read()


HOURLY_KPIS_SQL = hourly_kpis_sql(CLEAN_EVENTS)


def messages_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw messages end to end through all three layers and return gold."""
    lake = Lake.in_scratch_space(spark)
    end_to_end.rebuild_layers(lake, Dataset(spark, data_dir).topic(), REBUILD_TIME)
    return lake.gold.read()


MESSAGES_TO_KPIS_SQL = hourly_kpis_sql(latest_per_key_sql(PARSED_MESSAGES))


def _layer_history_sql(run_times: Sequence[datetime], lookback: str) -> str:
    """Build CTEs for each run's silver and gold inputs and each layer's row count after the run."""
    return f"""{_runs_sql(run_times)},
    parsed AS MATERIALIZED (SELECT broker_time, {EVENT_FIELDS} FROM {PARSED_MESSAGES}),
    bronze AS (FROM parsed JOIN runs ON broker_time <= run_at),
    silver_input AS (FROM bronze WHERE timestamp >= run_at - INTERVAL {lookback}),
    silver AS (
        SELECT runs.run_at, machine_id, timestamp
        FROM {latest_per_key_sql("silver_input", "event_id, run_at")} AS written
        JOIN runs ON written.run_at <= runs.run_at
        QUALIFY written.run_at = max(written.run_at) OVER (PARTITION BY event_id, runs.run_at)),
    gold_input AS (
        FROM silver
        WHERE timestamp BETWEEN date_trunc('hour', run_at - INTERVAL {lookback}) AND run_at),
    counts AS (
        SELECT run_at,
            (SELECT count(*) FROM bronze t WHERE t.run_at = runs.run_at) AS bronze_rows,
            (SELECT count(*) FROM silver_input t WHERE t.run_at = runs.run_at) AS silver_input_rows,
            (SELECT count(*) FROM silver t WHERE t.run_at = runs.run_at) AS silver_rows,
            (SELECT count(*) FROM gold_input t WHERE t.run_at = runs.run_at) AS gold_input_rows,
            (SELECT count(DISTINCT (machine_id, date_trunc('hour', timestamp)))
             FROM gold_input t WHERE t.run_at <= runs.run_at) AS gold_rows
        FROM runs)"""


def daily_layer_runs(
    spark: SparkSession, data_dir: str, *, run_times: Sequence[datetime] = DAILY_RUNS
) -> DataFrame:
    """Refresh all layers at each run time with a 24-hour lookback and return row counts per run."""
    lake = Lake.in_scratch_space(spark)
    replayer = StreamReplayer(Dataset(spark, data_dir).messages(), lake.path("topic"))
    run_counts = []
    for run_at in run_times:
        replayer.release(until=run_at)
        run_counts.append(
            end_to_end.refresh_layers(lake, replayer.topic, run_at, lookback=DAY)
        )
    schema = {
        **dict.fromkeys(end_to_end.LayerCounts._fields, "bigint"),
        "run_at": "timestamp_ntz",
    }
    return create_local_dataframe(spark, run_counts, schema)


DAILY_LAYER_RUNS_SQL = (
    f"WITH {_layer_history_sql(DAILY_RUNS, '24 HOUR')} SELECT * FROM counts"
)


def concurrent_layer_runs(
    spark: SparkSession, data_dir: str, *, stride: timedelta = PLAYBACK_STRIDE
) -> DataFrame:
    """Refresh silver and gold while the full topic streams into bronze, and return gold.

    Replay is much faster than real time: bronze ingests ``stride`` worth of messages during each
    run. Scheduled runs within that interval are skipped, and the next run catches up on their data.
    """
    lake = Lake.in_scratch_space(spark)
    messages = Dataset(spark, data_dir).messages()
    bucket_starts = (
        messages.select(floor_time("broker_time", stride)).distinct().collect()
    )
    run_times = sorted(
        {start + steps * stride for (start,) in bucket_starts for steps in (0, 1)}
    )
    replayer = StreamReplayer(messages, lake.path("topic"))
    replayer.release(until=min(run_times, default=datetime.max))
    bronze_query = start_bronze(lake, replayer.topic, every=SECOND / 10)

    def generate_ticks() -> Iterator[datetime]:
        for run_at, next_run_at in pairwise([*run_times, None]):
            bronze_query.processAllAvailable()
            if next_run_at:
                replayer.release(until=next_run_at)
            yield run_at

    try:
        list(
            end_to_end.refresh_layers_on_schedule(lake, bronze_query, generate_ticks())
        )
    finally:
        bronze_query.stop()
    return _stored(
        lake.gold,
        lambda: kpis.hourly_kpis(create_local_dataframe(spark, [], EVENT_SCHEMA)),
    )


CONCURRENT_LAYER_RUNS_SQL = f"""
WITH ticks AS (
    SELECT DISTINCT time_bucket(stride, broker_time) + steps * stride AS run_at
    FROM machine_messages, (VALUES (0), (1)) AS t(steps),
         (SELECT INTERVAL '{PLAYBACK_STRIDE}' AS stride)),
runs AS (SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS before FROM ticks),
taken AS (
    SELECT run_at, {EVENT_FIELDS} FROM {PARSED_MESSAGES} JOIN runs ON broker_time <= run_at
    WHERE timestamp >= least(run_at, before + INTERVAL 1 MINUTE) - INTERVAL 1 HOUR),
silver AS (
    SELECT runs.*, {EVENT_FIELDS} FROM {latest_per_key_sql("taken", "event_id, run_at")} AS written
    JOIN runs ON written.run_at <= runs.run_at
    QUALIFY written.run_at = max(written.run_at) OVER (PARTITION BY event_id, runs.run_at)),
gold AS (
    SELECT run_at, machine_id, {HOUR_PARTS}, {KPIS} FROM silver
    WHERE timestamp <= run_at AND timestamp + INTERVAL 1 HOUR
          >= date_trunc('hour', least(run_at, before + INTERVAL 5 MINUTE))
    GROUP BY ALL)
SELECT * EXCLUDE (run_at) FROM gold
QUALIFY run_at = max(run_at) OVER (PARTITION BY machine_id, year, month, day, hour)"""


def gold_follows_moved_events(
    spark: SparkSession, data_dir: str, *, run_times: Sequence[datetime] = MIDNIGHT_RUNS
) -> DataFrame:
    """Return a gold snapshot per daily run, in sync with silver even if events change partition."""
    lake = Lake.in_scratch_space(spark)
    deliveries = Dataset(spark, data_dir).delivery_table()
    snapshots = []
    for run_at in run_times:
        layers.refresh_silver_and_gold(
            deliveries, lake.silver, lake.gold, run_at, lookback=DAY
        )
        snapshots.append(
            materialized(
                lake.gold.read().select(to_time_column(run_at).alias("run_at"), "*")
            )
        )
    return reduce(DataFrame.union, snapshots)


GOLD_FOLLOWS_MOVED_EVENTS_SQL = f"""
WITH {_runs_sql(MIDNIGHT_RUNS)},
taken AS (FROM machine_events JOIN runs
          ON ingested_at <= run_at AND timestamp >= run_at - INTERVAL 24 HOUR),
silver AS (
    SELECT runs.run_at, {EVENT_FIELDS} FROM {latest_per_key_sql("taken", "event_id, run_at")} AS written
    JOIN runs ON written.run_at <= runs.run_at
    QUALIFY written.run_at = max(written.run_at) OVER (PARTITION BY event_id, runs.run_at))
SELECT run_at, machine_id, {HOUR_PARTS}, {KPIS} FROM silver GROUP BY ALL"""


def upsert_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections into a table of clean events, evolving the schema to add a new column."""
    data = Dataset(spark, data_dir)
    table = Lake.in_scratch_space(spark).silver
    for batch_df in (data.deliveries(), data.corrections()):
        table.upsert(with_time_parts(clean_events(batch_df, in_place=True)), EVENT_KEY)
    return _move_hour_columns_last(table.read())


_CORRECTIONS = latest_per_key_sql("event_updates", last_tie="humidity")

_CORRECTED_EVENTS = f"""(
    SELECT kept.* FROM {CLEAN_EVENTS} AS kept
    ANTI JOIN {_CORRECTIONS} AS sent ON kept.event_id IS NOT DISTINCT FROM sent.event_id
    UNION ALL BY NAME
    SELECT sent.*, kept.ingested_at FROM {_CORRECTIONS} AS sent
    LEFT JOIN {CLEAN_EVENTS} AS kept ON kept.event_id IS NOT DISTINCT FROM sent.event_id)"""

UPSERT_EVOLVING_SQL = f"SELECT *, {HOUR_PARTS} FROM {_CORRECTED_EVENTS}"


def correction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each correction would change the clean events, without applying it."""
    data = Dataset(spark, data_dir)
    corrections = clean_events(data.corrections())
    return preview_upsert(data.events(), corrections, EVENT_KEY, _CORRECTABLE)


_DIFFERENCES = ", ".join(
    f"if(sent.{name} IS DISTINCT FROM kept.{name}, '{name}', NULL)"
    for name in _CORRECTABLE
)

CORRECTION_PREVIEW_SQL = f"""
SELECT event_id,
       CASE WHEN changed_columns IS NULL THEN 'inserted'
            WHEN changed_columns = '' THEN 'unchanged' ELSE 'updated' END AS outcome,
       changed_columns
FROM (SELECT sent.event_id,
             if(kept.machine_id IS NULL, NULL, concat_ws(',', {_DIFFERENCES})) AS changed_columns
      FROM {_CORRECTIONS} AS sent
      LEFT JOIN {CLEAN_EVENTS} AS kept ON kept.event_id IS NOT DISTINCT FROM sent.event_id)"""


def append_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deliveries and corrections to one table, merging their different schemas."""
    data = Dataset(spark, data_dir)
    table = Lake.in_scratch_space(spark).bronze
    for batch_df in (data.deliveries(), data.corrections()):
        table.append(with_time_parts(batch_df))
    return _move_hour_columns_last(table.read())


APPEND_EVOLVING_SQL = f"""
SELECT *, {HOUR_PARTS} FROM (FROM machine_events UNION ALL BY NAME FROM event_updates)"""


def gold_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from the deliveries, apply corrections to both, and return gold."""
    data = Dataset(spark, data_dir)
    lake = Lake.in_scratch_space(spark)
    layers.rebuild_silver(data.deliveries(), lake.silver, REBUILD_TIME)
    layers.rebuild_gold(lake.silver.read(), lake.gold)
    layers.apply_corrections(data.corrections(), lake.silver, lake.gold, REBUILD_TIME)
    return lake.gold.read()


GOLD_REPAIR_SQL = hourly_kpis_sql(_CORRECTED_EVENTS)


def _stored(table: Table, build_template: Callable[[], DataFrame]) -> DataFrame:
    """Read the table, or return an empty DataFrame with the template's schema if it is missing."""
    return table.read() if table.exists() else build_template().limit(0)


def _move_hour_columns_last(df: DataFrame) -> DataFrame:
    return df.select(*df.drop(*HOUR_COLUMNS).columns, *HOUR_COLUMNS)
