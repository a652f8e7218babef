"""Table rebuild, format migration and retention queries, verified with per-partition statistics."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, make_timestamp_ntz

from millwatch.functions.times import DAY, to_time_column
from millwatch.operators.cleaning import filter_arrived_by, with_time_parts
from millwatch.plans import drills, layers, lifecycle
from millwatch.plans.lake import Lake
from millwatch.queries.common import (
    CLEAN_EVENTS,
    END_OF_RECORDING,
    REBUILD_TIME,
    SECOND_DAY,
    latest_per_key_sql,
)
from millwatch.schemas import HOUR_COLUMNS
from millwatch.session import materialized
from millwatch.sources.datasets import Dataset

_HOUR_START = "date_trunc('hour', timestamp) AS hour_start"
_PRODUCTION = "sum(production_count)::BIGINT AS total_production_count"


def _summarise_partitions(
    df: DataFrame, labels: dict[str, str], *metrics: Column
) -> DataFrame:
    """Return the labels, row count and additional metrics for each hourly partition."""
    hour_start = make_timestamp_ntz(*HOUR_COLUMNS, lit(0), lit(0)).alias("hour_start")
    stats = df.groupBy(hour_start).agg(count("*").alias("stored_rows"), *metrics)
    return stats.select(
        *(lit(value).alias(name) for name, value in labels.items()), "*"
    )


def _total_production() -> Column:
    return F.sum("production_count").alias("total_production_count")


def _read_gold_as_events(lake: Lake) -> DataFrame:
    gold_df = lake.gold.read().withColumnRenamed(
        "total_production_count", "production_count"
    )
    return gold_df.withColumn("timestamp", lit(None).cast("timestamp_ntz"))


def _rebuild_lake(lake: Lake, deliveries: DataFrame) -> None:
    layers.rebuild_silver(deliveries, lake.silver, REBUILD_TIME)
    layers.rebuild_gold(lake.silver.read(), lake.gold)


def interrupted_rebuild(
    spark: SparkSession, data_dir: str, *, first_until: datetime = SECOND_DAY
) -> DataFrame:
    """Summarise silver and gold before a rebuild, after it fails, and after a successful retry."""
    lake = Lake.in_scratch_space(spark)
    deliveries = Dataset(spark, data_dir).deliveries()

    def snapshot_stats(stage: str) -> DataFrame:
        silver_df = lake.silver.read().withColumn(
            "failures", col("is_failure").cast("int")
        )
        metrics = F.sum("failures").alias("failures"), _total_production()
        tables = {"silver": silver_df, "gold": _read_gold_as_events(lake)}
        stats = (
            _summarise_partitions(
                tables[layer], {"stage": stage, "layer": layer}, *metrics
            )
            for layer in tables
        )
        return materialized(reduce(DataFrame.union, stats))

    _rebuild_lake(
        lake, deliveries.filter(col("ingested_at") < to_time_column(first_until))
    )
    initial_stats = snapshot_stats("before")
    drills.inject_write_failure(
        partial(layers.rebuild_silver, deliveries, at=REBUILD_TIME), lake.silver
    )
    all_events = layers.to_silver(deliveries, REBUILD_TIME)
    drills.inject_write_failure(partial(layers.rebuild_gold, all_events), lake.gold)
    post_failure_stats = snapshot_stats("failed")
    _rebuild_lake(lake, deliveries)
    return initial_stats.union(post_failure_stats).union(snapshot_stats("rebuilt"))


INTERRUPTED_REBUILD_SQL = f"""
WITH early AS (FROM machine_events WHERE ingested_at < '{SECOND_DAY}'),
silver AS (
    SELECT stage, events.*
    FROM {latest_per_key_sql("early")} events, (VALUES ('before'), ('failed')) t(stage)
    UNION ALL SELECT 'rebuilt', * FROM {CLEAN_EVENTS})
SELECT stage, layer, {_HOUR_START},
       if(layer = 'gold', count(DISTINCT machine_id), count(*)) AS stored_rows,
       count(*) FILTER (status = 'FAILURE') AS failures, {_PRODUCTION}
FROM silver, (VALUES ('silver'), ('gold')) t(layer) GROUP BY stage, layer, hour_start"""


def lake_format_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    built_at: datetime = SECOND_DAY,
    run_at: datetime = END_OF_RECORDING,
    file_format: str = "orc",
) -> DataFrame:
    """Migrate a Parquet lake to a new format, run the daily jobs on the copy and summarise both."""
    deliveries = Dataset(spark, data_dir).deliveries()
    source = Lake.in_scratch_space(spark)
    target = Lake.in_scratch_space(spark, file_format)
    source.bronze.overwrite(with_time_parts(deliveries))
    _rebuild_lake(source, filter_arrived_by(deliveries, built_at))
    lifecycle.migrate(source, target)
    layers.refresh_silver(target.bronze, target.silver, run_at, DAY)
    layers.refresh_gold(target.silver, target.gold, run_at, DAY, whole_hours=False)

    machine_count = count_distinct("machine_id").alias("machine_count")
    metrics = (
        machine_count,
        _total_production(),
        F.max("timestamp").alias("last_time"),
    )
    stats = []
    for lake in (source, target):
        tables = lake.bronze.read(), lake.silver.read(), _read_gold_as_events(lake)
        for layer, df in zip(("bronze", "silver", "gold"), tables, strict=True):
            labels = {"table_format": lake.file_format, "layer": layer}
            stats.append(_summarise_partitions(df, labels, *metrics))
    return reduce(DataFrame.union, stats)


LAKE_FORMAT_MIGRATION_SQL = f"""
WITH early AS (FROM machine_events WHERE ingested_at <= '{SECOND_DAY}'),
recent AS (
    FROM machine_events WHERE ingested_at <= '{END_OF_RECORDING}' AND timestamp >= '{SECOND_DAY}'),
old_silver AS {latest_per_key_sql("early")},
new_silver AS (
    FROM {latest_per_key_sql("recent")} UNION ALL
    SELECT o.* FROM old_silver o ANTI JOIN {latest_per_key_sql("recent")} r
    ON o.event_id IS NOT DISTINCT FROM r.event_id),
old_gold AS (
    SELECT machine_id, {_HOUR_START}, sum(production_count) AS production_count
    FROM old_silver GROUP BY ALL),
redone AS (
    SELECT machine_id, {_HOUR_START}, sum(production_count) AS production_count FROM new_silver
    WHERE timestamp BETWEEN '{SECOND_DAY}' AND '{END_OF_RECORDING}' GROUP BY ALL),
new_gold AS (FROM redone UNION ALL FROM old_gold ANTI JOIN redone USING (machine_id, hour_start))
SELECT table_format, layer, hour_start, count(*) AS stored_rows,
       count(DISTINCT machine_id) AS machine_count, {_PRODUCTION}, max(timestamp) AS last_time
FROM (SELECT 'bronze' AS layer, *, {_HOUR_START}
      FROM machine_events, (VALUES ('parquet'), ('orc')) t(table_format)
      UNION ALL BY NAME
      SELECT 'parquet' AS table_format, 'silver' AS layer, *, {_HOUR_START} FROM old_silver
      UNION ALL BY NAME
      SELECT 'orc' AS table_format, 'silver' AS layer, *, {_HOUR_START} FROM new_silver
      UNION ALL BY NAME SELECT 'parquet' AS table_format, 'gold' AS layer, * FROM old_gold
      UNION ALL BY NAME SELECT 'orc' AS table_format, 'gold' AS layer, * FROM new_gold)
GROUP BY ALL"""


def bronze_retention(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = SECOND_DAY
) -> DataFrame:
    """Archive bronze rows older than ``cutoff`` and summarise the bronze and archive tables."""
    lake = Lake.in_scratch_space(spark)
    lake.bronze.overwrite(with_time_parts(Dataset(spark, data_dir).deliveries()))
    lifecycle.expire(lake.bronze, lake.archive, cutoff)
    first = F.min("ingested_at")
    last = F.max("ingested_at")
    metrics = (
        _total_production(),
        first.alias("first_ingested_at"),
        last.alias("last_ingested_at"),
    )
    bronze_stats = _summarise_partitions(
        lake.bronze.read(), {"store": "bronze"}, *metrics
    )
    return bronze_stats.union(
        _summarise_partitions(lake.archive.read(), {"store": "archive"}, *metrics)
    )


BRONZE_RETENTION_SQL = f"""
SELECT if(ingested_at < '{SECOND_DAY}' AND (timestamp IS NULL OR timestamp < '{SECOND_DAY}'),
          'archive', 'bronze') AS store,
       {_HOUR_START}, count(*) AS stored_rows, {_PRODUCTION},
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM machine_events GROUP BY ALL"""
