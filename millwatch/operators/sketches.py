"""Approximate aggregates using sketches: bounded-size summaries built per task and then merged."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from millwatch.functions.times import DAY, floor_time
from millwatch.operators.kpis import event_date, hour_start
from millwatch.operators.readings import join_catalogue, unpivot_sensors
from millwatch.schemas import SENSORS

# 2 ** 15 registers take 16 KB and give a standard error of about 0.6 %.
HLL_PRECISION = 15

# Merge the per-task sketches in two stages so that no single task receives them all.
_MERGE_GROUPS = 256

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_DISTINCT_COUNTS = {"active_machines": "machine_id", "distinct_event_ids": "event_id"}


def approx_sensor_quantiles(
    deliveries: DataFrame, machines: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate sensor percentiles per machine type and day. Each result is an actual reading."""
    accuracy = math.ceil(1 / rank_error)
    summary_exprs = (
        struct(
            count(sensor).alias("readings"),
            percentile_approx(sensor, list(_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        ).alias(sensor)
        for sensor in SENSORS
    )
    daily_df = (
        join_catalogue(deliveries.dropna(subset="timestamp"), machines, "left")
        .groupBy("type", event_date())
        .agg(*summary_exprs)
    )
    return (
        unpivot_sensors(daily_df, summary=col)
        .filter(col("summary.readings") > 0)
        .select(
            "type",
            "event_date",
            "sensor",
            "summary.readings",
            *(
                col("summary.quantiles")[i].alias(name)
                for i, name in enumerate(_QUANTILES)
            ),
        )
    )


def build_hourly_id_sketches(deliveries: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of machine and event IDs per event hour."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch_exprs = (
        hll_sketch_agg(when(isnotnull(id_col), xxhash64(id_col)), HLL_PRECISION).alias(
            f"{id_col}_sketch"
        )
        for id_col in _DISTINCT_COUNTS.values()
    )
    return (
        deliveries.dropna(subset="timestamp")
        .groupBy(hour_start())
        .agg(count("*").alias("deliveries"), *sketch_exprs)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct machine and event IDs per hour, per day and overall from hourly sketches."""
    period_starts = {
        "hour": col("hour_start"),
        "day": floor_time("hour_start", DAY),
        "all": lit(None).cast("timestamp_ntz"),
    }
    periods = (
        struct(lit(level).alias("level"), start.alias("period_start"))
        for level, start in period_starts.items()
    )
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("level", "period_start")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            *(
                hll_sketch_estimate(hll_union_agg(f"{id_col}_sketch")).alias(name)
                for name, id_col in _DISTINCT_COUNTS.items()
            ),
        )
    )


def approx_chatty_machines(
    deliveries: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find machines that send at least ``min_share`` of all rows, using a frequent-items sketch.

    There are no false negatives. Counts are overestimated by at most ``min_share / 4`` of all
    rows, so machines slightly below the threshold may also be returned.
    """
    # With m counters the sketch overestimates by at most 3.5 / m of all rows.
    num_counters = math.ceil(14 / min_share)
    num_candidates = math.ceil(2 / min_share)
    sketch = call_function(
        "approx_top_k_accumulate", col("machine_id"), lit(num_counters)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(num_counters)
    )
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(num_candidates))
    return (
        deliveries.dropna(subset="machine_id")
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
        .groupBy(lit(True))
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(inline("top").alias("machine_id", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") / col("total_rows") >= min_share)
    )
