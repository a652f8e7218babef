"""Data quality audits for the feed: lost messages, late data, id collisions and invalid values."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from millwatch.functions.kpis import production_total
from millwatch.functions.limits import PLAUSIBLE_RATIO, any_of, has_status, limit
from millwatch.functions.text import EVENT_ID_PREFIX, matches
from millwatch.functions.times import DAY, HOUR, MINUTE, ceil_time, elapsed, floor_time
from millwatch.operators import series
from millwatch.operators.cleaning import clean_events, drop_incomplete
from millwatch.operators.kpis import hour_start
from millwatch.operators.quantiles import exact_quantiles
from millwatch.operators.readings import enrich_with_machines
from millwatch.schemas import (
    ALERT,
    FAILURE,
    HOUR_COLUMNS,
    MEASURES,
    OK,
    READING_KEY,
    SENSORS,
    STATUSES,
    UNITS_PER_READING,
)
from millwatch.session import materialized

LOOKBACK_MINUTES = (5, 15, 30, 60, 120, 240, 480, 1440)


def partition_control_totals(bronze: DataFrame) -> DataFrame:
    """Compute control totals per hour partition to verify a restart or rewrite lost no rows."""
    return bronze.groupBy(*HOUR_COLUMNS).agg(
        count("*").alias("stored_rows"),
        count_distinct("event_id").alias("distinct_event_ids"),
        production_total(),
    )


def offset_coverage(bronze: DataFrame) -> DataFrame:
    """Report the ingested offset range and the number of skipped offsets per topic partition."""
    first_offset = F.min("topic_offset")
    last_offset = F.max("topic_offset")
    stored_count = count("*")
    return bronze.groupBy("topic_partition").agg(
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        stored_count.alias("stored_messages"),
        (last_offset - first_offset + 1 - stored_count).alias("lost_messages"),
    )


def topic_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition."""
    # Offsets are unique, so a fixed width bounds the slice size without profiling the data.
    sliced_df = messages.withColumn(
        series.SLICE_WIDTH_COL, lit(series.get_rows_per_slice(messages))
    )
    lagged_df = series.apply_window_functions(
        sliced_df,
        ["topic_partition"],
        ["topic_offset"],
        before=series.lag_row("topic_offset", "broker_time"),
    )
    offset = col("topic_offset")
    prev_offset = col("before.topic_offset")
    return lagged_df.filter(offset - prev_offset > 1).select(
        "topic_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_messages"),
        col("before.broker_time").alias("time_before"),
        col("broker_time").alias("time_after"),
    )


def event_id_collisions(deliveries: DataFrame) -> DataFrame:
    """Find event ids shared by distinct readings, which overwrite each other on deduplication."""
    complete_df = drop_incomplete(deliveries).withColumn(
        "id_hash", xxhash64("event_id")
    )
    # Duplicate ids are rare. Finding them first keeps all other rows out of the distinct counts.
    duplicate_hashes = materialized(
        complete_df.groupBy("id_hash").count().filter(col("count") > 1)
    )
    return (
        complete_df.join(duplicate_hashes, "id_hash", "left_semi")
        .groupBy("event_id")
        .agg(
            count_distinct("machine_id", "timestamp").alias("readings"),
            count_distinct("machine_id").alias("machine_count"),
            count("*").alias("deliveries"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .filter(col("readings") > 1)
    )


def lookback_missed_events(
    deliveries: DataFrame, lookback: timedelta = HOUR, cadence: timedelta = MINUTE
) -> DataFrame:
    """Find readings already older than the lookback at the first run after their ingestion."""
    missed_readings = _first_arrivals(deliveries).filter(
        _age_at_first_run(cadence) > lit(lookback)
    )
    return missed_readings.select(
        *READING_KEY,
        "first_ingested_at",
        elapsed("timestamp", "first_ingested_at").alias("delay_seconds"),
        "deliveries",
    )


def lookback_sweep(
    deliveries: DataFrame,
    minutes: Sequence[int] = LOOKBACK_MINUTES,
    cadence: timedelta = MINUTE,
) -> DataFrame:
    """Count the readings the silver job would miss with each candidate lookback."""
    lookback_stats = (
        struct(
            lit(lookback).alias("lookback_minutes"),
            count("*").alias("readings"),
            count_if(col("age") > lit(lookback * MINUTE)).alias("missed_readings"),
        )
        for lookback in minutes
    )
    return (
        _first_arrivals(deliveries)
        .select(_age_at_first_run(cadence).alias("age"))
        .agg(array(*lookback_stats).alias("outcomes"))
        .select(inline("outcomes"))
        .filter(col("readings") > 0)
        .withColumn("missed_share", col("missed_readings") / col("readings"))
    )


def clock_faults(
    deliveries: DataFrame,
    tolerance: timedelta = MINUTE,
    reset_after: timedelta = 365 * DAY,
) -> DataFrame:
    """Find machines whose clock runs ahead or was reset, which puts their KPIs in the wrong hours.

    A reading is early if its event time exceeds its ingestion time by more than ``tolerance``. It
    indicates a clock reset if it is older than ``reset_after`` at ingestion.
    """
    clock_skew = col("timestamp") - col("ingested_at")
    is_early = clock_skew > lit(tolerance)
    is_reset = clock_skew < lit(-reset_after)
    detected_at = when(is_early | is_reset, col("ingested_at"))
    return (
        drop_incomplete(deliveries)
        .groupBy("machine_id")
        .agg(
            count("*").alias("deliveries"),
            count_if(is_early).alias("early_rows"),
            count_if(is_reset).alias("reset_rows"),
            F.max(when(is_early, elapsed("ingested_at", "timestamp"))).alias(
                "max_lead_seconds"
            ),
            F.min(detected_at).alias("first_noticed"),
            F.max(detected_at).alias("last_noticed"),
        )
        .dropna(subset="first_noticed")
    )


def arrival_delays(deliveries: DataFrame, late_after: timedelta = HOUR) -> DataFrame:
    """Summarise ingestion latency per ingestion hour, with exact percentiles."""
    delays = deliveries.dropna(subset="timestamp").select(
        floor_time("ingested_at", HOUR).alias("hour_start"),
        elapsed("timestamp", "ingested_at").alias("delay"),
    )
    counts = delays.groupBy("hour_start").agg(
        count("*").alias("deliveries"),
        count_if(col("delay") < 0).alias("early_rows"),
        count_if(col("delay") > late_after.total_seconds()).alias("late_rows"),
        F.max("delay").alias("max_seconds"),
    )
    percents = {f"p{percent}_seconds": percent for percent in (50, 95, 99)}
    percentiles = exact_quantiles(delays, ["hour_start"], "delay", percents)
    return counts.join(percentiles, "hour_start").select(
        "hour_start", "deliveries", "early_rows", "late_rows", *percents, "max_seconds"
    )


def layer_reconciliation(deliveries: DataFrame) -> DataFrame:
    """Reconcile bronze row counts per event hour as incomplete, superseded or kept in silver."""
    bronze = deliveries.groupBy(hour_start()).agg(
        count("*").alias("bronze_rows"),
        count_if(isnull("machine_id") | isnull("timestamp")).alias("incomplete_rows"),
    )
    silver = (
        clean_events(deliveries)
        .groupBy(hour_start())
        .agg(
            count("*").alias("silver_rows"),
            count_distinct("machine_id").alias("gold_rows"),
            count_if(~has_status(*STATUSES)).alias("uncounted_events"),
        )
    )
    superseded = col("bronze_rows") - col("incomplete_rows") - col("silver_rows")
    return (
        bronze.join(silver, "hour_start", "left")
        .fillna(0)
        .select(
            *bronze.columns, superseded.alias("superseded_rows"), *silver.columns[1:]
        )
    )


def event_rules() -> dict[str, Column]:
    """Map each validation rule to the condition under which an enriched event violates it."""
    production_count = col("production_count")
    return {
        "bad_event_id": isnull("event_id")
        | ~matches(col("event_id"), rf"{EVENT_ID_PREFIX}\d++"),
        "unknown_machine": ~col("known_machine"),
        "no_timestamp": isnull("timestamp"),
        "missing_measure": any_of(isnull(name) for name in MEASURES),
        "sensor_out_of_range": any_of(
            ~col(sensor).between(0, limit(sensor) * PLAUSIBLE_RATIO)
            for sensor in SENSORS
        ),
        "unknown_status": ~has_status(*STATUSES),
        "bad_production": (
            has_status(OK) & ~production_count.between(*UNITS_PER_READING)
        )
        | (has_status(ALERT, FAILURE) & (production_count != 0)),
    }


def event_rule_violations(deliveries: DataFrame, machines: DataFrame) -> DataFrame:
    """Count violations of each of the :func:`event_rules` per machine."""
    violation_counts = (
        struct(lit(name).alias("rule_name"), count_if(is_violation).alias("violations"))
        for name, is_violation in event_rules().items()
    )
    return (
        enrich_with_machines(deliveries, machines)
        .groupBy("machine_id")
        .agg(array(*violation_counts).alias("rules"), count("*").alias("checked_rows"))
        .select("machine_id", inline("rules"), "checked_rows")
        .filter(col("violations") > 0)
    )


def _first_arrivals(deliveries: DataFrame) -> DataFrame:
    return (
        drop_incomplete(deliveries)
        .groupBy(*READING_KEY)
        .agg(
            F.min("ingested_at").alias("first_ingested_at"),
            count("*").alias("deliveries"),
        )
    )


def _age_at_first_run(cadence: timedelta) -> Column:
    return ceil_time("first_ingested_at", cadence) - col("timestamp")
