"""Sessionize machine activity into production runs and find the reporting gaps between them.

Two readings in the same 30-minute bucket can never be more than 30 minutes apart. Each machine's
readings are therefore pre-aggregated to one row per bucket, so the window functions process at most
48 rows per machine and day regardless of event volume.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lead, lit

from millwatch.functions.kpis import production_total
from millwatch.functions.limits import has_status
from millwatch.functions.times import (
    elapsed,
    epoch_micros,
    floor_to_multiple,
    to_micros,
    to_time_column,
)
from millwatch.operators.cleaning import drop_incomplete
from millwatch.schemas import FAILURE

# A machine that sends no events for longer than this is considered switched off.
SESSION_GAP = timedelta(minutes=30)

SESSION_KEY = ("machine_id", "started_at")

_SESSION_TOTALS = ("readings", "failures", "total_production_count")


def build_partial_sessions(
    deliveries: DataFrame, max_silence: timedelta = SESSION_GAP
) -> DataFrame:
    """Build one partial session per machine and time bucket, as input to :func:`merge_sessions`."""
    time_bucket = floor_to_multiple(
        epoch_micros("timestamp"), to_micros(max_silence)
    ).alias("cell")
    return (
        drop_incomplete(deliveries)
        .groupBy("machine_id", time_bucket)
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            count("*").alias("readings"),
            count_if(has_status(FAILURE)).alias("failures"),
            production_total(),
        )
        .drop("cell")
    )


def merge_sessions(
    sessions: DataFrame, max_silence: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge a machine's partial or full sessions that overlap or are within ``max_silence``."""
    window = Window.partitionBy("machine_id").orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("started_at") - previous_end > lit(max_silence)
    return (
        sessions.withColumn("after_silence", is_new_session)
        .withColumn("session", count_if("after_silence").over(window))
        .groupBy("machine_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in _SESSION_TOTALS),
        )
        .drop("session")
    )


def reporting_gaps(
    deliveries: DataFrame, at: datetime, max_silence: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each machine's reporting gaps longer than ``max_silence``.

    ``silent_until`` is null for a gap that is still open at ``at``.
    """
    window = Window.partitionBy("machine_id").orderBy("started_at")
    gaps = build_partial_sessions(deliveries, max_silence).select(
        "machine_id",
        col("ended_at").alias("silent_from"),
        lead("started_at").over(window).alias("silent_until"),
    )
    gap_end = coalesce("silent_until", to_time_column(at))
    return gaps.filter(gap_end - col("silent_from") > lit(max_silence)).withColumn(
        "gap_seconds", elapsed("silent_from", gap_end)
    )
