"""Analyse failure precursors and how well alerts predict failures."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    ifnull,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from millwatch.functions.folds import MIN, SUM
from millwatch.functions.kpis import sensor_average
from millwatch.functions.limits import (
    exceeds_limits,
    has_status,
    is_missing_status_inputs,
)
from millwatch.functions.times import HOUR, elapsed
from millwatch.operators import series
from millwatch.operators.cleaning import drop_incomplete
from millwatch.operators.kpis import event_date
from millwatch.operators.readings import join_catalogue
from millwatch.operators.reliability import is_failure_onset
from millwatch.schemas import ALERT, FAILURE, OK, READING_KEY, SENSORS
from millwatch.session import materialized

ESCALATION_WINDOW = timedelta(minutes=30)
SIGNAL_COLUMNS = ("machine_id", "timestamp", "status")


def next_failure() -> series.SlicedWindowFunction:
    """Build a window function for the timestamp of the machine's first strictly later failure."""
    failure_time = when(has_status(FAILURE), col("timestamp"))
    return series.reverse_cumulative_agg(MIN, failure_time, strictly=True)


def fails_within(horizon: timedelta) -> Column:
    """Return whether ``failure_at`` is at most ``horizon`` after the event; never null."""
    return ifnull(col("failure_at") - col("timestamp") <= lit(horizon), lit(False))


def alert_ratio_sweep(
    events: DataFrame,
    machines: DataFrame,
    percents: Sequence[int] = (80, 85, 90, 95),
    horizon: timedelta = HOUR,
) -> DataFrame:
    """Backtest how well each alert threshold (% of limit) predicts failures, per machine type."""
    running_events = series.apply_window_functions(
        events, failure_at=next_failure()
    ).filter(has_status(OK, ALERT))
    predicted = exceeds_limits(col("alert_percent") / 100)
    actual = col("fails")
    confusion_counts = (
        join_catalogue(
            running_events.withColumn("fails", fails_within(horizon)), machines
        )
        .filter(~is_missing_status_inputs())
        .withColumn("alert_percent", explode(lit(list(percents))))
        .groupBy("type", "alert_percent")
        .agg(
            count_if(predicted & actual).alias("hits"),
            count_if(predicted & ~actual).alias("false_alarms"),
            count_if(~predicted & actual).alias("misses"),
            count_if(~predicted & ~actual).alias("quiet"),
        )
    )
    true_positives = col("hits")
    return confusion_counts.withColumns(
        {
            "alert_precision": try_divide(
                true_positives, true_positives + col("false_alarms")
            ),
            "alert_recall": try_divide(true_positives, true_positives + col("misses")),
        }
    )


def chattering_alerts(events: DataFrame, min_fleeting: int = 3) -> DataFrame:
    """Find machine-days with frequent fleeting alerts (a single alert between two OK readings).

    These cause alert fatigue and indicate that the machine's thresholds need tuning.
    """
    is_fleeting = (col("before.status") == OK) & (col("next.status") == OK)
    return (
        series.apply_window_functions(
            events, before=series.lag_row("status"), next=series.lead_row("status")
        )
        .filter(has_status(ALERT))
        .groupBy("machine_id", event_date())
        .agg(count("*").alias("alerts"), count_if(is_fleeting).alias("fleeting_alerts"))
        .filter(col("fleeting_alerts") >= min_fleeting)
        .withColumn("fleeting_share", col("fleeting_alerts") / col("alerts"))
    )


def pre_failure_profile(events: DataFrame, lead_up: timedelta = HOUR) -> DataFrame:
    """Summarise sensor averages, alerts and warning lead time before each failure onset."""
    windowed_df = series.apply_window_functions(
        events, before=series.lag_row("status"), failure_at=next_failure()
    )
    # Filter first: only the few events leading up to a failure need the expensive trailing window.
    pre_failure_events = (
        windowed_df.withColumn("is_onset", is_failure_onset(col("before.status")))
        .filter(col("is_onset") | fails_within(lead_up))
        .select(*READING_KEY, *SENSORS, "status", "is_onset", series.SLICE_WIDTH_COL)
    )
    trailing_stats = series.with_trailing_aggregates(
        materialized(pre_failure_events),
        lead_up,
        readings=(SUM, lit(1)),
        alerts=(SUM, has_status(ALERT).cast("int")),
        first_alert=(MIN, when(has_status(ALERT), col("timestamp"))),
        **{f"{sensor}_sum": (SUM, col(sensor)) for sensor in SENSORS},
        **{
            f"{sensor}_count": (SUM, isnotnull(sensor).cast("int"))
            for sensor in SENSORS
        },
    )
    return trailing_stats.filter("is_onset").select(
        *READING_KEY,
        zeroifnull("readings").alias("readings"),
        zeroifnull("alerts").alias("alerts"),
        *(sensor_average(sensor) for sensor in SENSORS),
        elapsed("first_alert", "timestamp").alias("warning_seconds"),
    )


def extract_fault_signals(deliveries: DataFrame) -> DataFrame:
    """Return the distinct (machine, timestamp, status) rows for alerts and failures."""
    fault_events = drop_incomplete(deliveries).filter(
        col("status").isin(ALERT, FAILURE)
    )
    return fault_events.select(*SIGNAL_COLUMNS).distinct()


def alert_escalations(
    signals: DataFrame, horizon: timedelta = ESCALATION_WINDOW
) -> DataFrame:
    """Return alerts followed by a failure within ``horizon``, each with the first such failure.

    ``signals`` is the output of :func:`extract_fault_signals`.
    """
    with_next_failure = series.apply_window_functions(
        signals, order=["timestamp"], failure_at=next_failure()
    )
    return with_next_failure.filter(has_status(ALERT) & fails_within(horizon)).select(
        "machine_id",
        col("timestamp").alias("alert_at"),
        "failure_at",
        elapsed("timestamp", "failure_at").alias("lead_seconds"),
    )
