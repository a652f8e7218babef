"""Machine reliability metrics over clean events: failure frequency and duration."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    floor,
    lit,
    product,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from millwatch.functions.folds import MAX, SUM
from millwatch.functions.limits import has_status, limit, status_class
from millwatch.functions.times import HOUR, from_epoch_micros, to_micros
from millwatch.operators import series
from millwatch.operators.activity import SESSION_GAP
from millwatch.operators.kpis import event_date
from millwatch.operators.readings import join_catalogue, get_machine_locations
from millwatch.operators.usage import (
    hold_duration_micros,
    build_event_spans,
    sum_duration_where,
)
from millwatch.schemas import ALERT, FAILURE, OK, STATUS_SENSORS
from millwatch.session import materialized

DAYS_PER_YEAR = 365


def is_failure_onset(previous_status: Column) -> Column:
    """Check whether an event is a failure that does not directly follow another failure."""
    return has_status(FAILURE) & ~previous_status.eqNullSafe(FAILURE)


def failure_episodes(events: DataFrame) -> DataFrame:
    """Group each machine's consecutive failure readings into episodes, ignoring reporting gaps."""
    with_run_ids = series.apply_window_functions(
        events,
        episode_no=series.run_number(when(has_status(FAILURE), True)),
        next=series.lead_row("timestamp", "status"),
    )
    recovery_time = when(~col("next.status").eqNullSafe(FAILURE), col("next.timestamp"))
    return (
        with_run_ids.filter(has_status(FAILURE))
        .groupBy("machine_id", "episode_no")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("last_failure_at"),
            F.max(recovery_time).alias("recovered_at"),
            count("*").alias("readings"),
            F.max("temperature").alias("peak_temperature"),
            F.max("vibration").alias("peak_vibration"),
        )
    )


def reliability_by_maker(
    events: DataFrame, machines: DataFrame, max_silence: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute mean time between failures and mean time to repair per manufacturer and type."""
    per_machine = (
        series.apply_window_functions(
            events, before=series.lag_row("status"), next=series.lead_row("timestamp")
        )
        .withColumn("held", hold_duration_micros("next.timestamp", max_silence))
        .groupBy("machine_id")
        .agg(
            count_if(is_failure_onset(col("before.status"))).alias("incidents"),
            sum_duration_where(has_status(OK, ALERT), HOUR).alias("up_hours"),
            sum_duration_where(has_status(FAILURE), HOUR).alias("down_hours"),
        )
    )
    return (
        machines.join(per_machine, "machine_id", "left")
        .groupBy("manufacturer", "type")
        .agg(
            count("*").alias("machine_count"),
            *(zeroifnull(F.sum(name)).alias(name) for name in per_machine.columns[1:]),
        )
        .withColumn("mtbf_hours", try_divide("up_hours", "incidents"))
        .withColumn("mttr_hours", try_divide("down_hours", "incidents"))
    )


def failure_causes(events: DataFrame, machines: DataFrame) -> DataFrame:
    """Count incidents per machine type by the limit exceeded at failure onset.

    The cause is ``temperature``, ``vibration``, ``both``, or ``unexplained`` if no non-null reading
    exceeded a non-null limit.
    """
    temperature_exceeded, vibration_exceeded = (
        col(sensor) > limit(sensor) for sensor in STATUS_SENSORS
    )
    cause = (
        when(temperature_exceeded & vibration_exceeded, "both")
        .when(temperature_exceeded, "temperature")
        .when(vibration_exceeded, "vibration")
        .otherwise("unexplained")
    )
    lagged = series.apply_window_functions(events, before=series.lag_row("status"))
    counts = (
        join_catalogue(lagged.filter(is_failure_onset(col("before.status"))), machines)
        .groupBy("type", cause.alias("cause"))
        .agg(
            count("*").alias("incidents"),
            count_distinct("machine_id").alias("machine_count"),
        )
    )
    type_total = F.sum("incidents").over(Window.partitionBy("type"))
    return counts.withColumn("share", col("incidents") / type_total)


def failure_rate_by_age(events: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute the fractions of failure and alert readings per type and age in whole years."""
    daily_counts = events.groupBy("machine_id", event_date()).agg(
        count("*").alias("readings"),
        count_if(has_status(FAILURE)).alias("failures"),
        count_if(has_status(ALERT)).alias("alerts"),
    )
    age_days = datediff("event_date", "install_date")
    age_years = when(age_days >= 0, floor(age_days / DAYS_PER_YEAR).cast("int"))
    total_readings = F.sum("readings")
    return (
        join_catalogue(daily_counts, machines)
        .groupBy("type", age_years.alias("age_years"))
        .agg(
            count_distinct("machine_id").alias("machine_count"),
            total_readings.alias("readings"),
            (F.sum("failures") / total_readings).alias("failure_rate"),
            (F.sum("alerts") / total_readings).alias("alert_rate"),
        )
    )


def status_transitions(events: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute status transition counts and probabilities per machine type."""
    per_machine = (
        series.apply_window_functions(
            events.withColumn("to_status", status_class()),
            before=series.lag_row("to_status"),
        )
        .filter(col("before").isNotNull())
        .groupBy(
            "machine_id", col("before.to_status").alias("from_status"), "to_status"
        )
        .count()
    )
    counts = (
        join_catalogue(per_machine, machines, "left")
        .groupBy("type", "from_status", "to_status")
        .agg(F.sum("count").alias("transitions"))
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("type", "from_status")
    )
    return counts.withColumn("probability", col("transitions") / outgoing_total)


def failure_survival(
    events: DataFrame, machines: DataFrame, max_silence: timedelta = SESSION_GAP
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve per machine type, in whole hours of uptime.

    A run that has not yet ended in a failure is right-censored: it only counts as at risk.
    """
    with_run_ids = series.apply_window_functions(
        events,
        spell=series.run_number(when(~has_status(FAILURE), True)),
        next=series.lead_row("timestamp", "status"),
    )
    duration_micros = F.sum(hold_duration_micros("next.timestamp", max_silence))
    runs = (
        with_run_ids.filter(~has_status(FAILURE))
        .groupBy("machine_id", "spell")
        .agg(
            floor(duration_micros / to_micros(HOUR)).alias("run_hours"),
            bool_or(col("next.status").eqNullSafe(FAILURE)).alias("ended"),
        )
    )
    counts_by_duration = (
        join_catalogue(runs, machines)
        .groupBy("type", "run_hours")
        .agg(
            count_if("ended").alias("failed"), count_if(~col("ended")).alias("censored")
        )
    )
    window = Window.partitionBy("type")
    at_risk = F.sum(col("failed") + col("censored")).over(
        window.orderBy(desc("run_hours"))
    )
    survival = product(1 - col("failed") / col("at_risk")).over(
        window.orderBy("run_hours")
    )
    return counts_by_duration.select(
        "type", "run_hours", at_risk.alias("at_risk"), "failed", "censored"
    ).withColumn("survival", survival)


def concurrent_failures(
    events: DataFrame,
    machines: DataFrame,
    min_machines: int = 2,
    max_silence: timedelta = SESSION_GAP,
) -> DataFrame:
    """Find periods when at least ``min_machines`` machines at one location were down at once.

    A sweep line avoids a self-join: each failure contributes +1 at its start and -1 at its end,
    and the running total per location is the number of machines down.
    """
    failures = build_event_spans(events, max_silence).filter(has_status(FAILURE))
    endpoints = stack(lit(2), "start", lit(1), "end", lit(-1)).alias(
        "instant", "change"
    )
    deltas = materialized(
        join_catalogue(failures, get_machine_locations(machines))
        .select("location", endpoints)
        .groupBy("location", from_epoch_micros(col("instant")).alias("moment"))
        .agg(F.sum("change").alias("change"))
    )

    window_keys = (["location"], ["moment"])
    down_count = col("down")
    change_time = col("moment")
    is_outage = down_count >= min_machines
    was_outage = down_count - col("change") >= min_machines
    running_totals = series.apply_window_functions(
        deltas, *window_keys, down=series.cumulative_agg(SUM, col("change"))
    )
    periods = series.apply_window_functions(
        running_totals.filter(is_outage | was_outage),
        *window_keys,
        started_at=series.cumulative_agg(MAX, when(~was_outage, change_time)),
    )
    return periods.groupBy("location", "started_at").agg(
        F.max(change_time).alias("ended_at"), F.max(down_count).alias("peak_machines")
    )
