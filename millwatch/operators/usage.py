"""Time-weighted metrics: energy, availability, power demand and resampled sensor series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from millwatch.functions.limits import has_status
from millwatch.functions.times import (
    DAY,
    HOUR,
    SECOND,
    epoch_micros,
    floor_time,
    floor_to_multiple,
    from_epoch_micros,
    to_micros,
    micros_between,
)
from millwatch.operators import series
from millwatch.operators.activity import SESSION_GAP
from millwatch.operators.kpis import event_date
from millwatch.operators.readings import join_catalogue, get_machine_locations
from millwatch.schemas import ALERT, FAILURE, OK, SENSORS, STATUSES, UNITS_PER_READING

DEMAND_SLOT = timedelta(minutes=15)
RESAMPLE_STEP = timedelta(minutes=5)


def hold_duration_micros(
    next_time: Column | str, max_silence: timedelta = SESSION_GAP
) -> Column:
    """Return microseconds until the next reading, capped at ``max_silence``; 0 if there is none."""
    return least(
        zeroifnull(micros_between("timestamp", next_time)), lit(to_micros(max_silence))
    )


def sum_duration_where(condition: Column, unit: timedelta) -> Column:
    """Sum the ``held`` duration of matching rows, expressed in ``unit``; 0 if none match."""
    # Sum as a double, since a large fleet's microseconds would overflow a 64-bit integer.
    return F.sum(
        when(condition, col("held").cast("double")).otherwise(0.0)
    ) / to_micros(unit)


def build_event_spans(
    events: DataFrame, max_silence: timedelta = SESSION_GAP
) -> DataFrame:
    """Add each event's ``start`` and ``end`` in epoch microseconds, dropping zero-length spans."""
    start = epoch_micros("timestamp")
    return (
        series.apply_window_functions(events, next=series.lead_row("timestamp"))
        .withColumns(
            {
                "start": start,
                "end": start + hold_duration_micros("next.timestamp", max_silence),
            }
        )
        .filter(col("next.timestamp") > col("timestamp"))
    )


def split_spans(spans: DataFrame, period: timedelta) -> DataFrame:
    """Explode spans into one row per overlapping calendar period, with the overlap in ``held``."""
    period_micros = to_micros(period)
    period_start = col("begins")
    overlapping_periods = sequence(
        floor_to_multiple(col("start"), period_micros),
        col("end") - 1,
        lit(period_micros),
    )
    return spans.withColumn("begins", explode(overlapping_periods)).withColumns(
        {
            "period_start": from_epoch_micros(period_start),
            "held": least("end", period_start + period_micros)
            - greatest("start", period_start),
        }
    )


def energy_consumption(
    events: DataFrame, max_silence: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute kilowatt-hours and time-weighted mean power per machine and hour."""
    spans = build_event_spans(events, max_silence).dropna(subset="energy_kw")
    covered_micros = F.sum("held")
    energy_kw_micros = F.sum(col("energy_kw") * col("held"))
    return (
        split_spans(spans, HOUR)
        .groupBy("machine_id", col("period_start").alias("hour_start"))
        .agg(
            (covered_micros / to_micros(SECOND)).alias("covered_seconds"),
            (energy_kw_micros / to_micros(HOUR)).alias("energy_kwh"),
            (energy_kw_micros / covered_micros).alias("mean_power_kw"),
        )
    )


def machine_availability(
    events: DataFrame, max_silence: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute seconds in each status and availability per machine and day.

    Availability is the fraction of time with a known status that was not spent in failure.
    """
    durations_df = (
        split_spans(build_event_spans(events, max_silence), DAY)
        .groupBy("machine_id", col("period_start").cast("date").alias("event_date"))
        .agg(
            sum_duration_where(has_status(OK), SECOND).alias("ok_seconds"),
            sum_duration_where(has_status(ALERT), SECOND).alias("alert_seconds"),
            sum_duration_where(has_status(FAILURE), SECOND).alias("failure_seconds"),
            sum_duration_where(~has_status(*STATUSES), SECOND).alias("other_seconds"),
        )
    )
    uptime = col("ok_seconds") + col("alert_seconds")
    return durations_df.withColumn(
        "availability", try_divide(uptime, uptime + col("failure_seconds"))
    )


def downtime_costs(
    events: DataFrame, max_silence: timedelta = SESSION_GAP
) -> DataFrame:
    """Estimate downtime costs per machine and day, treating alerts and failures as zero output.

    ``lost_units`` is the downtime multiplied by the machine's production rate for that day, and
    ``wasted_kwh`` is the energy used during downtime. A reading's duration is attributed to the
    day on which it starts.
    """
    is_downtime = has_status(ALERT, FAILURE)
    is_valid_production = has_status(OK) & col("production_count").between(
        *UNITS_PER_READING
    )
    wasted_energy = when(
        is_downtime & (col("energy_kw") > 0), col("energy_kw") * col("held")
    )
    daily_df = (
        series.apply_window_functions(events, next=series.lead_row("timestamp"))
        .withColumn("held", hold_duration_micros("next.timestamp", max_silence))
        .groupBy("machine_id", event_date())
        .agg(
            zeroifnull(F.sum(when(is_valid_production, col("production_count")))).alias(
                "units"
            ),
            sum_duration_where(has_status(OK), HOUR).alias("productive_hours"),
            sum_duration_where(is_downtime, HOUR).alias("troubled_hours"),
            (zeroifnull(F.sum(wasted_energy)) / to_micros(HOUR)).alias("wasted_kwh"),
        )
    )
    units_per_hour = try_divide("units", "productive_hours")
    return daily_df.withColumn("lost_units", units_per_hour * col("troubled_hours"))


def peak_power_demand(
    events: DataFrame, machines: DataFrame, slot: timedelta = DEMAND_SLOT
) -> DataFrame:
    """Find each location's daily peak demand, summing its machines' mean power per time slot."""
    machine_power_df = (
        events.dropna(subset="energy_kw")
        .groupBy("machine_id", floor_time("timestamp", slot).alias("slot"))
        .agg(avg("energy_kw").alias("power"))
    )
    demand_df = (
        join_catalogue(machine_power_df, get_machine_locations(machines))
        .groupBy("location", "slot")
        .agg(F.sum("power").alias("demand"), count("*").alias("machines"))
    )
    # Round before comparing so that summation order cannot break a tie; the earliest slot wins.
    peak_sort_key = struct(
        (-F.round("demand", 6)).alias("ranking"),
        col("slot").alias("peak_start"),
        col("demand").alias("peak_kw"),
        col("machines").alias("machines_at_peak"),
    )
    return (
        demand_df.groupBy("location", col("slot").cast("date").alias("event_date"))
        .agg(F.min(peak_sort_key).alias("peak"), avg("demand").alias("mean_kw"))
        .select("location", "event_date", "peak.*", "mean_kw")
        .drop("ranking")
    )


def sensor_resample(
    events: DataFrame,
    step: timedelta = RESAMPLE_STEP,
    max_silence: timedelta = SESSION_GAP,
) -> DataFrame:
    """Resample sensor readings at every multiple of ``step`` using linear interpolation.

    Gaps longer than ``max_silence`` produce no rows.
    """
    start, end, first_tick, tick = map(col, ("start", "end", "first_tick", "tick"))
    grid_df = (
        series.apply_window_functions(
            events, next=series.lead_row("timestamp", *SENSORS)
        )
        .withColumns(
            {"start": epoch_micros("timestamp"), "end": epoch_micros("next.timestamp")}
        )
        .withColumn("first_tick", -floor_to_multiple(-start, to_micros(step)))
        .filter((first_tick < end) & (end - start <= to_micros(max_silence)))
        .withColumn(
            "tick", explode(sequence(first_tick, end - 1, lit(to_micros(step))))
        )
    )
    elapsed_fraction = (tick - start) / (end - start)
    return grid_df.select(
        "machine_id",
        from_epoch_micros(tick).alias("grid_time"),
        *(
            (
                col(sensor) + (col("next")[sensor] - col(sensor)) * elapsed_fraction
            ).alias(sensor)
            for sensor in SENSORS
        ),
    )
