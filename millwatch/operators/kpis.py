"""KPI tables over clean events: hourly aggregates per machine and views for dashboards."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    grouping,
    last,
    lit,
    row_number,
    sequence,
    transform,
    zeroifnull,
)

from millwatch.functions.kpis import (
    TOTALS,
    efficiency,
    event_totals,
    kpis,
    sensor_average,
)
from millwatch.functions.times import (
    HOUR,
    MICROSECOND,
    epoch_micros,
    floor_time,
    to_micros,
    to_time_column,
)
from millwatch.operators.cleaning import filter_period, with_time_parts
from millwatch.operators.readings import join_catalogue, get_machine_locations
from millwatch.schemas import KPI_KEY

# Rollup level names, indexed by how many of location, type and machine are aggregated away.
_ROLLUP_LEVELS = ["machine", "type", "location", "fleet"]


def hour_start() -> Column:
    """Return the event timestamp truncated to the hour."""
    return floor_time("timestamp", HOUR).alias("hour_start")


def event_date() -> Column:
    """Return the calendar date of the event timestamp."""
    return col("timestamp").cast("date").alias("event_date")


def hourly_kpis(events: DataFrame) -> DataFrame:
    """Compute sensor means, production, status counts and efficiency per active machine-hour."""
    totals = with_time_parts(events).groupBy(*KPI_KEY).agg(*event_totals())
    return totals.select(*KPI_KEY, *kpis())


def plant_kpi_rollup(events: DataFrame, machines: DataFrame) -> DataFrame:
    """Roll up daily KPIs by machine, type within a location, location and fleet."""
    hierarchy = ["location", "type", "machine_id"]
    grouping_sets = [
        ["event_date", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    level_index = sum(grouping(name) for name in hierarchy)
    totals = (
        join_catalogue(_aggregate_daily_totals(events), machines, "left")
        .groupingSets(grouping_sets, "event_date", *hierarchy)
        .agg(
            lit(_ROLLUP_LEVELS)[level_index].alias("level"),
            *(F.sum(name).alias(name) for name in TOTALS),
        )
    )
    return totals.select("event_date", "level", *hierarchy, "readings", *kpis())


def shift_kpis(
    events: DataFrame,
    machines: DataFrame,
    first_shift: timedelta = 6 * HOUR,
    length: timedelta = 8 * HOUR,
) -> DataFrame:
    """Compute handover KPIs per location and shift. Night shifts are not split at midnight.

    Shifts are contiguous and start at an offset of ``first_shift`` from midnight UTC.
    """
    offset = lit(first_shift)
    start = (floor_time(col("timestamp") - offset, length) + offset).alias(
        "shift_start"
    )
    totals = (
        join_catalogue(
            events.groupBy("machine_id", start).agg(*event_totals()), machines, "left"
        )
        .groupBy("location", "shift_start")
        .agg(
            count("*").alias("active_machines"),
            *(F.sum(name).alias(name) for name in TOTALS),
        )
    )
    return totals.select(
        "location", "shift_start", "active_machines", "readings", *kpis()
    )


def rolling_machine_kpis(events: DataFrame, hours: int = 24) -> DataFrame:
    """Compute KPIs over a rolling window of ``hours`` ending with each active machine-hour."""
    hourly = events.groupBy("machine_id", hour_start()).agg(*event_totals())
    window = (
        Window.partitionBy("machine_id")
        .orderBy("clock")
        .rangeBetween(-to_micros(HOUR) * (hours - 1), Window.currentRow)
    )
    rolling_totals = hourly.withColumn("clock", epoch_micros("hour_start")).select(
        "machine_id",
        "hour_start",
        count("*").over(window).alias("active_hours"),
        *(F.sum(name).over(window).alias(name) for name in TOTALS),
    )
    return rolling_totals.select("machine_id", "hour_start", "active_hours", *kpis())


def expand_to_hourly_grid(df: DataFrame, start: datetime, hours: int) -> DataFrame:
    """Explode each row into ``hours`` hourly rows from ``start``, adding ``hour_start``."""
    hour_starts = transform(
        sequence(lit(0), lit(hours - 1)),
        lambda n: to_time_column(start) + lit(HOUR) * n,
    )
    return df.withColumn("hour_start", explode(hour_starts))


def kpi_hour_grid(
    events: DataFrame, machines: DataFrame, start: datetime, hours: int
) -> DataFrame:
    """Build a gap-filled hourly series per catalogued machine from an hour-aligned ``start``.

    Hours without events get zero counts; ``carried_temperature`` forward-fills the last known mean.
    """
    hourly = (
        filter_period(events, start, start + hours * HOUR - MICROSECOND)
        .groupBy("machine_id", hour_start())
        .agg(*event_totals())
    )
    grid = expand_to_hourly_grid(machines.select("machine_id"), start, hours)
    filled = grid.join(hourly, ["machine_id", "hour_start"], "left").select(
        "machine_id",
        "hour_start",
        zeroifnull("readings").alias("readings"),
        zeroifnull("failures").alias("failures"),
        zeroifnull("total_production_count").alias("units"),
        sensor_average("temperature"),
    )
    fill_window = Window.partitionBy("machine_id").orderBy("hour_start")
    return filled.withColumn(
        "carried_temperature",
        last("avg_temperature", ignorenulls=True).over(fill_window),
    )


def least_efficient_machines(
    events: DataFrame, machines: DataFrame, places: int = 5
) -> DataFrame:
    """Return the ``places`` least efficient machines per location and day, ranked worst first.

    Spark applies the limit on ``place`` before the shuffle, so large locations do not cause skew.
    """
    daily = (
        _aggregate_daily_totals(events)
        .select("*", efficiency())
        .dropna(subset="efficiency")
    )
    rank_window = Window.partitionBy("location", "event_date").orderBy(
        "efficiency", "machine_id"
    )
    ranked = join_catalogue(daily, get_machine_locations(machines)).select(
        "location",
        "event_date",
        row_number().over(rank_window).alias("place"),
        "machine_id",
        "total_production_count",
        "failures",
        "alerts",
        "efficiency",
    )
    return ranked.filter(col("place") <= places)


def _aggregate_daily_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("machine_id", event_date()).agg(*event_totals())
