"""Fleet monitoring: reporting coverage, health metrics and the latest state of each machine."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    ifnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from millwatch.functions.kpis import event_totals, sensor_average
from millwatch.functions.limits import OTHER_STATUS, derived_status, status_class
from millwatch.functions.times import HOUR, MINUTE, floor_time
from millwatch.operators.cleaning import (
    drop_incomplete,
    filter_period,
    keep_latest_per_key,
    filter_arrived_by,
)
from millwatch.operators.readings import join_catalogue
from millwatch.schemas import ALERT, FAILURE, OK, SENSORS

STATE_COLUMNS = ("machine_id", "event_id", "timestamp", *SENSORS, "status")
HEALTH_KEY = ("location", "window_start")

_BOARD_COUNTS = {
    "ok_machines": OK,
    "alert_machines": ALERT,
    "failed_machines": FAILURE,
    "other_machines": OTHER_STATUS,
    "silent_machines": None,
}


def latest_machine_state(deliveries: DataFrame) -> DataFrame:
    """Return the latest reading for each machine. Supports batch and streaming input."""
    return keep_latest_per_key(
        drop_incomplete(deliveries).select(*STATE_COLUMNS), ["machine_id"]
    )


def fleet_status_board(
    deliveries: DataFrame,
    machines: DataFrame,
    at: datetime,
    silent_after: timedelta = HOUR,
) -> DataFrame:
    """Count machines by location and state as of ``at``, using only data ingested by then."""
    recent_events = filter_period(
        filter_arrived_by(deliveries, at), at - silent_after, at
    )
    states = latest_machine_state(recent_events).select(
        "machine_id", status_class().alias("state")
    )
    return (
        machines.join(states, "machine_id", "left")
        .groupBy("location")
        .agg(
            count("*").alias("machine_count"),
            *(
                count_if(col("state").eqNullSafe(state)).alias(name)
                for name, state in _BOARD_COUNTS.items()
            ),
        )
    )


def compute_sliding_health(
    deliveries: DataFrame,
    machines: DataFrame,
    length: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Aggregate readings, failures, alerts and sensor levels per location and sliding window.

    Rows are pre-aggregated into one pane per ``slide``, and only the pane totals are exploded into
    windows. ``length`` must be a multiple of ``slide``.
    """
    if length % slide:
        raise ValueError(
            f"The window length {length} is no multiple of the slide {slide}"
        )
    panes = (
        join_catalogue(drop_incomplete(deliveries), machines, "left")
        .groupBy("location", floor_time("timestamp", slide).alias("pane_start"))
        .agg(*event_totals(), F.max("vibration").alias("peak_vibration"))
    )
    exploded_panes = panes.withColumn("age", explode(lit(list(range(length // slide)))))
    window_start = col("pane_start") - lit(slide) * col("age")
    return merge_partial_health(exploded_panes.withColumn("window_start", window_start))


def merge_partial_health(partial_aggs: DataFrame) -> DataFrame:
    """Merge results of :func:`compute_sliding_health` for disjoint sets of rows."""
    sum_cols = (
        "readings",
        "failures",
        "alerts",
        "temperature_sum",
        "temperature_count",
    )
    return (
        partial_aggs.groupBy(*HEALTH_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.max("peak_vibration").alias("peak_vibration"),
        )
        .select("*", sensor_average("temperature"))
    )


def catalogue_coverage(deliveries: DataFrame, machines: DataFrame) -> DataFrame:
    """Classify each machine id as ``reporting``, ``silent`` (no deliveries) or ``unregistered``."""
    delivery_stats = (
        deliveries.dropna(subset="machine_id")
        .groupBy("machine_id")
        .agg(
            count("*").alias("deliveries"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    coverage = (
        when(isnull("registered"), "unregistered")
        .when(isnull("deliveries"), "silent")
        .otherwise("reporting")
    )
    registered_machines = machines.withColumn("registered", lit(True))
    return delivery_stats.join(registered_machines, "machine_id", "full").select(
        "machine_id",
        coverage.alias("coverage"),
        "location",
        zeroifnull("deliveries").alias("deliveries"),
        "first_seen",
        "last_seen",
    )


def status_agreement(events: DataFrame, machines: DataFrame) -> DataFrame:
    """Compare reported and derived statuses per machine type to find false and missed alerts."""
    counts = (
        join_catalogue(events, machines, "left")
        .groupBy(
            "type",
            status_class().alias("reported_status"),
            ifnull(derived_status(), lit("UNDECIDED")).alias("derived_status"),
        )
        .agg(count("*").alias("readings"))
    )
    derived_status_total = F.sum("readings").over(
        Window.partitionBy("type", "derived_status")
    )
    return counts.withColumn("share", col("readings") / derived_status_total)
