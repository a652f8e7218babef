"""Join telemetry to the maintenance log to measure incident response and repair effects."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from millwatch.functions.folds import SUM
from millwatch.functions.limits import has_status
from millwatch.functions.times import HOUR, elapsed, floor_time
from millwatch.operators import series
from millwatch.operators.as_of import join_future_min
from millwatch.operators.change_points import sensor_change_points
from millwatch.operators.reliability import failure_episodes
from millwatch.schemas import FAILURE, PLANNED, REPAIR, STATUS_SENSORS
from millwatch.session import materialized, working_tables

_LOAD_DECIMALS = 9


def filter_valid_periods(df: DataFrame) -> DataFrame:
    """Keep shifts or work orders that have a machine ID and end after they start."""
    return df.filter(isnotnull("machine_id") & (col("starts_at") < col("ends_at")))


def filter_orders_by_kind(orders: DataFrame, kind: str) -> DataFrame:
    """Return the valid work orders that exactly match ``kind``."""
    return filter_valid_periods(orders).filter(col("kind") == kind).drop("kind")


def incident_work_orders(
    events: DataFrame, orders: DataFrame, grace: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Classify each failure episode's ``handling`` and attach the earliest matching work order.

    An episode is planned if a planned stop covers its start, else repaired if a repair overlaps the
    interval from its start to ``grace`` after its last failure, else unattended.
    ``response_seconds`` is the time until that repair began, or 0 if it was already under way.
    """
    episode_cols = "machine_id", "episode_no", "started_at", "last_failure_at"
    episodes = failure_episodes(events).select(*episode_cols)
    start = col("started_at")
    for kind, deadline in (
        (PLANNED, start),
        (REPAIR, col("last_failure_at") + lit(grace)),
    ):
        # Check only the earliest unfinished order: if it starts after the deadline, they all do.
        candidates = filter_orders_by_kind(orders, kind).withColumnRenamed(
            "ends_at", "timestamp"
        )
        sort_key = struct("starts_at", "order_no")
        joined = join_future_min(
            materialized(episodes), "started_at", candidates, sort_key, strictly=True
        )
        matched_order = when(col("found.starts_at") <= deadline, col("found"))
        episodes = joined.withColumn(kind, matched_order).drop("found")
    planned_stop = col(PLANNED)
    repair = col(REPAIR)
    handling = when(planned_stop.isNotNull(), "planned").when(
        repair.isNotNull(), "repaired"
    )
    response_seconds = greatest(elapsed(start, repair["starts_at"]), lit(0.0))
    return episodes.select(
        *episode_cols,
        handling.otherwise("unattended").alias("handling"),
        coalesce(planned_stop, repair)["order_no"].alias("order_no"),
        when(handling == "repaired", response_seconds).alias("response_seconds"),
    )


def repair_effects(
    events: DataFrame,
    machines: DataFrame,
    orders: DataFrame,
    span: timedelta = HOUR,
    drop_within_hours: int = 2,
) -> DataFrame:
    """Compute sensor means over the ``span`` before and after each repair.

    ``next_failure_at`` is the first failure at or after the repair's end. ``drop_at`` is the hour
    of the nearest downward change point in the machine's vibration; ties go to the earlier hour.
    """
    repairs = filter_orders_by_kind(orders, REPAIR)
    with working_tables(events.sparkSession) as store:
        readings = store(
            events.select("machine_id", "timestamp", "status", *STATUS_SENSORS)
        )
        failures = readings.filter(has_status(FAILURE))
        levels = _compute_pre_post_repair_levels(repairs, readings, span)
        drops = _find_nearest_drops(repairs, readings, machines, drop_within_hours)
        return materialized(
            join_future_min(repairs, "ends_at", failures, col("timestamp"))
            .withColumnRenamed("found", "next_failure_at")
            .join(levels, "order_no")
            .join(drops, "order_no", "left")
            .select(*repairs.columns, *levels.columns[1:], "next_failure_at", "drop_at")
        )


def _compute_pre_post_repair_levels(
    repairs: DataFrame, readings: DataFrame, span: timedelta
) -> DataFrame:
    """Compute pre- and post-repair means using a probe row at the end of each trailing window."""
    window_ends = {"before": col("starts_at"), "after": col("ends_at") + lit(span)}
    end_by_side = create_map(
        *(expr for side, end in window_ends.items() for expr in (lit(side), end))
    )
    probes = repairs.select(
        "order_no", "machine_id", explode(end_by_side).alias("side", "timestamp")
    )
    aggs = {f"{x}_sum": (SUM, col(x)) for x in STATUS_SENSORS}
    aggs |= {f"{x}_count": (SUM, isnotnull(x).cast("bigint")) for x in STATUS_SENSORS}
    combined = probes.unionByName(readings.drop("status"), allowMissingColumns=True)
    means = {
        f"{sensor}_{side}": when(
            col("side") == side, try_divide(f"{sensor}_sum", f"{sensor}_count")
        )
        for sensor in STATUS_SENSORS
        for side in window_ends
    }
    probe_totals = series.with_trailing_aggregates(combined, span, **aggs).dropna(
        subset="side"
    )
    return probe_totals.groupBy("order_no").agg(
        *(F.max(means[name]).alias(name) for name in means)
    )


def _find_nearest_drops(
    repairs: DataFrame, readings: DataFrame, machines: DataFrame, max_hours: int
) -> DataFrame:
    level = F.round("mean_load", _LOAD_DECIMALS)
    is_drop = level < lag(level).over(
        Window.partitionBy("machine_id").orderBy("first_hour")
    )
    segments = sensor_change_points(readings, machines).withColumn("is_drop", is_drop)
    drops = segments.filter("is_drop").selectExpr("machine_id", "first_hour AS drop_at")
    candidate_hours = (
        floor_time("ends_at", HOUR) + lit(n * HOUR)
        for n in range(-max_hours, max_hours + 1)
    )
    distance = F.abs(elapsed("ends_at", "drop_at", HOUR))
    return (
        repairs.withColumn("drop_at", explode(array(*candidate_hours)))
        .filter(distance <= max_hours)
        .join(drops, ["machine_id", "drop_at"])
        .groupBy("order_no")
        .agg(F.min(struct(distance, "drop_at"))["drop_at"].alias("drop_at"))
    )
