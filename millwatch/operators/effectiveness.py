"""Overall equipment effectiveness (OEE) and reject rates from telemetry, shifts and inspections."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from millwatch.functions.folds import SUM
from millwatch.functions.limits import any_of, has_status, load
from millwatch.functions.times import (
    SECOND,
    from_epoch_micros,
    to_micros,
    micros_between,
)
from millwatch.operators import series
from millwatch.operators.activity import SESSION_GAP
from millwatch.operators.as_of import join_as_of
from millwatch.operators.maintenance import filter_orders_by_kind, filter_valid_periods
from millwatch.operators.readings import join_catalogue
from millwatch.operators.usage import build_event_spans
from millwatch.schemas import ALERT, OK, PLANNED, STATUS_SENSORS
from millwatch.session import materialized, working_tables

# Loads are bucketed in tenths of the limit, capped at the highest plausible band.
_TOP_LOAD_BAND = 13


def equipment_effectiveness(
    events: DataFrame, shifts: DataFrame, rejects: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute availability, performance, quality and their product (OEE) for each valid shift.

    Planned downtime is not a loss, and overlapping shifts are evaluated independently. A ratio with
    a zero or null denominator is null; OEE is 0 if any ratio is 0, even if another is null.
    """
    shifts = filter_valid_periods(shifts)
    run_seconds = col("run_seconds")
    units = col("units")
    cycle_seconds = when(col("ideal_cycle_seconds") > 0, col("ideal_cycle_seconds"))
    ratios = {
        "availability": try_divide(run_seconds, "planned_seconds"),
        "performance": try_divide(cycle_seconds * units, run_seconds),
        "quality": try_divide(greatest(units - col("rejected_units"), lit(0)), units),
    }
    product = col("availability") * col("performance") * col("quality")
    effectiveness = when(any_of(col(name) == 0 for name in ratios), 0.0).otherwise(
        product
    )
    return (
        shifts.join(_shift_totals(events, shifts, rejects, orders), "shift_no")
        .withColumns(ratios)
        .withColumn("effectiveness", effectiveness)
        .drop("ideal_cycle_seconds")
    )


def rejects_by_condition(
    events: DataFrame,
    machines: DataFrame,
    rejects: DataFrame,
    max_age: timedelta = SESSION_GAP,
) -> DataFrame:
    """Sum produced and rejected units by machine type and band of the highest status sensor load.

    A reject uses the band of its machine's last reading, unless that is older than ``max_age``.
    Null bands and null types form their own groups.
    """
    loads = [load(sensor) for sensor in STATUS_SENSORS]
    load_tenths = least(greatest(10 * greatest(*loads), lit(0)), lit(_TOP_LOAD_BAND))
    band = when(~any_of(x.isNull() for x in loads), floor(load_tenths).cast("int"))
    with working_tables(events.sparkSession) as materialize:
        columns = (
            "machine_id",
            "timestamp",
            "event_id",
            band.alias("load_band"),
            "type",
            _units(),
        )
        readings = materialize(join_catalogue(events, machines).select(*columns))
        enriched_rejects = join_catalogue(
            _select_rejects(rejects), machines.select("machine_id", "type")
        )
        is_fresh = col("made_at") - col("found.timestamp") <= lit(max_age)
        banded_rejects = join_as_of(
            enriched_rejects, "made_at", readings.drop("type", "units")
        )
        banded_rejects = banded_rejects.withColumn(
            "load_band", when(is_fresh, col("found.load_band"))
        )
        totals = (
            zeroifnull(F.sum(name)).alias(name) for name in ("units", "rejected_units")
        )
        return materialized(
            readings.unionByName(banded_rejects, allowMissingColumns=True)
            .groupBy("type", "load_band")
            .agg(count("timestamp").alias("readings"), *totals)
            .withColumn("reject_rate", try_divide("rejected_units", "units"))
        )


def _units() -> Column:
    return greatest("production_count", lit(0)).alias("units")


def _select_rejects(rejects: DataFrame) -> DataFrame:
    return rejects.filter("rejected_units > 0").select(
        "machine_id", "made_at", "rejected_units"
    )


def _boundary_deltas(
    periods: DataFrame, start: Column, end: Column, delta_col: str, *extra_cols: str
) -> DataFrame:
    """Explode each period into a +1 row at its start and a -1 row at its end."""
    deltas = explode(create_map(lit(1), start, lit(-1), end)).alias(
        delta_col, "timestamp"
    )
    return periods.select("machine_id", *extra_cols, deltas)


def _shift_totals(
    events: DataFrame, shifts: DataFrame, rejects: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute shift totals as the change in the machine's cumulative sums from start to end.

    This avoids a range join of shifts to readings, regardless of shift length or overlap.
    """
    period = col("starts_at"), col("ends_at")
    shift_bounds = _boundary_deltas(shifts, *period, "opens", "shift_no")
    running_spans = build_event_spans(events).filter(has_status(OK, ALERT))
    delta_dfs = [
        shift_bounds,
        _boundary_deltas(filter_orders_by_kind(orders, PLANNED), *period, "stops"),
        _boundary_deltas(
            running_spans,
            *(from_epoch_micros(col(x)) for x in ("start", "end")),
            "runs"
        ),
        events.select("machine_id", "timestamp", _units()),
        _select_rejects(rejects).dropna().withColumnRenamed("made_at", "timestamp"),
    ]
    sums = (
        zeroifnull(F.sum(x)).alias(x)
        for x in ("stops", "runs", "units", "rejected_units")
    )
    deltas = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), delta_dfs)
    with working_tables(events.sparkSession) as materialize:
        states = series.apply_window_functions(
            materialize(deltas.groupBy("machine_id", "timestamp").agg(*sums)),
            order=["timestamp"],
            stopped=series.cumulative_agg(SUM, col("stops")),
            running=series.cumulative_agg(SUM, col("runs")),
            next=series.lead_row("timestamp"),
        )
        planned_micros = when(
            col("stopped") == 0, micros_between("timestamp", "next.timestamp")
        )
        metrics = {
            "planned": planned_micros,
            "run": when(col("running") > 0, planned_micros),
            "made": col("units"),
            "rejected": col("rejected_units"),
        }
        prefix_sums = {
            name: series.cumulative_agg(SUM, x, strictly=True)
            for name, x in metrics.items()
        }
        cumulative_totals = series.apply_window_functions(
            states, order=["timestamp"], **prefix_sums
        )
        shift_aggs = {name: F.sum(-col("opens") * zeroifnull(name)) for name in metrics}
        return materialized(
            shift_bounds.join(cumulative_totals, ["machine_id", "timestamp"])
            .groupBy("shift_no")
            .agg(
                (shift_aggs["planned"] / to_micros(SECOND)).alias("planned_seconds"),
                (shift_aggs["run"] / to_micros(SECOND)).alias("run_seconds"),
                shift_aggs["made"].alias("units"),
                shift_aggs["rejected"].alias("rejected_units"),
            )
        )
