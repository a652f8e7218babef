"""Skew-resistant window functions over per-machine time series.

``Window.partitionBy("machine_id")`` sorts all rows of a machine in one task. Here a large series
is split into time slices. The window runs within each slice, each slice is also aggregated to one
summary row, and a second window over the summaries computes each slice's carry-in value from the
other slices. The result is identical to that of a regular window.

Small series are neither sliced nor summarized, so data without skew only costs one extra count.
Rows of one series with the same timestamp always fall in the same slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    ifnull,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
)

from millwatch.functions.folds import MergeableAggregate
from millwatch.functions.times import HOUR, epoch_micros, floor_to_multiple, to_micros
from millwatch.session import materialized

ROWS_PER_SLICE_KEY = "spark.millwatch.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 50_000

SLICE_WIDTH_COL = "_slice_width"
_SLICE_COL = "_slice"
_AXIS_COL = "_axis"
_CARRY_IN_COL = "_inherited"


def get_rows_per_slice(df: DataFrame) -> int:
    """Return the target number of rows per slice from the session config."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_SLICE_KEY, str(DEFAULT_ROWS_PER_SLICE))
    )


def with_slice_widths(
    df: DataFrame,
    keys: Sequence[str] = ("machine_id",),
    time_col: str = "timestamp",
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Add each series' slice width in microseconds, or null if it is too small to slice.

    The width only affects performance, so it can be estimated from ``measured_on``, a cheaper
    DataFrame with a similar distribution.
    """
    # Materialize the widths so that Spark has size statistics to decide on a broadcast join.
    widths_df = materialized(
        _compute_slice_widths(
            df if measured_on is None else measured_on, keys, time_col
        )
    )
    return df.join(widths_df, list(keys), "left").select(*df.columns, SLICE_WIDTH_COL)


def _compute_slice_widths(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Compute a slice width for each large series, sized for a burst in its densest hour."""
    target_rows = lit(get_rows_per_slice(df))
    row_count = col("size")
    axis = col(_AXIS_COL)
    hourly_df = (
        df.select(*keys, epoch_micros(time_col).alias(_AXIS_COL))
        .groupBy(*keys, floor_to_multiple(axis, to_micros(HOUR)))
        .agg(count("*").alias("size"), (F.max(axis) - F.min(axis) + 1).alias("span"))
        .dropna(subset="span")
    )
    peak_width = (
        F.min(
            when(row_count > target_rows, col("span")).otherwise(to_micros(HOUR))
            / row_count
        )
        * target_rows
    )
    # Cap the slice count so that many rows at one timestamp don't fragment the rest of the series.
    max_slices = greatest(target_rows, F.sum(row_count) / target_rows)
    width = ceil(greatest(peak_width, F.sum("span") / max_slices))
    widths_df = hourly_df.groupBy(*keys).agg(
        width.alias(SLICE_WIDTH_COL), F.sum(row_count).alias("size")
    )
    return widths_df.filter(row_count > target_rows).drop("size")


@dataclass(frozen=True)
class Windows:
    """Window specs for one level: the rows of a slice, or the slices of a series."""

    in_order: WindowSpec
    rising: WindowSpec
    falling: WindowSpec

    @staticmethod
    def of(partition_cols: Sequence[str], order: Sequence[str]) -> "Windows":
        """Build the specs. ``rising`` and ``falling`` sort by ``order[0]`` only, so rows can tie."""
        window = Window.partitionBy(*partition_cols)
        axis_col = order[0]
        return Windows(
            window.orderBy(*order),
            window.orderBy(axis_col),
            window.orderBy(desc(axis_col)),
        )


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be computed per slice.

    ``local`` computes its value within a slice. ``summary`` aggregates a slice, given the rows'
    sort key and local value. ``inherit`` computes a slice's carry-in value from the summaries,
    and ``combine`` merges the local value with the carry-in.
    """

    local: Callable[[Windows], Column]
    summary: Callable[[Column, Column], Column]
    inherit: Callable[[Column, Windows], Column]
    combine: Callable[[Column, Column], Column]


def lag_row(*columns: Column | str) -> SlicedWindowFunction:
    """Return the previous row's columns as a struct, or null for the first row of a series."""
    row = struct(*columns)
    return SlicedWindowFunction(
        local=lambda row_windows: lag(row).over(row_windows.in_order),
        summary=lambda sort_key, _: max_by(row, sort_key),
        inherit=lambda last_row, slice_windows: lag(last_row).over(
            slice_windows.in_order
        ),
        combine=coalesce,
    )


def lead_row(*columns: Column | str) -> SlicedWindowFunction:
    """Return the next row's columns as a struct, or null for the last row of a series."""
    row = struct(*columns)
    return SlicedWindowFunction(
        local=lambda row_windows: lead(row).over(row_windows.in_order),
        summary=lambda sort_key, _: min_by(row, sort_key),
        inherit=lambda first_row, slice_windows: lead(first_row).over(
            slice_windows.in_order
        ),
        combine=coalesce,
    )


def cumulative_agg(
    aggregate: MergeableAggregate, value: Column, strictly: bool = False
) -> SlicedWindowFunction:
    """Aggregate all rows up to the current row's time; ``strictly`` excludes rows at that time."""
    return _build_cumulative_agg(
        aggregate, value, strictly, lambda windows: windows.rising
    )


def reverse_cumulative_agg(
    aggregate: MergeableAggregate, value: Column, strictly: bool = False
) -> SlicedWindowFunction:
    """Aggregate all rows from the current row's time on; ``strictly`` excludes rows at that time."""
    return _build_cumulative_agg(
        aggregate, value, strictly, lambda windows: windows.falling
    )


def run_number(label: Column) -> SlicedWindowFunction:
    """Number each series' runs of consecutive rows with the same non-null label, starting at 1.

    A row with a null label ends a run, and its own number should be ignored.
    """

    def run_start_flag(current: Column, previous: Column) -> Column:
        return (current.isNotNull() & ~current.eqNullSafe(previous)).cast("bigint")

    def number_local_runs(row_windows: Windows) -> Column:
        start_flag = run_start_flag(label, lag(label).over(row_windows.in_order))
        return F.sum(start_flag).over(_with_cumulative_frame(row_windows.in_order))

    def summarize_slice(sort_key: Column, local_number: Column) -> Column:
        return struct(
            F.max(local_number).alias("runs"),
            min_by(label, sort_key).alias("first"),
            max_by(label, sort_key).alias("last"),
        )

    def compute_run_offset(summary: Column, slice_windows: Windows) -> Column:
        continues_run = summary["first"] == lag(summary["last"]).over(
            slice_windows.in_order
        )
        new_runs = summary["runs"] - coalesce(continues_run.cast("bigint"), lit(0))
        return (
            F.sum(new_runs).over(_with_cumulative_frame(slice_windows.in_order))
            - summary["runs"]
        )

    return SlicedWindowFunction(
        number_local_runs,
        summarize_slice,
        compute_run_offset,
        lambda number, offset: number + ifnull(offset, lit(0)),
    )


def apply_window_functions(
    df: DataFrame,
    keys: Sequence[str] = ("machine_id",),
    order: Sequence[str] = ("timestamp", "event_id"),
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` and sorted by ``order``.

    The keys and the first ordering column must not be null. That column must be a timestamp, or
    may be an integer if ``df`` already has ``SLICE_WIDTH_COL``. The width column is retained in
    the result so that later calls can reuse it.
    """
    if SLICE_WIDTH_COL not in df.columns:
        df = with_slice_widths(df, keys, order[0])
    is_timestamp = dict(df.dtypes)[order[0]] == "timestamp_ntz"
    sliced_df = df.withColumn(
        _AXIS_COL, epoch_micros(order[0]) if is_timestamp else col(order[0])
    )
    sliced_df = sliced_df.withColumn(
        _SLICE_COL, floor_to_multiple(col(_AXIS_COL), col(SLICE_WIDTH_COL))
    )

    slice_key = [*keys, _SLICE_COL]
    sort_cols = [_AXIS_COL, *order[1:]]
    row_windows = Windows.of(slice_key, sort_cols)
    slice_windows = Windows.of(keys, [_SLICE_COL])
    summary_exprs = []
    carry_in_exprs = []
    result_exprs = []
    for name, func in window_funcs.items():
        value = col(name)
        carry_in_col = _CARRY_IN_COL + name
        summary_exprs.append(func.summary(struct(*sort_cols), value).alias(name))
        carry_in_exprs.append(func.inherit(value, slice_windows).alias(carry_in_col))
        result_exprs.append(func.combine(value, col(carry_in_col)).alias(name))

    local_df = sliced_df.withColumns(
        {name: func.local(row_windows) for name, func in window_funcs.items()}
    )
    summary_df = (
        local_df.filter(isnotnull(_SLICE_COL)).groupBy(*slice_key).agg(*summary_exprs)
    )
    joined_df = local_df.join(
        summary_df.select(*slice_key, *carry_in_exprs), slice_key, "left"
    )
    return joined_df.select(*df.columns, *result_exprs)


def with_trailing_aggregates(
    events: DataFrame,
    window_duration: timedelta,
    **aggregates: tuple[MergeableAggregate, Column],
) -> DataFrame:
    """Add per-machine aggregates over ``[t - window_duration, t)`` for each event at time ``t``.

    A sliding frame is re-aggregated for every row, which is quadratic for a high-volume machine.
    Instead, time is split into blocks of the window's duration. Any window is then the tail of one
    block plus the head of the next, split at the same offset, and both are cumulative aggregates.
    """
    if SLICE_WIDTH_COL not in events.columns:
        events = with_slice_widths(events)
    event_micros = epoch_micros("timestamp")
    block_micros = to_micros(window_duration)
    is_tail = col("_is_tail")
    exploded_df = events.withColumn(
        "_is_tail", explode(lit([False, True]))
    ).withColumns(
        {
            "_block": floor_to_multiple(event_micros, block_micros)
            + is_tail.cast("bigint") * block_micros,
            "_offset": pmod(event_micros, lit(block_micros)),
        }
    )
    window_funcs = {}
    for name, (aggregate, value) in aggregates.items():
        window_funcs[f"_head_{name}"] = cumulative_agg(
            aggregate, when(~is_tail, value), strictly=True
        )
        window_funcs[f"_tail_{name}"] = reverse_cumulative_agg(
            aggregate, when(is_tail, value)
        )
    windowed_df = apply_window_functions(
        exploded_df, ("machine_id", "_block"), ("_offset",), **window_funcs
    )
    return windowed_df.filter(~is_tail).select(
        *events.columns,
        *(
            aggregate.of_two(col(f"_tail_{name}"), col(f"_head_{name}")).alias(name)
            for name, (aggregate, _) in aggregates.items()
        ),
    )


def _build_cumulative_agg(
    aggregate: MergeableAggregate,
    value: Column,
    strictly: bool,
    select_window: Callable[[Windows], WindowSpec],
) -> SlicedWindowFunction:
    def aggregate_within_slice(row_windows: Windows) -> Column:
        frame = select_window(row_windows).rangeBetween(
            Window.unboundedPreceding, -1 if strictly else 0
        )
        return aggregate.of_values(value, lambda agg_expr: agg_expr.over(frame))

    def compute_carry_in(partial_agg: Column, slice_windows: Windows) -> Column:
        frame = select_window(slice_windows).rowsBetween(Window.unboundedPreceding, -1)
        return aggregate.of_parts(partial_agg, lambda agg_expr: agg_expr.over(frame))

    return SlicedWindowFunction(
        aggregate_within_slice,
        lambda *_: aggregate.of_values(value, lambda agg_expr: agg_expr),
        compute_carry_in,
        aggregate.of_two,
    )


def _with_cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
