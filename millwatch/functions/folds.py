"""Aggregates whose partial results over disjoint sets of rows can be merged exactly."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    first,
    greatest,
    least,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

AggregateWrapper = Callable[[Column], Column]


@dataclass(frozen=True)
class MergeableAggregate:
    """Functions to aggregate raw values, merge partial results across rows, and merge two partials.

    ``of_values`` and ``of_parts`` wrap each aggregate expression in ``over``, so the same
    definition works with both ``groupBy`` and windows. All three functions ignore nulls.
    """

    of_values: Callable[[Column, AggregateWrapper], Column]
    of_parts: Callable[[Column, AggregateWrapper], Column]
    of_two: Callable[[Column, Column], Column]


def _make_self_merging_aggregate(
    agg_func: Callable[[Column], Column], merge_pair: Callable[[Column, Column], Column]
) -> MergeableAggregate:
    def aggregate(values: Column, over: AggregateWrapper) -> Column:
        return over(agg_func(values))

    return MergeableAggregate(aggregate, aggregate, merge_pair)


def _moments_struct(**fields: Column) -> Column:
    return struct(*(field.alias(name) for name, field in fields.items()))


def _aggregate_moments(value: Column, over: AggregateWrapper) -> Column:
    return _moments_struct(
        count=over(F.count(value)),
        mean=over(avg(value)),
        variance=over(var_pop(value)),
        least=over(F.min(value)),
        greatest=over(F.max(value)),
    )


def _merge_partial_moments(part: Column, over: AggregateWrapper) -> Column:
    # Center on the first partial's mean to avoid catastrophic cancellation. If the window frame
    # excludes the current row, that partial's own reference mean is null, but its offset is 0.
    ref_mean = over(first(part["mean"], ignorenulls=True))
    offset = zeroifnull(part["mean"] - ref_mean)
    count = over(F.sum(part["count"]))
    mean_offset = try_divide(over(F.sum(part["count"] * offset)), count)
    sum_squares = over(F.sum(part["count"] * (part["variance"] + offset * offset)))
    return _moments_struct(
        count=count,
        mean=ref_mean + mean_offset,
        variance=try_divide(sum_squares, count) - mean_offset * mean_offset,
        least=over(F.min(part["least"])),
        greatest=over(F.max(part["greatest"])),
    )


def _merge_moments_pair(left: Column, right: Column) -> Column:
    count = left["count"] + right["count"]
    delta = right["mean"] - left["mean"]
    left_weight, right_weight = (
        try_divide(side["count"], count) for side in (left, right)
    )
    within_variance = left_weight * left["variance"] + right_weight * right["variance"]
    merged = _moments_struct(
        count=count,
        mean=left["mean"] + right_weight * delta,
        variance=within_variance + left_weight * right_weight * delta * delta,
        least=least(left["least"], right["least"]),
        greatest=greatest(left["greatest"], right["greatest"]),
    )
    has_right = right["count"] > 0
    return (
        when(has_right & (left["count"] > 0), merged)
        .when(has_right, right)
        .otherwise(left)
    )


SUM = _make_self_merging_aggregate(
    F.sum, lambda left, right: coalesce(left + right, left, right)
)
MIN = _make_self_merging_aggregate(F.min, least)
MAX = _make_self_merging_aggregate(F.max, greatest)

# Produces a struct of count, mean, population variance, minimum (least) and maximum (greatest).
MOMENTS = MergeableAggregate(
    _aggregate_moments, _merge_partial_moments, _merge_moments_pair
)
