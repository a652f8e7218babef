"""Exact quantiles of groups that are too large to sort in one task.

A quantile sketch first gives lower and upper bounds for each quantile. Clamping all values to those
bounds preserves the quantile while leaving few distinct values. These are counted with partial
aggregation, and the exact quantile is found from their cumulative counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from millwatch.operators.merge import join_null_safe
from millwatch.session import materialized

SKETCH_ACCURACY = 10_000

# The sketch's rank error is at most 1 / accuracy; the bounds allow three times that error.
_RANK_ERROR_MARGIN = 3 / SKETCH_ACCURACY


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each named percentile per group using the nearest-rank method (no interpolation)."""
    ranked = _rank_quantile_candidates(df, keys, value_col, list(percentiles.values()))
    return ranked.groupBy(*keys).agg(
        *(
            _min_candidate_where(
                (col("percent") == percent) & (col("surplus") >= 0)
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group, averaging the two middle values for even counts."""
    lower = _min_candidate_where(col("surplus") >= 0)
    upper = _min_candidate_where(col("surplus") > 0)
    ranked = _rank_quantile_candidates(df, keys, value_col, [50])
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias(output_col))


def _rank_quantile_candidates(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Rank the candidate values for each percentile; ``surplus`` is 100 * (rank - target rank)."""
    values = df.select(*keys, col(value_col).alias("candidate")).dropna(
        subset="candidate"
    )
    probabilities = [
        percent / 100 + sign * _RANK_ERROR_MARGIN
        for percent in percentiles
        for sign in (-1, 1)
    ]
    bounds = percentile_approx(
        "candidate", [min(1.0, max(0.0, p)) for p in probabilities], SKETCH_ACCURACY
    )
    group_bounds = materialized(values.groupBy(*keys).agg(bounds.alias("ends")))
    lower, upper = (col("ends")[col("index") * 2 + offset] for offset in (0, 1))
    counts = (
        join_null_safe(values, group_bounds, keys)
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percent"))
        .withColumn("candidate", least(greatest("candidate", lower), upper))
        .groupBy(*keys, "percent", "candidate")
        .count()
    )
    window = Window.partitionBy(*keys, "percent")
    rank = F.sum("count").over(window.orderBy("candidate"))
    total = F.sum("count").over(window)
    return counts.withColumn("surplus", rank * 100 - total * col("percent"))


def _min_candidate_where(condition: Column) -> Column:
    return F.min(when(condition, col("candidate")))
