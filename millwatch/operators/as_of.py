"""As-of joins that look up a fact for each row's machine from before or after the row's time.

Rows and facts are unioned into one time series per machine, and a cumulative aggregate propagates
the fact. This avoids join fan-out, and a high-volume machine is sliced like any other series.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct

from millwatch.functions.folds import MAX, MIN
from millwatch.operators import series
from millwatch.operators.cleaning import drop_incomplete


def join_as_of(df: DataFrame, time_col: str, facts: DataFrame) -> DataFrame:
    """Add ``found``: the machine's latest fact by ``timestamp`` at or before the row's time.

    It is a struct of the fact columns, which also break ties, or null if there is no match.
    """
    value_cols = facts.drop("machine_id", "timestamp", series.SLICE_WIDTH_COL).columns
    fact = struct("timestamp", *value_cols)
    return _lookup_facts(
        df, time_col, facts, fact, lambda value: series.cumulative_agg(MAX, value)
    )


def join_future_min(
    df: DataFrame,
    time_col: str,
    facts: DataFrame,
    value: Column,
    strictly: bool = False,
) -> DataFrame:
    """Add ``found``: the minimum value of the machine's facts from the row's time on, or null."""
    return _lookup_facts(
        df,
        time_col,
        facts,
        value,
        lambda x: series.reverse_cumulative_agg(MIN, x, strictly),
    )


def _lookup_facts(
    df: DataFrame,
    time_col: str,
    facts: DataFrame,
    fact: Column,
    window_fn: Callable[[Column], series.SlicedWindowFunction],
) -> DataFrame:
    left = df.select(
        "machine_id", col(time_col).alias("timestamp"), struct("*").alias("row")
    )
    right = facts.select("machine_id", "timestamp", fact.alias("fact"))
    combined = drop_incomplete(left.unionByName(right, allowMissingColumns=True))
    filled = series.apply_window_functions(
        combined, order=["timestamp"], found=window_fn(col("fact"))
    )
    null_key_rows = df.filter(isnull("machine_id") | isnull(time_col))
    joined = filled.filter(isnotnull("row")).select("row.*", "found")
    return joined.unionByName(null_key_rows, allowMissingColumns=True)
