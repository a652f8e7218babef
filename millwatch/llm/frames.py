"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    to_json,
)

from millwatch.session import QUERY_SETTINGS, set_defaults

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Config key for the operators' broadcast threshold; set it to 0 to use shuffle joins instead.
MAX_BROADCAST_ENTRIES = "spark.millwatch.maxBroadcastEntries"
DEFAULT_MAX_BROADCAST_ENTRIES = 2_000_000

# With Spark's default limit, one batch of long documents can exhaust a Python worker's memory.
_SESSION_SETTINGS = QUERY_SETTINGS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)
}


def prepare_input(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Apply the required session defaults and select an operator's input columns.

    All other columns are dropped to avoid name collisions.
    """
    set_defaults(df.sparkSession, _SESSION_SETTINGS)
    return df.select(*columns)


def prepare_keyed_input(df: DataFrame, key: str, *columns: str | Column) -> DataFrame:
    """Like :func:`prepare_input`, but cast ``key`` to long and apply :func:`deduplicate_by_id`."""
    selected_df = prepare_input(df, col(key).cast("long").alias(key), *columns)
    return deduplicate_by_id(selected_df, key, selected_df.columns[1:])


def deduplicate_by_id(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Drop rows with a null id and keep the row that sorts last by ``order_by`` for each id.

    Nulls sort first, and the remaining columns break ties. Only the ids are shuffled unless there
    are duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if df.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return df
    sort_key = struct(struct(*order_by), to_json(struct("*")))
    return (
        df.groupBy(key).agg(max_by(struct("*"), sort_key).alias("row")).select("row.*")
    )


def broadcast_if_small(df: DataFrame, entries: Column | int = 1) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ENTRIES`` entries.

    Each entry is assumed to hold only a few numbers. Broadcasting avoids shuffling document text
    in a join; larger tables fall back to a shuffle.
    """
    limit = df.sparkSession.conf.get(
        MAX_BROADCAST_ENTRIES, str(DEFAULT_MAX_BROADCAST_ENTRIES)
    )
    total_entries = df.agg(F.sum(lit(entries))).first()[0] or 0
    return broadcast(df) if total_entries <= int(limit) else df


def extract_words(text: str | Column) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def with_offsets(
    df: DataFrame, size_col: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``offset``, the sum of ``size_col`` over preceding rows in the same ``within`` group.

    The first ``order_by`` column must be non-null and splits each group into buckets. Buckets are
    summed in parallel and only their totals go to a single task, so a group may span the whole table.
    """
    bucket_key = struct(*within, order_by[0])
    bucket_totals = df.groupBy(bucket_key.alias("piece")).agg(
        F.sum(size_col).alias("total")
    )
    partition_cols = [col("piece")[name] for name in within] or [lit(0)]
    bucket_offset = _exclusive_prefix_sum(
        "total", Window.partitionBy(*partition_cols).orderBy("piece")
    )
    row_offset = _exclusive_prefix_sum(
        size_col, Window.partitionBy("piece").orderBy(*order_by)
    )
    return (
        df.withColumn("piece", bucket_key)
        .withColumn("inside", row_offset)
        .join(bucket_totals.select("piece", bucket_offset.alias("outside")), "piece")
        .select(*df.columns, (col("outside") + col("inside")).alias("offset"))
    )


def _exclusive_prefix_sum(column: str, window: Window) -> Column:
    running_total = F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running_total - col(column)
