"""Machine catalogue history (SCD Type 2) and point-in-time joins of readings to their limits."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from millwatch.functions.folds import SUM
from millwatch.functions.times import to_time_column
from millwatch.operators import series
from millwatch.operators.as_of import join_as_of
from millwatch.operators.readings import classify_status
from millwatch.schemas import MACHINE_SCHEMA, STATUS_SENSORS
from millwatch.session import materialized

_ATTRIBUTES = [name for name in MACHINE_SCHEMA if name != "machine_id"]


def get_dated_revisions(revisions: DataFrame, effective_dates: DataFrame) -> DataFrame:
    """Return the revision with the highest ``line_no`` per machine and non-null ``valid_from``."""
    return (
        revisions.join(effective_dates.dropna(subset="valid_from"), "line_no")
        .groupBy("machine_id", "valid_from")
        .agg(F.max(struct("line_no", *_ATTRIBUTES)).alias("last"))
        .select("machine_id", "valid_from", "last.*")
    )


def build_catalogue_history(machines: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one numbered version per change, for ``[valid_from, valid_to)``.

    A machine's initial version has a null ``valid_from``, and its current one a null ``valid_to``.
    """
    entries = _entries(machines, revisions)
    order_cols = ("timestamp", "valid_from")
    lagged_df = series.apply_window_functions(
        entries, order=order_cols, before=series.lag_row(*_ATTRIBUTES)
    )
    versions = series.apply_window_functions(
        lagged_df.filter(~col("before").eqNullSafe(struct(*_ATTRIBUTES))),
        order=order_cols,
        version_no=series.cumulative_agg(SUM, lit(1)),
        next=series.lead_row("valid_from"),
    )
    validity_cols = "valid_from", col("next.valid_from").alias("valid_to")
    return versions.select(
        "machine_id", col("version_no").cast("int"), *validity_cols, *_ATTRIBUTES
    )


def join_limits_as_of(
    readings: DataFrame, machines: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Add the status limits as of each reading's timestamp, their ``line_no`` and the status.

    Before its first revision, a machine uses the limits from ``machines`` with a null ``line_no``.
    Readings with a null timestamp get null limits.
    """
    limit_cols = ["line_no", *(f"max_{sensor}" for sensor in STATUS_SENSORS)]
    entries = _entries(machines, revisions).select(
        "machine_id", "timestamp", *limit_cols
    )
    joined_df = join_as_of(readings, "timestamp", entries)
    return classify_status(
        joined_df.select(*readings.columns, *(f"found.{name}" for name in limit_cols))
    )


def _entries(machines: DataFrame, revisions: DataFrame) -> DataFrame:
    """Union the initial catalogue with its revisions, adding each row's effective ``timestamp``."""
    entries = machines.unionByName(revisions, allowMissingColumns=True)
    effective_from = coalesce("valid_from", to_time_column(datetime.min))
    return materialized(entries.withColumn("timestamp", effective_from))
