"""Compact the small files produced by streaming appends into fewer, larger files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    monotonically_increasing_id,
    pmod,
)

from millwatch.session import create_local_dataframe
from millwatch.sources.tables import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def get_partition_file_stats(table: Table, since: datetime | None = None) -> DataFrame:
    """Return the count and total size of non-empty files per partition. Reads no data columns."""
    return (
        table.read(since)
        .select(*table.partition_by, "_metadata.file_name", "_metadata.file_size")
        .distinct()
        .groupBy(*table.partition_by)
        .agg(count("*").alias("files"), F.sum("file_size").alias("bytes"))
    )


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES, since: datetime | None = None
) -> list[str]:
    """Compact partitions whose files average under half the target size, and return their names.

    The threshold avoids rewriting a large partition for a few late rows. Like all table writes,
    this is safe to retry after an interruption, but no other process may write concurrently.
    """
    target_file_count = ceil(col("bytes") / target_bytes)
    has_small_files = col("bytes") / col("files") < target_bytes / 2
    with table.writer_turn:
        table.recover()
        fragmented_df = get_partition_file_stats(table, since).filter(
            has_small_files & (col("files") > target_file_count)
        )
        file_counts = dict(
            fragmented_df.select(table.partition_name(), target_file_count).collect()
        )
        if file_counts:
            repartitioned_df = _repartition_by_file_counts(table, file_counts)
            table.replace_partitions(
                repartitioned_df, list(file_counts), keep_layout=True
            )
    return sorted(file_counts)


def _repartition_by_file_counts(table: Table, file_counts: dict[str, int]) -> DataFrame:
    layout, total_files = [], 0
    for partition_name, num_files in file_counts.items():
        layout.append((partition_name, total_files, num_files))
        total_files += num_files
    # At most one row per calendar hour, so this is safe to broadcast.
    layout_df = create_local_dataframe(
        table.spark,
        layout,
        {"_partition": "string", "_first_file": "int", "_files": "int"},
    )

    # Hash on row position rather than content so that even identical rows spread across files.
    position_hash = F.hash("_metadata.file_name", monotonically_increasing_id())
    existing_df = table.read_partitions(list(file_counts))
    return (
        existing_df.withColumns(
            {"_partition": table.partition_name(), "_position": position_hash}
        )
        .join(broadcast(layout_df), "_partition")
        .repartitionById(total_files, col("_first_file") + pmod("_position", "_files"))
        .select(*existing_df.columns)
    )
