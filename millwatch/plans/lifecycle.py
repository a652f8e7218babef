"""Data lifecycle jobs: archiving expired rows and migrating tables to another format."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, xxhash64

from millwatch.functions.times import to_time_column
from millwatch.plans.lake import Lake
from millwatch.sources.tables import Table


class MigrationError(RuntimeError):
    """Raised when a converted table's rows do not match the source."""


def expire(bronze: Table, archive: Table, cutoff: datetime) -> list[str]:
    """Archive rows with event and ingestion times before ``cutoff`` and return their partitions.

    Rows with a null timestamp expire by ingestion time alone. Rows ingested at or after the cutoff
    stay in bronze regardless of event time. The archive is written first and receives only the
    rows it is missing, so an interrupted run can be retried without data loss or duplicates.
    """
    is_expired = greatest("ingested_at", "timestamp") < to_time_column(cutoff)
    is_expired = is_expired & col("ingested_at").isNotNull()
    with bronze.writer_turn:
        bronze.recover()
        ingested_before = bronze.read().filter(
            col("ingested_at") < to_time_column(cutoff)
        )
        hours = bronze.partitions_of(ingested_before.filter(is_expired))
        rows = bronze.read_partitions(hours)
        archive.create(rows.schema)
        if hours:
            archived = rows.limit(0).unionByName(archive.read_partitions(hours), True)
            archive.append(
                rows.filter(is_expired).exceptAll(archived.select(*rows.columns))
            )
            bronze.replace_partitions(rows.filter(~is_expired), hours)
    return hours


def migrate(source: Lake, target: Lake) -> None:
    """Copy any existing bronze, silver, gold and catalogue tables, leaving the source unchanged.

    Checkpoints are not copied, so start ingestion on the new lake from the latest offsets.
    """
    for name in ("bronze", "silver", "gold", "catalogue"):
        if getattr(source, name).exists():
            convert(getattr(source, name), getattr(target, name))


def convert(source: Table, target: Table) -> None:
    """Overwrite ``target`` with the rows of ``source`` and verify that their checksums match."""
    if source.path == target.path:
        raise ValueError(f"{source.path} cannot be converted in place")
    target.copy_from(source)
    if _checksum(target.read()) != _checksum(source.read()):
        raise MigrationError(f"{target.path} does not hold the rows of {source.path}")


def _checksum(df: DataFrame) -> tuple:
    """Return the row count and the sum of row hashes, without shuffling the rows."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first())
