"""Replay a recorded topic in batches to simulate scheduled runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from millwatch.functions.times import to_time_column
from millwatch.sources.tables import Table
from millwatch.sources.topics import (
    ArchiveTopic,
    get_latest_offsets,
    is_at_or_before_offsets,
)


class StreamReplayer:
    """Replays recorded rows unchanged, by arrival time, into a new folder readable as ``topic``."""

    def __init__(
        self, recorded: DataFrame, path: str, arrival_col: str = "broker_time"
    ):
        self.topic = ArchiveTopic(path)
        self._recorded = recorded
        self._arrival = arrival_col
        self._released = Table(recorded.sparkSession, path, partition_by=())
        self._is_released = lit(False)

    def release(self, until: datetime = datetime.max) -> None:
        """Publish the rows that arrived at or before ``until``, or all rows by default."""
        self._release(col(self._arrival) <= to_time_column(until))

    def release_offsets(self, until: datetime) -> None:
        """Publish each topic partition up to its latest offset as of ``until``."""
        arrived = self._recorded.filter(col(self._arrival) <= to_time_column(until))
        self._release(
            is_at_or_before_offsets(dict(get_latest_offsets(arrived).collect()))
        )

    def _release(self, is_due: Column) -> None:
        self._released.append(self._recorded.filter(is_due & ~self._is_released))
        self._is_released = is_due
