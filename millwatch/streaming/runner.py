"""Helpers for starting streaming queries and restarting them on failure.

Throughout this package, ``every`` is the micro-batch trigger interval. If omitted, the query uses
the ``availableNow`` trigger to process all available data and then stop.
"""

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millwatch.functions.times import MINUTE, SECOND, to_micros
from millwatch.session import create_local_dataframe
from millwatch.sources.tables import MicroBatchId, Table

log = logging.getLogger(__name__)


class LiveTable(NamedTuple):
    """A table and the streaming queries that update it."""

    table: Table
    queries: Sequence[StreamingQuery]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        running = self.queries
        try:
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in running:
                query.stop()

    def result(self) -> DataFrame:
        """Wait for all queries to terminate, then read the table."""
        self.wait()
        return self.table.read()


class ArrivalWatermark:
    """A table-backed watermark tracking the latest arrival time in completed micro-batches."""

    def __init__(self, table: Table):
        self._table = table

    def has_passed(self, batch_id: MicroBatchId) -> bool:
        """Return whether this micro-batch has already been processed."""
        return self._table.holds(batch_id)

    def time(self) -> datetime | None:
        """Return the current watermark, or None if no data has arrived yet."""
        return self._table.read().first()[0] if self._table.exists() else None

    def advance(
        self, timestamp: datetime, batch_id: MicroBatchId | None = None
    ) -> None:
        """Persist the new watermark. Must be the last step of a micro-batch."""
        df = create_local_dataframe(
            self._table.spark, [(timestamp,)], {"arrived_until": "timestamp_ntz"}
        )
        self._table.replace_partitions(df, [""], batch_id)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatchId], None],
    checkpoint: str,
    every: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. The last batch is replayed after a crash."""
    # The query ID is stable across restarts from the same checkpoint, but only known after start.
    stream_id: Future[str] = Future()
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, number: process_batch(
            batch_df, MicroBatchId(stream_id.result(), number)
        )
    )
    query = _start_query(writer, checkpoint, every)
    stream_id.set_result(query.id)
    return query


def run_with_retries(
    run: Callable[[], object],
    max_failures: int = 10,
    first_pause: timedelta = SECOND,
    max_pause: timedelta = 10 * SECOND,
    healthy_after: timedelta = 10 * MINUTE,
) -> None:
    """Call ``run``, retrying streaming query failures with exponential backoff.

    Re-raises after ``max_failures`` consecutive failures. A run that lasts at least
    ``healthy_after`` resets the count.
    """
    failures = 0
    while True:
        start_time = time.monotonic()
        try:
            run()
            return
        except StreamingQueryException as error:
            was_healthy = time.monotonic() - start_time >= healthy_after.total_seconds()
            failures = 1 if was_healthy else failures + 1
            if failures >= max_failures:
                raise
            backoff = min(first_pause * 2 ** (failures - 1), max_pause)
            log.warning("The stream failed and resumes in %s: %.500s", backoff, error)
            log.debug("The whole error", exc_info=error)
            time.sleep(backoff.total_seconds())


def _start_query(
    writer: DataStreamWriter, checkpoint: str, every: timedelta | None
) -> StreamingQuery:
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{to_micros(every)} microseconds")
    return writer.start(checkpointLocation=checkpoint)
