"""Fault injection for testing job recovery on real data."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from millwatch.sources.files import StoragePath
from millwatch.sources.tables import Table
from millwatch.sources.topics import Topic

log = logging.getLogger(__name__)

_INJECTED_FAULT_MESSAGE = "Fault injected by a drill"


class FlakyTopic:
    """A topic whose first ``times`` streams fail on reading a message, simulating a disconnect."""

    def __init__(self, topic: Topic, times: int):
        self._topic, self._remaining = topic, times

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the message stream, injecting a fault if any failures remain."""
        messages, self._remaining = self._topic.stream(spark), self._remaining - 1
        return (
            _inject_task_failure(messages, "value")
            if self._remaining >= 0
            else messages
        )

    def replay(self, spark: SparkSession) -> DataFrame:
        """Return all messages without injecting a fault."""
        return self._topic.replay(spark)


def inject_write_failure(write_fn: Callable[[Table], None], table: Table) -> bool:
    """Run ``write_fn`` on the table with a fault injected into its write tasks, and log the error.

    Returns whether the fault was triggered, which requires at least one row. Any other error is
    re-raised.
    """
    try:
        write_fn(
            _FailingTable(
                table.spark, table.path, table.partition_by, table.file_format
            )
        )
    except (PySparkException, Py4JJavaError) as error:
        if _INJECTED_FAULT_MESSAGE not in str(error):
            raise
        log.warning("Writing %s failed: %s", table.path, _INJECTED_FAULT_MESSAGE)
        return True
    return False


class _FailingTable(Table):
    def _write(
        self, df: DataFrame, output_dir: StoragePath, overwrite_mode: str
    ) -> None:
        # Pre-sort so that the writer skips its own sort and is already running when the fault fires.
        sorted_df = (
            df.sortWithinPartitions(*self.partition_by) if self.partition_by else df
        )
        super()._write(
            _inject_task_failure(sorted_df, df.columns[0]), output_dir, overwrite_mode
        )


def _inject_task_failure(df: DataFrame, column: str) -> DataFrame:
    # The condition is always true, but stops Spark from moving the fault to an earlier stage.
    fault = when(spark_partition_id() >= 0, raise_error(_INJECTED_FAULT_MESSAGE))
    return df.withColumn(column, fault.otherwise(col(column)))
