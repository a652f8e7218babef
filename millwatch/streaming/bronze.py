"""Bronze ingestion: one row per message, including malformed, late and duplicate messages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from millwatch.operators.cleaning import with_time_parts
from millwatch.operators.messages import to_deliveries
from millwatch.plans.compaction import compact
from millwatch.plans.lake import Lake
from millwatch.session import spread
from millwatch.sources.files import StoragePath
from millwatch.sources.tables import MicroBatchId
from millwatch.sources.topics import Topic, OffsetFilteredTopic, get_latest_offsets
from millwatch.streaming.runner import for_each_batch

_STREAM_NAME = "machine_events"


def start_bronze(
    lake: Lake,
    topic: Topic,
    every: timedelta | None = None,
    compact_after: int | None = None,
    load_no: int | None = None,
) -> StreamingQuery:
    """Append the topic's messages to bronze exactly once, partitioned by event hour.

    Spark's file sink is not used because its metadata log prevents compacting the output files.
    ``compact_after`` sets the number of micro-batches between compactions.
    ``load_no``, if given, is stored with each row to identify the run that ingested it.
    """

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        _append_idempotently(lake, batch_df, batch_id, load_no)
        if compact_after and (batch_id.number + 1) % compact_after == 0:
            compact(lake.bronze)

    return for_each_batch(
        topic.stream(lake.spark), process_batch, lake.checkpoint(_STREAM_NAME), every
    )


def with_starting_offsets(
    lake: Lake, topic: Topic, from_latest: bool = True
) -> OffsetFilteredTopic:
    """Filter the topic to start where this lake's ingestion began (latest or earliest offsets).

    The first call resolves and persists the offsets; later calls reuse them.
    """
    offsets_table = lake.table("bronze/starting_offsets", partition_by=())
    if not offsets_table.exists():
        has_checkpoint = StoragePath(lake.spark, lake.checkpoint(_STREAM_NAME)).exists()
        skipped = topic.replay(lake.spark).filter(
            lit(from_latest and not has_checkpoint)
        )
        offsets_table.overwrite(get_latest_offsets(skipped))
    return OffsetFilteredTopic(topic, dict(offsets_table.read().dropna().collect()))


def backfill_bronze(
    lake: Lake, topic: OffsetFilteredTopic, load_no: int | None = None
) -> None:
    """Idempotently append messages skipped when ingestion began, leaving its checkpoint intact."""
    _append_idempotently(
        lake, topic.skipped(lake.spark), MicroBatchId("backfill", 0), load_no
    )


def _append_idempotently(
    lake: Lake, messages: DataFrame, batch_id: MicroBatchId, load_no: int | None
) -> None:
    with lake.bronze.writer_turn:
        if not lake.bronze.holds(batch_id):
            df = with_time_parts(to_deliveries(spread(messages)))
            bronze_df = (
                df if load_no is None else df.withColumn("load_no", lit(load_no))
            )
            lake.bronze.append(bronze_df, batch_id)
