"""Message topics backed by Kafka or by files.

Every topic yields the same four columns: ``topic_partition``, ``topic_offset``, ``broker_time``
and ``value``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit

from millwatch.functions.times import from_zoned_timestamp
from millwatch.schemas import MESSAGE_SCHEMA, to_ddl

DEFAULT_TOPIC = "machine_events"

# Consumer settings that let a stream tolerate broker outages and expired offsets.
RESILIENT_CONSUMER_OPTIONS = {
    "kafka.request.timeout.ms": "60000",
    "kafka.reconnect.backoff.ms": "1000",
    "kafka.reconnect.backoff.max.ms": "10000",
    "kafka.retry.backoff.ms": "500",
    "failOnDataLoss": "false",
}


class Topic(Protocol):
    """A source of messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a stream."""

    def replay(self, spark: SparkSession) -> DataFrame:
        """Batch-read all messages from earliest to latest, without a checkpoint."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    A stream without a checkpoint starts at the latest offset. Offset ranges are split across all
    cores regardless of the topic's partition count, so payloads are parsed in parallel without a
    shuffle. ``options`` are passed to the connector and override the defaults.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a stream."""
        reader = spark.readStream.format("kafka")
        return from_kafka_records(reader.load(**self.consumer_options(spark, "latest")))

    def replay(self, spark: SparkSession) -> DataFrame:
        """Batch-read all messages still retained by the broker."""
        reader = spark.read.format("kafka")
        return from_kafka_records(
            reader.load(**self.consumer_options(spark, "earliest"))
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish values without keys so that a busy machine does not create a hot partition."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages.select("value").write.format("kafka").save(**options)

    def consumer_options(
        self, spark: SparkSession, starting_offsets: str
    ) -> dict[str, str]:
        """Build the connector options for reading from the ``earliest`` or ``latest`` offset."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **RESILIENT_CONSUMER_OPTIONS,
            **self.options,
        }


@dataclass(frozen=True)
class TextTopic:
    """A directory of text files with one message per line.

    Partition and offset are null, and the file's modification time is used as the broker time.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from existing and newly added files."""
        return self._as_messages(
            spark.readStream.options(**self.options).text(self.path)
        )

    def replay(self, spark: SparkSession) -> DataFrame:
        """Batch-read messages from all existing files."""
        return self._as_messages(spark.read.options(**self.options).text(self.path))

    def publish(self, messages: DataFrame) -> None:
        """Append the values as new files. Values must not contain line breaks."""
        messages.select(col("value").cast("string")).write.mode("append").text(
            self.path
        )

    @staticmethod
    def _as_messages(lines: DataFrame) -> DataFrame:
        return lines.select(
            lit(None).cast("bigint").alias("topic_partition"),
            lit(None).cast("bigint").alias("topic_offset"),
            from_zoned_timestamp("_metadata.file_modification_time").alias(
                "broker_time"
            ),
            col("value").cast("binary"),
        )


@dataclass(frozen=True)
class ArchiveTopic:
    """A topic archived as Parquet, with each message's partition, offset and broker time."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from existing and newly added files."""
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.options)

    def replay(self, spark: SparkSession) -> DataFrame:
        """Batch-read all archived messages."""
        return (
            spark.read.schema(to_ddl(MESSAGE_SCHEMA))
            .options(**self.options)
            .parquet(self.path)
        )

    def record(self, messages: DataFrame) -> None:
        """Append messages read from another topic to the archive."""
        messages.select(*MESSAGE_SCHEMA).write.parquet(self.path, mode="append")


@dataclass(frozen=True)
class OffsetFilteredTopic:
    """A topic filtered to messages after per-partition offsets.

    Partitions without an entry in ``offsets`` are read in full.
    """

    whole: Topic
    offsets: Mapping[int, int]

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the messages after the offsets."""
        return self.whole.stream(spark).filter(~is_at_or_before_offsets(self.offsets))

    def replay(self, spark: SparkSession) -> DataFrame:
        """Batch-read all available messages after the offsets."""
        return self.whole.replay(spark).filter(~is_at_or_before_offsets(self.offsets))

    def skipped(self, spark: SparkSession) -> DataFrame:
        """Batch-read the messages up to and including the offsets."""
        return self.whole.replay(spark).filter(is_at_or_before_offsets(self.offsets))


def get_latest_offsets(messages: DataFrame) -> DataFrame:
    """Return the maximum offset for each topic partition."""
    return messages.groupBy("topic_partition").agg(
        F.max("topic_offset").alias("topic_offset")
    )


def is_at_or_before_offsets(offsets: Mapping[int, int]) -> Column:
    """Return a non-null predicate matching messages at or before their partition's given offset."""
    if not offsets:
        return lit(False)
    offset_map = create_map(
        *(lit(x).cast("bigint") for entry in offsets.items() for x in entry)
    )
    return coalesce(
        col("topic_offset") <= offset_map[col("topic_partition")], lit(False)
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka connector to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        from_zoned_timestamp("timestamp").alias("broker_time"),
        "value",
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: dict[str, str], options: Mapping[str, str]
) -> DataFrame:
    """Stream a single Parquet file, or a directory including newly added files."""
    # The file source only accepts a single file via a glob, so wrap the name in braces.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(to_ddl(schema)).options(**options)
    return reader.parquet(f"{parent}{separator}{{{name}}}")
