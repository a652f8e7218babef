"""Bronze ingestion, replay, publishing and data quality queries for the raw message topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwatch.functions.times import DAY, MICROSECOND, SECOND
from millwatch.operators import feed_quality, messages
from millwatch.plans.drills import FlakyTopic
from millwatch.plans.intake import validate_and_route_messages
from millwatch.plans.lake import Lake
from millwatch.plans.playback import StreamReplayer
from millwatch.queries.common import (
    EVENT_FIELDS,
    HOUR_PARTS,
    PARSED_MESSAGES,
    SECOND_DAY,
)
from millwatch.schemas import EVENT_SCHEMA, HOUR_COLUMNS, MESSAGE_KEY
from millwatch.session import new_scratch_path
from millwatch.sources.datasets import Dataset
from millwatch.sources.topics import TextTopic
from millwatch.streaming.bronze import (
    backfill_bronze,
    start_bronze,
    with_starting_offsets,
)
from millwatch.streaming.runner import run_with_retries

FIRST_START = SECOND_DAY - DAY / 2


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages into a new bronze table and return its events."""
    lake = Lake.in_scratch_space(spark)
    start_bronze(lake, Dataset(spark, data_dir).topic()).awaitTermination()
    return lake.bronze.read().select(*EVENT_SCHEMA, *HOUR_COLUMNS)


BRONZE_INGEST_SQL = f"SELECT {EVENT_FIELDS}, {HOUR_PARTS} FROM {PARSED_MESSAGES}"


def bronze_restart(
    spark: SparkSession, data_dir: str, *, stop_at: datetime = SECOND_DAY
) -> DataFrame:
    """Return bronze control totals after two stream restarts, the second with no new messages."""
    lake = Lake.in_scratch_space(spark)
    replayer = StreamReplayer(Dataset(spark, data_dir).messages(), lake.path("topic"))
    replayer.release(until=stop_at - MICROSECOND)
    start_bronze(lake, replayer.topic).awaitTermination()
    replayer.release()
    start_bronze(lake, replayer.topic).awaitTermination()
    start_bronze(lake, replayer.topic).awaitTermination()
    return feed_quality.partition_control_totals(lake.bronze.read())


BRONZE_RESTART_SQL = f"""
SELECT {HOUR_PARTS}, count(*) AS stored_rows, count(DISTINCT event_id) AS distinct_event_ids,
       sum(production_count)::BIGINT AS total_production_count
FROM {PARSED_MESSAGES} GROUP BY ALL"""


def source_resilience(
    spark: SparkSession, data_dir: str, *, start_at: datetime = FIRST_START
) -> DataFrame:
    """Ingest from the latest offsets, tolerating a connection failure and missing offsets.

    Returns the bronze table's offset coverage for each topic partition.
    """
    lake = Lake.in_scratch_space(spark)
    replayer = StreamReplayer(Dataset(spark, data_dir).messages(), lake.path("topic"))
    replayer.release_offsets(until=start_at)
    topic = FlakyTopic(with_starting_offsets(lake, replayer.topic), times=1)
    replayer.release()
    run_with_retries(
        lambda: start_bronze(lake, topic).awaitTermination(), first_pause=SECOND / 10
    )
    return feed_quality.offset_coverage(lake.bronze.read())


def _is_offset_available_sql(at: datetime) -> str:
    """Build a SQL predicate for whether a message's partition had reached its offset by ``at``."""
    return f"""coalesce(topic_offset <= max(topic_offset) FILTER (broker_time <= '{at}')
                                        OVER (PARTITION BY topic_partition), false)"""


SOURCE_RESILIENCE_SQL = f"""
SELECT topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       count(*) AS stored_messages, coalesce(sum(step - 1), 0)::BIGINT AS lost_messages
FROM (SELECT *, topic_offset - lag(topic_offset) OVER (
                    PARTITION BY topic_partition ORDER BY topic_offset) AS step
      FROM (FROM machine_messages QUALIFY NOT {_is_offset_available_sql(FIRST_START)}))
GROUP BY ALL"""


def bronze_live_then_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    start_at: datetime = FIRST_START,
    stop_at: datetime = SECOND_DAY,
) -> DataFrame:
    """Return bronze after starting at the latest offsets, restarting and backfilling the rest."""
    lake = Lake.in_scratch_space(spark)
    replayer = StreamReplayer(Dataset(spark, data_dir).messages(), lake.path("topic"))
    replayer.release_offsets(until=start_at)
    topic = with_starting_offsets(lake, replayer.topic)
    replayer.release_offsets(until=stop_at)
    start_bronze(lake, topic, load_no=1).awaitTermination()
    replayer.release()
    topic = with_starting_offsets(lake, replayer.topic)
    start_bronze(lake, topic, load_no=2).awaitTermination()
    backfill_bronze(lake, topic, load_no=3)
    return lake.bronze.read().select(*MESSAGE_KEY, "load_no", *EVENT_SCHEMA)


BRONZE_LIVE_THEN_BACKFILL_SQL = f"""
SELECT topic_partition, topic_offset,
       CASE WHEN {_is_offset_available_sql(FIRST_START)} THEN 3
            WHEN {_is_offset_available_sql(SECOND_DAY)} THEN 1 ELSE 2 END AS load_no, {EVENT_FIELDS}
FROM {PARSED_MESSAGES}"""


def replay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full topic without a checkpoint and return parsed events with their offsets."""
    return messages.parse_messages(Dataset(spark, data_dir).spread_messages()).drop(
        "value"
    )


REPLAY_EVENTS_SQL = f"""
SELECT topic_partition, topic_offset, broker_time, {EVENT_FIELDS} FROM {PARSED_MESSAGES}"""


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all deliveries to a file-based topic and return the payloads and decoded fields."""
    topic = TextTopic(new_scratch_path(spark, "topic"))
    topic.publish(messages.encode_events(Dataset(spark, data_dir).deliveries()))
    published = messages.decode_payloads(topic.replay(spark))
    return published.select(col("value").cast("string"), *EVENT_SCHEMA)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and route messages, then return the quarantined ones with their rejection reason."""
    data = Dataset(spark, data_dir)
    lake = Lake.in_scratch_space(spark)
    validate_and_route_messages(
        data.spread_messages(), lake.screened_events, lake.quarantine
    )
    payload_size = messages.value_bytes().alias("value_bytes")
    return lake.quarantine.read().select(*MESSAGE_KEY, "reason", payload_size)


MESSAGE_QUARANTINE_SQL = f"""
SELECT topic_partition, topic_offset,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN NOT is_utf8 THEN 'not_utf8'
            WHEN body IS NULL THEN 'not_json_object'
            WHEN machine_id IS NULL THEN 'no_machine_id'
            WHEN timestamp IS NULL THEN 'bad_timestamp'
            WHEN (body ->> 'temperature') IS NOT NULL AND temperature IS NULL
              OR (body ->> 'vibration') IS NOT NULL AND vibration IS NULL
              OR (body ->> 'energy_kw') IS NOT NULL AND energy_kw IS NULL
              OR (body ->> 'production_count') IS NOT NULL AND production_count IS NULL
            THEN 'bad_measure' END AS reason,
       coalesce(octet_length(value), 0)::INT AS value_bytes
FROM {PARSED_MESSAGES} WHERE reason IS NOT NULL"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and their JSON types, including fields that ingestion ignores."""
    return messages.payload_field_census(Dataset(spark, data_dir).spread_messages())


PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH fields AS (
    SELECT broker_time, field.key AS field_name, field.type
    FROM {PARSED_MESSAGES}, json_each(body) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY topic_partition, topic_offset, field.key))
SELECT field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       field_name IN {tuple(EVENT_SCHEMA)} AS in_schema
FROM fields GROUP BY ALL"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges in each topic partition."""
    return feed_quality.topic_offset_gaps(Dataset(spark, data_dir).messages())


TOPIC_OFFSET_GAPS_SQL = """
SELECT topic_partition, lag(topic_offset) OVER w + 1 AS first_missing,
       topic_offset - 1 AS last_missing, topic_offset - first_missing AS missing_messages,
       lag(broker_time) OVER w AS time_before, broker_time AS time_after
FROM machine_messages WINDOW w AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing_messages > 0"""
