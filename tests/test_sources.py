"""Tests for topics and the session's shared directory. No test connects to a broker."""

from datetime import UTC, datetime
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from millwatch import session
from millwatch.operators.messages import encode_events, to_deliveries
from millwatch.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from millwatch.sources.topics import KafkaTopic, TextTopic
from tests.comparing import assert_same_table
from tests.rows import make_event, make_events_df, collect_sorted, make_messages_df

# Placeholder address; no connection is ever opened.
BROKER = "broker.invalid:9092"


@pytest.fixture
def kafka_records(spark):
    """Return a single-row DataFrame that mimics the output of Spark's Kafka connector."""
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    sent_at = datetime(2026, 3, 8, 2, 30, tzinfo=UTC)
    return spark.createDataFrame([(None, b"{}", 2, 41, sent_at)], schema)


def test_kafka_stream_starts_at_latest_offset_and_tolerates_outages(
    spark, kafka_records
):
    with patch.object(
        DataStreamReader, "load", return_value=kafka_records
    ) as mock_load:
        messages_df = KafkaTopic(BROKER).stream(spark)
    assert collect_sorted(messages_df, *MESSAGE_SCHEMA) == [
        (2, 41, datetime(2026, 3, 8, 2, 30), b"{}")
    ]
    options = mock_load.call_args.kwargs
    assert (options["subscribe"], options["startingOffsets"]) == (
        "machine_events",
        "latest",
    )
    assert (options["failOnDataLoss"], options["kafka.request.timeout.ms"]) == (
        "false",
        "60000",
    )
    assert int(options["minPartitions"]) == spark.sparkContext.defaultParallelism


def test_kafka_replay_starts_at_earliest_offset_and_applies_option_overrides(
    spark, kafka_records
):
    with patch.object(DataFrameReader, "load", return_value=kafka_records) as mock_load:
        KafkaTopic(BROKER, options={"failOnDataLoss": "true"}).replay(spark)
    options = mock_load.call_args.kwargs
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "true",
    )


def test_messages_are_published_to_configured_kafka_topic(spark):
    with patch.object(DataFrameWriter, "save") as mock_save:
        KafkaTopic(BROKER, "corrections").publish(make_messages_df(spark, ["{}"]))
    assert mock_save.call_args.kwargs == {
        "kafka.bootstrap.servers": BROKER,
        "topic": "corrections",
    }


def test_text_topic_publish_appends_to_existing_messages(spark, tmp_path):
    topic = TextTopic(str(tmp_path / "topic"))
    events_df = make_events_df(spark, make_event("a\r\nb ", 0))
    for _ in range(2):
        topic.publish(encode_events(events_df))
    replayed_df = to_deliveries(topic.replay(spark))
    assert_same_table(
        replayed_df.select(*EVENT_SCHEMA),
        events_df.union(events_df).select(*EVENT_SCHEMA),
    )


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    materialized_df = session.materialized(spark.range(3))
    assert collect_sorted(materialized_df, "id") == [0, 1, 2]
    assert all(
        spark.conf.get(session.CHECKPOINT_DIR_KEY) in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.invalid:7077", "k8s://api.invalid"]
)
def test_cluster_session_never_falls_back_to_local_dir(master):
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(mock_spark)


def test_defaults_do_not_override_explicit_config(spark, configure):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.set_defaults(spark)
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
