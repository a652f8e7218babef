"""Helpers for building test rows and DataFrames and collecting results."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millwatch.schemas import DELIVERED_EVENT_SCHEMA, MACHINE_SCHEMA, MESSAGE_SCHEMA
from millwatch.session import create_local_dataframe

MIDNIGHT = datetime(2026, 1, 1)


def at(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after 2026-01-01 00:00."""
    return MIDNIGHT + timedelta(minutes=minutes)


def make_event(
    event_id: str | None, minutes: float | None, machine_id: str | None = "A", **fields
):
    """Build a default event with no ingestion delay, applying any field overrides."""
    defaults = {
        "event_id": event_id,
        "machine_id": machine_id,
        "timestamp": None if minutes is None else at(minutes),
        "temperature": 60.0,
        "vibration": 2.0,
        "energy_kw": 4.0,
        "status": "OK",
        "production_count": 1,
        "ingested_at": at(minutes or 0),
    }
    return defaults | fields


def machine(machine_id: str, **fields) -> dict:
    """Build a default machine catalogue row, applying any field overrides."""
    limits = {"max_temperature": 100.0, "max_vibration": 4.0, "max_energy_kw": 8.0}
    defaults = {"machine_id": machine_id, "type": "lathe", "location": "hall", **limits}
    return dict.fromkeys(MACHINE_SCHEMA) | defaults | fields


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: dict[str, str]
) -> DataFrame:
    """Create a DataFrame with the given schema, filling missing fields with null."""
    return create_local_dataframe(
        spark, (tuple(map(row.get, schema)) for row in rows), schema
    )


def make_events_df(spark: SparkSession, *rows: dict, **extra_columns: str) -> DataFrame:
    """Create an events DataFrame, extending the schema with any extra columns."""
    return make_df(spark, rows, DELIVERED_EVENT_SCHEMA | extra_columns)


def make_machines_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a machine catalogue DataFrame."""
    return make_df(spark, rows, MACHINE_SCHEMA)


def make_messages_df(
    spark: SparkSession, values: Iterable[bytes | str | None], first: int = 0
):
    """Create a DataFrame of messages in one topic partition at consecutive offsets from `first`."""
    encoded = (value.encode() if isinstance(value, str) else value for value in values)
    rows = ((0, offset, MIDNIGHT, value) for offset, value in enumerate(encoded, first))
    return create_local_dataframe(spark, rows, MESSAGE_SCHEMA)


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect one column as values or several as tuples, sorted with nulls first."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows
