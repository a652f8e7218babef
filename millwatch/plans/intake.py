"""Ingestion validation: invalid messages and catalogue lines are quarantined with a reason."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, max_by, struct, when

from millwatch.functions.times import to_time_column
from millwatch.operators.cleaning import with_time_parts
from millwatch.operators.messages import validate_messages
from millwatch.operators.readings import with_event_types
from millwatch.plans.lake import Lake
from millwatch.schemas import (
    EVENT_SCHEMA,
    MACHINE_SCHEMA,
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    PLANT_LOG_SCHEMAS,
)
from millwatch.session import cached, materialized
from millwatch.sources.catalogue import validate_catalogue_lines
from millwatch.sources.tables import Table


def validate_and_route_messages(
    messages: DataFrame, accepted_table: Table, quarantine_table: Table
) -> None:
    """Validate messages and overwrite both tables, routing each message to exactly one.

    Valid messages are stored as parsed events, invalid ones with their raw bytes and a reason.
    """
    is_valid = col("reason").isNull()
    validated_df = validate_messages(messages).withColumn(
        "value", when(~is_valid, col("value"))
    )
    with cached(validated_df):
        quarantine_table.overwrite(
            validated_df.filter(~is_valid).select(*MESSAGE_SCHEMA, "reason")
        )
        accepted_table.overwrite(
            with_time_parts(
                validated_df.filter(is_valid).select(*MESSAGE_KEY, *EVENT_SCHEMA)
            )
        )


def import_events(events: DataFrame, bronze: Table, at: datetime) -> None:
    """Append external events, e.g. from another system's table, with ingestion time ``at``."""
    typed_df = with_event_types(events.select(*EVENT_SCHEMA))
    bronze.append(
        with_time_parts(typed_df.withColumn("ingested_at", to_time_column(at)))
    )


def upsert_plant_log(entries: DataFrame, lake: Lake, log_name: str) -> None:
    """Upsert entries into one of the logs in ``PLANT_LOG_SCHEMAS``.

    The schema's first column is the key and must be unique within ``entries``.
    """
    typed_df = entries.select(
        *(col(name).cast(dtype) for name, dtype in PLANT_LOG_SCHEMAS[log_name].items())
    )
    lake.logs[log_name].upsert(typed_df, typed_df.columns[:1])


def validate_and_route_catalogue_lines(
    lines: DataFrame, rejected_table: Table
) -> DataFrame:
    """Return the valid lines as typed rows and overwrite ``rejected_table`` with the rest."""
    validated_df = materialized(validate_catalogue_lines(lines))
    rejected_table.overwrite(
        validated_df.filter(isnotnull("reason")).select(*lines.columns, "reason")
    )
    return validated_df.filter(isnull("reason")).select(
        "line_no", "file_name", *MACHINE_SCHEMA
    )


def apply_catalogue_revisions(revisions: DataFrame, catalogue: Table) -> DataFrame:
    """Upsert each machine's latest revision, by ``line_no``, into the catalogue table.

    Returns the catalogue with each machine's ``outcome``: inserted, updated or unchanged.
    """
    machine_struct = struct(*MACHINE_SCHEMA)
    catalogue.create(revisions.select(*MACHINE_SCHEMA).schema)
    existing_df = catalogue.read().select("machine_id", machine_struct.alias("stored"))
    outcome = when(isnull("stored"), "inserted").otherwise("updated")
    changes_df = materialized(
        revisions.groupBy("machine_id")
        .agg(max_by(machine_struct, "line_no").alias("revised"))
        .join(existing_df, "machine_id", "left")
        .filter(~col("revised").eqNullSafe(col("stored")))
        .select("revised.*", outcome.alias("outcome"))
    )
    catalogue.upsert(changes_df.drop("outcome"), ["machine_id"])
    outcomes_df = changes_df.select("machine_id", "outcome")
    return (
        catalogue.read()
        .join(outcomes_df, "machine_id", "left")
        .fillna({"outcome": "unchanged"})
    )
