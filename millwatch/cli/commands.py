"""Subcommand handlers. Each handler's docstring is used at runtime as its CLI help text."""

from argparse import Namespace
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millwatch.models import failures
from millwatch.operators.cleaning import filter_arrived_by
from millwatch.operators.messages import encode_events, to_deliveries
from millwatch.operators.readings import logger_readings_to_events, with_event_types
from millwatch.plans import compaction, end_to_end, intake, layers, lifecycle, reports
from millwatch.plans.lake import Lake
from millwatch.queries.registry import QUERIES
from millwatch.session import spread, working_tables
from millwatch.sources import catalogue
from millwatch.sources.tables import Table
from millwatch.sources.topics import ArchiveTopic, KafkaTopic, TextTopic, Topic
from millwatch.streaming import alerts, events, kpis, sessions
from millwatch.streaming.bronze import (
    backfill_bronze,
    start_bronze,
    with_starting_offsets,
)
from millwatch.streaming.runner import LiveTable, run_with_retries

RISK_MODEL = "models/failure_risk"
LIFETIME_MODEL = "models/time_to_failure"

_TRAINERS = {
    RISK_MODEL: failures.train_risk_model,
    LIFETIME_MODEL: failures.train_lifetime_model,
}
_PLAIN_LIVE_TABLES = {
    job.__name__: job
    for job in (
        events.machine_state,
        events.unique_readings,
        events.newest_events,
        kpis.current_hours,
        kpis.closed_hours,
        alerts.escalations,
        sessions.activity_sessions,
        sessions.silent_machines,
    )
}
_CATALOGUE_LIVE_TABLES = {
    job.__name__: job for job in (kpis.location_health, alerts.limit_alerts)
}
LIVE_TABLES = (
    *_PLAIN_LIVE_TABLES,
    *_CATALOGUE_LIVE_TABLES,
    alerts.risk_warnings.__name__,
)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Stream messages into bronze, resuming after failures."""
    lake, topic, from_latest = (
        _open_lake(spark, options),
        _topic(options),
        options.start == "newest",
    )
    if not options.kafka:
        topic = with_starting_offsets(lake, topic, from_latest)
    elif not from_latest:
        topic = replace(topic, options={"startingOffsets": "earliest", **topic.options})
    run_with_retries(
        lambda: start_bronze(
            lake, topic, options.every, options.compact_after
        ).awaitTermination()
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Append the archived messages that ingest skipped at its first start."""
    lake = _open_lake(spark, options)
    backfill_bronze(lake, with_starting_offsets(lake, ArchiveTopic(options.archive)))


def silver(spark: SparkSession, options: Namespace) -> None:
    """Clean recent bronze rows and merge them into silver."""
    lake = _open_lake(spark, options)
    machines_df = lake.catalogue.read() if options.enrich else None
    if options.rebuild:
        bronze_df = filter_arrived_by(lake.bronze.read(), options.at)
        layers.rebuild_silver(bronze_df, lake.silver, options.at, machines_df)
    else:
        layers.refresh_silver(
            lake.bronze, lake.silver, options.at, options.lookback, machines_df
        )


def gold(spark: SparkSession, options: Namespace) -> None:
    """Aggregate recent silver events and merge the hourly KPIs into gold."""
    lake = _open_lake(spark, options)
    if options.rebuild:
        layers.rebuild_gold(
            filter_arrived_by(lake.silver.read(), options.at), lake.gold
        )
    else:
        align_to_hour = not options.exact_window
        layers.refresh_gold(
            lake.silver, lake.gold, options.at, options.lookback, align_to_hour
        )


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Merge recent bronze rows into silver and redo every gold row that this affects."""
    lake = _open_lake(spark, options)
    machines_df = lake.catalogue.read() if options.enrich else None
    tables = lake.bronze, lake.silver, lake.gold
    layers.refresh_silver_and_gold(*tables, options.at, options.lookback, machines_df)


def run(spark: SparkSession, options: Namespace) -> None:
    """Take the new messages through bronze, silver and gold once."""
    lake = _open_lake(spark, options)
    topic = _topic(options)
    if options.rebuild:
        end_to_end.rebuild_layers(lake, topic, options.at)
    else:
        print(end_to_end.refresh_layers(lake, topic, options.at, options.lookback))


def follow(spark: SparkSession, options: Namespace) -> None:
    """Keep bronze streaming, and refresh silver and gold beside it until stopped."""
    lake = _open_lake(spark, options)
    topic = _topic(options)

    def run_layers() -> None:
        bronze_query = start_bronze(lake, topic, options.every)
        ticks = end_to_end.clock_ticks(options.silver_every)
        results = end_to_end.refresh_layers_on_schedule(
            lake,
            bronze_query,
            ticks,
            options.gold_every,
            options.lookback,
            options.compact_every,
        )
        try:
            for result in results:
                print(result)
        finally:
            bronze_query.stop()

    run_with_retries(run_layers)


def correct(spark: SparkSession, options: Namespace) -> None:
    """Merge a load of corrected events into silver and repair gold."""
    lake = _open_lake(spark, options)
    machines_df = lake.catalogue.read() if options.enrich else None
    layers.apply_corrections(
        _load(spark, options), lake.silver, lake.gold, options.at, machines_df
    )


def import_events(spark: SparkSession, options: Namespace) -> None:
    """Append a table of events, or of raw logger readings, to bronze."""
    lake = _open_lake(spark, options)
    df = _load(spark, options)
    if options.logger:
        df = logger_readings_to_events(df, lake.catalogue.read())
    intake.import_events(df, lake.bronze, options.at)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a layer's small files as large ones, while nothing else writes to it."""
    table = getattr(_open_lake(spark, options), options.layer)
    partitions = compaction.compact(
        table, options.target_mb * 1024 * 1024, options.since
    )
    print(f"Compacted {len(partitions)} partitions of {table.path}")


def expire(spark: SparkSession, options: Namespace) -> None:
    """Move the bronze rows that arrived and happened before a cutoff to an archive."""
    lake = _open_lake(spark, options)
    archive = (
        Table(spark, options.to, file_format=lake.file_format)
        if options.to
        else lake.archive
    )
    partitions = lifecycle.expire(lake.bronze, archive, options.cutoff)
    print(f"Moved the expired rows of {len(partitions)} partitions to {archive.path}")


def migrate(spark: SparkSession, options: Namespace) -> None:
    """Copy bronze, silver and gold to a lake of another format, and verify the copies."""
    lifecycle.migrate(
        _open_lake(spark, options), Lake(spark, options.target, options.target_format)
    )


def screen(spark: SparkSession, options: Namespace) -> None:
    """Sort a topic's messages into parsed events and a quarantine with reasons."""
    lake = _open_lake(spark, options)
    messages_df = spread(_topic(options).replay(spark))
    intake.validate_and_route_messages(
        messages_df, lake.screened_events, lake.quarantine
    )
    lake.quarantine.read().groupBy("reason").count().show()


def replay(spark: SparkSession, options: Namespace) -> None:
    """Read a topic from its start as events, without touching any checkpoint."""
    _write_or_show(to_deliveries(_topic(options).replay(spark)), options)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Send a table of events to a topic as JSON messages."""
    _topic(options).publish(encode_events(with_event_types(_load(spark, options))))


def load_catalogue(spark: SparkSession, options: Namespace) -> None:
    """Merge CSV files into the machine catalogue, setting bad lines aside."""
    lake = _open_lake(spark, options)
    lines_df = catalogue.read_catalogue_lines(spark, options.path)
    revisions_df = intake.validate_and_route_catalogue_lines(
        lines_df, lake.rejected_lines
    )
    intake.apply_catalogue_revisions(revisions_df, lake.catalogue).groupBy(
        "outcome"
    ).count().show()
    print(
        f"Rejected {lake.rejected_lines.count()} lines; see {lake.rejected_lines.path}"
    )


def load_log(spark: SparkSession, options: Namespace) -> None:
    """Merge planned shifts, work orders or rejects into the lake, by their numbers."""
    intake.upsert_plant_log(
        _load(spark, options), _open_lake(spark, options), options.log
    )


def export_catalogue(spark: SparkSession, options: Namespace) -> None:
    """Write the machine catalogue as CSV files."""
    catalogue.write_machines(_open_lake(spark, options).catalogue.read(), options.path)


def train(spark: SparkSession, options: Namespace) -> None:
    """Fit the failure models to silver and save them in the lake."""
    lake = _open_lake(spark, options)
    with working_tables(spark) as materialize:
        training_df = materialize(
            failures.label_failure_cases(lake.silver.read(), lake.catalogue.read())
        )
        for name, fit in _TRAINERS.items():
            fit(training_df, options.at).write().overwrite().save(lake.path(name))


def live(spark: SparkSession, options: Namespace) -> None:
    """Keep one of the live tables current from a topic, resuming after failures."""
    lake = _open_lake(spark, options)
    deliveries_df = to_deliveries(_topic(options).stream(spark))
    if options.table == sessions.silent_machines.__name__ and options.every:
        # An idle source triggers no micro-batches, so refresh this table on a wall-clock schedule.
        for tick in end_to_end.clock_ticks(options.every):
            run_with_retries(
                lambda: sessions.silent_machines(deliveries_df, lake).wait()
            )
            sessions.refresh_inactivity_notices(lake, tick)
        return
    run_with_retries(
        lambda: _start_live_table(
            options.table, deliveries_df, lake, options.every
        ).wait()
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Compute a report from the lake and store it there."""
    lake = _open_lake(spark, options)
    table = reports.publish_report(lake, options.name, options.at, options.since)
    print(f"Wrote {table.count()} rows to {table.path}")


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a folder of recorded tables."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)


def _start_live_table(
    name: str, deliveries_df: DataFrame, lake: Lake, trigger_interval: timedelta | None
) -> LiveTable:
    if name in _PLAIN_LIVE_TABLES:
        return _PLAIN_LIVE_TABLES[name](deliveries_df, lake, trigger_interval)
    if name in _CATALOGUE_LIVE_TABLES:
        return _CATALOGUE_LIVE_TABLES[name](
            deliveries_df, lake.catalogue.read, lake, trigger_interval
        )
    model = failures.Model.load(lake.path(RISK_MODEL))
    return alerts.risk_warnings(
        deliveries_df, lake.catalogue.read, model, lake, trigger_interval
    )


def _open_lake(spark: SparkSession, options: Namespace) -> Lake:
    return Lake(spark, options.lake, options.table_format)


def _topic(options: Namespace) -> Topic:
    topic_options = dict(options.topic_option)
    if options.kafka:
        return KafkaTopic(options.kafka, options.topic, topic_options)
    if options.text_folder:
        return TextTopic(options.text_folder, topic_options)
    return ArchiveTopic(options.archive, topic_options)


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        spark.read.format(options.format)
        .options(**dict(options.read_option))
        .load(options.path)
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)
