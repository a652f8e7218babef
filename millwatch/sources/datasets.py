"""Recorded telemetry datasets, stored as one ``<table>.parquet`` file or directory per table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwatch import schemas
from millwatch.operators.cleaning import clean_events, filter_period
from millwatch.operators.series import with_slice_widths
from millwatch.session import set_defaults, spread
from millwatch.sources.tables import Table
from millwatch.sources.topics import ArchiveTopic, stream_parquet


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in a dataset directory."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        set_defaults(self.spark)

    def deliveries(self) -> DataFrame:
        """Read ``machine_events``: typed raw events, including duplicates and missing data."""
        return self._read("machine_events", schemas.DELIVERED_EVENT_SCHEMA)

    def delivery_table(self) -> Table:
        """Return ``machine_events`` as a :class:`Table` for jobs that read the bronze layer."""
        return Table(self.spark, self._path("machine_events"), partition_by=())

    def delivery_stream(self) -> DataFrame:
        """Read ``machine_events`` as a streaming DataFrame."""
        return stream_parquet(
            self.spark, self._path("machine_events"), schemas.DELIVERED_EVENT_SCHEMA, {}
        )

    def events(self, since: datetime | None = None) -> DataFrame:
        """Return complete events, deduplicated by event ID.

        Deduplication keeps the latest version, so ``since`` can be pushed down to the scan.
        """
        deliveries_df = self.deliveries()
        return clean_events(
            deliveries_df if since is None else filter_period(deliveries_df, since)
        )

    def event_series(self) -> DataFrame:
        """Return cleaned events with the slice widths used by per-machine time series operators.

        High-volume machines are detected from the raw events to avoid a costly second cleaning pass.
        """
        return with_slice_widths(self.events(), measured_on=self.deliveries())

    def topic(self) -> ArchiveTopic:
        """Return ``machine_messages`` as an archived message topic."""
        return ArchiveTopic(self._path("machine_messages"))

    def messages(self) -> DataFrame:
        """Read all messages from the archived topic."""
        return self.topic().replay(self.spark)

    def spread_messages(self) -> DataFrame:
        """Read all messages, repartitioning so even a single small file is parsed in parallel."""
        return spread(self.messages())

    def corrections(self) -> DataFrame:
        """Read ``event_updates``: corrected and new events, including any additional columns."""
        return self.spark.read.parquet(self._path("event_updates"))

    def logger_readings(self) -> DataFrame:
        """Read ``logger_readings``: string-typed readings with numeric reading and machine IDs."""
        return self._read("logger_readings", schemas.LOGGER_READING_SCHEMA)

    def machines(self) -> DataFrame:
        """Read ``machines``: the catalogue, one row per machine."""
        return self._read("machines", schemas.MACHINE_SCHEMA)

    def catalogue_lines(self) -> DataFrame:
        """Read ``catalogue_lines``: raw catalogue revisions, one row per CSV line."""
        return self._read("catalogue_lines", schemas.CATALOGUE_LINE_SCHEMA)

    def revision_dates(self) -> DataFrame:
        """Read ``revision_dates``: the effective timestamps of rows in ``catalogue_lines``."""
        return self._read("revision_dates", schemas.REVISION_DATE_SCHEMA)

    def shifts(self) -> DataFrame:
        """Read ``planned_shifts``: each machine's production schedule and ideal cycle time."""
        return self._read("planned_shifts", schemas.PLANNED_SHIFT_SCHEMA)

    def rejects(self) -> DataFrame:
        """Read ``quality_rejects``: units that failed inspection, by production time."""
        return self._read("quality_rejects", schemas.QUALITY_REJECT_SCHEMA)

    def work_orders(self) -> DataFrame:
        """Read ``work_orders``: planned downtime, repairs and inspections."""
        return self._read("work_orders", schemas.WORK_ORDER_SCHEMA)

    def _path(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def _read(self, table: str, schema: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(self._path(table))
