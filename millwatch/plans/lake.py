"""Storage layout of a deployment's tables and checkpoints."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import SparkSession

from millwatch.schemas import HOUR_COLUMNS, PLANT_LOG_SCHEMAS
from millwatch.session import new_scratch_path
from millwatch.sources.tables import DEFAULT_FORMAT, Table


class Lake:
    """A set of tables that share a base path and file format.

    ``bronze`` has one row per message, ``silver`` one per clean event, and ``gold`` one per
    machine and hour. All three are partitioned by event hour.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, file_format: str = DEFAULT_FORMAT
    ):
        self.spark = spark
        self.file_format = file_format
        self.base_path = base_path.rstrip("/")
        self.bronze = self.table("bronze/machine_events")
        self.archive = self.table("archive/machine_events")
        self.silver = self.table("silver/machine_events")
        self.gold = self.table("gold/machine_kpis")
        self.catalogue = self.table("catalogue/machines", partition_by=())
        self.catalogue_history = self.table("catalogue/history", partition_by=())
        self.rejected_lines = self.table("catalogue/rejected_lines", partition_by=())
        self.logs = {
            name: self.table(f"logs/{name}", partition_by=())
            for name in PLANT_LOG_SCHEMAS
        }
        self.screened_events = self.table("intake/events")
        self.quarantine = self.table("intake/quarantine", partition_by=())

    @classmethod
    def in_scratch_space(
        cls, spark: SparkSession, file_format: str = DEFAULT_FORMAT
    ) -> Self:
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"), file_format)

    def path(self, name: str) -> str:
        """Resolve ``name`` against the base path."""
        return f"{self.base_path}/{name}"

    def table(self, name: str, partition_by: Sequence[str] = HOUR_COLUMNS) -> Table:
        """Return the table at ``name`` under the base path."""
        return Table(self.spark, self.path(name), partition_by, self.file_format)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self.path(f"checkpoints/{stream_name}")
