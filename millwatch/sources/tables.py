"""Path-based partitioned tables with append and upsert support.

A table is a plain directory readable by Spark's built-in reader. Partition overwrites are not
atomic, so a job that crashed while overwriting its own input would lose rows. Every change is
therefore written to a sibling staging directory and then committed; if the commit is
interrupted, the next writer replays it.

Tables support a single writer at a time. A writer that detects a concurrent write aborts before
modifying the table. This optimistic check catches overlapping runs but is not a lock.
"""

import threading
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, ifnull, lit
from pyspark.sql.types import StructType

from millwatch.functions.times import as_utc
from millwatch.operators.merge import semi_join, anti_join, upsert_evolving
from millwatch.operators.sieve import key_hash, prefilter_join_sides, split_by_key_hash
from millwatch.schemas import HOUR_COLUMNS
from millwatch.session import Materializer, cached, temporary_defaults, working_tables
from millwatch.sources.files import StoragePath

MergeFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

DEFAULT_FORMAT = "parquet"

SMALL_FILE_BYTES_KEY = "spark.millwatch.smallFileBytes"
DEFAULT_SMALL_FILE_BYTES = 4 * 1024 * 1024

# Write tasks sort their rows by partition, and a full-sized input split would spill to disk.
_COPY_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32MB"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PROPERTIES_FILE = "_table.json"
_CHANGE_MANIFEST_FILE = "change.json"
_RETIRED_MANIFEST_FILE = "spent.json"
_STAGED_ROWS_DIR = "rows"


class MicroBatchId(NamedTuple):
    """Identifies a stream's micro-batch so that a table can detect replays."""

    stream_id: str
    number: int


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table while this one was preparing its own change."""


class _StagedChange(NamedTuple):
    """A staging directory, the partitions to replace or truncate, and the new table properties."""

    stage: StoragePath
    replaces: list[str]
    empties: list[str]
    properties: dict


class Table:
    """A table in Parquet, ORC or another file format, partitioned by hour or unpartitioned.

    The schema is stored in a metadata file, which avoids reading every data file's footer and
    makes empty tables readable. Threads writing to the same table synchronize on ``writer_turn``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = HOUR_COLUMNS,
        file_format: str = DEFAULT_FORMAT,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self.writer_turn = threading.RLock()
        self._folder = StoragePath(spark, path)
        self._staging = self._folder.sibling(f"_{self._folder.name}_staging")
        self._lock = threading.RLock()

    def exists(self) -> bool:
        """Return whether the table has been created."""
        with self._lock:
            return bool(
                self._properties() or self._folder.children() or self._left_behind()
            )

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the current table contents with the merged schema of all loads.

        With ``since``, directories for earlier days are pruned before file listing.
        The file list is resolved at call time, never during another thread's commit. After an
        interrupted rewrite, the affected partitions are read from staging.
        """
        first_day = as_utc(since).timetuple()[:3] if since and self.partition_by else ()
        return self._read(lambda: _list_partition_dirs_from(self._folder, first_day))

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        """Run recovery and read the given partitions. Intended for the table's writer."""
        self.recover()
        day_dirs = [
            self._folder / day
            for day in {name.rpartition("/")[0] for name in partitions}
        ]
        df = self._read(lambda: [day_dir for day_dir in day_dirs if day_dir.exists()])
        return df.filter(self.is_in(partitions))

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self.read().count() if self.exists() else 0

    def partition_name(self) -> Column:
        """Return a column with each row's partition path, relative to the table root."""
        null_value = lit(_NULL_PARTITION)
        segments = (
            concat(lit(f"{name}="), ifnull(col(name).cast("string"), null_value))
            for name in self.partition_by
        )
        return concat_ws("/", *segments)

    def is_in(self, partitions: Sequence[str]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        return self.partition_name().isin(list(partitions))

    def existing(self, partitions: Sequence[str]) -> list[str]:
        """Filter the given partitions to those whose directory exists."""
        return [name for name in partitions if (self._folder / name).exists()]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the sorted, distinct partition paths of the rows in ``df``."""
        partitions_df = (
            df.select(*self.partition_by).distinct().select(self.partition_name())
        )
        return sorted(row[0] for row in partitions_df.collect())

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            (self._folder / _PROPERTIES_FILE).write_json(self._next_properties(schema))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema with ``df``, which must not read from this table.

        Existing rows stay readable until all new rows are written, even if the write fails. For
        partitioned tables, dynamic partition overwrite provides this in a single write. A crash
        during the partition swap leaves some stale partitions until the job is rerun.
        """
        self._overwrite(self._clustered(df))

    def copy_from(self, source: "Table") -> None:
        """Like :meth:`overwrite`, but large files skip the shuffle if the partitioning matches."""
        df = source.read()
        if source.partition_by != self.partition_by or source._left_behind():
            self.overwrite(df)
            return
        with temporary_defaults(self.spark, _COPY_SETTINGS):
            self._overwrite(self._clustered_beside(df, df.limit(0)))

    def append(self, df: DataFrame, batch_id: MicroBatchId | None = None) -> None:
        """Append rows, creating the table or adding new columns as needed."""
        self.replace_partitions(df, [], batch_id)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Sequence[str],
        batch_id: MicroBatchId | None = None,
        keep_layout: bool = False,
        carried_over: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, truncating any that receive no rows.

        Rows belonging to other partitions are appended. ``df`` may be derived from this table.
        Set ``keep_layout`` if ``df`` already has one Spark partition per output file.
        ``carried_over`` holds additional rows, read from the given partitions, to keep unchanged.
        They are copied without a shuffle unless they come from small files.
        """
        self.recover()
        schema = (
            _merge_schemas(self._schema(), df.schema) if self.exists() else df.schema
        )
        properties = self._next_properties(schema, batch_id)
        if carried_over is None:
            self._change(
                df if keep_layout else self._clustered(df), partitions, properties
            )
            return
        with temporary_defaults(self.spark, _COPY_SETTINGS):
            self._change(
                self._clustered_beside(carried_over, df), partitions, properties
            )

    def upsert(
        self,
        source: DataFrame,
        keys: Sequence[str],
        merge: MergeFunction = upsert_evolving,
        batch_id: MicroBatchId | None = None,
    ) -> None:
        """Upsert ``source``, which must have one row per key, creating the table if needed.

        If the key includes the partition columns, only the source's partitions are read. Otherwise
        rows can move between partitions, so the whole table's key columns are scanned and only
        partitions with a match are rewritten. ``merge`` then receives the candidate target rows
        and must preserve any that turn out to be unmatched.
        """
        self.recover()
        if not self.exists():
            self.append(source, batch_id)
            return
        initial_properties = self._properties()
        can_move = not set(self.partition_by) <= set(keys)
        with cached(source), cached(
            self.matches(source, keys) if can_move else source
        ) as affected:
            partitions = self.partitions_of(affected)
            self._require_unchanged(initial_properties)
            candidates, unchanged = self.read_partitions(partitions), None
            if can_move and partitions:
                candidates, unchanged = split_by_key_hash(candidates, affected, keys)
            merged = merge(candidates, source, keys)
            self.replace_partitions(
                merged, partitions, batch_id, carried_over=unchanged
            )

    def matches(
        self, source: DataFrame, keys: Sequence[str], *columns: str
    ) -> DataFrame:
        """Return the key hash, ``columns`` and partition columns of rows matching ``source``.

        Rows are matched on ``keys``. The caller must cache ``source``.
        """
        # Prefiltering also materializes the cache, whose size Spark uses to pick a broadcast join.
        matched = semi_join(*prefilter_join_sides(self.read(), source, keys), keys)
        return matched.select(
            key_hash(keys), *dict.fromkeys([*columns, *self.partition_by])
        )

    def working_tables(self) -> AbstractContextManager[Materializer]:
        """Return a context manager for temporarily storing intermediate results in staging."""
        return working_tables(self.spark, self._staging)

    def insert_missing(self, source: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key is not in the table. The key must determine the partition."""
        self.recover()
        if not self.exists():
            self.append(source)
            return
        with cached(source):
            target = self.read_partitions(self.partitions_of(source))
            self.append(anti_join(source, target, keys))

    def holds(self, batch_id: MicroBatchId) -> bool:
        """Return whether this micro-batch has already been committed."""
        self.recover()
        return (
            self._properties().get("batches", {}).get(batch_id.stream_id, -1)
            >= batch_id.number
        )

    def recover(self) -> None:
        """Complete any interrupted commits and mark their staging directories as retired."""
        with self._lock:
            for change in self._left_behind():
                if not self._is_applied(change):
                    self._apply(change)
                (change.stage / _RETIRED_MANIFEST_FILE).write_json({})

    def _read(self, list_folders: Callable[[], list[StoragePath]]) -> DataFrame:
        with self._lock:
            for change in self._left_behind():
                if change.replaces and not self._is_applied(change):
                    staged = self._staged_rows(change)
                    folders = [folder for folder in list_folders() if folder.exists()]
                    existing = self._scan(self._folder, folders, staged.schema)
                    return existing.filter(~self.is_in(change.replaces)).unionByName(
                        staged
                    )
            return self._scan(self._folder, list_folders(), self._schema())

    def _overwrite(self, df: DataFrame) -> None:
        self._folder.require_only(
            f"{self.partition_by[0]}=*" if self.partition_by else "part-*"
        )
        self.recover()
        properties = self._next_properties(df.schema)
        is_new = not self.exists()
        if not is_new and not self.partition_by:
            self._change(df, [""], properties)
            return
        old_files = self._one_file_of_each_partition()
        with self._lock:
            self._write(df, self._folder, "static" if is_new else "dynamic")
            stale_partitions = [
                name for name, file in old_files.items() if file.exists()
            ]
            self._overwrite_with_no_rows(stale_partitions, df)
            (self._folder / _PROPERTIES_FILE).write_json(properties)

    def _change(
        self, df: DataFrame, partitions: Sequence[str], properties: dict
    ) -> None:
        initial_properties = self._properties()
        to_replace = self.existing(partitions)
        with self._staging.work_folder() as stage:
            self._write(df, stage / _STAGED_ROWS_DIR, "static")
            to_truncate = [
                name
                for name in to_replace
                if not (stage / _STAGED_ROWS_DIR / name).exists()
            ]
            manifest = {
                "replaces": to_replace,
                "empties": to_truncate,
                "properties": properties,
            }
            with self._lock:
                self._require_unchanged(initial_properties)
                self.create(StructType.fromJson(properties["schema"]))
                (stage / _CHANGE_MANIFEST_FILE).write_json(manifest)
                self._apply(_StagedChange(stage, **manifest))

    def _apply(self, change: _StagedChange) -> None:
        """Commit a staged change. Idempotent, as rows stay staged until their file is moved."""
        if change.replaces:
            staged = self._staged_rows(change)
            self._write(
                staged.filter(self.is_in(change.replaces)), self._folder, "dynamic"
            )
            self._overwrite_with_no_rows(change.empties, staged)
        replaced_paths = {(self._folder / name).path for name in change.replaces}
        if self._folder.path not in replaced_paths:
            (change.stage / _STAGED_ROWS_DIR).move_content_to(
                self._folder, skip=replaced_paths
            )
        properties = {**change.properties, "last_change": change.stage.name}
        (self._folder / _PROPERTIES_FILE).write_json(properties)

    def _require_unchanged(self, expected_properties: dict) -> None:
        if self._left_behind() or self._properties() != expected_properties:
            raise ConcurrentWriteError(
                f"Another writer has changed {self.path}; run the job again"
            )

    def _left_behind(self) -> list[_StagedChange]:
        """Return fully staged changes that their writer did not clean up."""
        stages = (
            stage
            for stage in self._staging.children()
            if not (stage / _RETIRED_MANIFEST_FILE).exists()
        )
        manifests = (
            (stage, (stage / _CHANGE_MANIFEST_FILE).read_json()) for stage in stages
        )
        return [
            _StagedChange(stage, **manifest)
            for stage, manifest in manifests
            if manifest
        ]

    def _is_applied(self, change: _StagedChange) -> bool:
        return change.stage.name == self._properties().get("last_change")

    def _staged_rows(self, change: _StagedChange) -> DataFrame:
        folder = change.stage / _STAGED_ROWS_DIR
        return self._scan(
            folder, [folder], StructType.fromJson(change.properties["schema"])
        )

    def _properties(self) -> dict:
        return (self._folder / _PROPERTIES_FILE).read_json() or {}

    def _next_properties(
        self, schema: StructType, batch_id: MicroBatchId | None = None
    ) -> dict:
        batches = self._properties().get("batches", {})
        if batch_id:
            batches[batch_id.stream_id] = batch_id.number
        return {"schema": schema.jsonValue(), "batches": batches}

    def _schema(self) -> StructType:
        """Return the stored schema, or the merged file schemas for an externally written table."""
        if properties := self._properties():
            return StructType.fromJson(properties["schema"])
        return self.spark.read.load(
            self.path, self.file_format, mergeSchema=True
        ).schema

    def _scan(
        self, root: StoragePath, folders: Sequence[StoragePath], schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if self.partition_by:
            reader = reader.option("basePath", root.path)
        quoted_columns = (f"`{name}`" for name in schema.names)
        paths = [folder.path for folder in folders]
        return reader.load(paths, self.file_format).selectExpr(*quoted_columns)

    def _write(self, df: DataFrame, folder: StoragePath, overwrite_mode: str) -> None:
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.save(folder.path, self.file_format, "overwrite", list(self.partition_by))

    def _overwrite_with_no_rows(
        self, partitions: Sequence[str], template_df: DataFrame
    ) -> None:
        """Truncate partitions explicitly, since dynamic overwrite skips those with no new rows."""
        for name in partitions:
            self._write(template_df.limit(0), self._folder / name, "static")

    def _one_file_of_each_partition(self) -> dict[str, StoragePath]:
        folders = [self._folder]
        for _ in self.partition_by:
            folders = [child for folder in folders for child in folder.children()]
        prefix_len = len(self._folder.path) + 1
        return {
            folder.path[prefix_len:]: file
            for folder in folders
            for file in folder.children()[:1]
        }

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns to write fewer files; Spark splits skewed partitions."""
        return df.hint("rebalance", *self.partition_by)

    def _clustered_beside(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Union both inputs and rebalance, skipping the shuffle for rows already in large files."""
        threshold = int(
            self.spark.conf.get(SMALL_FILE_BYTES_KEY, str(DEFAULT_SMALL_FILE_BYTES))
        )
        is_small = col("_metadata.file_size") < threshold
        to_rebalance = incoming.unionByName(
            existing.filter(is_small), allowMissingColumns=True
        )
        return self._clustered(to_rebalance).unionByName(
            existing.filter(~is_small), allowMissingColumns=True
        )


def _list_partition_dirs_from(
    folder: StoragePath, lower_bound: Sequence[int]
) -> list[StoragePath]:
    """Return the minimal set of directories covering all partitions at or after ``lower_bound``."""
    if not lower_bound:
        return [folder]
    partition_dirs = []
    for child in folder.children():
        value = child.name.partition("=")[2]
        if value == str(lower_bound[0]):
            partition_dirs += _list_partition_dirs_from(child, lower_bound[1:])
        elif value.isdigit() and int(value) > lower_bound[0]:
            partition_dirs.append(child)
    return partition_dirs


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Append new columns to the stored schema. Raise ``ValueError`` if a column's type changes."""
    for field in incoming:
        if field.name in stored.names:
            old_type = stored[field.name].dataType.simpleString()
            new_type = field.dataType.simpleString()
            if old_type != new_type:
                raise ValueError(
                    f"Column {field.name} is stored as {old_type} and cannot take {new_type}"
                )
    return StructType(
        [*stored, *(field for field in incoming if field.name not in stored.names)]
    )
