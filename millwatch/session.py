"""Spark session configuration and shared scratch storage for jobs."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwatch.schemas import to_ddl
from millwatch.sources.files import StoragePath

Materializer = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Runtime settings that the operators rely on. They can be applied to any running session.
QUERY_SETTINGS = {
    # Split join partitions skewed by high-volume machines, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A small load can span many hourly partitions; avoid writing them serially in a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    # The JVM does not JIT-compile larger methods, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Streaming state grows with the number of machines, so store it in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These only apply to a new session. Jobs that run every minute rebuild the same query plans, so
# reduce planning overhead, cache generated code and share it between streams.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    name: str = "millwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, QUERY_SETTINGS | STATE_SETTINGS)
    return spark


def set_defaults(
    spark: SparkSession, settings: Mapping[str, str] = QUERY_SETTINGS
) -> None:
    """Apply each setting unless the cluster or the caller has already configured it."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply :func:`set_defaults` only for the actions inside the ``with`` block."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    set_defaults(spark, missing_settings)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    It may only be unset in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory so it survives executor loss.

    Unlike a checkpoint, the table supports column pruning and has size statistics, so Spark
    broadcasts it in a join if and only if it is small.
    """
    return _materialize(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def working_tables(
    spark: SparkSession, under: StoragePath | None = None
) -> Iterator[Materializer]:
    """Yield a function like :func:`materialized` whose tables are deleted if the block succeeds.

    Tables are written to a new subdirectory of ``under``, which defaults to the shared directory.
    """
    with (under or StoragePath(spark, get_shared_dir(spark))).work_folder() as work_dir:
        yield lambda rows: _materialize(rows, (work_dir / uuid.uuid4().hex).path)


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    # The upstream shuffle files are no longer needed once the table is written.
    with temporary_defaults(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
        # Without dictionary encoding, writes are faster and on-disk size is close to in-memory size.
        rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the ``with`` block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan if it has too few input splits to use the available cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: dict[str, str]
) -> DataFrame:
    """Create a small DataFrame as a local relation in the plan, which needs no Python workers."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    spark_schema = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so it does not have to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
