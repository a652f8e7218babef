"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators import sketches
from millwatch.plans.lake import Lake
from millwatch.sources.datasets import Dataset


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sensor percentiles per machine type and day, for use in setting limits."""
    data = Dataset(spark, data_dir)
    return sketches.approx_sensor_quantiles(data.deliveries(), data.machines())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct machine and event id counts by hour, day and overall from stored sketches."""
    table = Lake.in_scratch_space(spark).table(
        "gold/hourly_id_sketches", partition_by=()
    )
    table.overwrite(
        sketches.build_hourly_id_sketches(Dataset(spark, data_dir).deliveries())
    )
    return sketches.estimate_distinct_counts(table.read())


def approx_chatty_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: machines that account for at least 0.1% of all deliveries."""
    return sketches.approx_chatty_machines(Dataset(spark, data_dir).deliveries())
