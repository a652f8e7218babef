"""Test that outlier clipping uses bounded memory per task as the input grows."""

import pytest
from pyspark.sql.functions import col, rand

from millwatch.operators.baselines import robust_sensor_baselines
from millwatch.operators.series import ROWS_PER_SLICE_KEY
from millwatch.schemas import SENSORS
from tests.costs import collect_job_metrics
from tests.rows import make_event, make_events_df, collect_sorted


@pytest.mark.parametrize("machines", [400, 4], ids=["quiet machines", "busy machines"])
def test_task_memory_is_bounded_for_large_input_partition(spark, configure, machines):
    configure(ROWS_PER_SLICE_KEY, 1000)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1MB")
    events_df = spark.range(160_000, numPartitions=1).select(
        (col("id") % machines).cast("string").alias("machine_id"),
        *(rand(seed).alias(sensor) for seed, sensor in enumerate(SENSORS)),
    )
    retained_counts = []
    metrics = collect_job_metrics(
        spark,
        lambda: retained_counts.extend(
            collect_sorted(robust_sensor_baselines(events_df), "kept")
        ),
    )
    assert retained_counts == [160_000 // machines] * machines * len(SENSORS)
    assert metrics.task_memory < 25_000_000


@pytest.mark.parametrize("buckets", [2, 100], ids=["busy machine", "quiet machine"])
def test_ignores_null_or_nan_readings_and_null_machine_ids(spark, buckets):
    null_sensors = {"vibration": None, "energy_kw": None}
    rows = [
        make_event("e", 0, temperature=x, **null_sensors)
        for x in (1.0, 3.0, None, float("nan"))
    ]
    result_df = robust_sensor_baselines(
        make_events_df(spark, make_event("e", 0, None), *rows), 3.0, buckets
    )
    assert collect_sorted(
        result_df, "machine_id", "sensor", "readings", "baseline_mean"
    ) == [("A", "temperature", 2, 2.0)]
