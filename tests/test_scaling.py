"""Tests for the physical plan properties required to run at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql.functions import col, lit, when

from millwatch.operators import cleaning, feed_quality, messages
from millwatch.queries.registry import QUERIES
from millwatch.sources.datasets import Dataset
from tests.rows import at, make_event, make_events_df


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names in bottom-up order, starting at the scans."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_lookback_filter_prunes_partitions_and_row_groups(spark, lake):
    lake.bronze.append(
        cleaning.with_time_parts(make_events_df(spark, make_event("e", 0)))
    )
    plan = get_query_plan(cleaning.filter_lookback(lake.bronze.read(), at(30)))
    assert re.search(r"PartitionFilters: \[.*2025123123", plan)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(timestamp", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, awkward):
    operators = get_plan_operators(Dataset(spark, awkward).events())
    assert operators.count("Exchange") == 1
    assert operators.index("SortAggregate") < operators.index("Exchange")


def test_filter_on_parsed_fields_does_not_reparse_messages(spark, awkward):
    deliveries_df = messages.to_deliveries(Dataset(spark, awkward).messages())
    complete_df = cleaning.drop_incomplete(deliveries_df)
    assert get_query_plan(complete_df).count("from_json") == get_query_plan(
        deliveries_df
    ).count("from_json")
    assert "Exchange" not in get_plan_operators(complete_df)


def test_offset_gap_query_prunes_payload_column(spark, awkward):
    schemas = re.findall(
        r"ReadSchema: .*", get_query_plan(QUERIES["topic_offset_gaps"](spark, awkward))
    )
    assert schemas and not any("value" in schema for schema in schemas)


@pytest.mark.parametrize(
    ("threshold", "join"), [("10MB", "BroadcastHash"), ("1", "SortMerge")]
)
def test_machines_table_is_broadcast_only_below_size_threshold(
    spark, awkward, configure, threshold, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert f"{join}Join" in get_plan_operators(
        QUERIES["enrich_with_machines"](spark, awkward)
    )


def test_skew_join_splits_hot_key_when_machines_table_is_not_broadcast(
    spark, awkward, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 64)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20KB")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20KB")
    row_id = col("id")
    deliveries_df = spark.range(60_000, numPartitions=8).withColumns(
        {
            **{name: lit(value) for name, value in make_event("e", 0).items()},
            "event_id": row_id.cast("string"),
            "machine_id": when(row_id % 3 == 0, "MCH-0001").otherwise(
                row_id.cast("string")
            ),
        }
    )
    violations_df = feed_quality.event_rule_violations(
        deliveries_df, Dataset(spark, awkward).machines()
    )
    violations_df.toArrow()
    assert "skew=true" in get_query_plan(violations_df)


@pytest.mark.parametrize(
    "name",
    [
        "alert_ratio_sweep",
        "energy_consumption",
        "failure_episodes",
        "kpi_hour_grid",
        "logger_readings_to_events",
        "payload_field_census",
        "plant_kpi_rollup",
        "sensor_anomalies",
        "sensor_resample",
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, awkward, name
):
    plan = get_query_plan(QUERIES[name](spark, awkward))
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_top_n_ranking_applies_partial_limit_before_shuffle(spark, awkward):
    assert "Partial" in re.findall(
        r"row_number\(\), 5, (\w+)",
        get_query_plan(QUERIES["least_efficient_machines"](spark, awkward)),
    )
