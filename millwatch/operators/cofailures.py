"""Find groups of machines that repeatedly fail together, which suggests a shared cause.

Two machines at a location are linked if they both fail in enough time slots. Machines with
identical slots, as after a plant-wide outage, are collapsed into one representative (``leader``).
Each location's leaders are hashed into blocks, and a task compares the slot bitmaps of two blocks
by matrix multiplication. It emits each leader's link count and a spanning forest instead of the
full edge list.
"""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from millwatch.functions.times import epoch_micros, floor_to_multiple, to_micros
from millwatch.operators.cleaning import drop_incomplete
from millwatch.operators.graph import connected_components, local_components
from millwatch.operators.readings import join_catalogue, get_machine_locations
from millwatch.schemas import FAILURE
from millwatch.session import materialized, register_pickle_by_value

register_pickle_by_value(__name__)

FAILURE_SLOT = timedelta(minutes=15)

_SLOTS_AT_ONCE = 4096


def cofailure_groups(
    deliveries: DataFrame,
    machines: DataFrame,
    min_common_slots: int = 4,
    slot: timedelta = FAILURE_SLOT,
    block_size: int = 1024,
) -> DataFrame:
    """Return each failed machine with its co-failure group, the group size and its link count."""
    profiles = materialized(_failure_profiles(deliveries, machines, slot))
    candidates = profiles.where(size("slots") >= min_common_slots)
    patterns = materialized(
        candidates.groupBy("location", "slots").agg(
            F.min("machine_id").alias("leader"), count("*").alias("members")
        )
    )
    block_matches = materialized(
        _compare_in_blocks(patterns, min_common_slots, block_size)
    )
    machine_leaders = candidates.join(patterns, ["location", "slots"]).select(
        "machine_id", "leader"
    )

    roots = connected_components(
        machine_leaders.union(block_matches.select("leader", "root"))
    )
    # Each leader also matches its own pattern, so subtract one to exclude the self-link.
    leader_degrees = block_matches.groupBy("leader").agg(
        (F.sum("partners") - 1).alias("links")
    )
    machine_degrees = machine_leaders.join(leader_degrees, "leader")
    members = (
        profiles.join(
            roots.withColumnRenamed("node", "machine_id"), "machine_id", "left"
        )
        .join(machine_degrees, "machine_id", "left")
        .withColumn("group_id", coalesce("root", "machine_id"))
    )
    non_root_counts = roots.groupBy(col("root").alias("group_id")).count()
    return members.join(non_root_counts, "group_id", "left").select(
        "machine_id",
        "location",
        "group_id",
        (zeroifnull("count") + 1).alias("group_size"),
        zeroifnull("links").alias("links"),
    )


def _failure_profiles(
    deliveries: DataFrame, machines: DataFrame, slot: timedelta
) -> DataFrame:
    """Collect the sorted failure ``slots`` of each machine that has a location."""
    slots = sort_array(
        collect_set(floor_to_multiple(epoch_micros("timestamp"), to_micros(slot)))
    )
    failures = drop_incomplete(deliveries).where(col("status") == FAILURE)
    profiles = failures.groupBy("machine_id").agg(slots.alias("slots"))
    return join_catalogue(profiles, get_machine_locations(machines))


def _compare_in_blocks(
    patterns: DataFrame, min_common_slots: int, block_size: int
) -> DataFrame:
    """Return each leader's ``partners`` count and local ``root`` per block pair it has links in."""
    block_counts = patterns.groupBy("location").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    block_pair_keys = ["location", "low", "high"]
    # These rows are small but expensive to compare, so data size must not determine parallelism.
    num_partitions = int(patterns.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(leaders: pd.DataFrame) -> pd.DataFrame:
        return _compare_block_pair(leaders, min_common_slots)

    return (
        patterns.join(block_counts, "location")
        .withColumn("block", pmod(xxhash64("leader"), "blocks") + 1)
        .withColumn("other", explode(sequence(lit(1), "blocks")))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .repartition(num_partitions, *block_pair_keys)
        .groupBy(*block_pair_keys)
        .applyInPandas(compare, "leader string, partners long, root string")
    )


def _compare_block_pair(leaders: pd.DataFrame, min_common_slots: int) -> pd.DataFrame:
    low_idx, high_idx = (
        np.flatnonzero(leaders["block"] == leaders[side]) for side in ("low", "high")
    )
    leader_idx = np.repeat(np.arange(len(leaders)), leaders["slots"].map(len))
    slot_codes, unique_slots = pd.factorize(np.concatenate(leaders["slots"].to_list()))
    overlap_counts = np.zeros((len(low_idx), len(high_idx)), np.float32)
    for start in range(0, len(unique_slots), _SLOTS_AT_ONCE):
        bitmaps = np.zeros(
            (len(leaders), min(len(unique_slots) - start, _SLOTS_AT_ONCE)), np.float32
        )
        in_chunk = (slot_codes >= start) & (slot_codes < start + _SLOTS_AT_ONCE)
        bitmaps[leader_idx[in_chunk], slot_codes[in_chunk] - start] = 1
        overlap_counts += bitmaps[low_idx] @ bitmaps[high_idx].T
    adjacency = overlap_counts >= min_common_slots
    weights = leaders["members"].to_numpy()
    degrees = np.zeros(len(leaders), np.int64)
    roots = np.arange(len(leaders))
    degrees[low_idx], degrees[high_idx] = (
        adjacency @ weights[high_idx],
        weights[low_idx] @ adjacency,
    )
    rows, columns = np.nonzero(adjacency)
    forest = local_components(np.column_stack([low_idx[rows], high_idx[columns]]))
    roots[forest["node"]] = forest["root"]
    leader_ids = leaders["leader"].to_numpy()
    return pd.DataFrame(
        {"leader": leader_ids, "partners": degrees, "root": leader_ids[roots]}
    )[degrees > 0]
