"""Tests comparing connected components and co-failure groups with brute-force results."""

import itertools
import random

import pytest

from millwatch.operators import cofailures
from millwatch.operators.cofailures import cofailure_groups
from millwatch.operators.graph import connected_components
from millwatch.session import materialized, create_local_dataframe
from tests.rows import (
    make_event,
    make_events_df,
    collect_sorted,
    machine,
    make_machines_df,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("batch_size", [1, 10_000])
def test_component_root_is_min_node_for_chains_cycles_and_stars(
    spark, configure, batch_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    rng = random.Random(5)
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:150]
    cycle = nodes[150:180]
    star = nodes[180:240]
    other_nodes = nodes[240:]
    edges = [*itertools.pairwise(chain), *itertools.pairwise([*cycle, cycle[0]])]
    edges += [(max(star), node) for node in star]
    edges += [tuple(rng.choices(other_nodes, k=2)) for _ in range(90)]
    result_df = connected_components(
        create_local_dataframe(spark, edges * 2, {"one": "int", "other": "int"})
    )
    roots = {
        node: min(component)
        for node, component in find_connected_components(nodes, edges).items()
    }
    assert collect_sorted(result_df, "node", "root") == sorted(
        x for x in roots.items() if x[0] != x[1]
    )


@pytest.mark.parametrize("block_size", [1, 5, 256])
def test_groups_and_link_counts_match_pairwise_comparison(spark, block_size):
    rng = random.Random(11)
    locations = {
        f"M{number:02}": rng.choice(["hall", "hall", "yard"]) for number in range(70)
    }
    slots = {
        machine_id: set(rng.sample(range(60), rng.randrange(1, 10)))
        for machine_id in locations
    }
    for machine_id in list(slots)[:15]:
        slots[machine_id] |= set(range(100, rng.choice([103, 104, 106])))
    for index, machine_id in enumerate(list(slots)[-8:]):
        slots[machine_id] = set(range(200 + 4 * index, 208 + 4 * index))
    events = [
        make_event("e", 15 * slot + minute, machine_id, status="FAILURE")
        for machine_id, machine_slots in {
            **slots,
            "unknown": slots["M00"],
            "unplaced": slots["M00"],
        }.items()
        for slot in machine_slots
        for minute in (0, 14.99)
    ]
    events += [
        make_event("e", None, "M00", status="FAILURE"),
        make_event("e", 0, "healthy"),
    ]
    all_locations = {**locations, "unplaced": None, "healthy": "hall"}
    machines_df = make_machines_df(
        spark,
        *(machine(machine_id, location=x) for machine_id, x in all_locations.items()),
    )

    edges = [
        (src, dst)
        for src, dst in itertools.combinations(slots, 2)
        if locations[src] == locations[dst] and len(slots[src] & slots[dst]) >= 4
    ]
    groups = find_connected_components(slots, edges)
    assert len({min(group) for group in groups.values() if len(group) > 1}) > 2
    result_df = cofailure_groups(
        make_events_df(spark, *events), machines_df, block_size=block_size
    )
    assert collect_sorted(result_df, *result_df.columns) == [
        (
            machine_id,
            locations[machine_id],
            min(group),
            len(group),
            sum(machine_id in edge for edge in edges),
        )
        for machine_id, group in groups.items()
    ]


def test_dense_location_materializes_far_fewer_rows_than_edges(spark, monkeypatch):
    rng, row_counts = random.Random(3), []
    slots = {f"M{number}": rng.sample(range(24), 14) for number in range(2000)}
    failures = [
        make_event("e", 15 * x, machine_id, status="FAILURE")
        for machine_id in slots
        for x in slots[machine_id]
    ]

    def materialize_and_record_count(df):
        row_counts.append((materialized_df := materialized(df)).count())
        return materialized_df

    monkeypatch.setattr(cofailures, "materialized", materialize_and_record_count)
    result_df = cofailure_groups(
        make_events_df(spark, *failures), make_machines_df(spark, *map(machine, slots))
    )
    assert (
        collect_sorted(result_df, "group_id", "group_size", "links")
        == [("M0", 2000, 1999)] * 2000
    )
    assert max(row_counts) <= 4000
