"""Connected components under a pairwise predicate, given groups that contain every linked pair.

A group may be too large for one task, so it is hash-partitioned into blocks, and each task processes
a *tile* of two blocks. Tasks emit a spanning forest of the tile rather than the matching pairs.

The first pass compares every block with block 0 of its group (the *anchor*), which takes linear
work. Members connected to the anchor's largest component are marked ``is_settled``: links among
them cannot change the result. In a large group of near-duplicates, this covers almost all members.
The second pass compares only the remaining members with all blocks, so no link between two
components is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from millwatch.llm.batches import iter_sorted_groups
from millwatch.operators.graph import connected_components
from millwatch.session import Materializer

# Takes a tile member's index and candidate indices; returns a mask of the candidates it links to.
Test = Callable[[int, np.ndarray], np.ndarray]

_FOREST_SCHEMA = "group long, node long, root long, is_settled boolean"


def components_within_groups(
    members: DataFrame,
    make_test: Callable[[pa.Array], Test],
    block_bytes: int,
    store: Materializer,
) -> DataFrame:
    """Map each linked ``node`` to ``root``, the minimum node in its component. Roots get no row.

    ``members`` is a materialized table of ``group``, ``node`` and a string or binary ``payload``.
    ``make_test`` builds the symmetric predicate from a tile's payloads. Each block holds about
    ``block_bytes`` of payload data.
    """
    block_counts = store(
        _block_counts(members, "blocks", block_bytes).filter("blocks > 1")
    )
    assigned_df = members.join(block_counts, "group", "left").fillna({"blocks": 1})
    assigned_df = assigned_df.withColumn("block", _block_id("blocks"))
    is_anchor = col("block") == 0
    tile_ids = when(is_anchor, _all_block_ids("blocks")).otherwise(array("block"))
    anchor_tiles = assigned_df.withColumn("is_anchor", is_anchor).withColumn(
        "tile", explode(tile_ids)
    )
    forest = store(_build_spanning_forests(anchor_tiles, make_test))

    unsettled_df = forest.filter(~col("is_settled"))
    if not unsettled_df.isEmpty():
        remaining_df = store(
            assigned_df.join(unsettled_df, ["group", "node"], "left_semi")
        )
        remaining_counts = store(
            _block_counts(remaining_df, "rest_blocks", block_bytes)
        )
        left_df = remaining_df.join(remaining_counts, "group").withColumn(
            "row", _block_id("rest_blocks")
        )
        left_df = left_df.withColumn("block", explode(_all_block_ids("blocks")))
        right_df = assigned_df.join(remaining_counts, "group")
        right_df = right_df.withColumn("row", explode(_all_block_ids("rest_blocks")))
        tile_id = col("row") * col("blocks") + col("block")
        grid_tiles = left_df.unionByName(right_df).withColumns(
            {"tile": tile_id, "is_anchor": lit(True)}
        )
        forest = forest.union(store(_build_spanning_forests(grid_tiles, make_test)))
    return connected_components(forest.filter("node <> root").select("node", "root"))


def _block_counts(members: DataFrame, output_col: str, block_bytes: int) -> DataFrame:
    # A minimum weight per member limits the number of members in a block.
    weight = greatest(octet_length("payload"), lit(block_bytes // 1024))
    num_blocks = least(ceil(F.sum(weight) / block_bytes), count("*"))
    return members.groupBy("group").agg(num_blocks.alias(output_col))


def _block_id(count_col: str) -> Column:
    return pmod(xxhash64("node", lit(count_col)), col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _build_spanning_forests(
    tiles: DataFrame, make_test: Callable[[pa.Array], Test]
) -> DataFrame:
    return (
        tiles.select("group", "tile", "is_anchor", "node", "payload")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "node")
        .mapInArrow(partial(_iter_tile_forests, make_test), _FOREST_SCHEMA)
    )


def _iter_tile_forests(
    make_test: Callable[[pa.Array], Test], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    forests = []
    for tile_batches in iter_sorted_groups(batches, ["group", "tile"]):
        forests.append(
            _build_tile_forest(pa.concat_batches(list(tile_batches)), make_test)
        )
        if len(forests) == 256:
            yield _forests_to_batch(forests)
            forests = []
    if forests:
        yield _forests_to_batch(forests)


def _forests_to_batch(forests: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    group, node, root, is_settled = map(np.concatenate, zip(*forests, strict=True))
    batch = pa.record_batch(
        {"group": group, "node": node, "root": root, "is_settled": is_settled}
    )
    return batch.filter((node != root) | ~is_settled)


def _build_tile_forest(
    tile: pa.RecordBatch, make_test: Callable[[pa.Array], Test]
) -> tuple[np.ndarray, ...]:
    predicate = make_test(tile["payload"])
    nodes = tile["node"].to_numpy()
    roots = _roots(np.arange(len(tile)), predicate)
    # Anchor members are compared with their entire group, so they are always settled.
    is_settled = tile["is_anchor"].to_numpy(zero_copy_only=False)
    if is_settled.any() and not is_settled.all():
        largest_component = np.bincount(
            _roots(np.flatnonzero(is_settled), predicate)
        ).argmax()
        is_settled = is_settled | (roots == roots[largest_component])
    return tile["group"].to_numpy().copy(), nodes.copy(), nodes[roots], is_settled


def _roots(members: np.ndarray, predicate: Test) -> np.ndarray:
    """Map each member to the first member of its component. Visited members are not retested."""
    roots = np.arange(members[-1] + 1)
    unvisited = members
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_linked = predicate(frontier.pop(), unvisited)
            roots[unvisited[is_linked]] = root
            frontier += unvisited[is_linked].tolist()
            unvisited = unvisited[~is_linked]
    return roots[members]
