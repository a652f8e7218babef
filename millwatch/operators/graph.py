"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter. The edge count never grows,
and a node's neighbours are only aggregated, never collected. Before the first iteration, each
batch of edges is reduced to stars locally, which sparsifies dense clusters without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from millwatch.session import (
    Materializer,
    materialized,
    register_pickle_by_value,
    working_tables,
)

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    ``edges`` must have two columns of non-null node ids. Roots get no row of their own.
    """
    edges = edges.toDF("node", "root")
    with working_tables(edges.sparkSession) as materialize:
        reduced_edges = materialize(
            edges.mapInPandas(_components_per_batch, edges.schema)
        )
        while not _is_forest_of_stars(reduced_edges):
            reduced_edges = materialize(
                _small_star(
                    materialize(_large_star(reduced_edges, materialize)), materialize
                )
            )
        return materialized(reduced_edges)


def local_components(edges: np.ndarray) -> pd.DataFrame:
    """Map each non-root ``node`` to its component's minimum node (``root``), in memory."""
    codes, nodes = pd.factorize(edges.ravel(), sort=True)
    endpoints = codes.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while (endpoints[:, 0] != endpoints[:, 1]).any():
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    node_roots = pd.DataFrame({"node": nodes, "root": nodes[roots]})
    return node_roots[node_roots["node"] != node_roots["root"]]


def _components_per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (local_components(batch.to_numpy()) for batch in batches)


def _min_root_per_node(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the minimum root of each node.

    Materialized because Spark splits skewed join partitions only if no aggregate shares the stage.
    """
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    next_roots = _min_root_per_node(edges, materialize).withColumnRenamed(
        "node", "root"
    )
    return edges.join(next_roots, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Connect every node, and each of its roots, to the minimum of those roots."""
    return (
        edges.join(_min_root_per_node(edges, materialize), "node")
        .select(
            when(col("root") == col("least"), col("node"))
            .otherwise(col("root"))
            .alias("node"),
            col("least").alias("root"),
        )
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.min("is_root").alias("only_root"), count("*").alias("uses")
    )
    return node_stats.where((col("only_root") == 0) & (col("uses") > 1)).isEmpty()
