"""Near-duplicate detection for embeddings using an exact metric range join.

On the unit sphere, a cosine similarity of at least t means a distance of at most r = sqrt(2 - 2t).
Vectors are partitioned into Voronoi cells by their nearest pivot. By the triangle inequality, a
vector can have a neighbor in another cell only if it lies within r of both that cell's bounding
ball and the hyperplane bisecting the two pivots, so only then is it replicated there as a probe row
(``is_visitor``). Cells are then joined independently. Large cells are split into blocks, and
identical vectors are collapsed into one row with a count, so no task holds more than one block.
Tasks emit link counts and a spanning forest rather than the matching pairs.

The result is exact for any choice of pivots. Pruning depends on the data: clustered vectors probe
few cells, while uniformly distributed high-dimensional vectors probe nearly all of them.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    sha2,
    split,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from millwatch.llm.batches import iter_sorted_groups, lengths_to_offsets
from millwatch.llm.frames import prepare_keyed_input
from millwatch.operators.graph import connected_components
from millwatch.session import (
    Materializer,
    materialized,
    create_local_dataframe,
    working_tables,
)

# Margin added to the bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-6
_ROWS_PER_SLICE = 256
_LINK_FIELDS = {"node": "long", "links": "long", "root": "long"}


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    block_rows: int = 4096,
    max_pivots: int = 4096,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``min_cosine`` (inclusive).

    Returns one row per ``vec_id`` with ``n_links`` (the number of other vectors linked directly),
    ``component_id`` (the minimum id in its component) and ``kept`` (whether that id is its own).

    Similarity is computed in double precision. Vectors that are null, empty, zero or contain a null
    or non-finite value have no links, and vectors of different dimensions are never linked. Rows
    with a null ``vec_id`` are dropped; for duplicate ids, the vector that sorts last is used.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The least cosine must lie above 0 and be at most 1")
    spark = embeddings.sparkSession
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    digest = when(is_valid, unhex(sha2(col("embedding").cast("string"), 256)))
    with working_tables(spark) as store:
        input_df = store(
            prepare_keyed_input(embeddings, "vec_id", "embedding").withColumn(
                "digest", digest
            )
        )
        distinct_df = store(
            input_df.filter(col("digest").isNotNull())
            .groupBy("digest", "embedding")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        link_dfs = [create_local_dataframe(spark, [], _LINK_FIELDS)]
        dimension_counts = (
            distinct_df.groupBy(F.size("embedding")).count().filter("count > 1")
        )
        for dimension, count in dimension_counts.collect():
            vectors = distinct_df.filter(F.size("embedding") == dimension)
            pivots = _sample_pivots(
                vectors, min(math.ceil(count / block_rows), max_pivots)
            )
            link_dfs.append(_range_join(vectors, pivots, min_cosine, block_rows, store))
        links = store(reduce(DataFrame.union, link_dfs))
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        roots = connected_components(
            links.filter("node <> root").select("node", "root")
        )
        digest_components = store(
            distinct_df.join(degrees, "node", "left")
            .join(roots, "node", "left")
            .select(
                "digest",
                (col("copies") - 1 + zeroifnull("links")).alias("links"),
                coalesce("root", "node").alias("root"),
            )
        )
        component_id = coalesce("root", "vec_id")
        return materialized(
            input_df.join(digest_components, "digest", "left").select(
                "vec_id",
                zeroifnull("links").alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("vec_id")).alias("kept"),
            )
        )


def _sample_pivots(vectors: DataFrame, num_pivots: int) -> np.ndarray:
    """Sample pivots pseudo-randomly by hash, so that dense regions get more cells."""
    sample = vectors.orderBy("digest").limit(num_pivots).select("embedding").toArrow()
    return _l2_normalize(_to_scaled_matrix(sample["embedding"].combine_chunks()))


def _range_join(
    vectors: DataFrame,
    pivots: np.ndarray,
    min_cosine: float,
    block_rows: int,
    store: Materializer,
) -> DataFrame:
    """Return partial link counts and spanning edges for distinct vectors of the same dimension."""

    @arrow_udf("cell long, distance double")
    def nearest_pivot_udf(batch: pa.Array) -> pa.Array:
        distance_slices = (
            _cosine_to_euclidean(normalized @ pivots.T)
            for normalized in _iter_normalized_slices(batch)
        )
        cells, distances = zip(
            *((x.argmin(axis=1), x.min(axis=1)) for x in distance_slices), strict=True
        )
        columns = np.concatenate(cells), np.concatenate(distances)
        return pa.StructArray.from_arrays(columns, ["cell", "distance"])

    assigned_df = vectors.select(
        "node", "copies", "embedding", nearest_pivot_udf("embedding").alias("home")
    )
    assigned_df = store(assigned_df)
    sizes = np.zeros(len(pivots), np.int64)
    radii = np.full(len(pivots), -np.inf)
    cell_stats = assigned_df.groupBy("home.cell").agg(
        F.count("*"), F.max("home.distance")
    )
    for cell, size, radius in cell_stats.collect():
        sizes[cell], radii[cell] = size, radius

    @arrow_udf("array<long>")
    def candidate_cells_udf(batch: pa.Array, home_cells: pa.Array) -> pa.Array:
        return _find_candidate_cells(
            batch, home_cells.to_numpy(), pivots, radii, min_cosine
        )

    block_offsets = lengths_to_offsets(-(-sizes // block_rows))
    first_block = split(lit(",".join(map(str, block_offsets))), ",").cast("array<long>")
    home_cell = col("home.cell")
    cell = col("cell")
    num_blocks = int(block_offsets[-1])
    num_home_blocks = first_block[home_cell + 1] - first_block[home_cell]
    home_block = first_block[home_cell] + pmod(xxhash64("node"), num_home_blocks)
    # Compare each pair of blocks once: the one with the shorter forward cyclic distance probes.
    doubled_distance = 2 * pmod(col("block") - col("own"), lit(num_blocks))
    should_compare = (doubled_distance < num_blocks) | (
        doubled_distance == num_blocks
    ) & (col("own") < col("block"))
    return (
        assigned_df.withColumn("own", home_block)
        .withColumn(
            "cell",
            explode(candidate_cells_udf.asNondeterministic()("embedding", home_cell)),
        )
        .withColumn(
            "block", explode(sequence(first_block[cell], first_block[cell + 1] - 1))
        )
        .filter(should_compare)
        .selectExpr(
            "block", "block <> own AS is_visitor", "node", "copies", "embedding"
        )
        .repartition("block")
        .sortWithinPartitions("block", "is_visitor")
        .mapInArrow(
            partial(_join_blocks, min_cosine), "node long, links long, root long"
        )
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two to avoid overflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_normalized_slices(vectors: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(vectors), _ROWS_PER_SLICE):
        yield _l2_normalize(_to_scaled_matrix(vectors[start : start + _ROWS_PER_SLICE]))


def _cosine_to_euclidean(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _find_candidate_cells(
    vectors: pa.Array,
    home_cells: np.ndarray,
    pivots: np.ndarray,
    radii: np.ndarray,
    min_cosine: float,
) -> pa.ListArray:
    search_radius = _cosine_to_euclidean(min_cosine) + _TOLERANCE
    counts = []
    cells = []
    for slice_index, normalized in enumerate(_iter_normalized_slices(vectors)):
        slice_cells = home_cells[slice_index * _ROWS_PER_SLICE :][: len(normalized)]
        cosines = normalized @ pivots.T
        near_ball = _cosine_to_euclidean(cosines) <= radii + search_radius
        margin = np.take_along_axis(cosines, slice_cells[:, None], axis=1) - cosines
        near_plane = (
            margin
            <= search_radius * _cosine_to_euclidean(pivots[slice_cells] @ pivots.T)
            + _TOLERANCE
        )
        counts.append((near_ball & near_plane).sum(axis=1))
        cells.append(np.nonzero(near_ball & near_plane)[1])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(counts)), np.concatenate(cells)
    )


class _VectorBlock:
    """The build side of a block join: one block's vectors with their running link counts and roots."""

    def __init__(self, build_batch: pa.RecordBatch, min_cosine: float):
        self._min_cosine = min_cosine
        self._nodes = build_batch["node"].to_numpy()
        self._copies = build_batch["copies"].to_numpy()
        self._vectors = _to_scaled_matrix(build_batch["embedding"])
        self._units = _l2_normalize(self._vectors)
        self._roots = np.arange(len(build_batch))
        # Start negative to cancel out each vector matching itself in the self-join below.
        self._links = -self._copies
        for start in range(0, len(build_batch), _ROWS_PER_SLICE):
            self.meet(build_batch[start : start + _ROWS_PER_SLICE])

    def meet(self, probe_batch: pa.RecordBatch) -> pa.RecordBatch:
        """Update the block's link counts and roots, and return those of the matching probe rows."""
        vectors = _to_scaled_matrix(probe_batch["embedding"])
        cosines = _l2_normalize(vectors) @ self._units.T
        candidates = np.flatnonzero(
            cosines.max(axis=1) >= self._min_cosine - _TOLERANCE
        )
        linked = self._linked(vectors[candidates], cosines[candidates])
        candidates = candidates[linked.any(axis=1)]
        linked = linked[linked.any(axis=1)]
        self._links = (
            self._links + probe_batch["copies"].to_numpy()[candidates] @ linked
        )
        for neighbor_mask in linked:
            roots = self._roots[neighbor_mask]
            if roots.min() != roots.max():
                self._roots[np.isin(self._roots, roots)] = roots.min()
        nodes = probe_batch["node"].to_numpy()[candidates]
        first_neighbor = linked.argmax(axis=1)
        columns = [
            nodes,
            linked @ self._copies,
            self._nodes[self._roots[first_neighbor]],
        ]
        return pa.record_batch(columns, list(_LINK_FIELDS))

    def findings(self) -> pa.RecordBatch:
        """Return the link count and root of each build-side row that has links."""
        columns = [self._nodes, self._links, self._nodes[self._roots]]
        return pa.record_batch(columns, list(_LINK_FIELDS)).filter(self._links > 0)

    def _linked(self, vectors: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that meet the similarity threshold.

        Borderline pairs are recomputed from the unnormalized vectors, so the result does not depend
        on which block compares them.
        """
        rows, columns = np.nonzero(np.abs(cosines - self._min_cosine) <= _TOLERANCE)
        for start in range(0, len(rows), 4096):
            pairs = rows[start : start + 4096], columns[start : start + 4096]
            a, b = vectors[pairs[0]], self._vectors[pairs[1]]
            norms = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
            cosines[pairs] = (a * b).sum(axis=1) / norms
        return cosines >= self._min_cosine


def _join_blocks(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load one block at a time into memory and stream its probe rows against it."""
    block = None
    for group_batches in iter_sorted_groups(batches, ["block", "is_visitor"]):
        for batch in group_batches:
            if batch["is_visitor"][0].as_py():
                starts = range(0, len(batch), _ROWS_PER_SLICE)
                yield from (
                    block.meet(batch[start : start + _ROWS_PER_SLICE])
                    for start in starts
                )
                continue
            if block:
                yield block.findings()
            block = _VectorBlock(pa.concat_batches([batch, *group_batches]), min_cosine)
    if block:
        yield block.findings()
