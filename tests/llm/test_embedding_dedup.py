"""Test that the embedding range join matches a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from millwatch.llm.embedding_dedup import (
    _find_candidate_cells,
    find_embedding_duplicates,
)
from millwatch.session import create_local_dataframe
from tests.llm.corpora import (
    collect_by_id,
    find_component_roots,
    with_conflicting_columns,
)


def run_embedding_dedup(spark, rows, **options):
    df = create_local_dataframe(
        spark, rows, {"vec_id": "long", "embedding": "array<double>"}
    )
    return collect_by_id(
        find_embedding_duplicates(with_conflicting_columns(df), **options)
    )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "max_pivots"), [(7, 0.9, 99), (3, 0.99, 4)]
)
def test_edges_and_components_match_brute_force(
    spark, dimensions, min_cosine, max_pivots
):
    rng = np.random.default_rng(dimensions)
    base_vectors = rng.normal(size=(400, dimensions))
    cluster = base_vectors[0] + rng.normal(0, 0.05, (200, dimensions))
    vectors = rng.permutation(
        np.vstack([base_vectors, cluster, base_vectors[:20], [base_vectors[1]] * 50])
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    roots = find_component_roots(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = {x: (adjacency[x].sum() - 1, roots[x], roots[x] == x) for x in roots}
    options = {"min_cosine": min_cosine, "block_rows": 32, "max_pivots": max_pivots}
    assert (
        run_embedding_dedup(spark, enumerate(vectors.tolist()), **options) == expected
    )


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(spark):
    unmatched = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2 + [[5.0]]
    rows = [
        *enumerate(unmatched),
        (20, [3.0, 1.0, 0.0]),
        (21, [3.0, 0.0, 1.0]),
        (21, [3.0, 0.0, 1.0]),
        (21, [-1.0, 0.0, 0.0]),
        (None, [3.0, 1.0, 0.0]),
        (30, [3e200, 1e200]),
        (31, [3e-200, 1e-200]),
    ]
    pairs = {
        20: (1, 20, True),
        21: (1, 20, False),
        30: (1, 30, True),
        31: (1, 30, False),
    }
    assert (
        run_embedding_dedup(spark, rows)
        == {x: (0, x, True) for x in range(len(unmatched))} | pairs
    )


def test_empty_input_returns_no_rows(spark):
    assert run_embedding_dedup(spark, []) == {}


def test_only_vectors_near_boundary_probe_another_cell():
    pivots = np.array([[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0]])
    vectors = pa.array([[1.0, 0.05], [1.0, 0.9]])
    candidate_cells = _find_candidate_cells(
        vectors, np.array([0, 0]), pivots, np.full(3, 0.8), 0.9
    )
    assert candidate_cells.to_pylist() == [[0], [0, 1]]
