"""Test that MinHash finds the same connected components as all-pairs Jaccard comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pytest

from millwatch.llm.group_links import components_within_groups
from millwatch.llm.minhash_dedup import drop_near_duplicates, find_near_duplicates
from millwatch.session import materialized, create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    find_component_roots,
    generate_words,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TIES = [("p", 40), ("p", 50), ("q", 39), ("q", 49)]


def brute_force_dedup(texts, width):
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (x, y)
        for (x, a), (y, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = find_component_roots(range(len(texts)), edges)
    return {x: (len(shingle_sets[x]), roots[x], roots[x] == x) for x in roots}


def replace_words(words, seed, num_edits):
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"e{seed}" if i in positions else word for i, word in enumerate(words)
    )


@pytest.mark.parametrize(("width", "block_bytes"), [(5, 2 << 20), (4, 6000), (4, 1500)])
def test_components_match_brute_force_for_any_block_size(spark, width, block_bytes):
    unique_words = [f"w{i}" for i in range(400)]
    template = generate_words("template", 100)
    long_template = generate_words("long", 30_000 if width == 5 else 300)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("Two Words", "two\nWORDS", "two words more", "É a", "é a"),
        # A transitive chain with disjoint ends, and a cluster straddling the similarity threshold.
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 200, 8)),
        *(replace_words(template, seed, seed % 5) for seed in range(150)),
        # A Jaccard similarity of 40/50 meets the threshold, but 39/49 does not.
        *(
            " ".join(f"{prefix}{x}" for x in range(size + width - 1))
            for prefix, size in TIES
        ),
        *(replace_words(long_template, seed, 3) for seed in range(2)),
        *(" ".join(generate_words(seed, 60)) for seed in range(20)),
    ]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, texts), width, block_bytes=block_bytes
    )
    assert collect_by_id(result_df) == brute_force_dedup(texts, width)


def test_large_group_preserves_connectivity_with_bounded_intermediate_rows(spark):
    # Values are connected if they differ by at most 1: one large cluster plus short, separate chains.
    values = [0] * 1500 + [10 + x + x // 3 for x in range(90)] + [1, 2, 3]
    rows = [(7, node, str(value)) for node, value in enumerate(values)]
    members_df = create_local_dataframe(
        spark, rows, {"group": "long", "node": "long", "payload": "string"}
    )
    materialized_dfs = []

    def materialize_and_track(df):
        materialized_dfs.append(materialized(df))
        return materialized_dfs[-1]

    def make_match_predicate(payloads):
        numbers = np.array(payloads.to_pylist(), int)
        return lambda index, candidates: abs(numbers[candidates] - numbers[index]) <= 1

    roots = collect_by_id(
        components_within_groups(
            members_df, make_match_predicate, 100, materialize_and_track
        )
    )
    chain_roots = {1500 + x: (1500 + x - x % 3,) for x in range(90) if x % 3}
    assert (
        roots == dict.fromkeys([*range(1, 1500), 1590, 1591, 1592], (0,)) | chain_roots
    )
    assert max(df.count() for df in materialized_dfs) < 5 * len(values)


def test_keeps_one_full_row_per_component_and_id(spark):
    rows = [(5, "a b"), (3, "A B"), (3, "A B"), (None, "z"), (9, "q"), (9, "p")]
    docs = documents(spark, rows + [(1, None), (2, None)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_id(deduplicated_df.select("doc_id", "text")) == {
        1: (None,),
        2: (None,),
        3: ("A B",),
        9: ("q",),
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
