"""Test compacted-graph substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from millwatch.llm import substring_dedup
from millwatch.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from millwatch.session import materialized, create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    split_words,
)


def assert_equals_brute_force(spark, texts, width):
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(x[i : i + width]) for i in range(len(x) - width + 1)]
        for x in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = {}
    for doc_id, (words, ngrams) in enumerate(
        zip(words_by_doc, ngrams_by_doc, strict=True)
    ):
        repeated_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(width)
        }
        expected[doc_id] = [
            word for i, word in enumerate(words) if i not in repeated_positions
        ], len(repeated_positions)
    actual = collect_by_id(
        remove_repeated_spans(documents(spark, texts), width).drop("original")
    )
    assert {
        x: (split_words(text), removed) for x, (text, removed) in actual.items()
    } == expected


@pytest.mark.parametrize(("width", "vocabulary"), [(2, 80), (6, 5), (14, 2)])
def test_matches_brute_force_on_graphs_with_branches_and_cycles(
    spark, width, vocabulary
):
    rng = random.Random(width)
    texts = [
        " ".join(str(rng.randrange(vocabulary)) for _ in range(n)) for n in range(120)
    ]
    assert_equals_brute_force(spark, texts + EDGE_CASE_TEXTS, width)


def test_matches_brute_force_on_shared_passages_duplicates_and_loops(spark):
    passage = generate_words("passage", 90)
    long_doc = generate_words("long", 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join([*generate_words(n, n), *passage[n % 20 : 90 - n % 7], f"end{n}"])
            for n in range(60)
        ),
        *(
            " ".join([f"a{n}", *generate_words(size, size), f"z{n}"])
            for size in (34, 35)
            for n in (0, 1)
        ),
        *[" ".join(generate_words("copy", 80))] * 3,
        *("once " * 35, "twice " * 36, "a b c " * 30),
        " ".join(long_doc + long_doc[500:560]),
    ]
    assert_equals_brute_force(spark, texts, 35)


def test_shared_passage_compacts_into_one_path(spark):
    passage = " ".join(f"w{number}" for number in range(500))
    rows = [(walk_id, 1, f"in{walk_id} {passage} out{walk_id}") for walk_id in range(3)]
    walks_df = create_local_dataframe(
        spark, rows, {"walk": "long", "copies": "long", "text": "string"}
    )
    paths = substring_dedup._compact_walks(walks_df, 35, materialized).collect()
    assert Counter((x.start, x.end) for x in paths) == {
        (0, 35): 3,
        (1, 501): 3,
        (467, 502): 3,
    }


def test_preserves_remaining_whitespace_and_deduplicates_by_doc_id(spark):
    rows = [
        (1, " x\ny  a b\tc z\n"),
        (2, "a b c"),
        (3, "p q r"),
        (3, "p q r"),
        (None, "p q r"),
    ]
    docs_df = documents(spark, rows + [(3, "a"), (4, None)])
    assert collect_by_id(remove_repeated_spans(docs_df, 3).drop("original")) == {
        1: (" x\ny  z\n", 3),
        2: ("", 3),
        3: ("p q r", 0),
        4: (None, 0),
    }


def test_empty_input_returns_no_spans(spark):
    assert find_repeated_spans(documents(spark, [])).count() == 0
