"""Test the quality classifier's held-out accuracy and probability calibration."""

import numpy as np
import pytest

from millwatch.llm.network import fit_mlp, fit_temperature
from millwatch.llm.quality_classifier import (
    fit_quality_model,
    fit_word_vectors,
    score_quality,
)
from millwatch.session import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_words

LABEL_SCHEMA = {"doc_id": "long", "quality": "int"}


def made_up_text(number):
    """Generate synthetic text. Every third text is low quality: symbol spam or one repeated word."""
    words = generate_words(number, 60 + number % 50)
    if number % 3:
        return " ".join(words)
    return (
        " ".join(f"{word}$$$" for word in words)
        if number % 2
        else f"{words[0]} " * len(words)
    )


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    texts = [
        *map(made_up_text, range(400)),
        " ".join(generate_words(0, 50_000)),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts)
    edge_case_labels = [(0, 1), (None, 1), (301, None), (302, 7), (9999, 0)]
    labels_df = create_local_dataframe(
        spark,
        [(x, int(x % 3 > 0)) for x in range(300)] + edge_case_labels,
        LABEL_SCHEMA,
    )
    scores = collect_by_id(
        score_quality(docs_df, fit_quality_model(docs_df, labels_df, max_examples=250))
    )
    assert all((scores[x][0] >= 0.5) == (x % 3 > 0) for x in range(300, 400))
    assert len(scores) == len(texts) and all(
        0 <= score <= 1 for (score,) in scores.values()
    )
    assert scores[402] + scores[403] == pytest.approx(scores[401] * 2)


@pytest.mark.parametrize(
    ("rows", "labels", "score"),
    [
        ([], [], 0.5),
        ([(1, "a"), (1, "a"), (None, "b"), (2, None)], [(1, 1), (2, 1)], 0.75),
    ],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, labels, score):
    docs_df = documents(spark, rows)
    scored_df = score_quality(
        docs_df,
        fit_quality_model(docs_df, create_local_dataframe(spark, labels, LABEL_SCHEMA)),
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * len(rows)
    )


def test_words_with_same_context_get_same_vector(spark):
    vectors = fit_word_vectors(
        documents(spark, ["the cat sat", "the dog sat", "alone"])
    )
    nonzero_vectors = vectors[vectors.any(axis=1)]
    assert len(nonzero_vectors) == 4 and len(np.unique(nonzero_vectors, axis=0)) == 3


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = fit_mlp(features[:2000], labels[:2000])
    assert (
        np.mean((network.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)
