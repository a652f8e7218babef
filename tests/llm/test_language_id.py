"""Test language identification on held-out texts and rejection of unknown languages."""

import numpy as np
import pytest

from millwatch.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpora import ALPHABETS, collect_by_id, documents, generate_words

UNDETERMINED_RESULT = ("und", 0.0, True)


def sample(start_id, count):
    languages = [list(ALPHABETS)[i % 3] for i in range(count)]
    return [
        (
            doc_id,
            " ".join(generate_words(doc_id, 3 + doc_id % 200, ALPHABETS[lang])),
            lang,
        )
        for doc_id, lang in enumerate(languages, start_id)
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [
        (-1, None, "dd"),
        (-2, "123", "dd"),
        (-3, "text", None),
        (None, "aek lmn", "aa"),
    ]
    return documents(spark, sample(0, 300) + sample(0, 5) + invalid_rows)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, centroids_per_language=3, max_examples=80)


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    rows = [*sample(1000, 200), (1, " ".join(generate_words(1, 200_000)).upper(), "aa")]
    predictions = collect_by_id(
        identify_languages(documents(spark, [row[:2] for row in rows]), model)
    )
    assert {x: (lang, rejected) for x, (lang, _, rejected) in predictions.items()} == {
        doc_id: (lang, False) for doc_id, _, lang in rows
    }
    assert all(0 < score <= 1 for _, score, _ in predictions.values())
    assert model.languages == [lang for lang in ALPHABETS for _ in range(3)]


def test_unknown_language_is_rejected_but_assigned_nearest_label(spark, model):
    unknown_df = documents(
        spark, [" ".join(generate_words(0, count, "абвгдежз")) for count in (10, 500)]
    )
    for lang, _, rejected in collect_by_id(
        identify_languages(unknown_df, model)
    ).values():
        assert lang in ALPHABETS and rejected


def test_each_row_without_letters_is_undetermined(spark, model):
    rows = [(1, None), (1, None), (None, ""), (2, " 12 ?! 🙂")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [row[1:] for row in predictions] == [UNDETERMINED_RESULT] * 4


def test_model_is_independent_of_partitioning(training, model):
    refitted = fit_language_model(
        training.repartition(7), centroids_per_language=3, max_examples=80
    )
    assert np.array_equal(refitted.centroids, model.centroids)


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same text", "zz"), (2, "same text", "mm")])
    predictions = identify_languages(docs, fit_language_model(docs)).collect()
    assert [row.lang_pred for row in predictions] == ["mm", "mm"]


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_model).count() == 0
    assert collect_by_id(
        identify_languages(documents(spark, ["words"]), empty_model)
    ) == {0: UNDETERMINED_RESULT}
