"""Test the built-in queries on a recorded corpus against SQL, tokenizers or held-out labels."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from millwatch.llm import queries
from tests.comparing import assert_same_table, connect_duckdb
from tests.llm.corpora import split_words

STATED_IN_SQL = [
    (queries.embedding_components, queries.EMBEDDING_COMPONENTS_SQL),
    (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
    (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    (queries.repeated_passage_removal, queries.REPEATED_PASSAGE_REMOVAL_SQL),
]


@pytest.fixture(scope="module")
def folder(recordings):
    return recordings / "sf0.01"


@pytest.fixture(scope="module")
def run(spark, folder):
    """Return a function that runs a query, joins documents and labels, and sorts by doc_id."""
    docs_pdf = pd.read_parquet(folder / "documents.parquet")
    docs_pdf = docs_pdf.merge(
        pd.read_parquet(folder / "labels.parquet"), "left", "doc_id"
    )

    def run_and_join_documents(query):
        result_pdf = query(spark, str(folder)).toPandas()
        assert sorted(result_pdf.doc_id) == sorted(docs_pdf.doc_id)
        return result_pdf.merge(
            docs_pdf, on="doc_id", suffixes=("", "_given")
        ).sort_values("doc_id")

    return run_and_join_documents


def encode_texts(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(queries.vocabulary_path(tokenizer_name))
    return [
        x.ids
        for x in tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
    ]


@pytest.mark.parametrize(
    ("query", "sql"), STATED_IN_SQL, ids=lambda x: getattr(x, "__name__", "")
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_same_table(
        query(spark, str(folder)), connect_duckdb(folder).sql(sql).to_arrow_table()
    )


def test_quality_verdicts_keep_high_quality_and_drop_low_quality_documents(run):
    pdf = run(queries.quality_verdicts)
    assert pdf[(pdf.quality == 1) & ~pdf.base_failed].kept.mean() > 0.99
    assert pdf[pdf.quality == 0].kept.mean() < 0.1
    assert pdf[pdf.quality.isna()].kept.mean() > 0.8


def test_stored_token_ids_match_tokenizer(run):
    pdf = run(queries.stored_token_ids)
    expected_ids = [
        np.array([*x, 2], "<u4") for x in encode_texts(queries.WORD_TOKENIZER, pdf.text)
    ]
    assert list(pdf.ids_crc32) == list(map(zlib.crc32, expected_ids))
    assert list(pdf.start + pdf.n_tokens) == list(
        np.cumsum(list(map(len, expected_ids)))
    )


def test_predicts_language_of_held_out_documents(run):
    pdf = run(queries.predicted_languages)
    assert list(pdf.held_out) == [zlib.crc32(b"%d" % x) % 4 == 2 for x in pdf.doc_id]
    assert (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() > 0.98
    assert pdf.rejected.mean() < 0.01


def test_predicts_quality_of_held_out_documents(run):
    pdf = run(queries.quality_scores)
    assert list(pdf.held_out) == [zlib.crc32(b"%d" % x) % 5 == 0 for x in pdf.doc_id]
    acceptance_rates = pdf[pdf.held_out].groupby("quality").predicted.mean()
    assert acceptance_rates[0] < 0.2 and acceptance_rates[1] > 0.97


def test_each_source_is_sampled_within_half_a_document_of_target(run):
    pdf = run(queries.curriculum_shares)
    assert list(pdf["size"]) == [len(split_words(text)) for text in pdf.text]
    assert (pdf.taken <= 2 * pdf["size"]).all()
    by_source = pdf.groupby("source")
    targets = by_source.target.first()
    caps = 2 * by_source["size"].sum()
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()
    weights = np.resize([5, 2, 1], len(targets))
    assert list(targets) == pytest.approx(
        list(np.minimum(weights * (targets / weights).max(), caps))
    )
    assert targets.sum() == pytest.approx(1.5 * pdf["size"].sum())


def test_byte_token_digests_match_reference_tokenizer(run):
    pdf = run(queries.byte_token_digests)
    serialized_ids = (
        " ".join(map(str, ids)) for ids in encode_texts("byte_bpe_50k.json", pdf.text)
    )
    assert list(pdf.ids_sha256) == [
        hashlib.sha256(x.encode()).hexdigest() for x in serialized_ids
    ]
    assert list(pdf.decoded_sha256) == [
        hashlib.sha256(x.encode()).hexdigest() for x in pdf.text
    ]
