"""Test that each pipeline stage applies its transformation and preserves the remaining data."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from millwatch.llm.byte_bpe import decode_to_bytes
from millwatch.llm.queries import BYTE_RANKS, vocabulary_path
from millwatch.session import materialized
from tests.llm.corpora import collect_by_id, documents, generate_words

CLEAN_DOCS = [
    (x, " ".join(generate_words(x, 120)), "aa", ("a", "b", None)[x % 3])
    for x in range(60)
]
LONG_DOC = (60, " ".join(generate_words(60, 9000)), None, "a")
SHARED_PASSAGE = " ".join(generate_words("passage", 55))
UNIQUE_TEXTS = {x: " ".join([*generate_words(x, 70), f"own{x}"]) for x in (80, 81)}
INJECTED_DOCS = [
    CLEAN_DOCS[0],
    (None, " ".join(generate_words("no id", 50)), "aa", "a"),
    (70, None, "aa", "a"),
    (71, "12 34", "aa", "a"),
    (72, " ".join(generate_words(72, 100, "абвгдежз")), None, "a"),
    (73, CLEAN_DOCS[1][1], "aa", "b"),
    (74, f"{CLEAN_DOCS[2][1]} more", "aa", "b"),
    *((x, f"{text}\n{SHARED_PASSAGE}", "aa", "a") for x, text in UNIQUE_TEXTS.items()),
    (82, SHARED_PASSAGE, "aa", "a"),
]


@pytest.fixture(scope="module")
def results(spark):
    """Return the input DataFrame followed by the output of each stage."""
    dfs = [documents(spark, [*CLEAN_DOCS, LONG_DOC, *INJECTED_DOCS])]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialized(stage(spark, dfs[-1], "")))
    return dfs


def ids_in(table):
    return Counter(row.doc_id for row in table.select("doc_id").collect())


def test_all_stages_except_last_preserve_schema(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])


def test_each_filter_drops_only_its_injected_documents(results):
    input_ids, language_filtered_ids, deduped_ids, span_deduped_ids = map(
        ids_in, results[:4]
    )
    assert input_ids - language_filtered_ids == Counter([70, 71, 72])
    assert language_filtered_ids - deduped_ids == Counter([0, None, 73, 74])
    assert deduped_ids - span_deduped_ids == Counter([82])


def test_removes_repeated_passages_and_preserves_clean_texts(results):
    expected_texts = {x: text for x, text, *_ in [*CLEAN_DOCS, LONG_DOC]} | {
        x: f"{text}\n" for x, text in UNIQUE_TEXTS.items()
    }
    actual = collect_by_id(results[3].select("doc_id", "text", "n_chars"))
    assert actual == {x: (text, len(text)) for x, text in expected_texts.items()}


def test_tokens_decode_to_mixed_corpus_in_order(results):
    mixed_df, tokens_df = results[4:]
    assert max(ids_in(mixed_df).values()) == 2 and ids_in(mixed_df)[60]
    decoded_text = decode_to_bytes("ids", vocabulary_path(BYTE_RANKS)).cast("string")
    expected_df = mixed_df.orderBy("_metadata.file_name", "_metadata.row_index").select(
        "doc_id", "text"
    )
    assert (
        tokens_df.orderBy("read_order").select("doc_id", decoded_text).collect()
        == expected_df.collect()
    )


def test_job_writes_tokens_in_training_order_and_does_not_overwrite(results, tmp_path):
    results[0].write.parquet(str(tmp_path / "documents.parquet"))
    args = [str(tmp_path), str(tmp_path / "tokens")]
    corpus_pipeline.main(args)
    files = sorted((tmp_path / "tokens").glob("*.parquet"))
    written_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert (
        written_rows
        == results[-1].orderBy("read_order").drop("read_order").toArrow().to_pylist()
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(args)


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]])
def test_corpus_without_usable_text_returns_no_rows(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
