"""Test base quality metrics against a Python reference, and likelihood-ratio filtering."""

from collections import Counter

import pytest

from millwatch.llm.quality_rules import fit_log_ratios, evaluate_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    split_words,
)


def compute_expected_metrics(text):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    metrics = (
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return len(words), *metrics, failed, not failed, 0.0


def make_numbered_text(start, count):
    return " ".join(f"w{number}" for number in range(start, start + count))


def test_base_metrics_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_numbered_text(0, 19),
        make_numbered_text(0, 20),
        "x " * 8,
        "x " * 9,
        f"{make_numbered_text(0, 7)} a {make_numbered_text(0, 7)} b {make_numbered_text(50, 9)}",
        f"{make_numbered_text(0, 9)} {make_numbered_text(100, 42)} {make_numbered_text(0, 9)}",
        f"{make_numbered_text(0, 9)} {make_numbered_text(100, 41)} {make_numbered_text(0, 9)}",
        "a <b>\n\n \n \na <b>\na <b>\r\n#*$%&|\n",
        " ".join(generate_words(1, 60_000) + generate_words(1, 100)),
    ]
    expected = {
        doc_id: compute_expected_metrics(text) for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_id(evaluate_quality_rules(documents(spark, texts), [0.0]))
        == expected
    )


def test_drops_low_quality_text_and_keeps_unlabelled_prose_without_python_udfs(spark):
    low_quality_texts = [
        " ".join(f"{word.upper()}!!" for word in generate_words(-n, 200))
        for n in range(1, 21)
    ]
    docs_df = documents(
        spark,
        [" ".join(generate_words(n, 200)) for n in range(100)] + low_quality_texts,
    )
    result_df = evaluate_quality_rules(
        docs_df, fit_log_ratios(docs_df, docs_df.where("doc_id < 40"))
    )
    assert sorted(collect_by_id(result_df.where("kept"))) == list(range(100))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_min_score_threshold_is_inclusive(spark):
    docs_df = documents(spark, [make_numbered_text(0, 30)])
    assert evaluate_quality_rules(docs_df, [-0.5], min_score=-0.5).first()[-2:] == (
        True,
        -0.5,
    )
    assert not evaluate_quality_rules(docs_df, [-0.500001], min_score=-0.5).first().kept


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (1, "a b"), (None, "c")]])
def test_evaluates_every_row_when_trusted_set_is_empty(spark, rows):
    docs_df = documents(spark, rows)
    log_ratios = fit_log_ratios(docs_df, docs_df.limit(0), buckets=64)
    assert log_ratios == [0.0] * 64
    assert evaluate_quality_rules(docs_df, log_ratios).count() == len(rows)
