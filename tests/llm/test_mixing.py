"""Test that data mixing meets per-source targets and orders documents by schedule."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from millwatch.llm.mixing import (
    assign_schedules_round_robin,
    sort_in_training_order,
    plan_mix,
)
from millwatch.session import create_local_dataframe
from tests.llm.corpora import collect_by_id, documents


def make_corpus_df(spark, counts, extra_rows=()):
    """Build a corpus with the given number of ten-word documents per source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "word " * 10, None, source) for doc_id, source in enumerate(sources)
    ]
    return documents(spark, [*rows, *extra_rows])


def make_schedules_df(spark, by_source):
    return create_local_dataframe(
        spark, by_source.items(), {"source": "string", "schedule": "array<double>"}
    )


def test_assigns_schedules_in_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "B", "a", "src10", "src2", "￮", "🙂", None]
    schedules_df = assign_schedules_round_robin(
        make_corpus_df(spark, dict.fromkeys(sorted_sources, 2)), [[5], [2], [1]]
    )
    assert collect_by_id(schedules_df) == {
        source: ([(5, 2, 1)[n % 3]],) for n, source in enumerate(sorted_sources)
    }


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    edge_case_rows = [
        (0, "word " * 10, None, "a"),
        (None, "no id"),
        (-1, None),
        (-2, " ", None, "blank"),
    ]
    docs = make_corpus_df(
        spark, {"a": 10, "b": 35, None: 50, "unplanned": 5}, edge_case_rows
    )
    weights = {
        "a": [5.0],
        "b": [4.0, 0.0],
        None: [1.0],
        "blank": [9.0],
        "absent": [9.0],
    }
    mix = plan_mix(docs, make_schedules_df(spark, weights), budget=1.5)
    per_source = mix.documents.groupBy("source", "source_size", "target").agg(
        F.sum("taken")
    )
    assert collect_by_id(per_source) == {
        "a": (100, 200.0, 200),
        "b": (350, 700.0, 700),
        None: (500, 600.0, 600),
        "unplanned": (50, 0.0, 0),
        "blank": (0, 0.0, 0),
    }
    sampled_size_counts = Counter(
        row.taken for row in mix.documents.filter("source IS NULL").collect()
    )
    assert sampled_size_counts == {10: 40, 20: 10, 0: 1}


def test_positions_follow_inverse_cdf_of_schedule(spark):
    docs = make_corpus_df(spark, {"rising": 50, "late": 50})
    mix = plan_mix(
        docs, make_schedules_df(spark, {"rising": [0.0, 2.0], "late": [0.0, 0.0, 4.0]})
    )
    draws = mix.draws.collect()
    quantiles = [(i + 0.5) / 50 for i in range(50)]
    assert [x.position for x in draws if x.doc_id < 50] == pytest.approx(
        [x**0.5 for x in quantiles]
    )
    late_positions = [(1 + quantile**0.5) / 2 for quantile in quantiles]
    assert [x.position for x in draws if x.doc_id >= 50] == pytest.approx(
        late_positions
    )


def test_mix_is_deterministic_and_full_rows_follow_draw_order(spark):
    docs = make_corpus_df(
        spark, {"a": 40, "b": 40}, [(99, "long " * 100_000, None, "c")]
    )
    schedules_df = make_schedules_df(spark, {"a": [1.0], "b": [1.0], "c": [200.0]})
    draws = plan_mix(docs, schedules_df, budget=1.25).draws.collect()
    ordered_df = sort_in_training_order(
        docs, plan_mix(docs.repartition(5), schedules_df, budget=1.25)
    )
    assert ordered_df.columns == docs.columns
    assert [row.doc_id for row in ordered_df.collect()] == [
        draw.doc_id for draw in draws
    ]
    assert draws == sorted(draws, key=lambda draw: (draw.position, draw.doc_id))
    assert Counter(draw.epoch for draw in draws) == {0: 81, 1: 44}


def test_empty_input_returns_empty_mix(spark):
    docs = make_corpus_df(spark, {})
    mix = plan_mix(docs, assign_schedules_round_robin(docs, [[1]]))
    assert mix.documents.count() == mix.draws.count() == 0


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="not negative"):
        plan_mix(
            make_corpus_df(spark, {"a": 1}),
            make_schedules_df(spark, {"a": [1.0, -1.0]}),
        )
