"""Verify that the query plans used for small and large corpora produce the same results."""

from functools import partial

import pytest

import corpus_pipeline
from millwatch.llm import queries
from millwatch.llm.frames import MAX_BROADCAST_ENTRIES, broadcast_if_small
from tests.comparing import assert_same_table

# Force shuffle joins, disable partition coalescing, and use many small Arrow batches per task.
LARGE_INPUT_CONF = {
    MAX_BROADCAST_ENTRIES: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 5,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
}


def token_stream(spark, folder):
    """Run the pipeline and collect doc IDs, token counts and token ID hashes in training order."""
    tokens_df = corpus_pipeline.run(spark, folder).orderBy("read_order")
    return tokens_df.selectExpr("doc_id", "n_tokens", "xxhash64(ids)").collect()


@pytest.fixture
def small_and_large(spark, recordings, configure):
    """Return a function that runs a job with the default config, then the large-input config."""

    def run_with_both_configs(job):
        run_job = partial(job, spark, str(recordings / "sf0.01"))
        small_plan_result = run_job()
        for key, value in LARGE_INPUT_CONF.items():
            configure(key, value)
        return small_plan_result, run_job()

    return run_with_both_configs


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.stored_token_ids,
        queries.embedding_components,
        queries.predicted_languages,
        queries.quality_scores,
        queries.near_duplicate_components,
        queries.archived_pages,
        queries.curriculum_shares,
        queries.byte_token_digests,
        queries.repeated_passage_removal,
    ],
)
def test_query_results_match_across_plans(small_and_large, query):
    expected, actual = small_and_large(
        lambda spark, folder: query(spark, folder).toArrow()
    )
    assert len(expected)
    assert_same_table(actual, expected)


def test_pipeline_tokens_and_order_match_across_plans(small_and_large):
    expected, actual = small_and_large(token_stream)
    assert expected and actual == expected


@pytest.mark.parametrize(("limit", "is_broadcast"), [(6, True), (5, False)])
def test_broadcast_if_small_respects_entry_limit(spark, configure, limit, is_broadcast):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MAX_BROADCAST_ENTRIES, limit)
    joined = spark.range(9).join(broadcast_if_small(spark.range(3), entries=2), "id")
    assert (
        "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast
