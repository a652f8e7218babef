"""Tests that each query with reference SQL matches the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from millwatch.operators.series import ROWS_PER_SLICE_KEY
from millwatch.queries.registry import QUERIES, get_reference_sql
from tests.comparing import assert_same_table, connect_duckdb

STATED_IN_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module", params=["recording", "odd rows"])
def dataset(request, spark, recordings, awkward):
    """Return a session and data directory. Edge-case data uses small slices to split its hot key."""
    if request.param == "recording":
        return spark, str(recordings / "sf0.01")
    small_slice_session = spark.newSession()
    small_slice_session.conf.set(ROWS_PER_SLICE_KEY, "100")
    return small_slice_session, awkward


@pytest.fixture(scope="module")
def results(request, dataset):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    tests = (test for test in request.session.items if test.module is request.module)
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda x: QUERIES[x](*dataset).toArrow(), name)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_query_matches_reference_sql(dataset, results, name):
    _, data_dir = dataset
    expected = connect_duckdb(data_dir).sql(get_reference_sql(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)
