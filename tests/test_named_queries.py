"""Run every named query on realistic, edge-case and empty tables, comparing with its reference SQL if available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logloom.plans import named_queries
from tests.support import assert_matches_sql, get_reference_sql

QUERIES = named_queries()


def run_and_compare(spark, query, data_dir):
    result = query(spark, data_dir)
    if get_reference_sql(query):
        assert_matches_sql(result, get_reference_sql(query), data_dir)
    else:
        result.collect()
    return result


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected cases concurrently, since each spends most of its time waiting for small Spark jobs."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_and_compare,
            spark,
            QUERIES[case["name"]],
            request.getfixturevalue(case["data"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_result(runs, name, data):
    result = runs[name, data].result()
    if not get_reference_sql(QUERIES[name]):
        assert result.isEmpty() == (data == "empty_data")
        assert all(
            run.result().dtypes == result.dtypes
            for (query_name, _), run in runs.items()
            if query_name == name
        )
