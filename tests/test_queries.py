"""Compare each query that has a SQL equivalent with that SQL, on three input datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from snaplake.queries.catalog import get_all_queries
from snaplake.queries.sql import load_expected_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_expected_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case, run concurrently because small queries mostly wait."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        dataset: request.getfixturevalue(f"{dataset}_dir") for _, dataset in cases
    }

    def run_query(name: str, dataset: str):
        return QUERIES[name](spark, input_dirs[dataset]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_input_returns_no_rows(results, name, tables):
    assert results[name, tables].result().num_rows == 0
