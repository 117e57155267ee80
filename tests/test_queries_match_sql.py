"""Test that every query with a SQL equivalent matches its reference SQL result."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from chargeyard.plans.catalog import STORED_MODELS
from chargeyard.plans.warehouse import Warehouse
from chargeyard.queries import loads, tables
from chargeyard.queries.lookup import discover_queries
from chargeyard.queries.sql import load_sql_statements
from tests.support import assert_same_rows, run_sql

SQL = load_sql_statements()
QUERIES = {name: query for name, query in discover_queries().items() if name in SQL}
WRITING_MODULES = {
    module.__name__
    for module in (
        tables,
        loads,
    )
}
REPORTS = [
    name for name, query in QUERIES.items() if query.__module__ not in WRITING_MODULES
]


def prefetch_queries(
    request, run_query: Callable[[str], DataFrame]
) -> Iterator[dict[str, Future]]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda name=name: run_query(name).toArrow()) for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def from_raw(request, spark, unruly_dir):
    yield from prefetch_queries(request, lambda name: QUERIES[name](spark, unruly_dir))


@pytest.fixture(scope="module")
def from_warehouse(request, spark, sample_warehouse):
    yield from prefetch_queries(
        request, lambda name: QUERIES[name](spark, sample_warehouse)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_dirty_raw_tables(from_raw, unruly_dir, name):
    expected = run_sql(SQL[name], unruly_dir)
    assert expected.num_rows > 0
    assert_same_rows(from_raw[name].result(), expected)


@pytest.mark.parametrize("name", [name for name in STORED_MODELS if name in SQL])
def test_stored_table_matches_sql_on_sample_warehouse(spark, sample_warehouse, name):
    stored_df = Warehouse(spark, sample_warehouse).get(name)
    assert_same_rows(stored_df, run_sql(SQL[name], sample_warehouse))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_sample_warehouse(from_warehouse, sample_warehouse, name):
    assert_same_rows(
        from_warehouse[name].result(), run_sql(SQL[name], sample_warehouse)
    )
