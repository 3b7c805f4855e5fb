"""Compare end-to-end query results with independent reference implementations in DuckDB SQL or row-by-row Python."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from oddslake.plans import equivalent_sql, named_queries
from tests.support.results import assert_same_rows, run_duckdb
from tests.support.row_by_row import ReferenceQueries

QUERIES = named_queries()
SQL = equivalent_sql()


@pytest.fixture(scope="module")
def results(request, spark, table_folder, table_settings):
    """Return a future for each selected query. Queries run concurrently because small Spark jobs mostly wait."""
    names = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
    )
    with table_settings(), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda n: QUERIES[n](spark, table_folder).toArrow(), name)
            for name in names
        }


@pytest.fixture(scope="module")
def row_by_row(table_folder):
    return ReferenceQueries(table_folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(results, table_folder, name):
    actual = results[name].result()
    expected = run_duckdb(table_folder, SQL[name])
    assert actual.column_names == [column for column, *_ in expected.description]
    assert_same_rows(actual.to_pylist(), expected.fetchall())
