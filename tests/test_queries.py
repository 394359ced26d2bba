"""Tests comparing each query that has reference SQL with the result of that SQL in DuckDB."""

import inspect

import pytest

from tallyhouse import queries
from tallyhouse.sources.scratch import scratch_scope
from tests.support import (
    CLUSTER_SETTINGS,
    assert_same_rows,
    new_session,
    run_sql,
    running_ahead,
)

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in queries.get_queries_by_name().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def results(request, session, sample_dir, awkward_dir, empty_dir):
    """Yield a function that returns the Spark and DuckDB results for a query and dataset."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def run_query(name, tables):
        query, sql = QUERIES_WITH_SQL[name]
        spark = new_session(session, CLUSTER_SETTINGS if tables == "awkward" else {})
        with scratch_scope(spark):
            return query(spark, data_dirs[tables]).toArrow(), run_sql(
                data_dirs[tables], sql
            )

    with running_ahead(request, run_query) as get_result:
        yield get_result


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name, tables):
    actual, expected = results(name=name, tables=tables)
    if tables == "awkward":
        assert expected.num_rows > 0
    assert_same_rows(actual, expected)
