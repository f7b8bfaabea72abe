"""Check each query that has reference SQL against DuckDB on three datasets."""

from functools import partial
from importlib import import_module, util

import pytest

from spokeflow.queries.catalog import all_queries
from spokeflow.session import run_concurrently
from tests.helpers import assert_same_rows, run_sql


def get_reference_sql(query):
    sql_module = f"{query.__module__}_sql"
    return util.find_spec(sql_module) and getattr(
        import_module(sql_module), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = [
    name for name, query in all_queries().items() if get_reference_sql(query)
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    query = all_queries()[name]

    def compare_results(data_dir):
        expected = run_sql(data_dir, get_reference_sql(query))
        assert expected.num_rows or data_dir == empty_dir
        assert_same_rows(query(spark, data_dir).toArrow(), expected)

    run_concurrently(
        spark,
        *[
            partial(compare_results, path)
            for path in (sample_dir, awkward_dir, empty_dir)
        ],
    )
