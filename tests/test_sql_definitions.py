"""Check that queries match their SQL definitions on typical, edge-case and empty tables."""

import pytest

from rosterlens.plans.catalogue import all_queries, sql_definition
from tests.comparison import assert_matches_definition

QUERIES_WITH_SQL = [
    name for name, query in all_queries().items() if sql_definition(query)
]


@pytest.fixture(scope="module")
def comparisons(spark, start_early, small_dir, awkward_dir, empty_dir):
    data_dirs = {"ordinary": small_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name, tables):
        assert_matches_definition(spark, name, data_dirs[tables])

    return start_early(compare, "name", "tables")


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
