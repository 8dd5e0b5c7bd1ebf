"""Check that every query with a reference SQL statement returns the same result as that SQL."""

import pytest

from playtally.queries.index import discover_queries
from playtally.queries.statements import has_statement
from tests.helpers import assert_matches_statement, get_sample_dir

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_statement(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, name):
    data_dir = get_sample_dir("sf0.001")
    assert_matches_statement(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_statement(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_with_hot_key_splitting_and_no_broadcast(spark, awkward_dir, name):
    assert_matches_statement(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_statement(QUERIES[name](spark, empty_dir), name, empty_dir)
