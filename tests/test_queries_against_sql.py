"""Check that each query with reference SQL matches the result of running that SQL in DuckDB."""

import inspect

import pytest

from skytally.plans import named_queries
from tests.support import assert_same_result, run_sql

QUERIES = named_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    """Return the path of the dataset with extra nulls and duplicates, falling back to sf0.01."""
    edge_case_dir = data_root / "odd"
    return str(edge_case_dir if edge_case_dir.exists() else data_root / "sf0.01")


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_result(
        QUERIES[name](spark, data_dir), run_sql(SQL_STATEMENTS[name], data_dir)
    )
