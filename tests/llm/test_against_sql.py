"""Test the text queries that have exact results against reference DuckDB SQL."""

import pytest

from tests.comparison import assert_matches_sql
from tripmart.llm import check_sql, queries

STATEMENTS = {
    queries.near_duplicate_groups: check_sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_passages: check_sql.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(query(spark, data_dir), STATEMENTS[query], data_dir)
