"""Tests that queries expressible in SQL match their DuckDB equivalents on the sample corpus."""

import duckdb
import pytest

from hoplake.llm import queries
from tests.comparing import assert_same_result


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact duplicates", "repeated passages"],
)
def test_query_matches_duckdb_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.register(
            "documents", queries.read_corpus(spark, sample_dir).toArrow()
        )
        assert_same_result(
            query(spark, sample_dir), connection.sql(statement).to_arrow_table()
        )
