"""Test queries against their reference SQL, run in DuckDB on the provided tables."""

import duckdb
import pytest

from codeweft.plans import sql
from codeweft.plans.catalog import get_named_queries
from codeweft.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import assert_same_rows

# Bucketing does not affect results, so the bucketed audit reuses the unbucketed audit's SQL.
STATEMENT_TO_MODEL = {name: name for name in sql.names()} | {
    "reconcile_bucketed_stores": "reconcile_stores"
}


@pytest.mark.parametrize("name", STATEMENT_TO_MODEL)
def test_query_matches_reference_sql(spark, provided_tables, name):
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(table_path(provided_tables.folder, table)).create_view(
                table
            )
        expected = conn.sql(sql.get_statement(STATEMENT_TO_MODEL[name]))
        result_df = get_named_queries()[name](spark, provided_tables.folder)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
