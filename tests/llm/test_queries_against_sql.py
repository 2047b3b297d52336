import duckdb
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, rows
from tillworks.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.url_verdicts: queries_sql.URL_RULE_MATCHES,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_data, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.register(name, pq.read_table(f"{medium_data}/{name}.parquet"))
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    result = query(spark, medium_data).toArrow().select(range(expected.num_columns))
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows_equal(result, rows(expected))
