import duckdb
import pytest

from fleetsift.llm import definitions, queries
from tests.compare import assert_same_rows, rows

SQL_DEFINITIONS = {
    queries.near_dedup: definitions.NEAR_DUPLICATES_SQL,
    queries.benchmark_contamination: definitions.CONTAMINATION_SQL,
    queries.url_verdicts: definitions.URL_VERDICTS_SQL,
    queries.warc_round_trip: definitions.WARC_RECORDS_SQL,
}


@pytest.mark.parametrize("query", SQL_DEFINITIONS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_corpus, query):
    result = query(spark, sample_corpus)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample_corpus}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_DEFINITIONS[query])
        assert result.columns == expected.columns
        assert_same_rows(rows(result), expected.fetchall())
