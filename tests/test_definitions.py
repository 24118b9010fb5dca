"""Tests that named queries match their reference SQL and return no rows for empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from milepost.catalog import named_queries, get_reference_sql
from tests.compare import assert_matches_sql, connect

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def check(data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(QUERIES[name]), data_dir
        )

    # Jobs this small spend most of their time waiting, so run the three datasets concurrently.
    with ThreadPoolExecutor() as pool:
        sample_future = pool.submit(check, sample_dir)
        edge_case_future = pool.submit(check, awkward_dir)
        empty_future = pool.submit(check, empty_dir)
    sample_future.result()
    edge_case_future.result()
    empty_future.result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_every_reference_query_returns_rows_on_edge_case_data(awkward_dir):
    with connect(awkward_dir) as connection:
        empty_queries = [
            n
            for n in QUERIES_WITH_SQL
            if not connection.sql(get_reference_sql(QUERIES[n])).fetchall()
        ]
    assert empty_queries == []
