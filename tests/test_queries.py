"""Check that every query with DuckDB reference SQL returns the same result as that SQL.

Planning dominates the runtime of small Spark jobs, so the cases run concurrently, each with its
own session and database.
"""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from matchlake.queries.index import all_queries
from tests.compare import assert_same_result, run_sql, get_reference_sql

WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}

SAMPLE_DATA_QUERIES = [
    "ingest_ladder",
    "silver_participants",
    "gold_champion_performance",
    "top_win_rate",
    "document_schema_drift",
]
CASES = [
    *[(name, "awkward") for name in WITH_SQL],
    *[(name, "sample") for name in SAMPLE_DATA_QUERIES],
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, sample_dir):
    """Submit a comparison for each selected case and yield the futures, keyed by test name."""

    def compare_with_reference(name, tables):
        data_dir = sample_dir(0.01) if tables == "sample" else awkward_dir
        expected = run_sql(data_dir, get_reference_sql(WITH_SQL[name]))
        assert expected.num_rows > 0

        session = spark.newSession()
        database = f"case_{uuid.uuid4().hex}"
        session.sql(f"CREATE DATABASE {database}")
        session.catalog.setCurrentDatabase(database)
        assert_same_result(WITH_SQL[name](session, data_dir), expected)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.name: pool.submit(compare_with_reference, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(comparisons, request, name, tables):
    comparisons[request.node.name].result()
