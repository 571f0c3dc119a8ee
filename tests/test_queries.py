"""Check each query against its reference SQL statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from minutetally.queries import counting, parsing
from minutetally.queries.catalog import all_queries
from minutetally.session import configured
from tests.compare import assert_tables_equal, run_sql
from tests.rows import LARGE_DATA_CONF

SQL_BY_QUERY = {
    query: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in all_queries().items()
}
QUERIES_WITH_SQL = [
    pytest.param(query, sql, id=query.__name__)
    for query, sql in SQL_BY_QUERY.items()
    if sql
]
QUERIES_WITHOUT_SQL = [query for query, sql in SQL_BY_QUERY.items() if not sql]


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, sample_dir, awkward_dir, empty_dir, query, statement
):
    """Check the datasets concurrently, since none of them uses all cores on its own."""

    def assert_matches_sql(data_dir, conf, query_kwargs):
        session = spark.newSession()
        try:
            with configured(session, conf):
                assert_tables_equal(
                    query(session, data_dir, **query_kwargs),
                    run_sql(statement, data_dir),
                )
        except BaseException as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    cases = [
        (sample_dir, {}, {}),
        (awkward_dir, LARGE_DATA_CONF, {}),
        (empty_dir, {}, {}),
    ]
    if "in_place" in inspect.signature(query).parameters:
        cases.append((awkward_dir, {}, {"in_place": True}))
    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_matches_sql, *zip(*cases)))


@pytest.mark.parametrize("tables_fixture", ["sample_dir", "awkward_dir"])
def test_streaming_counts_match_batch_sql(spark, request, tables_fixture):
    data_dir = request.getfixturevalue(tables_fixture)
    counts_df = counting.streaming_counts(spark, data_dir)
    expected = run_sql(parsing.COUNT_BY_TYPE_SQL, data_dir)
    assert_tables_equal(counts_df.select(*expected.column_names), expected)
    assert counts_df.filter("created_at <= updated_at").count() == expected.num_rows


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
