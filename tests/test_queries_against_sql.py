"""Check every query expressible in plain SQL against its reference SQL run in DuckDB."""

import sys

import pytest

from rowcast.plans import publishing, streams
from rowcast.plans.catalogue import QUERIES
from tests.comparisons import assert_tables_equal, run_sql

# These queries also return message text. Its exact formatting is unspecified, so the reference SQL
# covers only the other columns.
SQL_WITHOUT_MESSAGE_TEXT = {
    "publish_job": publishing.PUBLISHED_LINES_SQL,
    "publish_table": publishing.PUBLISHED_ROWS_SQL,
    "score_stream_job": streams.SCORED_MESSAGES_SQL,
}

SQL_STATEMENTS = SQL_WITHOUT_MESSAGE_TEXT | {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = QUERIES[name](spark, data_dir)
    if name in SQL_WITHOUT_MESSAGE_TEXT:
        result_df = result_df.drop("message")
    assert_tables_equal(result_df, run_sql(data_dir, SQL_STATEMENTS[name]))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
