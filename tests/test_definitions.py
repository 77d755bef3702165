"""Tests that each query with a SQL definition returns the same result as that SQL."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_tables_equal, get_query_plan, run_sql
from tillhouse.definitions import get_sql_definition
from tillhouse.operators.skew import SAMPLE_FRACTION
from tillhouse.registry import discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]


@pytest.fixture(scope="module")
def unusual(spark):
    """Create a session with auto-broadcast and ANSI mode disabled, in a time zone with DST.

    Hot key detection samples every row, so even small tables are salted and split for skew.
    """
    session = spark.newSession()
    session.conf.set(SAMPLE_FRACTION, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="module")
def results(request) -> Iterator[dict[str, Future]]:
    """Submit the selected test cases' queries and yield their futures, keyed by test name.

    Queries run concurrently because planning dominates the runtime of small jobs.
    """

    def run_query(name, session, data_dir):
        result_df = QUERIES[name](session, data_dir)
        return result_df, result_df.toArrow()

    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.module is request.module and "results" in item.fixturenames:
            params = item.callspec.params
            fixture_values = map(
                request.getfixturevalue, (params["session"], params["data"])
            )
            futures[item.name] = pool.submit(run_query, params["name"], *fixture_values)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize(
    ("data", "session"),
    [("small_data", "unusual"), ("awkward_data", "spark"), ("empty_data", "spark")],
)
def test_query_matches_sql_definition(request, results, name, data, session):
    expected = run_sql(request.getfixturevalue(data), get_sql_definition(QUERIES[name]))
    assert (
        expected.num_rows > 0 or data != "awkward_data"
    ), "the query should find something here"
    result_df, actual = results.pop(request.node.name).result()
    assert_tables_equal(actual, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
    )
