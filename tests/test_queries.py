"""Check each built-in query against its independent SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from talkmill.queries import audits, loads, reports, stages, streams
from talkmill.queries.definitions import list_defined_queries, load_sql_definition
from tests.comparison import assert_matches_sql


def assert_query_matches_sql(spark, name, data_dir):
    (module,) = (
        m for m in (audits, loads, reports, stages, streams) if hasattr(m, name)
    )
    assert_matches_sql(
        getattr(module, name)(spark, data_dir), load_sql_definition(name), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected_cases = (
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(
            assert_query_matches_sql,
            spark,
            case["name"],
            request.getfixturevalue(case["data"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_defined_queries())
@pytest.mark.parametrize("data", ["awkward_data", "small_data", "empty_data"])
def test_query_matches_sql_definition(comparisons, data, name):
    comparisons[data, name].result()
