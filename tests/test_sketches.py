"""Tests that approximate aggregates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from talkmill.queries import reports
from talkmill.queries.definitions import with_shared_relations
from talkmill.reports.sketches import build_daily_user_sketches, estimate_users_between
from talkmill.sources.folder import TRANSCRIPTS, read_table
from tests.builders import values
from tests.comparison import run_sql

SIGNED_IN_MESSAGES_SQL = """FROM message_rows WHERE change = 'stored' AND role = 1
    AND directory_id IS NOT NULL AND started IS NOT NULL AND agent_id IS NOT NULL"""


@pytest.fixture(params=["awkward_data", "large_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(statement, data_dir):
    """Run the SQL statement and map each row's leading columns, as a tuple, to its last column."""
    rows = run_sql(with_shared_relations(statement), data_dir).to_pylist()
    return {tuple(key): value for *key, value in map(dict.values, rows)}


def test_distinct_user_estimates_are_within_five_percent(spark, data_dir):
    periods_sql = f"SELECT *, unnest([strftime(started, '%Y-%m'), 'all']) AS period {SIGNED_IN_MESSAGES_SQL}"
    user_counts_sql = f"SELECT agent_id, period, count(DISTINCT directory_id) FROM ({periods_sql}) GROUP BY ALL"
    rows = reports.approx_distinct_users(spark, data_dir).collect()
    estimates = {row[:2]: row.users_estimate for row in rows}
    assert estimates == pytest.approx(
        query_exact_results(user_counts_sql, data_dir), rel=0.05
    )


def test_daily_sketches_estimate_users_for_arbitrary_date_range(spark, awkward_data):
    sketches_df = build_daily_user_sketches(
        read_table(spark, awkward_data, TRANSCRIPTS)
    )
    estimates_df = estimate_users_between(
        sketches_df, date(2025, 1, 15), date(2025, 1, 30)
    )
    statement = f"""SELECT agent_id, count(DISTINCT directory_id) {SIGNED_IN_MESSAGES_SQL}
        AND conversation_startdate BETWEEN '2025-01-15' AND '2025-01-30' GROUP BY ALL"""
    exact_counts = sorted(
        (*key, count)
        for key, count in query_exact_results(statement, awkward_data).items()
    )
    assert values(estimates_df, "agent_id", "users_estimate") == exact_counts


def test_percentiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    statement = """
        SELECT agent_id, measure, list(value ORDER BY value) FROM (
            SELECT agent_id, unnest(['messages', 'duration']) AS measure,
                unnest([count(*), max(sent_second) - min(sent_second)]) AS value
            FROM message_rows WHERE change = 'stored' GROUP BY agent_id, recency)
        WHERE value IS NOT NULL GROUP BY ALL"""
    exact_values = query_exact_results(statement, data_dir)
    rows = reports.approx_conversation_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.value_count for row in rows} == {
        k: len(v) for k, v in exact_values.items()
    }
    for row in rows:
        sorted_values = exact_values[row[:2]]
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in sorted_values
            assert bisect_left(sorted_values, value) <= (quantile + 0.01) * len(
                sorted_values
            )
            assert bisect_right(sorted_values, value) >= (quantile - 0.01) * len(
                sorted_values
            )


def test_finds_all_frequent_phrases_with_bounded_count_error(spark, data_dir):
    phrases_sql = (
        "FROM message_rows WHERE change = 'stored' AND role IN (0, 1) AND phrase <> ''"
    )
    counts = query_exact_results(
        f"SELECT role, phrase, count(*) {phrases_sql} GROUP BY ALL", data_dir
    )
    totals = query_exact_results(
        f"SELECT role, count(*) {phrases_sql} GROUP BY ALL", data_dir
    )
    rows = reports.approx_frequent_messages(spark, data_dir).collect()
    estimates = {row[:2]: row.count_estimate for row in rows}
    assert len(estimates) == len(rows)
    assert estimates.keys() >= {
        k for k, count in counts.items() if count >= 0.002 * totals[k[:1]]
    }
    for key, estimate in estimates.items():
        assert counts[key] >= 0.001 * totals[key[:1]]
        assert abs(estimate - counts[key]) <= math.ceil(0.001 * totals[key[:1]])
