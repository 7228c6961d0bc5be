"""Tests for report parameters and edge-case conversations. All messages are synthetic."""

from datetime import date, timedelta

import pytest

from talkmill.operators.gold import build_gold_messages
from talkmill.operators.transcripts import conversations
from talkmill.plans.publish import store_conversations
from talkmill.queries.definitions import load_sql_definition
from talkmill.queries.stages import gold_view
from talkmill.reports import pages, reading, traffic
from talkmill.sources.folder import TRANSCRIPTS, read_table
from tests.builders import EPOCH, START, make_df, make_message, transcript, values
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def gold(spark):
    rows = [
        transcript(
            "first",
            make_message("late", at=EPOCH + 1),
            make_message("untimed", at=None),
            make_message(),
        ),
        transcript(
            "second",
            make_message(channelId=""),
            start=START + timedelta(1),
            agent="Other",
        ),
        transcript("bare", make_message(channelId=None), start=None, agent=None),
    ]
    return build_gold_messages(
        make_df(spark, TRANSCRIPTS, rows), make_df(spark, "systemuser", [])
    )


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, {"first", "second", "bare"}),
        ({"first_date": date(2025, 1, 2)}, {"second"}),
        ({"last_date": date(2025, 1, 1)}, {"first"}),
        ({"agent": "Other"}, {"second"}),
        ({"agent": "other"}, set()),
        ({"channel": ""}, {"second"}),
    ],
)
def test_page_filters_are_optional_and_match_exactly(gold, filters, expected):
    assert set(values(pages.filter_messages(gold, **filters), "id")) == expected


def test_drillthrough_filters_by_agent_and_conversation(gold):
    assert values(pages.get_agent_conversations(gold, "Helper"), "id", "messages") == [
        ("first", 3)
    ]
    lines = (
        pages.get_conversation_detail(gold, "first")
        .select("line_number", "text")
        .collect()
    )
    assert lines == [(1, "hello"), (2, "late"), (3, "untimed")]


def test_builds_deeply_nested_reply_threads(spark):
    message_count = 6000
    messages = (
        make_message(id=f"m{n}", replyToId=f"m{n - 1}") for n in range(message_count)
    )
    conversation_df = conversations(
        make_df(spark, TRANSCRIPTS, [transcript("t", None, *messages)])
    )
    thread_rows = values(
        reading.build_reply_threads(conversation_df),
        "message_index",
        "root_index",
        "depth",
    )
    assert thread_rows == [(n + 1, 1, n) for n in range(message_count)]


def test_search_handles_arbitrary_terms_and_long_texts(spark):
    texts = ["ΟΔΟΣ.Α", "it's", "log " * 100_000 + "Été"]
    conversation_df = conversations(
        make_df(spark, TRANSCRIPTS, [transcript("t", *map(make_message, texts))])
    )
    matches_df = reading.search_messages(conversation_df, ["οδος", "ÉTÉ", "it's"])
    assert values(matches_df, "message_index", "matches") == [(0, 1), (2, 1)]
    assert reading.search_messages(conversation_df, []).count() == 0


@pytest.mark.parametrize(
    "report", [reading.build_reply_threads, traffic.count_messages_by_hour]
)
def test_reports_on_stored_conversations_skip_json_parsing(
    spark, namespace, awkward_data, report, capsys
):
    transcripts_df = read_table(spark, awkward_data, TRANSCRIPTS)
    report_df = report(store_conversations(transcripts_df, namespace))
    assert report_df.exceptAll(report(conversations(transcripts_df))).isEmpty()
    assert report_df.count() == report(conversations(transcripts_df)).count() > 0
    report_df.explain()
    assert "from_json" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("page", "query"),
    [
        (pages.build_daily_summary, "conversation_summary"),
        (pages.get_agent_conversations, "agent_drillthrough"),
    ],
)
def test_pages_built_from_gold_view_match_sql(spark, awkward_data, page, query):
    assert_matches_sql(
        page(gold_view(spark, awkward_data)), load_sql_definition(query), awkward_data
    )
