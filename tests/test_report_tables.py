"""Tests for the star schema and published report pages. All users and messages are synthetic."""

import pytest

from talkmill import GoldTable, Star, initial_load, load_star, publish_report
from talkmill.operators import ranking
from talkmill.operators.gold import GOLD_COLUMNS
from talkmill.operators.transcripts import conversations
from talkmill.plans.report import publish_pages
from talkmill.queries.definitions import with_shared_relations
from talkmill.queries.loads import report_star_schema
from talkmill.reports.dialogue import find_unanswered_questions
from talkmill.reports.pages import get_conversation_detail
from talkmill.sources.scratch import materialize
from talkmill.sources.silver import UnloggedFolderSilver
from tests.builders import make_df, make_message, transcript, user, values, write_tables
from tests.comparison import assert_matches_sql
from tests.stops import Stop, inject_commit_failure


def copy(transcript_id, *senders, version=1, name="Helper", commit=0):
    messages = (make_message(directory_id=sender) for sender in senders)
    row = transcript(transcript_id, *messages, commit=commit, versionnumber=version)
    return row | {"bot_conversationtranscriptidname": name, "_change_type": "insert"}


@pytest.fixture
def silver(spark, tmp_path):
    initial_rows = [
        copy(key, "m") for key in ("newer", "older", "emptied", "tie won", "tie lost")
    ]
    change_rows = [
        copy("newer", "a", None, version=2, name="Renamed", commit=1),
        copy("older", "x", version=0, commit=1),
        copy("emptied", version=3, name=None, commit=1),
        copy("tie won", "z", commit=1),
        copy("tie lost", "b", commit=1),
        copy("added", "m", commit=1),
    ]
    tables = {"conversationtranscript": initial_rows, "transcript_changes": change_rows}
    data_dir = write_tables(
        tmp_path / "silver", systemuser=[user("u1", "m", "Mo")], **tables
    )
    return UnloggedFolderSilver(spark, data_dir)


@pytest.mark.parametrize("data", ["awkward_data", "small_data", "empty_data"])
def test_star_schema_matches_sql_and_has_unique_surrogate_keys(spark, request, data):
    data_dir = request.getfixturevalue(data)
    facts_df = report_star_schema(spark, data_dir)
    key_mapping = {
        "agent_key": "agent_id",
        "channel_key": "channel",
        "user_key": "directory_id",
    }
    statement = with_shared_relations("SELECT * FROM described_facts")
    assert_matches_sql(facts_df.drop(*key_mapping), statement, data_dir)
    for surrogate_key, natural_key in key_mapping.items():
        pairs = values(
            facts_df.select(surrogate_key, natural_key).distinct(),
            surrogate_key,
            natural_key,
        )
        assert (
            len(pairs)
            == len(dict(pairs).keys() - {None})
            == len(set(dict(pairs).values()))
        )


@pytest.mark.parametrize("table", ["agent_dimension", "message_facts"])
def test_retried_incremental_load_preserves_keys_and_uses_latest_versions(
    spark, namespace, silver, table
):
    star = Star(spark, namespace)
    load_star(spark, silver, namespace)
    initial_keys = values(star.users.rows(), "user_key", "directory_id")
    with pytest.raises(Stop), inject_commit_failure("after", table):
        load_star(spark, silver, namespace)
    load_star(spark, silver, namespace)
    assert values(star.users.rows(), "user_key", "directory_id")[:2] == initial_keys
    assert values(star.agents.rows(), "agent_name") == ["Renamed", None]
    assert values(star.messages(), "id", "directory_id") == [
        ("added", "m"),
        ("newer", "a"),
        ("newer", None),
        ("older", "m"),
        ("tie lost", "m"),
        ("tie won", "z"),
    ]


def test_noop_load_skips_commits_and_user_rename_updates_only_dimension(
    spark, namespace, tmp_path
):
    silver_dir = tmp_path / "silver"
    star = Star(spark, namespace)
    write_tables(
        silver_dir, conversationtranscript=[copy("t1", "m")], transcript_changes=[]
    )

    def load_and_get_commit_numbers(name):
        data_dir = write_tables(silver_dir, systemuser=[user("u1", "m", name)])
        load_star(spark, UnloggedFolderSilver(spark, data_dir), namespace)
        return [table.last_commit.number for table in (star.facts, *star.dimensions)]

    assert (
        load_and_get_commit_numbers("Mo")
        == load_and_get_commit_numbers("Mo")
        == [0, 0, 0, 0]
    )
    assert load_and_get_commit_numbers("Mo Lee") == [0, 0, 0, 1]
    assert values(star.messages(), "user_key", "userfullname") == [(1, "Mo Lee")]


def test_publish_report_creates_schema_and_is_idempotent(spark, namespace, tmp_path):
    source_tables = {
        "conversationtranscript": [transcript("t1", make_message(), make_message())],
        "systemuser": [],
    }
    for name, rows in source_tables.items():
        make_df(spark, name, rows).write.saveAsTable(f"{namespace}.{name}")
    schemas = "spark_catalog", namespace, "spark_catalog", f"{namespace}_report"
    for _ in range(2):
        table_names = publish_report(
            spark, *schemas, "chats", 2, location=str(tmp_path / "report")
        )
        assert [spark.table(name).count() for name in table_names] == [2, 1, 1, 2]
    gold_df = spark.sql(f"SELECT * FROM spark_catalog.{namespace}_report.chats")
    assert set(GOLD_COLUMNS) <= set(gold_df.columns)
    assert gold_df.first().conversation_starttime.hour == 4


@pytest.mark.parametrize("hot_ids", [[], ["hot"], ["hot", None]])
def test_publish_pages_splits_only_skewed_conversations(
    spark, namespace, tmp_path, monkeypatch, hot_ids
):
    messages = (
        make_message("second"),
        make_message(None, at=None),
        make_message("first", 0, at=1),
    )
    ids = [*map(str, range(30)), "", None, "twice", "twice"]
    transcripts = [transcript(key, *messages) for key in ids] + [transcript("silent")]
    # Spread each hot id across agent names so that no single agent has many duplicates of it.
    transcripts += [
        transcript(key, *messages, agent=f"Agent {n}")
        for key in hot_ids
        for n in range(20)
    ]
    data_dir = write_tables(
        tmp_path / "silver", conversationtranscript=transcripts, systemuser=[]
    )
    initial_load(spark, UnloggedFolderSilver(spark, data_dir), namespace)
    gold = GoldTable(spark, namespace)
    materialized_dfs = {}
    expected_df = get_conversation_detail(gold.messages())

    def materialize_spy(df, label):
        return materialized_dfs.setdefault(label, materialize(df, label))

    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    detail_df = spark.table(publish_pages(gold).detail).drop("_load")
    assert values(materialized_dfs["slices"].select("id").distinct(), "id") == hot_ids
    assert detail_df.dtypes == expected_df.dtypes
    assert values(detail_df, *detail_df.columns) == values(
        expected_df, *detail_df.columns
    )


def test_finds_unanswered_questions_by_given_fallback_phrases(spark):
    question = make_message(" ÜBER\tuns? ")
    fallback = make_message("It's  NOT known, sorry", 0)
    ignored_activities = (
        make_message(" "),
        make_message("system note", 2),
        {"type": "typing"},
    )
    transcripts = [
        transcript(
            "t2", question, *ignored_activities, fallback, question, fallback, fallback
        ),
        transcript(
            "t1", question, make_message("Here you are", 0), make_message("thanks")
        ),
    ]
    conversations_df = conversations(
        make_df(spark, "conversationtranscript", transcripts)
    )
    unanswered_df = find_unanswered_questions(conversations_df, ["it's not Known"])
    assert values(unanswered_df, *unanswered_df.columns) == [
        ("helper", "über uns?", 3, 2, 1, "t2")
    ]
    assert find_unanswered_questions(conversations_df, []).isEmpty()
