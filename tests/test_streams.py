"""Tests that streams match batch results regardless of arrival order, batch boundaries or failures.

The hand-built transcripts are synthetic.
"""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from talkmill.queries.definitions import load_sql_definition
from talkmill.sources.export import stream_entity
from talkmill.sources.folder import (
    CHANGES,
    TRANSCRIPTS,
    USERS,
    read_table,
    stream_table,
)
from talkmill.streaming import live
from talkmill.streaming.sessions import maintain_sessions
from tests.builders import (
    EPOCH,
    ExportBuilder,
    make_arrow_table,
    make_message,
    transcript,
    user,
    values,
)
from tests.comparison import assert_matches_sql, run_sql
from tests.stops import inject_commit_failure


@pytest.fixture
def deliver(spark, namespace, tmp_path):
    """Add a file to a source table, run a streaming job on it, and return the sink table's rows."""

    def run(table, batch, job, checkpoint="progress"):
        table_dir = tmp_path / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(batch, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")
        stream_df = stream_table(spark, str(tmp_path), table)
        return (
            job(stream_df, namespace, str(tmp_path / checkpoint), "result")
            .drained()
            .rows()
        )

    return run


@pytest.fixture
def replay(deliver, awkward_data):
    """Stream a table in four randomized batches, failing before one commit and after another."""

    def run(table, job):
        rows = pq.read_table(f"{awkward_data}/{table}.parquet")
        shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
        batches = [rows.take(shuffled_indices[offset::4]) for offset in range(4)]
        deliver(table, batches[0], job)
        for when, batch in zip(("before", "after"), batches[1:]):
            with inject_commit_failure(when, "result"), pytest.raises(
                StreamingQueryException, match="Stop"
            ):
                deliver(table, batch, job)
        return deliver(table, batches[3], job)

    return run


@pytest.fixture
def check(awkward_data):
    def run(df, query):
        statement = load_sql_definition(query)
        columns = run_sql(statement, awkward_data).column_names
        assert_matches_sql(df.select(*columns), statement, awkward_data)

    return run


@pytest.mark.parametrize(
    ("table", "job", "query"),
    [
        (TRANSCRIPTS, live.maintain_summary, "stream_summary"),
        (TRANSCRIPTS, live.count_message_windows, "stream_message_windows"),
        (TRANSCRIPTS, maintain_sessions, "stream_user_sessions"),
        (USERS, live.upsert_users, "stream_user_upsert"),
    ],
)
def test_sink_tables_match_batch_results(replay, check, table, job, query):
    check(replay(table, job), query)


def test_appends_each_insert_to_gold_exactly_once(spark, awkward_data, replay, check):
    users_df = read_table(spark, awkward_data, USERS)
    gold_df = replay(
        CHANGES,
        lambda changes_df, *sink_args: live.append_gold(
            changes_df, users_df, *sink_args
        ),
    )
    check(gold_df, "stream_gold_append")


def test_deduplicates_records_across_restarts(replay, check):
    derived_columns = (
        "bot_conversationtranscriptid AS agent_id",
        "length(content) AS content_chars",
    )
    deduplicated_df = replay(TRANSCRIPTS, live.deduplicate_records)
    check(deduplicated_df.selectExpr("*", *derived_columns), "stream_transcript_dedup")


def test_late_messages_merge_sessions_across_month_boundary(deliver):
    # Each event is a (transcript id, seconds after 23:50 on December 31) pair for the same user.
    def ingest_and_get_sessions(*events):
        rows = (
            transcript(key, make_message("hi", 1, "ada", EPOCH - 7800 + offset))
            for key, offset in events
        )
        sessions_df = deliver(
            TRANSCRIPTS, make_arrow_table(TRANSCRIPTS, rows), maintain_sessions
        )
        return values(sessions_df, "messages", "conversations")

    assert (
        ingest_and_get_sessions(("t1", 0), ("t1", 3600), ("t2", 5401)) == [(1, 1)] * 3
    )
    assert ingest_and_get_sessions(("t3", 1800)) == [(1, 1), (2, 2)]
    assert ingest_and_get_sessions(("t4", 3601)) == [(4, 4)]


def test_summary_state_is_stored_per_conversation_not_per_message(
    spark, namespace, deliver
):
    def ingest_and_get_counts(message_count):
        duplicates = [
            transcript("t1", *[make_message("hi", 1, "ada")] * message_count)
        ] * 20
        summary_df = deliver(
            TRANSCRIPTS,
            make_arrow_table(TRANSCRIPTS, duplicates),
            live.maintain_summary,
        )
        return values(summary_df, "conversations", "messages", "users")

    assert ingest_and_get_counts(50) == ingest_and_get_counts(20) == [(1, 50, 1)]
    assert spark.table(f"{namespace}.result_members").count() == 2
    assert ingest_and_get_counts(200) == [(1, 200, 1)]


def test_upsert_rewrites_only_buckets_with_changed_users(deliver):
    def upsert_and_get_files(*users):
        return set(
            deliver(
                USERS, make_arrow_table(USERS, users), live.upsert_users
            ).inputFiles()
        )

    current_users = [user(f"u{n}", f"d{n}", "Ada", versionnumber=2) for n in range(20)]
    stale_users = [row | {"versionnumber": 1} for row in current_users]
    initial_files = upsert_and_get_files(*current_users)
    assert upsert_and_get_files(*stale_users, *current_users[:5]) == initial_files
    assert (
        len(
            initial_files
            - upsert_and_get_files(
                *stale_users, current_users[0] | {"versionnumber": 3}
            )
        )
        == 1
    )


def test_lost_checkpoint_raises_instead_of_reprocessing(spark, namespace, deliver):
    batch = make_arrow_table(TRANSCRIPTS, [transcript("t1")])
    deliver(TRANSCRIPTS, batch, live.deduplicate_records)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deliver(TRANSCRIPTS, batch, live.deduplicate_records, checkpoint="new")
    assert values(spark.table(f"{namespace}.result"), "id") == ["t1"]


def test_polling_stream_ingests_new_export_records(spark, namespace, tmp_path):
    export = ExportBuilder(tmp_path / "export")
    export.add_transcript("t1", make_message())
    stream_df = stream_entity(spark, export.root, TRANSCRIPTS)
    checkpoint_dir = str(tmp_path / "progress")
    summary_job = live.maintain_summary(
        stream_df, namespace, checkpoint_dir, interval="1 second"
    )
    try:
        summary_job.query.processAllAvailable()
        export.add_transcript("t2", make_message(), make_message())
        summary_job.query.processAllAvailable()
        assert values(summary_job.table.rows(), "conversations", "messages") == [(2, 3)]
    finally:
        summary_job.query.stop()
