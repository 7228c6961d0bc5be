"""Tests for the gold transform and loads. All users and messages are synthetic."""

from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from talkmill import (
    GoldTable,
    incremental_load,
    ingest_entities,
    initial_load,
    merge_changes,
    refresh,
    reingest_entities,
)
from talkmill.operators.gold import GOLD_COLUMNS, build_gold_messages
from talkmill.operators.messages import explode_messages
from talkmill.plans.baselines import BaselineError
from talkmill.plans.gold import LoadReport
from talkmill.plans.summary import build_summary, update_summary
from talkmill.queries.definitions import load_sql_definition
from talkmill.sources.export import scan_entity
from talkmill.sources.silver import (
    FolderSilver,
    IngestedSilver,
    UnloggedFolderSilver,
    UnversionedSourceError,
)
from tests.builders import (
    EPOCH,
    START,
    ExportBuilder,
    content,
    make_df,
    make_message,
    transcript,
    user,
    values,
    csv_quote,
    write_tables,
)
from tests.comparison import assert_matches_sql, row_counts
from tests.stops import Stop, inject_commit_failure

ALL_TABLES = "conversationtranscript,systemuser"


def gold_of(spark, transcripts, users=(), hour_offset=-4):
    silver_df = make_df(spark, "conversationtranscript", transcripts)
    return build_gold_messages(
        silver_df, make_df(spark, "systemuser", users), hour_offset
    )


def test_message_produces_one_enriched_row(spark):
    activities = (None, {"type": "event"}, make_message("hi", 1, "d1", EPOCH + 5.9))
    users = [user("u1", "d1", "Ada", internalemailaddress="ada@example.invalid")]
    gold_df = gold_of(spark, [transcript("t1", *activities, commit=3)], users)
    assert tuple(gold_df.columns) == GOLD_COLUMNS
    assert [row.asDict() for row in gold_df.collect()] == [
        {
            "id": "t1",
            "conversation_starttime": datetime(2024, 12, 31, 22),
            "conversation_startdate": date(2025, 1, 1),
            "bot_conversationtranscriptidname": "Helper",
            "bot_conversationtranscriptId": "helper",
            "channelId": "webchat",
            "text": "hi",
            "conversation_part_timestamp": EPOCH + 5.9,
            "from_aadObjectId": "d1",
            "from_id": "web-1",
            "from_role": 1,
            "conversation_part_starttime": datetime(2024, 12, 31, 22, 0, 5),
            "userid": "u1",
            "userentraid": "d1",
            "userfullname": "Ada",
            "useremailaddress": "ada@example.invalid",
            "from": "Ada",
            "from_icon": "👤",
            "message_index": 2,
            "_commit_version": 3,
        }
    ]


def test_senders_are_labelled_by_role(spark):
    senders = [
        (0, "d1"),
        ("1", "d1"),
        (1, "D1"),
        (1, None),
        (2, "d1"),
        ("user", "d1"),
        (1.0, None),
    ]
    row = transcript("t1", *(make_message("hi", *sender) for sender in senders))
    gold_df = gold_of(
        spark, [row], [user("u1", "d1", "Ada"), user("u2", None, "Nobody")]
    )
    assert [
        row[1:]
        for row in values(gold_df, "message_index", "from", "from_icon", "userid")
    ] == [
        ("Helper", "🤖", "u1"),
        ("Ada", "👤", "u1"),
        (None, "👤", None),
        (None, "👤", None),
        (None, "", "u1"),
        (None, "", "u1"),
        (None, "", None),
    ]


def test_parses_csv_quoted_content_and_fans_out_duplicate_join_keys(spark):
    raw_json = content(make_message('say "hi"', 1, "d1"))
    rows = [
        transcript("t1", content=text)
        for text in (raw_json, csv_quote(raw_json), raw_json[:-1], None)
    ]
    gold_df = gold_of(spark, rows, [user("u1", "d1", "Ada"), user("u2", "d1", "Bo")])
    assert (
        values(gold_df, "text", "from")
        == [('say "hi"', "Ada")] * 2 + [('say "hi"', "Bo")] * 2
    )


@settings(max_examples=4, deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=30, max_size=60))
def test_arbitrary_text_round_trips_through_json_and_csv(
    spark, tmp_path_factory, texts
):
    export = ExportBuilder(tmp_path_factory.mktemp("export"))
    export.add_transcript("t1", *map(make_message, texts))
    messages_df = explode_messages(
        scan_entity(spark, export.root, "conversationtranscript"), "text"
    )
    assert values(messages_df, "position", "text") == list(enumerate(texts))


class TestRefresh:
    @pytest.fixture(autouse=True)
    def site(self, spark, namespace, tmp_path):
        self.export = ExportBuilder(tmp_path / "export")
        self.gold = GoldTable(spark, namespace)
        root = self.export.root
        checkpoint_dir = str(tmp_path / "progress")
        self.refresh = lambda: refresh(
            spark, root, namespace, checkpoint_dir, namespace
        )
        self.ingest = lambda job=ingest_entities: job(
            spark, root, ALL_TABLES, namespace, checkpoint_dir
        )

    def test_appends_only_new_rows_without_backfilling_user_names(self):
        self.refresh()
        assert self.gold.messages().count() == 0
        self.export.add_transcript("t1", make_message("early", 1, "d1"))
        assert self.refresh() == LoadReport(baseline=1, change_rows=1, inserts=1)
        self.export.add_user("u1", "d1", "Ada")
        self.export.add_transcript("t2", make_message("late", 1, "d1"))
        self.refresh()
        previous_commit = self.gold.last_commit
        assert self.refresh() == LoadReport(baseline=2)
        assert self.gold.last_commit == previous_commit
        assert values(self.gold.messages(), "text", "from") == [
            ("early", None),
            ("late", "Ada"),
        ]

    def test_concurrent_commit_is_deferred_to_next_load(self, spark, namespace):
        self.export.add_transcript("t1", make_message())
        self.ingest()
        snapshot = IngestedSilver(spark, namespace)
        self.export.add_transcript("t2", make_message())
        self.ingest()
        initial_load(spark, snapshot, namespace)
        assert values(self.gold.messages(), "id") == ["t1"]
        incremental_load(spark, namespace, namespace)
        assert values(self.gold.messages(), "id") == ["t1", "t2"]

    def test_silver_reset_blocks_incremental_loads_until_rebuild(
        self, spark, namespace
    ):
        self.export.add_transcript("t1", make_message("first"))
        self.refresh()
        self.export.add_transcript("t1", make_message("rewritten"))
        self.ingest(reingest_entities)
        with pytest.raises(BaselineError, match="reset"):
            self.refresh()
        assert values(self.gold.messages(), "text") == ["first"]
        initial_load(spark, namespace, namespace)
        self.refresh()
        assert values(self.gold.messages(), "text") == ["rewritten"]


class TestChangeFeed:
    @pytest.fixture(autouse=True)
    def feed(self, spark, namespace, tmp_path):
        def make_change(version, change_type, transcript_id, text):
            row = transcript(transcript_id, make_message(text), commit=version)
            return row | {
                "_change_type": change_type,
                "_commit_timestamp": START + timedelta(version),
            }

        data_dir = write_tables(
            tmp_path / "data",
            conversationtranscript=[
                transcript(t, make_message("stored"), commit=1) for t in "ab"
            ],
            systemuser=[],
            transcript_changes=[
                make_change(1, "insert", "a", "stored"),
                make_change(2, "update_preimage", "a", "stored"),
                make_change(2, "update_postimage", "a", "updated"),
                make_change(3, "insert", "c", "inserted"),
                make_change(3, "delete", "b", "stored"),
            ],
            transcript_history=[
                {"commit_version": n, "committed_at": START + timedelta(n)}
                for n in range(5)
            ],
        )
        self.upto = lambda version: FolderSilver(
            spark, data_dir, START + timedelta(version, 1)
        )
        self.gold = GoldTable(spark, namespace)

    def test_incremental_load_requires_initial_load_with_same_hour_offset(
        self, spark, namespace
    ):
        with pytest.raises(BaselineError, match="initial load"):
            incremental_load(spark, self.upto(4), namespace)
        initial_load(spark, self.upto(1), namespace, hour_offset=2)
        with pytest.raises(BaselineError, match="offset 2"):
            incremental_load(spark, self.upto(4), namespace)

    @pytest.mark.parametrize("when", ["before", "after"])
    def test_incremental_load_applies_inserts_exactly_once(
        self, spark, namespace, when
    ):
        initial_load(spark, self.upto(1), namespace)
        assert incremental_load(spark, self.upto(2), namespace) == LoadReport(
            2, change_rows=2
        )
        with inject_commit_failure(when), pytest.raises(Stop):
            incremental_load(spark, self.upto(3), namespace)
        assert incremental_load(spark, self.upto(4), namespace).baseline == 4
        assert incremental_load(spark, self.upto(2), namespace).baseline == 4
        assert values(self.gold.messages(), "text") == ["inserted", "stored", "stored"]

    def test_load_without_inserts_removes_orphan_files(
        self, spark, namespace, tmp_path
    ):
        initial_load(spark, self.upto(1), namespace)
        committed_files = set((tmp_path / "tables").rglob("*.parquet"))
        self.gold.stage("rewrite", self.gold.read())
        incremental_load(spark, self.upto(2), namespace)
        assert set((tmp_path / "tables").rglob("*.parquet")) == committed_files

    def test_deduplicated_table_allows_merge_and_rejects_append(self, spark, namespace):
        initial_load(spark, self.upto(1), namespace, deduplicate=True)
        with pytest.raises(ValueError, match="merge"):
            incremental_load(spark, self.upto(4), namespace)
        merge_changes(spark, self.upto(4), namespace)
        assert values(self.gold.messages(), "id", "text") == [
            ("a", "updated"),
            ("c", "inserted"),
        ]


def make_incremental_batches(spark, data_dir):
    """Return successive snapshots of the edge-case change feed, repeating the last one."""
    cutoffs = [datetime(2025, 4, day, tzinfo=UTC) for day in (12, 24)]
    full_feed = UnloggedFolderSilver(spark, data_dir)
    return [FolderSilver(spark, data_dir, cutoff) for cutoff in cutoffs] + [
        full_feed
    ] * 2


def test_incremental_merges_match_single_merge(spark, namespace, awkward_data):
    batches = make_incremental_batches(spark, awkward_data)
    results = []
    for table, feeds in (("at_once", batches[-1:]), ("in_steps", batches)):
        initial_load(spark, batches[0], namespace, table)
        for silver in feeds:
            merge_changes(spark, silver, namespace, table)
        results.append(
            row_counts(GoldTable(spark, namespace, table).messages().toArrow())
        )
    assert results[0] == results[1]


def test_summary_counts_each_commit_once_across_batches_and_failures(
    spark, namespace, awkward_data
):
    batches = make_incremental_batches(spark, awkward_data)
    summary = build_summary(spark, batches[0], namespace)
    for when, silver in zip(("before", "after"), batches):
        with inject_commit_failure(when), pytest.raises(Stop):
            update_summary(spark, silver, namespace)
    for silver in batches:
        update_summary(spark, silver, namespace)
    assert_matches_sql(
        summary.rows(), load_sql_definition("summary_incremental"), awkward_data
    )


@pytest.mark.parametrize("versioned", [True, False])
def test_gold_loads_from_catalog_tables_with_qualified_names(
    spark, namespace, versioned
):
    def append_row(table, row):
        columns_to_drop = (
            [] if versioned else ["_commit_version", "_ingested_at", "_source_file"]
        )
        df = make_df(spark, table, [row]).drop(*columns_to_drop)
        df.write.saveAsTable(f"{namespace}.{table}", mode="append")

    qualified_namespace = f"spark_catalog.{namespace}"
    append_row("conversationtranscript", transcript("t1", make_message("hi", 1, "d1")))
    append_row("systemuser", user("u1", "d1", "Ada"))
    initial_load(
        spark, qualified_namespace, qualified_namespace, deduplicate=not versioned
    )
    assert values(
        spark.table(f"{qualified_namespace}.conversations"), "id", "from"
    ) == [("t1", "Ada")]

    append_row("conversationtranscript", transcript("t2", make_message(), commit=4))
    if versioned:
        assert incremental_load(spark, namespace, namespace) == LoadReport(4, 1, 1)
        assert values(GoldTable(spark, qualified_namespace).messages(), "id") == [
            "t1",
            "t2",
        ]
    else:
        with pytest.raises(UnversionedSourceError, match="full load"):
            merge_changes(spark, namespace, namespace)
