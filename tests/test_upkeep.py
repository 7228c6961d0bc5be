"""Tests for backfill, retention and erasure. All users and messages are synthetic."""

import re
from datetime import UTC, date, datetime

import duckdb
import pytest

from talkmill import GoldTable, initial_load, merge_changes
from talkmill.plans.upkeep import (
    archive_expired,
    backfill_senders,
    erase_departed_users,
    iter_erasure_steps,
)
from talkmill.session import use_default_settings
from talkmill.sources.silver import FolderSilver, UnloggedFolderSilver
from tests.builders import make_df, make_message, transcript, user, values, write_tables
from tests.stops import Stop, inject_commit_failure

# With 30-day retention, the cutoff date is 15 February.
TODAY = date(2025, 3, 17)


def make_transcript(transcript_id, month, day, directory_id):
    start = month and datetime(2025, month, day, tzinfo=UTC)
    messages = make_message("hi", 1, directory_id), make_message("hello", 0)
    return transcript(transcript_id, *messages, start=start)


@pytest.fixture
def silver(spark, tmp_path):
    transcripts = [
        make_transcript("january", 1, 5, "ada"),
        make_transcript("expired", 2, 14, "bo"),
        make_transcript("boundary", 2, 15, "ada"),
        make_transcript("undated", None, None, None),
    ]
    users = [user("u1", "ada", "Ada")]
    data_dir = write_tables(
        tmp_path / "silver", conversationtranscript=transcripts, systemuser=users
    )
    return FolderSilver(spark, data_dir)


@pytest.fixture
def gold(spark, namespace, silver):
    initial_load(spark, silver, namespace)
    return GoldTable(spark, namespace)


@pytest.fixture
def archive(spark, namespace):
    return GoldTable(spark, namespace, "archive")


@pytest.fixture
def load(spark, namespace, tmp_path):
    """Return a function that builds the gold table from the given transcripts."""

    def load_gold(*transcripts):
        data_dir = write_tables(
            tmp_path / "silver", conversationtranscript=transcripts, systemuser=[]
        )
        initial_load(spark, FolderSilver(spark, data_dir), namespace)
        return GoldTable(spark, namespace)

    return load_gold


@pytest.fixture
def searched_months(monkeypatch):
    """Record the month partitions scanned only to determine which partitions to rewrite."""
    scanned_months = set()
    original_lookup = GoldTable.partitions_holding

    def partition_lookup_spy(table, df):
        df.collect()
        final_plan = (
            df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        )
        if re.search(r"FileScan parquet \[[^]]*start_month", final_plan):
            scanned_months.update(
                re.findall(r"start_month=([^/]+)", " ".join(df.inputFiles()))
            )
        return original_lookup(table, df)

    monkeypatch.setattr(GoldTable, "partitions_holding", partition_lookup_spy)
    return scanned_months


def make_disabled_users_df(spark, *directory_ids):
    return make_df(
        spark, "systemuser", [user(d, d, d, isdisabled=True) for d in directory_ids]
    )


def get_conversation_ids(table):
    return values(table.messages().filter("message_index = 0"), "id")


def test_date_range_filter_prunes_month_partitions(gold):
    filtered_df = gold.messages(date(2025, 2, 15), date(2025, 3, 1))
    assert values(filtered_df, "id") == ["boundary"] * 2
    assert (
        "PartitionFilters: [isnotnull(start_month"
        in filtered_df._jdf.queryExecution().toString()
    )
    assert all("start_month=2025-02-01" in file for file in filtered_df.inputFiles())
    assert set(values(gold.messages(last_date=date(2025, 2, 14)), "id")) == {
        "january",
        "expired",
    }


def test_gold_files_have_bloom_filter_on_id(spark, archive, tmp_path):
    # Use unique ids because Parquet omits the Bloom filter for fully dictionary-encoded columns.
    columns = ("string(id) AS id", "current_date() AS conversation_startdate")
    archive.append(spark.range(999).selectExpr(*columns))
    probe_sql = (
        "SELECT bool_and(bloom_filter_excludes) FROM parquet_bloom_probe(?, 'id', ?)"
    )
    for transcript_id, excluded in (("500", False), ("500 and a half", True)):
        result = duckdb.execute(
            probe_sql, [f"{tmp_path}/tables/**/*.parquet", transcript_id]
        )
        assert result.fetchall() == [(excluded,)]


def test_backfill_updates_only_missing_sender_names(spark, gold):
    updated_users = [
        user("u1", "ada", "Ada Renamed", versionnumber=2),
        user("u2", "bo", "Bo"),
        user("u3", "bo", "Bo Newer", versionnumber=5),
    ]
    for _ in range(2):
        backfill_senders(gold, make_df(spark, "systemuser", updated_users))
        assert values(
            gold.read().filter("from_role = 1"), "id", "from", "sender_backfilled"
        ) == [
            ("boundary", "Ada", None),
            ("expired", "Bo Newer", True),
            ("january", "Ada", None),
            ("undated", None, None),
        ]
    assert gold.read().count() == 8
    assert gold.properties["baseline"] == 0


@pytest.mark.parametrize(
    ("when", "victim"),
    [("before", "archive"), ("after", "archive"), ("after", "conversations")],
)
def test_retention_recovers_from_failure_around_either_commit(
    gold, archive, when, victim
):
    with inject_commit_failure(when, victim), pytest.raises(Stop):
        archive_expired(gold, archive, TODAY, 30)
    for _ in range(2):
        archive_expired(gold, archive, TODAY, 30)
        assert get_conversation_ids(gold) == ["boundary", "undated"]
        assert get_conversation_ids(archive) == ["expired", "january"]
    assert gold.properties["baseline"] == 0


def test_retention_partition_lookup_scans_only_cutoff_month(
    gold, archive, searched_months
):
    archive_expired(gold, archive, TODAY, 30)
    assert searched_months == {"2025-02-01"}
    assert get_conversation_ids(archive) == ["expired", "january"]


def test_retention_handles_edge_case_dates_and_skips_unexpired_partitions(
    load, archive
):
    outliers = (
        transcript(str(year), make_message(), start=datetime(year, 6, 1, tzinfo=UTC))
        for year in (1970, 2200)
    )
    gold = load(
        *outliers,
        make_transcript("boundary", 2, 15, "ada"),
        make_transcript("undated", None, None, None),
    )
    archive_expired(gold, archive, date(1970, 6, 1), 0)
    assert not archive.exists
    archive_expired(gold, archive, TODAY, 30)
    assert get_conversation_ids(archive) == ["1970"]
    assert get_conversation_ids(gold) == ["2200", "boundary", "undated"]
    assert gold.last_commit.partitions_after(0) == []


def test_rebuild_does_not_duplicate_archived_rows(
    spark, namespace, silver, gold, archive
):
    archive_expired(gold, archive, TODAY, 30)
    initial_load(spark, silver, namespace)
    for retention_days in (60, 30, 1):
        archive_expired(gold, archive, TODAY, retention_days)
    assert get_conversation_ids(archive) == ["boundary", "expired", "january"]


def test_erasure_deletes_rows_from_gold_archive_and_disk(
    spark, gold, archive, tmp_path
):
    archive_expired(gold, archive, TODAY, 30)
    users = [
        user("u1", "ada", "Ada"),
        user("u1", None, "Ada", versionnumber=2, isdisabled=True),
        user("u2", "bo", "Bo", isdisabled=True),
        user("u2", "bo", "Bo", versionnumber=2, isdisabled=None),
    ]
    for _ in range(2):
        erase_departed_users(gold, make_df(spark, "systemuser", users), archive)
        assert (get_conversation_ids(gold), get_conversation_ids(archive)) == (
            ["undated"],
            ["expired"],
        )
    on_disk_df = spark.read.parquet(*map(str, (tmp_path / "tables").rglob("*.parquet")))
    assert set(values(on_disk_df, "id")) == {"expired", "undated"}
    assert gold.properties["baseline"] == 0


@pytest.mark.parametrize("when", ["before", "after"])
@pytest.mark.parametrize("victim", ["erasures", "conversations", "archive"])
def test_erasure_recovers_from_failure_around_any_commit(
    spark, namespace, archive, tmp_path, when, victim
):
    # Only the copy of "split" that remains in gold references the departed user.
    transcripts = [
        make_transcript("split", 1, 5, None),
        make_transcript("split", 3, 5, "ada"),
        make_transcript("other", 1, 6, "bo"),
    ]
    users = [user("u1", "ada", "Ada", isdisabled=True)]
    data_dir = write_tables(
        tmp_path / "silver", conversationtranscript=transcripts, systemuser=users
    )
    silver = FolderSilver(spark, data_dir)
    gold = GoldTable(spark, namespace)
    initial_load(spark, silver, namespace)
    archive_expired(gold, archive, TODAY, 30)
    with inject_commit_failure(when, victim), pytest.raises(Stop):
        erase_departed_users(gold, silver.users())
    erase_departed_users(gold, silver.users())
    assert (get_conversation_ids(gold), get_conversation_ids(archive)) == (
        [],
        ["other"],
    )
    files = map(str, (tmp_path / "tables").rglob("*.parquet"))
    assert set(values(spark.read.schema("id string").parquet(*files), "id")) == {
        "other"
    }


def test_erasure_rescans_only_partitions_without_departed_user_messages(
    spark, load, searched_months
):
    gold = load(
        make_transcript("split", 1, 5, None),
        make_transcript("other", 2, 6, "bo"),
        make_transcript("split", 3, 5, "ada"),
    )
    erase_departed_users(gold, make_disabled_users_df(spark, "ada"))
    assert searched_months == {"2025-01-01", "2025-02-01"}
    assert values(gold.read(), "id", "_load") == [("other", 0)] * 2


def test_restarted_erasure_scans_each_table_once(spark, gold, archive, searched_months):
    archive_expired(gold, archive, TODAY, 30)
    next(iter_erasure_steps(gold, make_disabled_users_df(spark, "ada")))
    searched_months.clear()
    erase_departed_users(gold, make_disabled_users_df(spark, "ada"))
    assert not searched_months
    assert (get_conversation_ids(gold), get_conversation_ids(archive)) == (
        ["undated"],
        ["expired"],
    )


def test_restarted_erasure_handles_null_ids_duplicates_and_newly_departed_users(
    spark, load, archive
):
    gold = load(
        *[make_transcript(None, 1, 5, None), make_transcript(None, 3, 5, "ada")] * 2,
        *[make_transcript("later", 2, 5, "bo"), make_transcript("later", 4, 5, None)]
        * 2,
        # Transcript ids and directory ids must not match each other, nor an empty id match null.
        *[
            make_transcript("ada", 3, 6, None),
            make_transcript("", 3, 6, "first"),
            make_transcript("first", 3, 7, "ada"),
        ]
        * 2,
    )
    archive_expired(gold, archive, TODAY, 30)
    next(iter_erasure_steps(gold, make_disabled_users_df(spark, "ada")))
    erase_departed_users(gold, make_disabled_users_df(spark, "ada", "bo"))
    assert get_conversation_ids(gold) == ["", "", "ada", "ada"]
    assert archive.messages().isEmpty()


@pytest.mark.parametrize("when", ["before", "after"])
def test_merge_removes_stale_versions_from_archive(
    spark, gold, archive, tmp_path, when
):
    archive_expired(gold, archive, TODAY, 30)
    updated_transcript = transcript(
        "january", make_message("newer"), versionnumber=2, commit=1
    )
    changes = [
        updated_transcript | {"_change_type": "update_postimage"},
        make_transcript("expired", 2, 14, "bo")
        | {"_change_type": "delete", "_commit_version": 1},
    ]
    data_dir = write_tables(tmp_path / "silver", transcript_changes=changes)
    silver = UnloggedFolderSilver(spark, data_dir)
    with inject_commit_failure(when, "archive"), pytest.raises(Stop):
        merge_changes(spark, silver, gold.namespace)
    merge_changes(spark, silver, gold.namespace)
    archive_expired(gold, archive, TODAY, 30)
    assert values(archive.messages(), "id", "text") == [("january", "newer")]
    assert get_conversation_ids(gold) == ["boundary", "undated"]


def merge(gold, tmp_path, **rows_by_change_type):
    changes = [
        row | {"_change_type": change_type, "_commit_version": 1}
        for change_type, rows in rows_by_change_type.items()
        for row in rows
    ]
    data_dir = write_tables(tmp_path / "silver", transcript_changes=changes)
    merge_changes(
        gold.spark, UnloggedFolderSilver(gold.spark, data_dir), gold.namespace
    )


def test_merge_with_many_inserts_avoids_shuffling_existing_messages(
    spark, gold, archive, tmp_path, monkeypatch
):
    archive_expired(gold, archive, TODAY, 30)
    join_strategies = []
    original_rewrite = GoldTable.rewrite

    def rewrite_spy(table, partitions, df, **properties):
        plan = df._jdf.queryExecution().executedPlan().toString()
        join_strategies.extend(re.findall(r"(\w+Join) .*LeftAnti", plan))
        original_rewrite(table, partitions, df, **properties)

    monkeypatch.setattr(GoldTable, "rewrite", rewrite_spy)
    inserts = [transcript(f"new {n}") for n in range(5000)]
    with use_default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        merge(
            gold,
            tmp_path,
            insert=inserts,
            delete=[transcript("january"), transcript("boundary")],
        )
    assert join_strategies == ["BroadcastHashJoin"] * 2
    assert (get_conversation_ids(gold), get_conversation_ids(archive)) == (
        ["undated"],
        ["expired"],
    )


def test_merge_replaces_null_duplicate_and_reinserted_ids(load, archive, tmp_path):
    ids = None, "", "again", "emptied", "deleted"
    gold = load(
        *(make_transcript(key, month, 5, "ada") for key in ids for month in (1, 3, 3))
    )
    archive_expired(gold, archive, TODAY, 30)
    merge(
        gold,
        tmp_path,
        insert=[transcript("again", make_message(None))] * 2,
        update_postimage=[
            transcript(None, make_message("newer")),
            transcript("emptied"),
        ],
        delete=[transcript("deleted"), transcript("unknown")],
    )
    first_messages = values(gold.messages().filter("message_index = 0"), "id", "text")
    assert first_messages == [("", "hi"), ("", "hi"), ("again", None), (None, "newer")]
    assert get_conversation_ids(archive) == [""]
    assert gold.properties["baseline"] == 1
