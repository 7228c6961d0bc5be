"""Tests for syncing an export that rewrites its files. All users and messages are synthetic."""

import os
from datetime import date
from unittest.mock import patch

import pytest

from talkmill import GoldTable, incremental_load, ingest_entities, sync_export
from talkmill.plans.baselines import BaselineError
from talkmill.plans.upkeep import archive_expired
from talkmill.session import use_default_settings
from talkmill.sources.export import list_files, scan_entity
from talkmill.sources.mirror import MirrorTable
from talkmill.sources.silver import UnversionedSourceError
from tests.builders import (
    EPOCH,
    START,
    ExportBuilder,
    content,
    make_csv_text,
    make_message,
    values,
)
from tests.stops import Stop, inject_commit_failure

ZERO_COUNTS = {"systemuser": 0, "conversationtranscript": 0}


def write_transcript_file(export, file_stem, *transcripts, modified=None):
    """Write a transcript CSV from (id, text) pairs, optionally setting its modification time."""
    records = (
        [key, content(make_message(text, 1, "d1")), START.isoformat()]
        for key, text in transcripts
    )
    path = f"conversationtranscript/{file_stem}.csv"
    export.write(path, make_csv_text(*records))
    if modified:
        os.utime(export.folder / path, (modified, modified))


@pytest.fixture
def export(tmp_path):
    builder = ExportBuilder(tmp_path / "export [é]")
    builder.add_user("u1", "d1", "Ada")
    write_transcript_file(
        builder, "a +%é", ("t1", "one"), ("t2", "two"), ("", "no id"), modified=EPOCH
    )
    write_transcript_file(builder, "b", ("t2", "copy"), ("t3", "three"), modified=EPOCH)
    return builder


@pytest.fixture
def sync(spark, export, namespace):
    return lambda **options: sync_export(
        spark, export.root, namespace, namespace, **options
    )


@pytest.fixture
def gold(spark, namespace, sync):
    assert sync() == {"systemuser": 1, "conversationtranscript": 2}
    return GoldTable(spark, namespace)


def test_rewritten_file_rebuilds_only_affected_conversations(export, sync, gold):
    export.add_user("u1", "d1", "Ada King")
    write_transcript_file(export, "a +%é", ("t1", "new"), ("t4", "four"))
    assert sync() == {"systemuser": 1, "conversationtranscript": 1}
    assert values(gold.messages(), "id", "text", "from") == [
        ("t1", "new", "Ada King"),
        ("t2", "copy", "Ada King"),
        ("t3", "three", "Ada"),
        ("t4", "four", "Ada King"),
    ]


def test_truncated_file_deletes_its_rows_from_gold_and_archive(
    spark, namespace, export, sync, gold
):
    archive = GoldTable(spark, namespace, "archive")
    archive_expired(gold, archive, date(2026, 1, 1), keep_days=1)
    write_transcript_file(export, "a +%é")
    sync()
    assert values(gold.messages(), "text") == ["copy"]
    assert values(archive.messages(), "text") == ["three"]
    assert sync() == ZERO_COUNTS


def test_sync_is_noop_when_file_content_is_unchanged(
    spark, namespace, export, sync, gold
):
    silver = MirrorTable(spark, namespace, "conversationtranscript")
    initial_commits = gold.last_commit, silver.last_commit
    write_transcript_file(
        export, "b", ("t2", "copy"), ("t3", "three"), modified=EPOCH + 60
    )
    assert sync() == ZERO_COUNTS
    assert (gold.last_commit, silver.last_commit) == initial_commits


def test_sync_skips_files_older_than_changed_files(spark, export, sync, gold):
    # Write an invalid checksum so that any read of the old file fails.
    export.write("conversationtranscript/.b.csv.crc", "crc\0\0\0\2\0" + "\0" * 8)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_entity(spark, export.root, "conversationtranscript").collect()
    write_transcript_file(export, "c", ("t5", "five"))
    assert sync()["conversationtranscript"] == 1
    assert values(gold.messages().filter("id > 't2'"), "text") == ["five", "three"]


def test_sync_balances_tasks_when_file_sizes_are_skewed(spark, namespace, export, sync):
    for file_index in range(8):
        write_transcript_file(
            export,
            f"large{file_index}",
            *((f"l{file_index}-{n}", "word " * 200) for n in range(500)),
        )
    for file_index in range(120):
        write_transcript_file(export, f"small{file_index}", (f"s{file_index}", "word"))
    initial_conf = spark.conf.getAll
    sync()
    silver_df = MirrorTable(spark, namespace, "conversationtranscript").read()
    rows_per_task = values(silver_df.groupBy("_metadata.file_path").count(), "count")
    assert sum(rows_per_task) == 4125 and max(rows_per_task) <= 2000
    assert spark.conf.getAll == initial_conf


def test_sync_lists_export_files_once(spark, export, sync):
    for file_index in range(200):
        write_transcript_file(export, f"empty{file_index}")
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    initial_count = metrics.METRIC_FILES_DISCOVERED().getCount()
    sync()
    assert 200 < metrics.METRIC_FILES_DISCOVERED().getCount() - initial_count < 400


def test_sync_ingests_file_rewritten_just_after_listing(export, sync, gold):
    def rewrite_and_list(spark, root, entity, *listing):
        if entity == "conversationtranscript":
            write_transcript_file(export, "b", ("t3", "last"), modified=EPOCH + 120)
        return list_files(spark, root, entity, *listing)

    write_transcript_file(export, "b", ("t3", "next"), modified=EPOCH + 60)
    with patch("talkmill.sources.mirror.list_files", rewrite_and_list):
        sync()
    assert values(gold.messages(), "text") == ["last", "no id", "one", "two"]
    assert sync() == ZERO_COUNTS


@pytest.mark.parametrize("broadcast_limit", ["64m", "-1"])
def test_new_duplicates_rebuild_existing_rows_with_same_id(
    spark, export, sync, gold, broadcast_limit
):
    export.add_user("u1", "d1", "Ada King")
    write_transcript_file(export, "c", ("t2", "copy"), ("", "no id"), ("t5", "five"))
    with use_default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        sync()
    assert values(gold.messages(), "id", "text", "from") == [
        ("t1", "one", "Ada"),
        ("t2", "copy", "Ada King"),
        ("t2", "copy", "Ada King"),
        ("t2", "two", "Ada King"),
        ("t3", "three", "Ada"),
        ("t5", "five", "Ada King"),
        (None, "no id", "Ada King"),
        (None, "no id", "Ada King"),
    ]


@pytest.mark.parametrize(
    ("when", "table"),
    [
        ("before", "conversationtranscript"),
        ("after", "conversationtranscript"),
        ("before", "conversations"),
    ],
)
def test_next_sync_recovers_from_interrupted_run(export, sync, gold, when, table):
    write_transcript_file(export, "a +%é", ("t1", "new"), modified=EPOCH - 60)
    with pytest.raises(Stop), inject_commit_failure(when, table):
        sync()
    write_transcript_file(export, "c", ("t5", "five"))
    sync()
    assert values(gold.messages(), "text") == ["copy", "five", "new", "three"]


def test_rejects_jobs_that_would_duplicate_rows(
    spark, namespace, tmp_path, export, sync, gold
):
    with pytest.raises(UnversionedSourceError):
        incremental_load(spark, namespace, gold.namespace)
    with pytest.raises(UnversionedSourceError):
        ingest_entities(
            spark, export.root, "systemuser", namespace, str(tmp_path / "progress")
        )
    with pytest.raises(BaselineError):
        sync(hour_offset=2)
