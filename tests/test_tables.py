"""Tests for table storage: atomic commits, progress committed with the data, and catalog sync."""

from datetime import date

import pytest

from talkmill.plans.edits import compact, replace_rows_by_key
from talkmill.sources.catalog import create_namespace
from talkmill.sources.scratch import materialize, new_scratch_path
from talkmill.sources.tables import MissingTableError, PartitionSpec, Table
from tests.builders import values

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def table(spark, namespace):
    return Table(
        spark, namespace, "order", PartitionSpec("month", "trunc(day, 'month')")
    )


@pytest.fixture
def rows(spark):
    """Build single-partition DataFrames so shard assignment does not depend on the core count."""
    return lambda *records: spark.createDataFrame(
        records, "id string, day date"
    ).coalesce(1)


def read_ids_on_disk(spark, tmp_path):
    return values(spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))), "id")


def test_reading_missing_table_raises(table):
    assert not table.exists
    with pytest.raises(MissingTableError):
        table.read()


def test_staged_rows_are_invisible_and_replaced_on_retry(spark, table, rows):
    table.append(rows(("a", JANUARY)), baseline=1)
    table.stage("append", rows(("lost", FEBRUARY)), baseline=2)
    assert values(table.read(), "id") == values(spark.table(table.name), "id") == ["a"]
    assert table.properties == {"baseline": 1}

    table.append(rows(("b", None)), baseline=3)
    assert (
        values(table.read(), "id")
        == values(spark.table(table.name), "id")
        == ["a", "b"]
    )
    history = values(table.history(), "commit_version", "commit_kind")
    assert history == [(0, "append"), (1, "append")]


def test_rejects_conflicting_commit(table, rows):
    staged_commit = table.stage("append", rows(("a", JANUARY)))
    table.publish(staged_commit)
    with pytest.raises(FileExistsError):
        table.publish(staged_commit)


def test_replace_by_key_rewrites_only_affected_partitions(spark, table, rows, tmp_path):
    table.append(rows(("a", JANUARY), ("b", FEBRUARY), ("c", FEBRUARY), (None, None)))
    replace_rows_by_key(
        table, rows(("b", None), (None, None)).select("id"), rows(("d", FEBRUARY))
    )
    assert table.last_commit.partitions == [
        "_load=0/month=2025-01-01/_shard=0",
        "_load=1/month=2025-02-01/_shard=0",
    ]
    assert (
        values(table.read(), "id")
        == read_ids_on_disk(spark, tmp_path)
        == ["a", "c", "d"]
    )


def test_change_to_large_load_rewrites_only_affected_shard(spark, table):
    table.append(
        spark.range(0, 640, numPartitions=64).selectExpr(
            "id", "DATE '2025-01-05' AS day"
        )
    )
    replace_rows_by_key(table, spark.range(95, 96))
    assert values(table.read().filter("_load = 1"), "id") == [
        n for n in range(80, 160) if n != 95
    ]
    assert table.read().count() == spark.table(table.name).count() == 639


def test_existing_and_new_table_instances_see_latest_commit(spark, namespace, table):
    for commit_number in range(12):
        writer = Table(spark, namespace, "order", table.split)
        assert writer.last_commit.number == commit_number - 1
        writer.add_columns(
            {f"c{commit_number}": "int", "month": "date", "_shard": "bigint"}
        )
        if commit_number % 5 == 0:
            assert table.last_commit == writer.last_commit


def test_next_commit_completes_interrupted_partition_drop(
    spark, table, rows, tmp_path, monkeypatch
):
    table.append(rows(("old", JANUARY)))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_update_catalog", lambda *_: None)
        table.overwrite(rows(("new", JANUARY)))
    assert values(table.read(), "id") == ["new"]
    table.append(table.read(partitions=[]))
    assert read_ids_on_disk(spark, tmp_path) == ["new"]


def test_commit_reregisters_table_missing_from_catalog(
    spark, namespace, table, rows, tmp_path
):
    table.append(rows(("a", JANUARY), ("b", FEBRUARY)), baseline=7)
    create_namespace(spark, f"{namespace}_again", str(tmp_path / "tables"))
    reopened = Table(spark, f"{namespace}_again", "order", table.split)
    assert reopened.properties == {"baseline": 7}
    replace_rows_by_key(reopened, rows(("b", None)).select("id"))
    assert (
        values(spark.table(reopened.name), "id")
        == read_ids_on_disk(spark, tmp_path)
        == ["a"]
    )


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(
    spark, table, rows
):
    table.append(rows(("a", JANUARY)))
    table.append(rows(("b", JANUARY)).selectExpr("id AS ID", "day", "7 AS extra"))
    assert values(spark.table(table.name), "id", "extra") == [("a", None), ("b", 7)]
    with pytest.raises(ValueError, match="extra .* is int, not string"):
        table.append(rows(("c", JANUARY)).selectExpr("*", "'seven' AS extra"))
    assert values(table.read(), "id") == ["a", "b"]


def test_rejects_partition_spec_change(spark, namespace, table, rows):
    table.append(rows(("a", JANUARY)))
    with pytest.raises(ValueError, match="cannot be changed"):
        Table(spark, namespace, "order").append(rows(("b", JANUARY)))


def test_compaction_preserves_rows_and_properties(table, rows):
    for row_id in "abc":
        table.append(rows((row_id, JANUARY)), baseline=row_id)
    table.append(rows(("d", FEBRUARY)))
    compact(table)
    assert table.last_commit.partitions == [
        "_load=3/month=2025-02-01/_shard=0",
        "_load=4/month=2025-01-01/_shard=0",
    ]
    assert values(table.read(), "id") == ["a", "b", "c", "d"]
    assert table.properties == {"baseline": "c"}


@pytest.mark.parametrize("name", ["", "a b", "../up", "a`; DROP TABLE b"])
def test_rejects_unsafe_table_names(spark, namespace, name):
    with pytest.raises(ValueError, match="only letters"):
        Table(spark, namespace, name)


def test_rejects_overwrite_of_externally_created_table(spark, namespace, rows):
    rows(("theirs", JANUARY)).write.partitionBy("day").saveAsTable(f"{namespace}.taken")
    table = Table(spark, namespace, "taken")
    with pytest.raises(ValueError, match="did not create"):
        table.overwrite(rows(("ours", JANUARY)))
    assert values(spark.table(table.name), "id") == ["theirs"]


def test_scratch_tables_are_written_under_session_checkpoint_dir(spark, rows):
    scratch_path = new_scratch_path(spark, "label")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(checkpoint_dir)
    materialized_df = materialize(rows(("a", None)), "label")
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
