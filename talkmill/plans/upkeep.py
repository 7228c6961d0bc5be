"""Maintenance jobs for a gold table. None of them changes its baseline."""

import logging
import uuid
from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.times import to_partition_month, get_partition_month
from talkmill.operators.gold import label_senders, join_users
from talkmill.operators.users import (
    DIRECTORY_ID,
    SENDER_COLUMNS,
    get_disabled_directory_ids,
    deduplicate_by_directory_id,
)
from talkmill.plans.edits import replace_rows_by_key, filter_by_keys
from talkmill.plans.gold import COPY_SETTINGS, LAST_MOVE_PROPERTY_PREFIX, GoldTable
from talkmill.session import use_default_settings
from talkmill.sources.scratch import materialize
from talkmill.sources.tables import Table, get_partition_segment

BACKFILLED_COLUMN = "sender_backfilled"

_log = logging.getLogger(__name__)


def backfill_senders(gold: GoldTable, users: DataFrame) -> None:
    """Backfill senders that had no matching user when their messages were loaded.

    An unmatched row gets the current user for its directory id and is flagged in the added
    ``sender_backfilled`` column. Matched rows keep their user, and no rows are added or removed.
    """
    is_unmatched = "userentraid IS NULL AND from_aadObjectId IS NOT NULL"
    current_users = materialize(deduplicate_by_directory_id(users), "owners")
    join_condition = F.expr(f"from_aadObjectId = {DIRECTORY_ID}")
    affected_partitions = gold.partitions_holding(
        gold.read()
        .filter(is_unmatched)
        .join(current_users, join_condition, "left_semi")
    )

    # Join only the unmatched rows. All others are copied unchanged.
    existing = gold.read(affected_partitions)
    enriched = label_senders(
        join_users(existing.filter(is_unmatched).drop(*SENDER_COLUMNS), current_users)
    )
    flagged = enriched.withColumn(BACKFILLED_COLUMN, F.expr("userentraid IS NOT NULL"))
    unchanged = existing.filter(f"NOT ({is_unmatched})")
    gold.rewrite(
        affected_partitions, unchanged.unionByName(flagged, allowMissingColumns=True)
    )


def archive_expired(
    gold: GoldTable, archive: GoldTable, as_of: date, keep_days: int
) -> None:
    """Move conversations that started more than ``keep_days`` before ``as_of`` to the archive.

    Rows without a start date are retained. Expired rows are written to the archive before they are
    deleted from gold, and both commits record the same move id. If a run fails between the two,
    the next run detects the id mismatch, rolls back the move and retries.
    """
    build_id = gold.properties.get("build", "")
    last_move_property = LAST_MOVE_PROPERTY_PREFIX + archive.name
    _roll_back_incomplete_move(
        archive, build_id, gold.properties.get(last_move_property)
    )
    cutoff_date = as_of - timedelta(days=keep_days)
    cutoff = f"DATE '{cutoff_date.isoformat()}'"
    is_expired = f"start_month <= {to_partition_month(cutoff)} AND conversation_startdate < {cutoff}"
    is_retained = f"start_month >= {to_partition_month(cutoff)} AND conversation_startdate >= {cutoff}"
    # Earlier months are fully expired, so only the cutoff month needs to be scanned.
    cutoff_month = f"start_month={get_partition_month(cutoff_date)}"
    active_partitions = gold.last_commit.partitions
    affected_partitions = [
        partition
        for partition in active_partitions
        if get_partition_segment(partition) < cutoff_month
    ]
    cutoff_month_rows = gold.read(
        [
            partition
            for partition in active_partitions
            if get_partition_segment(partition) == cutoff_month
        ]
    )
    affected_partitions += gold.partitions_holding(cutoff_month_rows.filter(is_expired))
    if not affected_partitions:
        gold.register()
        return
    existing = gold.read(affected_partitions)
    move_id = uuid.uuid4().hex
    with use_default_settings(gold.spark, COPY_SETTINGS):
        _add_to_archive(archive, existing.filter(is_expired), build_id, move_id)
        gold.rewrite(
            affected_partitions,
            existing.filter(is_retained),
            **{last_move_property: move_id},
        )


def _add_to_archive(
    archive: GoldTable, expired: DataFrame, build_id: str, move_id: str
) -> None:
    """Write expired rows to the archive, tagged with their move id and gold build id.

    Rebuilding gold restores conversations that are already archived. When they expire again,
    they replace the archived rows from earlier builds.
    """
    tagged = expired.withColumns({"_build": F.lit(build_id), "_move": F.lit(move_id)})
    previous_builds = [
        other for other in archive.properties.get("builds", []) if other != build_id
    ]
    if previous_builds:
        keys = expired.select("id", "conversation_startdate").distinct()
        superseded = keys.withColumn("_build", F.explode(F.lit(previous_builds)))
        replace_rows_by_key(
            archive,
            superseded,
            tagged,
            builds=[*previous_builds, build_id],
            move=move_id,
        )
    else:
        archive.append(tagged, builds=[build_id], move=move_id)


def _roll_back_incomplete_move(
    archive: GoldTable, build_id: str, completed_move_id: str | None
) -> None:
    """Roll back the archive's last move if this gold build still contains its rows."""
    properties = archive.properties
    if (
        properties.get("move", completed_move_id) != completed_move_id
        and properties["builds"][-1] == build_id
    ):
        incomplete_move = archive.spark.range(1).select(
            F.lit(properties["move"]).alias("_move")
        )
        replace_rows_by_key(archive, incomplete_move, move=completed_move_id)


def erase_departed_users(
    gold: GoldTable, users: DataFrame, archive: GoldTable | None = None
) -> None:
    """Hard-delete all conversations of departed users from the tables and their data files.

    The entire conversation is deleted, including agent messages, if any message in any version of
    it has a current or former directory id of a departed user. This also covers the given
    ``archive`` and every archive that gold has moved rows to. Conversation ids are persisted before
    deletion, because the matching message may already be gone when an interrupted run is retried.
    """
    for table in iter_erasure_steps(gold, users, archive):
        _log.info("Erased the leavers' conversations from %s", table.name)


def iter_erasure_steps(
    gold: GoldTable, users: DataFrame, archive: GoldTable | None = None
) -> Iterator[GoldTable]:
    """Perform :func:`erase_departed_users` one table at a time, yielding each completed table."""
    candidate_tables = [
        gold,
        *gold.archives(),
        *([archive] if archive and archive.exists else []),
    ]
    tables = {table.name.lower(): table for table in candidate_tables}.values()
    # Materialize the id lists for accurate size statistics, so only large ones shuffle gold's keys.
    departed_ids = materialize(get_disabled_directory_ids(users), "leavers")
    pending = Table(gold.spark, gold.namespace, f"{gold.short_name}_pending_erasures")
    targets = materialize(
        _find_erasure_targets(tables, departed_ids, pending), "traces"
    )
    previous_version = pending.last_commit.number
    pending.append(targets.filter("is_new").select("id"))
    new_ids = pending.read(
        pending.last_commit.partitions_after(previous_version)
    ).select("id")
    for table in tables:
        affected_partitions = table.partitions_holding(
            targets.filter(F.col("stored_in") == table.name)
        )
        # Agent messages and other versions may be in partitions with no departed user's messages.
        if other_partitions := sorted(
            set(table.last_commit.partitions) - set(affected_partitions)
        ):
            affected_partitions += table.partitions_holding(
                filter_by_keys(table.read(other_partitions), new_ids)
            )
        with use_default_settings(gold.spark, COPY_SETTINGS):
            replace_rows_by_key(table, pending.rows(), touched=affected_partitions)
        yield table
    pending.truncate({"id": "string"})


def _find_erasure_targets(
    tables: Iterable[GoldTable], departed_ids: DataFrame, pending: Table
) -> DataFrame:
    """Find departed users' messages and all rows pending from an interrupted run, in one scan.

    Returns one row per ``id`` and matching partition, with the table name in ``stored_in``.
    ``is_new`` is true unless the id is already pending.
    """
    sender_dfs = (
        table.read()
        .select("id", "from_aadObjectId", *table.partition_columns)
        .withColumn("stored_in", F.lit(table.name))
        for table in tables
    )
    messages = reduce(DataFrame.union, sender_dfs)
    group_columns = messages.drop("from_aadObjectId").columns
    join_key_exprs = ["true AS is_sender", "from_aadObjectId AS clue"]
    lookup_keys = departed_ids.selectExpr("true AS is_sender", "directory_id AS clue")
    if pending.last_commit.partitions:
        join_key_exprs = [
            "stack(2, true, from_aadObjectId, false, id) AS (is_sender, clue)"
        ]
        lookup_keys = lookup_keys.union(pending.rows().selectExpr("false", "id"))
    candidates = messages.selectExpr(*group_columns, *join_key_exprs).filter(
        "clue IS NOT NULL OR NOT is_sender"
    )
    return (
        filter_by_keys(candidates, lookup_keys)
        .groupBy(*group_columns)
        .agg(F.expr("bool_and(is_sender) AS is_new"))
    )
