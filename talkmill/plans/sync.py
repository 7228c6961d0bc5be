"""Recurring sync job for an export that rewrites its files in place."""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmill.functions.times import DEFAULT_HOUR_OFFSET
from talkmill.operators.gold import build_gold_messages
from talkmill.plans.baselines import BaselineError
from talkmill.plans.edits import filter_by_keys
from talkmill.plans.gold import DEFAULT_TABLE, GoldTable
from talkmill.session import use_balanced_scans, run_concurrently
from talkmill.sources.folder import TRANSCRIPTS, USERS
from talkmill.sources.manifest import read_entity_schemas
from talkmill.sources.mirror import MirrorTable
from talkmill.sources.scratch import materialize

# Gold column that records the silver version each row was last built from.
SOURCE_VERSION_COLUMN = "_built_from_version"

_log = logging.getLogger(__name__)


def sync_export(
    spark: SparkSession,
    export_root: str,
    silver: str,
    target: str,
    table: str = DEFAULT_TABLE,
    hour_offset: int = DEFAULT_HOUR_OFFSET,
    **csv_options: str,
) -> dict[str, int]:
    """Load new and rewritten export files, then rebuild the affected conversations.

    Other conversations keep their gold rows, even if their users have changed. The job is
    idempotent and safe to schedule at any frequency: it completes any interrupted run, and
    modifies no rows if no files changed. Returns the number of files loaded per entity.
    """
    schemas = read_entity_schemas(spark, export_root, [TRANSCRIPTS, USERS])
    users = MirrorTable(spark, silver, USERS)
    transcripts = MirrorTable(spark, silver, TRANSCRIPTS, key="id")
    sync_tasks = (
        partial(mirror.sync, export_root, schemas[mirror.entity], **csv_options)
        for mirror in (users, transcripts)
    )
    with use_balanced_scans(spark):
        file_counts = dict(
            zip((USERS, TRANSCRIPTS), run_concurrently(spark, *sync_tasks))
        )
        _log.info("Files loaded into %s: %s", silver, file_counts)
        _rebuild_changed_conversations(
            GoldTable(spark, target, table), transcripts, users, hour_offset
        )
    return file_counts


def _rebuild_changed_conversations(
    gold: GoldTable, transcripts: MirrorTable, users: MirrorTable, hour_offset: int
) -> None:
    """Rebuild each conversation changed since gold's baseline from all of its silver rows."""
    version = transcripts.last_commit.number
    source = transcripts.properties["identity"]

    def build_messages(df: DataFrame) -> DataFrame:
        messages = build_gold_messages(df, users.read(), hour_offset)
        return messages.withColumn(SOURCE_VERSION_COLUMN, F.lit(version).cast("bigint"))

    if not gold.exists:
        build_properties = {
            "build": uuid.uuid4().hex,
            "hour_offset": hour_offset,
            "deduplicated": False,
        }
        gold.append(
            build_messages(transcripts.read()),
            source=source,
            baseline=version,
            **build_properties,
        )
        return
    properties = gold.properties
    if (properties.get("source"), properties.get("hour_offset")) != (
        source,
        hour_offset,
    ):
        raise BaselineError(
            f"{gold.name} was loaded from another source or at another offset"
        )
    if properties["baseline"] == version:
        gold.register()
        return
    ids = materialize(
        transcripts.keys_changed_after(properties["baseline"]), "changed-ids"
    )
    messages = build_messages(
        _get_rows_to_rebuild(transcripts, ids, properties["baseline"])
    )
    gold.replace_conversations(
        _find_existing_ids(gold, ids), messages, baseline=version
    )


def _find_existing_ids(gold: GoldTable, ids: DataFrame) -> DataFrame:
    """Return the ``ids`` present in gold or its archives, keeping others out of the delete join."""
    existing_ids = gold.read().select("id")
    for archive in gold.archives():
        existing_ids = existing_ids.union(archive.read().select("id"))
    return materialize(filter_by_keys(existing_ids.distinct(), ids), "stored-ids")


def _get_rows_to_rebuild(
    transcripts: MirrorTable, ids: DataFrame, baseline: int
) -> DataFrame:
    """Return all silver rows for the ``ids`` that changed since the baseline.

    Rows loaded after the baseline always have a changed id, so they need no join. Older rows are
    joined only to the ids they contain, so a large batch of new ids does not shuffle their content.
    """
    is_new = F.col("_commit_version") > baseline
    new_rows = transcripts.read(
        transcripts.last_commit.partitions_after(baseline)
    ).filter(is_new)
    old_keys = (
        transcripts.read().filter(~is_new).select("id", *transcripts.partition_columns)
    )
    matched_keys = materialize(filter_by_keys(old_keys, ids), "older-copies")
    old_rows = transcripts.read(transcripts.partitions_holding(matched_keys)).filter(
        ~is_new
    )
    return new_rows.unionByName(filter_by_keys(old_rows, matched_keys.select("id")))
