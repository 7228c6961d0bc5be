"""Load the gold message table from silver by full rebuild, incremental append or CDC merge.

Gold stores its baseline, the last processed source version, in the same commit as its data.
Each load pins the source version before reading, so concurrent commits are never partially
read or skipped.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from talkmill.functions.times import (
    DEFAULT_HOUR_OFFSET,
    to_partition_month,
    get_partition_month,
)
from talkmill.operators.changes import count_changes, inserts, compute_net_changes
from talkmill.operators.gold import (
    GOLD_COLUMNS,
    build_gold_messages,
    build_deduplicated_gold_messages,
)
from talkmill.plans.baselines import (
    BaselineError,
    build_baseline_properties,
    load_baseline,
)
from talkmill.plans.edits import find_keys_and_partitions, replace_rows_by_key
from talkmill.session import use_default_settings
from talkmill.sources.scratch import cached
from talkmill.sources.silver import Silver, open_silver
from talkmill.sources.tables import Commit, PartitionSpec, Table, get_partition_segment

DEFAULT_TABLE = "conversations"

# This prefix plus an archive's name is the table property recording gold's last move to it.
LAST_MOVE_PROPERTY_PREFIX = "last move to "

# Silver arrives roughly in time order, so each task writes few partitions and needs no shuffle.
# Sorting within a month lets date-filtered reports skip data using Parquet statistics.
BY_START_MONTH = PartitionSpec(
    "start_month",
    to_partition_month("conversation_startdate"),
    order=("conversation_startdate",),
)

# Keep input splits small: a rewrite task sorts its whole input, at many times its Parquet size.
COPY_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The resulting baseline and change counts of a load."""

    baseline: int
    change_rows: int = 0
    inserts: int = 0


class GoldTable(Table):
    """A gold message table, partitioned by conversation start month."""

    # Files are sorted by date, so lookups by id need a Bloom filter for data skipping.
    parquet_options = {
        "parquet.bloom.filter.enabled#id": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }

    def __init__(self, spark: SparkSession, namespace: str, name: str = DEFAULT_TABLE):
        super().__init__(spark, namespace, name, BY_START_MONTH)

    def messages(
        self, first_date: date | None = None, last_date: date | None = None
    ) -> DataFrame:
        """Read gold rows in an optional start date range, pruning other months before file listing."""
        if not first_date and not last_date:
            return self.read().select(*GOLD_COLUMNS)
        bounds = first_date or date.min, last_date or date.max
        min_segment, max_segment = (
            f"{self.split.column}={get_partition_month(bound)}" for bound in bounds
        )
        df = self.read(
            [
                p
                for p in self.last_commit.partitions
                if min_segment <= get_partition_segment(p) <= max_segment
            ]
        )
        for comparison, bound in ((">=", first_date), ("<=", last_date)):
            if bound:
                date_literal = f"DATE '{bound.isoformat()}'"
                df = df.filter(
                    f"start_month {comparison} {to_partition_month(date_literal)}"
                    f" AND conversation_startdate {comparison} {date_literal}"
                )
        return df.select(*GOLD_COLUMNS)

    def archives(self) -> list["GoldTable"]:
        """Return the archive tables that have received conversations from this table."""
        move_keys = (
            key for key in self.properties if key.startswith(LAST_MOVE_PROPERTY_PREFIX)
        )
        archive_names = (
            key.removeprefix(LAST_MOVE_PROPERTY_PREFIX).replace("`", "")
            for key in move_keys
        )
        return [GoldTable(self.spark, *name.rsplit(".", 1)) for name in archive_names]

    def replace_conversations(
        self, ids: DataFrame, messages: DataFrame, **properties: Any
    ) -> None:
        """Delete ``ids`` from the archives, then replace their rows in this table with ``messages``.

        New ids have no rows to delete, so each table is joined only to the ids it contains.
        """
        with use_default_settings(self.spark, COPY_SETTINGS):
            for archive in self.archives():
                existing_ids, affected_partitions = find_keys_and_partitions(
                    archive, ids
                )
                replace_rows_by_key(archive, existing_ids, touched=affected_partitions)
            existing_ids, affected_partitions = find_keys_and_partitions(self, ids)
            replace_rows_by_key(
                self, existing_ids, messages, touched=affected_partitions, **properties
            )


def initial_load(
    spark: SparkSession,
    source: str | Silver,
    target: str,
    table: str = DEFAULT_TABLE,
    hour_offset: int = DEFAULT_HOUR_OFFSET,
    *,
    deduplicate: bool = False,
) -> LoadReport:
    """Rebuild ``target.table`` from all transcripts in the source namespace.

    With ``deduplicate``, only the current version of each transcript and user is used.
    """
    silver = open_silver(spark, source)
    transform = build_deduplicated_gold_messages if deduplicate else build_gold_messages
    GoldTable(spark, target, table).overwrite(
        transform(silver.transcripts(), silver.users(), hour_offset),
        build=uuid.uuid4().hex,
        hour_offset=hour_offset,
        deduplicated=deduplicate,
        **build_baseline_properties(silver, silver.table_version),
    )
    _log.info("Rebuilt %s.%s from version %d", target, table, silver.table_version)
    return LoadReport(silver.table_version)


def incremental_load(
    spark: SparkSession,
    source: str | Silver,
    target: str,
    table: str = DEFAULT_TABLE,
    hour_offset: int = DEFAULT_HOUR_OFFSET,
) -> LoadReport:
    """Append messages from transcripts inserted since the baseline, and advance the baseline.

    Updates and deletes are ignored, and existing rows are not modified.
    """
    gold = GoldTable(spark, target, table)
    staged_commit, report = stage_increment(
        open_silver(spark, source), gold, hour_offset
    )
    if staged_commit:
        gold.publish(staged_commit)
    return report


def stage_increment(
    silver: Silver, gold: GoldTable, hour_offset: int = DEFAULT_HOUR_OFFSET
) -> tuple[Commit | None, LoadReport]:
    """Stage an incremental load: write the new messages without committing the new baseline.

    The returned commit is ``None`` if the source has no newer version.
    """
    if gold.properties.get("deduplicated"):
        raise ValueError(
            f"Appending would repeat messages in {gold.name}; merge changes instead"
        )
    changes, report = _read_pending_changes(silver, gold, hour_offset)
    if changes is None:
        return None, report
    baseline_properties = build_baseline_properties(silver, report.baseline)
    if report.inserts:
        messages = build_gold_messages(inserts(changes), silver.users(), hour_offset)
    else:
        messages = gold.read(partitions=[])
    return gold.stage("append", messages, **baseline_properties), report


def merge_changes(
    spark: SparkSession,
    source: str | Silver,
    target: str,
    table: str = DEFAULT_TABLE,
    hour_offset: int = DEFAULT_HOUR_OFFSET,
) -> LoadReport:
    """Apply all changes since the baseline, and advance the baseline.

    Inserts and updates replace all messages for a transcript id, and deletes remove them. This
    includes archived messages, which are deleted first so an interrupted run leaves the changes
    pending.
    """
    silver = open_silver(spark, source)
    gold = GoldTable(spark, target, table)
    changes, report = _read_pending_changes(silver, gold, hour_offset)
    baseline_properties = build_baseline_properties(silver, report.baseline)
    if report.change_rows:
        transform = (
            build_deduplicated_gold_messages
            if gold.properties["deduplicated"]
            else build_gold_messages
        )
        with cached(compute_net_changes(changes)) as net_changes:
            upserts = net_changes.filter("_change_type <> 'delete'")
            messages = transform(upserts, silver.users(), hour_offset)
            gold.replace_conversations(
                net_changes.selectExpr("id AS id"), messages, **baseline_properties
            )
    elif changes is not None:
        gold.append(gold.read(partitions=[]), **baseline_properties)
    return report


def _read_pending_changes(
    silver: Silver, gold: GoldTable, hour_offset: int
) -> tuple[DataFrame | None, LoadReport]:
    """Return the changes since gold's baseline (``None`` if it is up to date) and a load report."""
    baseline = load_baseline(gold, silver)
    if (stored_offset := gold.properties["hour_offset"]) != hour_offset:
        raise BaselineError(
            f"{gold.name} holds times at offset {stored_offset}, not {hour_offset}"
        )
    if silver.latest_version <= baseline:
        _log.info("%s is current at version %d", gold.name, baseline)
        gold.register()
        return None, LoadReport(baseline)
    changes = silver.changes(after=baseline)
    report = LoadReport(silver.latest_version, *count_changes(changes).collect()[0])
    _log.info("Versions after %d hold for %s: %s", baseline, gold.name, report)
    return changes, report
