"""Silver tables that mirror the latest contents of export files that are rewritten in place.

Each table has a file log that tracks every file's size, modification time and digest. Size and
modification time identify candidate files, and the digest confirms which of them have changed.
"""

import uuid
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmill.functions.times import to_partition_month, to_utc_date
from talkmill.sources.export import (
    compute_file_digests,
    list_entity_files,
    list_files,
    scan_entity,
    with_lineage,
)
from talkmill.sources.scratch import cached, materialize
from talkmill.sources.silver import UnversionedSourceError
from talkmill.sources.tables import Commit, PartitionSpec, Table

_BY_LOAD_MONTH = PartitionSpec(
    "_ingested_month", to_partition_month(to_utc_date("_ingested_at"))
)
_FILE_LOG_SCHEMA = {
    "_source_file": "string",
    "size": "bigint",
    "modified": "bigint",
    "digest": "string",
}

# File mtimes have coarse resolution. A file modified this recently could change again with the
# same mtime, so the file log stores a null mtime for it and the next run rechecks it.
_MTIME_GRACE_MICROS = 2_000_000


class MirrorTable(Table):
    """A table of one entity's typed records, each with the ``_commit_version`` that loaded it.

    If a ``key`` column is given, the table also logs the keys that each commit deletes or inserts.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, entity: str, key: str | None = None
    ):
        super().__init__(spark, namespace, entity, _BY_LOAD_MONTH)
        self.entity, self._key = entity, key
        self._ledger = Table(spark, namespace, f"{entity}_files")
        self._key_log = Table(spark, namespace, f"{entity}_changed_keys")

    def keys_changed_after(self, version: int) -> DataFrame:
        """Return the distinct keys of rows deleted or inserted by commits after ``version``."""
        changed_keys = self._key_log.rows_or_empty(
            {self._key: "string", "version": "bigint"}
        )
        return (
            changed_keys.filter(f"version > {version:d}").select(self._key).distinct()
        )

    def sync(
        self, export_root: str, columns: dict[str, str], **csv_options: str
    ) -> int:
        """Load new and rewritten files, replacing their existing rows, and return the file count.

        Rows are deleted if their file is emptied, but retained if it is removed from the export.
        """
        self._resume()
        tracked_files = self._ledger.rows_or_empty(_FILE_LOG_SCHEMA)
        listing = list_entity_files(self.spark, export_root, self.entity)
        checked_files = self._check_files(export_root, listing, tracked_files)
        changed_files = checked_files.filter("changed")
        agg_exprs = (
            "count(*)",
            "count_if(changed)",
            "min(modified) FILTER (WHERE changed)",
        )
        num_checked, num_changed, since = checked_files.selectExpr(*agg_exprs).first()
        if self.exists and not num_checked:
            return 0
        log_updates = checked_files.selectExpr(
            "_source_file", "size", "IF(settled, modified, NULL)", "digest"
        )
        log_entries = tracked_files.join(
            checked_files, "_source_file", "left_anti"
        ).union(log_updates)
        log_commit = self._ledger.stage(
            "overwrite", log_entries, self._ledger.last_commit.partitions
        )
        if num_changed or not self.exists:
            records = scan_entity(
                self.spark,
                export_root,
                self.entity,
                columns,
                since,
                listing,
                **csv_options,
            )
            self._replace_files(
                changed_files.select("_source_file"), records, ledger=asdict(log_commit)
            )
        self._ledger.publish(log_commit)
        return num_changed

    def _resume(self) -> None:
        """Publish the pending file log commit if a run stopped after committing the data."""
        if not self.exists:
            return
        if "ledger" not in self.properties:
            raise UnversionedSourceError(
                f"Ingest fills {self.name}. Sync into another namespace."
            )
        self.register()
        log_commit = Commit(**self.properties["ledger"])
        if log_commit.number > self._ledger.last_commit.number:
            self._ledger.publish(log_commit)

    def _check_files(
        self, export_root: str, listing: DataFrame | None, tracked_files: DataFrame
    ) -> DataFrame:
        """Return files with a new size or mtime, with their digest and whether it ``changed``."""
        is_past_grace_period = (
            f"modified < unix_micros(current_timestamp()) - {_MTIME_GRACE_MICROS}"
        )
        previous_state = tracked_files.selectExpr(
            "_source_file", "struct(size, modified, digest) AS before"
        )
        current_files = list_files(self.spark, export_root, self.entity, listing)
        candidates = current_files.join(previous_state, "_source_file", "left").filter(
            "(size = before.size AND (size = 0 OR modified = before.modified)) IS NOT TRUE"
        )
        with cached(candidates):
            since = candidates.selectExpr("min(modified)").first()[0]
            digests = compute_file_digests(
                self.spark, export_root, self.entity, since, listing
            )
            checked_files = candidates.join(digests, "_source_file", "left").selectExpr(
                *_FILE_LOG_SCHEMA,
                f"{is_past_grace_period} AS settled",
                "NOT digest <=> before.digest AS changed",
            )
            return materialize(checked_files, "checked-files")

    def _replace_files(
        self, paths: DataFrame, records: DataFrame, **properties: Any
    ) -> None:
        """Replace the rows from ``paths`` with their new records, rewriting only affected shards."""
        last_version = self.last_commit.number
        version = F.lit(last_version + 1).cast("bigint")
        new_rows = with_lineage(records.join(paths, "_source_file", "left_semi"))
        new_rows = new_rows.withColumn("_commit_version", version)
        if not self.exists:
            self.append(new_rows, identity=uuid.uuid4().hex, **properties)
            return
        affected_partitions = self.partitions_holding(
            self.read().join(paths, "_source_file", "left_semi")
        )
        unchanged_rows = self.read(affected_partitions).join(
            paths, "_source_file", "left_anti"
        )
        merged_rows = unchanged_rows.unionByName(new_rows, allowMissingColumns=True)
        staged = self.stage("rewrite", merged_rows, affected_partitions, **properties)
        if self._key:
            # Log the changed keys first, because publishing the commit deletes the old rows.
            old_and_new_rows = self.read(
                [*affected_partitions, *staged.partitions_after(last_version)]
            )
            changed_keys = (
                old_and_new_rows.join(paths, "_source_file", "left_semi")
                .select(self._key)
                .distinct()
            )
            self._key_log.append(changed_keys.withColumn("version", version))
        self.publish(staged)
