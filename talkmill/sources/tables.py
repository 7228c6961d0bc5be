"""Partitioned Parquet tables with atomic commits.

A job writes its rows to new partitions, then writes a small commit file that lists the table's
partitions and stores the job's progress. Data and progress are therefore committed together: a
job that fails before committing leaves the table unchanged, and its retry starts over. Updates
are copy-on-write: the affected partitions are rewritten and the old ones are dropped afterwards.

The commit log is stored next to the data, so progress persists without a metastore. Every commit
also updates the catalog for SQL users. A table supports only one writer at a time.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmill.functions.text import quote_literal, quote_identifier
from talkmill.sources import files
from talkmill.sources.catalog import (
    NULL_PARTITION,
    CatalogEntry,
    columns_to_ddl,
    get_namespace_location,
)

# Large writes are sharded by grouping the output of this many tasks. This needs no shuffle or
# extra files, and limits the rewrite for a single changed row to about 1 GB of original input.
TASKS_PER_SHARD = 8

_SHARD_COLUMN = "_shard"


class MissingTableError(LookupError):
    """Raised when reading a table that has not been written yet."""


class PartitionSpec(NamedTuple):
    """A partition column, its SQL expression (date or integer), and the sort order within files."""

    column: str
    expression: str
    order: tuple[str, ...] = ()


@dataclass(frozen=True)
class Commit:
    """A table's state as of one commit. The defaults represent a table with no commits."""

    number: int = -1
    kind: str = ""
    committed_at: str = ""
    split: str | None = None
    columns: dict[str, str] = field(default_factory=dict)
    partitions: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)

    def partitions_after(self, version: int) -> list[str]:
        """Return the partitions written after the given commit version."""
        return [p for p in self.partitions if int(re.split("[=/]", p)[1]) > version]


class Table:
    """The table ``namespace.name``, partitioned by commit, or by commit, ``split`` and shard."""

    commit_column = "_load"
    parquet_options: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        name: str,
        split: PartitionSpec | None = None,
    ):
        self.spark = spark
        self.namespace, self.short_name = namespace, name
        self.split = split
        base_path = f"{get_namespace_location(spark, namespace)}/{name.lower()}"
        self._data = f"{base_path}.data"
        self._records = f"{base_path}.commits"
        self._entry = CatalogEntry(spark, namespace, name, self._data)
        self.name = self._entry.name
        self._last_seen = Commit()

    @property
    def last_commit(self) -> Commit:
        """The latest commit, read from storage.

        Commit versions are consecutive, so an exponential search finds the latest one without
        listing the commit log.
        """
        version, step = self._last_seen.number, 1
        while step:
            if files.exists(self.spark, self._record(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._last_seen.number:
            commit_json = files.read_text(self.spark, self._record(version))
            self._last_seen = Commit(**json.loads(commit_json))
        return self._last_seen

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.last_commit.number >= 0

    @property
    def properties(self) -> dict[str, Any]:
        """Metadata committed with the data, such as a job's source offset."""
        return self.last_commit.properties

    @property
    def partition_columns(self) -> list[str]:
        """The partition columns that the table adds on write."""
        return [self.commit_column] + (
            [self.split.column, _SHARD_COLUMN] if self.split else []
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions, or all committed partitions by default."""
        commit = self.last_commit
        if commit.number < 0:
            raise MissingTableError(f"Table {self.name} has not been written yet")
        partitions = commit.partitions if partitions is None else partitions
        if not partitions:
            return create_empty_df(self.spark, commit.columns)
        paths = [
            files.escape_glob(f"{self._data}/{partition}") for partition in partitions
        ]
        reader = self.spark.read.schema(columns_to_ddl(commit.columns)).option(
            "basePath", self._data
        )
        return reader.parquet(*paths)

    def rows(self) -> DataFrame:
        """Return the committed rows without the partition columns."""
        return self.read().drop(*self.partition_columns)

    def rows_or_empty(self, columns: dict[str, str]) -> DataFrame:
        """Return :meth:`rows`, or an empty DataFrame with ``columns`` if the table is missing."""
        return self.rows() if self.exists else create_empty_df(self.spark, columns)

    def history(self) -> DataFrame:
        """Return one row per commit: its version, timestamp, kind and properties (as strings)."""
        schema = "number bigint, committed_at timestamp, kind string, properties map<string,string>"
        reader = self.spark.read.schema(schema).option("pathGlobFilter", "*.json")
        commits = reader.json(files.escape_glob(self._records))
        return commits.toDF(
            "commit_version", "committed_at", "commit_kind", "properties"
        )

    def size_of(self, partition: str) -> int:
        """Return a partition's size in bytes."""
        return files.get_total_bytes(self.spark, f"{self._data}/{partition}")

    def partitions_holding(self, existing_rows: DataFrame) -> list[str]:
        """Return the partitions containing the given rows, which must come from :meth:`read`."""
        segments = ", ".join(
            _partition_segment_expr(column, quote_identifier(column))
            for column in self.partition_columns
        )
        values = existing_rows.select(*self.partition_columns).distinct()
        return sorted(
            row[0] for row in values.selectExpr(f"concat_ws('/', {segments})").collect()
        )

    def partitions_beside(self, new_rows: DataFrame) -> list[str]:
        """Return the existing partitions whose ``split`` value occurs in ``new_rows``."""
        partitions = self.last_commit.partitions
        if not partitions:
            return []
        segment_expr = _partition_segment_expr(self.split.column, self.split.expression)
        segments = {
            row[0] for row in new_rows.selectExpr(segment_expr).distinct().collect()
        }
        return [p for p in partitions if get_partition_segment(p) in segments]

    def append(self, rows: DataFrame, **properties: Any) -> None:
        """Append rows. New columns are added to the schema and are null for existing rows."""
        self.publish(self.stage("append", rows, **properties))

    def overwrite(self, rows: DataFrame, **properties: Any) -> None:
        """Replace all rows. The old rows stay readable until the new ones are committed."""
        self.publish(
            self.stage("overwrite", rows, self.last_commit.partitions, **properties)
        )

    def rewrite(
        self, partitions: Sequence[str], rows: DataFrame, **properties: Any
    ) -> None:
        """Replace the given partitions with ``rows``, which may be derived from them."""
        self.publish(self.stage("rewrite", rows, partitions, **properties))

    def add_columns(self, columns: dict[str, str]) -> None:
        """Add any of the given columns (name to type) that are missing from the schema."""
        last = self.last_commit
        if self._widened(last.columns, columns) != last.columns:
            self.publish(self._follow(last, "columns", columns, {}))

    def truncate(self, columns: dict[str, str], **properties: Any) -> None:
        """Delete all rows and replace the schema with the given columns (name to type)."""
        last = self.last_commit
        self.publish(
            self._follow(last, "truncate", columns, properties, retired=last.partitions)
        )

    def stage(
        self, kind: str, rows: DataFrame, retired: Sequence[str] = (), **properties: Any
    ) -> Commit:
        """Write the next commit's data, which is not visible to readers until published.

        Any files left by a failed attempt at the same commit are overwritten.
        """
        last = self.last_commit
        if last.number >= 0 and last.split != (self.split and self.split.expression):
            raise ValueError(
                f"{self.name} is split by {last.split}, and that cannot be changed"
            )
        if self.split:
            column, expression, sort_columns = self.split
            shard = F.expr(f"spark_partition_id() DIV {TASKS_PER_SHARD}")
            sharded_rows = rows.withColumns(
                {column: F.expr(expression), _SHARD_COLUMN: shard}
            )
            rows = sharded_rows.sortWithinPartitions(
                column, _SHARD_COLUMN, *sort_columns
            )
        rows = rows.drop(self.commit_column)
        commit_dir = f"{self.commit_column}={last.number + 1}"
        output_path = f"{self._data}/{commit_dir}"
        writer = rows.write.options(**self.parquet_options)
        writer.parquet(
            output_path, mode="overwrite", partitionBy=self.partition_columns[1:]
        )
        added = [commit_dir]
        if self.split:
            added = [
                f"{commit_dir}/{p}"
                for p in files.matches(self.spark, output_path, "*=*/*=*")
            ]
        return self._follow(last, kind, dict(rows.dtypes), properties, added, retired)

    def publish(self, commit: Commit) -> None:
        """Write a staged commit to the commit log, then drop the partitions it replaces."""
        registered = self._declare(commit.columns)
        commit_json = json.dumps(
            {**asdict(commit), "committed_at": datetime.now(UTC).isoformat()}
        )
        files.create_text_file(self.spark, self._record(commit.number), commit_json)
        self._update_catalog(commit, registered)

    def register(self) -> None:
        """Register the table in a new session's catalog without creating a commit.

        This also completes any partition cleanup that was interrupted in the previous job.
        """
        commit = self.last_commit
        if self._undropped(commit) or not self.spark.catalog.tableExists(self.name):
            self._update_catalog(commit, self._declare(commit.columns))

    def _record(self, version: int) -> str:
        return f"{self._records}/{version:012d}.json"

    def _undropped(self, commit: Commit) -> list[str]:
        return [
            p for p in commit.retired if files.exists(self.spark, f"{self._data}/{p}")
        ]

    def _follow(
        self,
        last: Commit,
        kind: str,
        columns: dict[str, str],
        properties: dict[str, Any],
        added: Sequence[str] = (),
        retired: Sequence[str] = (),
    ) -> Commit:
        base_commit = Commit() if kind == "truncate" else last
        retired_set = set(retired)
        return Commit(
            number=last.number + 1,
            kind=kind,
            split=self.split and self.split.expression,
            columns=self._widened(
                base_commit.columns, {**columns, self.commit_column: "bigint"}
            ),
            partitions=[*(p for p in last.partitions if p not in retired_set), *added],
            retired=[*self._undropped(last), *retired],
            properties={**base_commit.properties, **properties},
        )

    def _widened(
        self, existing: dict[str, str], incoming: dict[str, str]
    ) -> dict[str, str]:
        types = {name.lower(): dtype for name, dtype in existing.items()}
        for name, dtype in incoming.items():
            if types.get(name.lower(), dtype) != dtype:
                raise ValueError(
                    f"Column {name} of {self.name} is {types[name.lower()]}, not {dtype}"
                )
        return existing | {
            name: dtype for name, dtype in incoming.items() if name.lower() not in types
        }

    def _declare(self, columns: dict[str, str]) -> set[str]:
        return self._entry.declare(columns, self.partition_columns)

    def _update_catalog(self, commit: Commit, registered: set[str]) -> None:
        active = set(commit.partitions)
        retired = set(commit.retired)
        # In a new session's catalog, retired partitions must be added before they can be dropped.
        self._entry.add_partitions((active | retired) - registered)
        self._entry.drop_partitions((registered | retired) - active)
        if commit.kind == "truncate" and commit.number > 0:
            # The table is now empty. Recreate its catalog entry so that column types can change.
            self._entry.drop()
            self._declare(commit.columns)


def get_partition_segment(partition: str) -> str:
    """Return the ``split`` segment of a partition path, such as ``start_month=2025-01-01``."""
    return partition.split("/")[1]


def create_empty_df(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given columns (name to SQL type)."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {quote_identifier(name)}"
        for name, dtype in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _partition_segment_expr(column: str, value: str) -> str:
    return f"concat({quote_literal(column)}, '=', coalesce(string({value}), '{NULL_PARTITION}'))"
