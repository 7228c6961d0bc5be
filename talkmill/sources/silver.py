"""Silver layer: typed, append-only tables of exported records, and their change feed."""

import uuid
from dataclasses import replace
from datetime import datetime
from functools import cached_property
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmill.operators.changes import get_max_version, filter_version_range
from talkmill.sources import files
from talkmill.sources.catalog import quote_namespace
from talkmill.sources.export import LINEAGE_COLUMNS
from talkmill.sources.folder import (
    CHANGES,
    HISTORY,
    TRANSCRIPTS,
    USERS,
    read_table,
    read_transcripts,
)
from talkmill.sources.tables import Commit, MissingTableError, Table

# Ingestion metadata: these columns describe how and when a record reached silver, not its content.
DELIVERY_COLUMNS = (*LINEAGE_COLUMNS, "_commit_version")


class UnversionedSourceError(RuntimeError):
    """Raised when an incremental load is requested from a table that does not track new rows."""


class SilverTable(Table):
    """Ingested records for one entity, partitioned by commit version."""

    commit_column = "_commit_version"

    def __init__(self, spark: SparkSession, namespace: str, entity: str):
        super().__init__(spark, namespace, entity)
        self.entity = entity

    def start_generation(self, columns: dict[str, str]) -> None:
        """Create or truncate the table and assign it a new generation ID.

        Ingest progress and gold baselines are tied to a generation, so the commit that deletes
        the rows also invalidates both.
        """
        generation = uuid.uuid4().hex
        self.truncate(
            columns | LINEAGE_COLUMNS, entity=self.entity, generation=generation, rows=0
        )

    def generation_at(self, commit: Commit) -> str:
        """Return a commit's generation ID. Raises for tables that sync rewrites in place."""
        if "generation" not in commit.properties:
            raise UnversionedSourceError(
                f"{self.name} is kept by sync, so it is not append-only"
            )
        return commit.properties["generation"]

    @property
    def row_count(self) -> int:
        """The row count from the last commit, or from a scan if the commit predates that field."""
        properties = self.properties
        return properties["rows"] if "rows" in properties else self.read().count()

    def append(self, rows: DataFrame, **properties: Any) -> None:
        """Append rows and commit the new row count. Counting reads only the new files' footers."""
        staged = self.stage("append", rows, **properties)
        total = (
            self.row_count
            + self.read(staged.partitions_after(staged.number - 1)).count()
        )
        self.publish(replace(staged, properties=staged.properties | {"rows": total}))


class Silver(Protocol):
    """A snapshot of transcripts and users for one load, isolated from concurrent commits."""

    identity: str
    """Source identifier. Versions are comparable only between sources with the same identity."""

    table_version: int
    """The version of the snapshot returned by :meth:`transcripts`."""

    latest_version: int
    """The highest version available from :meth:`changes`."""

    def transcripts(self) -> DataFrame:
        """Return all transcript rows."""

    def changes(self, after: int) -> DataFrame:
        """Return changes after the given version, with ``_change_type`` and commit timestamp."""

    def users(self) -> DataFrame:
        """Return all user rows."""


class IngestedSilver:
    """A silver namespace populated by ingest. It is append-only, so every change is an insert."""

    def __init__(self, spark: SparkSession, namespace: str):
        self._transcripts = SilverTable(spark, namespace, TRANSCRIPTS)
        self._users = SilverTable(spark, namespace, USERS)
        self._commit = self._transcripts.last_commit
        if self._commit.number < 0:
            raise MissingTableError(f"Ingest {TRANSCRIPTS} into {namespace} first")
        self.identity = self._transcripts.generation_at(self._commit)
        self.table_version = self.latest_version = self._commit.number

    def transcripts(self) -> DataFrame:
        return self._transcripts.read(self._commit.partitions)

    def changes(self, after: int) -> DataFrame:
        return _as_inserts(self._transcripts.read(self._commit.partitions_after(after)))

    def users(self) -> DataFrame:
        return self._users.read()


class CatalogSilver:
    """A silver source backed by catalog tables that another system maintains.

    If the transcripts table has a ``_commit_version`` column, it is assumed to be append-only, and
    rows newer than the baseline are treated as inserts. Otherwise only full loads are supported.
    """

    def __init__(self, spark: SparkSession, namespace: str):
        names = [
            f"{quote_namespace(namespace)}.{table}" for table in (TRANSCRIPTS, USERS)
        ]
        if missing := [name for name in names if not spark.catalog.tableExists(name)]:
            raise MissingTableError(f"Ingest or create {' and '.join(missing)} first")
        self._transcripts, self._users = map(spark.table, names)
        self._is_versioned = "_commit_version" in self._transcripts.columns
        self.identity = spark.catalog.getDatabase(
            quote_namespace(namespace)
        ).locationUri

    @cached_property
    def table_version(self) -> int:
        return (
            get_max_version(self._transcripts, "_commit_version")
            if self._is_versioned
            else 0
        )

    @property
    def latest_version(self) -> int:
        if not self._is_versioned:
            raise UnversionedSourceError(
                f"{TRANSCRIPTS} has no _commit_version. Run a full load."
            )
        return self.table_version

    def transcripts(self) -> DataFrame:
        return _ensure_delivery_columns(self._transcripts).filter(
            f"_commit_version <= {self.table_version}"
        )

    def changes(self, after: int) -> DataFrame:
        return _as_inserts(
            filter_version_range(self.transcripts(), after, self.latest_version)
        )

    def users(self) -> DataFrame:
        return _ensure_delivery_columns(self._users)


class FolderSilver:
    """A silver source backed by a data directory that another system provides.

    Incremental loads require a change feed and a commit log in addition to the two tables. If
    ``before`` is set, they include only commits made before that timestamp.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, before: datetime | None = None
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._before = before
        self.identity = files.get_encoded_path(spark, data_dir)

    @cached_property
    def table_version(self) -> int:
        transcripts = read_table(self._spark, self._data_dir, TRANSCRIPTS)
        return get_max_version(transcripts, "_commit_version")

    @cached_property
    def latest_version(self) -> int:
        history = read_table(self._spark, self._data_dir, HISTORY)
        if self._before:
            history = history.filter(F.col("committed_at") < self._before)
        return get_max_version(history, "commit_version")

    def transcripts(self) -> DataFrame:
        transcripts = read_transcripts(self._spark, self._data_dir)
        return transcripts.filter(f"_commit_version <= {self.table_version}")

    def changes(self, after: int) -> DataFrame:
        changes = read_table(self._spark, self._data_dir, CHANGES)
        return filter_version_range(changes, after, self.latest_version)

    def users(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, USERS)


class UnloggedFolderSilver(FolderSilver):
    """A data directory with no commit log. The entire change feed is treated as committed."""

    @cached_property
    def latest_version(self) -> int:
        changes = read_table(self._spark, self._data_dir, CHANGES)
        if self._before:
            changes = changes.filter(F.col("_commit_timestamp") < self._before)
        return get_max_version(changes, "_commit_version")


def open_silver(spark: SparkSession, source: str | Silver) -> Silver:
    """Open a snapshot of an ingested or external namespace, or return a ``Silver`` unchanged."""
    if not isinstance(source, str):
        return source
    is_ingested = SilverTable(spark, source, TRANSCRIPTS).exists
    return (
        IngestedSilver(spark, source) if is_ingested else CatalogSilver(spark, source)
    )


def _as_inserts(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", "'insert' AS _change_type", "_ingested_at AS _commit_timestamp"
    )


def _ensure_delivery_columns(rows: DataFrame) -> DataFrame:
    """Add defaults for any missing ingestion metadata columns that loads require."""
    defaults = {"_ingested_at": "timestamp(NULL)", "_commit_version": "0L"}
    missing = (
        f"{value} AS {name}"
        for name, value in defaults.items()
        if name not in rows.columns
    )
    return rows.selectExpr("*", *missing)
