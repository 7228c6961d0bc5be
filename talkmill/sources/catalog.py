"""Namespaces and the catalog entries that expose stored tables to SQL users."""

import json
import re
from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession

from talkmill.functions.text import quote_literal, quote_identifier
from talkmill.session import is_local
from talkmill.sources.files import make_folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def identifier(name: str) -> str:
    """Validate and quote a namespace or table name, which must also be safe as a folder name."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"Names hold only letters, digits and underscores, unlike {name!r}"
        )
    return quote_identifier(name)


def quote_namespace(namespace: str) -> str:
    """Quote each part of a namespace, optionally qualified as ``catalog.namespace``."""
    return ".".join(map(identifier, namespace.split(".", 1)))


def columns_to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL string."""
    return ", ".join(
        f"{quote_identifier(name)} {sql_type}" for name, sql_type in columns.items()
    )


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist, by default in the session's warehouse folder."""
    location_clause = f" LOCATION {quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_namespace(namespace)}{location_clause}"
    )


def get_namespace_location(spark: SparkSession, namespace: str) -> str:
    """Return a namespace's location, or its default location if it does not exist yet."""
    if spark.catalog.databaseExists(quote_namespace(namespace)):
        return spark.catalog.getDatabase(quote_namespace(namespace)).locationUri.rstrip(
            "/"
        )
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not is_local(spark) and re.fullmatch("file:.*/spark-warehouse", warehouse):
        raise RuntimeError(
            "Set spark.sql.warehouse.dir to a folder that all executors share"
        )
    return f"{warehouse}/{namespace.rpartition('.')[2].lower()}.db"


class CatalogEntry:
    """A managed, partitioned Parquet table. Partitions are identified by path, e.g. ``a=1/b=2``."""

    def __init__(self, spark: SparkSession, namespace: str, name: str, location: str):
        self.name = f"{quote_namespace(namespace)}.{identifier(name)}"
        self._spark = spark
        self._namespace = namespace
        self._location = location

    def declare(
        self, columns: dict[str, str], partition_columns: Sequence[str]
    ) -> set[str]:
        """Create the table or add its missing columns, and return its registered partitions."""
        sql = self._spark.sql
        if not self._spark.catalog.tableExists(self.name):
            create_namespace(self._spark, self._namespace)
            make_folder(self._spark, self._location)
            partition_by = f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_columns))})"
            sql(
                f"CREATE TABLE {self.name} ({columns_to_ddl(columns)}) USING parquet {partition_by}"
            )
            # A managed table cannot be created over existing files, but can be pointed at them.
            sql(f"ALTER TABLE {self.name} SET LOCATION {quote_literal(self._location)}")
            return set()
        metadata = json.loads(
            sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )
        if not metadata.get("location", "").endswith(self._location.rsplit("/", 1)[-1]):
            raise ValueError(
                f"{self.name} is taken by a table that this library did not create"
            )
        existing = {column["name"].lower() for column in metadata["columns"]}
        if missing := {
            name: sql_type
            for name, sql_type in columns.items()
            if name.lower() not in existing
        }:
            sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_to_ddl(missing)})")
        return {row[0] for row in sql(f"SHOW PARTITIONS {self.name}").collect()}

    def add_partitions(self, partitions: Collection[str]) -> None:
        """Register partitions whose files have already been written."""
        if partitions:
            specs = " ".join(map(_partition_spec, partitions))
            self._spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")

    def drop_partitions(self, partitions: Collection[str]) -> None:
        """Permanently drop partitions, bypassing any trash folder."""
        if partitions:
            specs = ", ".join(map(_partition_spec, partitions))
            self._spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs} PURGE")

    def drop(self) -> None:
        """Drop the table."""
        self._spark.sql(f"DROP TABLE {self.name}")


def _partition_spec(partition: str) -> str:
    pairs = (segment.split("=") for segment in partition.split("/"))
    assignments = (
        f"{quote_identifier(column)} = {'NULL' if value == NULL_PARTITION else quote_literal(value)}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"
