"""Ingest exported CSV files into typed silver tables, processing each file exactly once."""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager, ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from talkmill.session import use_default_settings
from talkmill.sources import files
from talkmill.sources.export import stream_entity, with_lineage
from talkmill.sources.manifest import read_entity_schemas
from talkmill.sources.silver import SilverTable
from talkmill.streaming.sink import BatchProgress, start_stream

# Maps each silver table to its schema (column name to type) from the manifest.
_TableSchemas = dict[SilverTable, dict[str, str]]

_log = logging.getLogger(__name__)


def ingest_entities(
    spark: SparkSession,
    export_root: str,
    entities: str | Sequence[str],
    target: str,
    checkpoints: str,
    **csv_options: str,
) -> dict[str, int]:
    """Append each entity's new data files to ``target.<entity>`` and return total row counts.

    ``entities`` is a list or a comma-separated string. The manifest is reloaded on every run, and
    nothing is written if any requested entity is missing from it. The namespace and tables are
    created as needed, and new manifest columns are added to the tables. Entities are loaded
    concurrently until no files are pending. For ``csv_options``, see ``export.scan_entity``.
    """
    tables = _open_tables(spark, export_root, entities, target)
    return _load(tables, export_root, checkpoints, csv_options)


def reingest_entities(
    spark: SparkSession,
    export_root: str,
    entities: str | Sequence[str],
    target: str,
    checkpoints: str,
    **csv_options: str,
) -> dict[str, int]:
    """Truncate the entities' silver tables, reset ingest progress and reload every file.

    Use this to pick up files that were rewritten in place or a column type change. Afterwards,
    incremental gold loads are rejected until gold has been rebuilt.
    """
    tables = _open_tables(spark, export_root, entities, target)
    for table, columns in tables.items():
        table.start_generation(columns)
    return _load(tables, export_root, checkpoints, csv_options)


def start_ingest(
    table: SilverTable,
    columns: dict[str, str],
    export_root: str,
    checkpoints: str,
    interval: str | None = None,
    **csv_options: str,
) -> StreamingQuery | None:
    """Set up an entity's table and start its stream. Return None if it has no export directory."""
    spark, entity = table.spark, table.entity
    if not table.exists:
        table.start_generation(columns)
    checkpoint = f"{checkpoints}/{entity}/{table.generation_at(table.last_commit)}"
    table.register()
    table.add_columns(columns)
    if not files.exists(spark, f"{export_root}/{entity}"):
        return None

    def write_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        table.append(batch_df, **progress)

    records = with_lineage(
        stream_entity(spark, export_root, entity, columns, **csv_options)
    )
    return start_stream(records, table, checkpoint, write_batch, interval).query


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit a batch's file listing to one task per core instead of Spark's one task per file."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return use_default_settings(
        spark, {conf_key: str(spark.sparkContext.defaultParallelism)}
    )


def _open_tables(
    spark: SparkSession, export_root: str, entities: str | Sequence[str], target: str
) -> _TableSchemas:
    schemas = read_entity_schemas(spark, export_root, entities)
    tables = {
        SilverTable(spark, target, entity): columns
        for entity, columns in schemas.items()
    }
    # Check for collisions: entity names are case-sensitive, but table names are not.
    owners: dict[str, str] = {}
    for table in tables:
        owner = owners.setdefault(
            table.name.lower(), table.properties.get("entity", table.entity)
        )
        if owner != table.entity:
            raise ValueError(
                f"{table.entity} and {owner} cannot share the table {table.name}"
            )
    return tables


def _load(
    tables: _TableSchemas,
    export_root: str,
    checkpoints: str,
    csv_options: dict[str, str],
) -> dict[str, int]:
    if not tables:
        return {}
    with limit_listing_parallelism(next(iter(tables)).spark), ExitStack() as stack:
        queries = []
        for table, columns in tables.items():
            if query := start_ingest(
                table, columns, export_root, checkpoints, **csv_options
            ):
                stack.callback(query.stop)
                queries.append(query)
        for query in queries:
            query.awaitTermination()
    row_counts = {table.entity: table.row_count for table in tables}
    _log.info("Rows in silver: %s", row_counts)
    return row_counts
