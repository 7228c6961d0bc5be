"""Scheduled end-to-end refresh, from export files to gold."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from talkmill.functions.times import DEFAULT_HOUR_OFFSET
from talkmill.plans.gold import (
    DEFAULT_TABLE,
    GoldTable,
    LoadReport,
    incremental_load,
    initial_load,
)
from talkmill.sources.folder import TRANSCRIPTS, USERS
from talkmill.streaming.ingest import ingest_entities


def refresh(
    spark: SparkSession,
    export_root: str,
    silver: str,
    checkpoints: str,
    target: str,
    table: str = DEFAULT_TABLE,
    hour_offset: int = DEFAULT_HOUR_OFFSET,
    entities: str | Sequence[str] = (TRANSCRIPTS, USERS),
    **csv_options: str,
) -> LoadReport:
    """Ingest new export files into the ``silver`` namespace, then bring gold up to date.

    Safe to schedule at any frequency. The first run builds gold and later runs append to it
    incrementally. A run that finds no new files is a no-op.
    """
    ingest_entities(spark, export_root, entities, silver, checkpoints, **csv_options)
    load_fn = (
        incremental_load if GoldTable(spark, target, table).exists else initial_load
    )
    return load_fn(spark, silver, target, table, hour_offset)
