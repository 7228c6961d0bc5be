"""Full-refresh jobs that write datasets for downstream consumers."""

from pyspark.sql import DataFrame

from talkmill.audits.exports import find_bad_records
from talkmill.audits.silver import find_transcripts_without_messages
from talkmill.operators.messages import parse_transcripts
from talkmill.operators.transcripts import conversations
from talkmill.operators.users import build_identity_periods
from talkmill.reports.reading import build_conversation_texts
from talkmill.reports.sketches import build_daily_user_sketches
from talkmill.sources.files import escape_glob
from talkmill.sources.tables import Table


def quarantine_records(
    deliveries: DataFrame,
    manifests: DataFrame,
    target: str,
    table: str = "csv_quarantine",
) -> DataFrame:
    """Quarantine exported records that ingestion would parse incorrectly, and return the table."""
    return _write_table(
        find_bad_records(deliveries, manifests).hint("rebalance"), target, table
    )


def quarantine_content(
    transcripts: DataFrame, target: str, table: str = "content_quarantine"
) -> DataFrame:
    """Quarantine transcripts that produce no gold rows, and return the table."""
    return _write_table(
        find_transcripts_without_messages(transcripts).hint("rebalance"), target, table
    )


def store_conversations(
    transcripts: DataFrame, target: str, table: str = "parsed_conversations"
) -> DataFrame:
    """Write the current version of each transcript with parsed content, and return the table.

    Any report or model that accepts conversations also accepts this table. Deduplication and JSON
    parsing dominate their cost, so materializing it pays off once two of them use the same data.
    """
    return _write_table(parse_transcripts(conversations(transcripts)), target, table)


def store_user_history(
    users: DataFrame, target: str, table: str = "user_history"
) -> DataFrame:
    """Write each user's identity history (SCD Type 2), and return the table."""
    return _write_table(build_identity_periods(users), target, table)


def store_user_sketches(
    transcripts: DataFrame, target: str, table: str = "daily_user_sketches"
) -> DataFrame:
    """Write a distinct-user sketch per agent and day, and return the table."""
    return _write_table(build_daily_user_sketches(transcripts), target, table)


def export_texts(transcripts: DataFrame, export_root: str) -> DataFrame:
    """Export each conversation's readable text as one JSON line, and return the exported data.

    Files are written to the ``conversation_texts`` subdirectory, overwriting any previous export.
    """
    texts = build_conversation_texts(conversations(transcripts))
    output_path = f"{export_root}/conversation_texts"
    texts.write.json(output_path, mode="overwrite")
    return texts.sparkSession.read.schema(texts.schema).json(escape_glob(output_path))


def _write_table(df: DataFrame, target: str, name: str) -> DataFrame:
    table = Table(df.sparkSession, target, name)
    table.overwrite(df)
    return table.rows()
