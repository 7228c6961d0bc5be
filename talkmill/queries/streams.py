"""Streaming queries that process all available input and return the resulting sink table."""

from pyspark.sql import DataFrame, SparkSession

from talkmill.operators.transcripts import AGENT_ID, START
from talkmill.sources.export import LINEAGE_COLUMNS
from talkmill.sources.folder import (
    CHANGES,
    TRANSCRIPTS,
    USERS,
    read_table,
    stream_table,
)
from talkmill.sources.scratch import new_scratch_path, create_scratch_namespace
from talkmill.streaming import live
from talkmill.streaming.sessions import maintain_sessions


def stream_gold_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the gold table as change feed inserts arrive."""
    changes = stream_table(spark, data_dir, CHANGES)
    users = read_table(spark, data_dir, USERS)
    gold = live.append_gold(
        changes, users, *_create_target_and_checkpoint(spark)
    ).drained()
    return gold.rows().select(
        "id",
        "_commit_version",
        "message_index",
        "text",
        "conversation_part_starttime",
        "userid",
        "from",
        "from_icon",
    )


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the summary per day, agent and channel, deduplicating redelivered messages."""
    transcripts = stream_table(spark, data_dir, TRANSCRIPTS)
    return (
        live.maintain_summary(transcripts, *_create_target_and_checkpoint(spark))
        .drained()
        .rows()
    )


def stream_message_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per channel in one-hour windows that slide every 15 minutes."""
    transcripts = stream_table(spark, data_dir, TRANSCRIPTS)
    return (
        live.count_message_windows(transcripts, *_create_target_and_checkpoint(spark))
        .drained()
        .rows()
    )


def stream_transcript_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered transcript records."""
    transcripts = stream_table(spark, data_dir, TRANSCRIPTS)
    deduplicated = live.deduplicate_records(
        transcripts, *_create_target_and_checkpoint(spark)
    ).drained()
    return deduplicated.rows().selectExpr(
        "id",
        "versionnumber",
        START,
        f"{AGENT_ID} AS agent_id",
        "length(content) AS content_chars",
    )


def stream_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming user records to keep one current row per user."""
    users = stream_table(spark, data_dir, USERS)
    return (
        live.upsert_users(users, *_create_target_and_checkpoint(spark))
        .drained()
        .rows()
        .drop(*LINEAGE_COLUMNS)
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each signed-in user's activity with a 30-minute inactivity gap."""
    transcripts = stream_table(spark, data_dir, TRANSCRIPTS)
    return (
        maintain_sessions(transcripts, *_create_target_and_checkpoint(spark))
        .drained()
        .rows()
    )


def _create_target_and_checkpoint(spark: SparkSession) -> tuple[str, str]:
    """Return a new target namespace and checkpoint path."""
    return create_scratch_namespace(spark, "live"), new_scratch_path(spark, "stream")
