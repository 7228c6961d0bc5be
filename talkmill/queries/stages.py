"""Queries that expose each silver-to-gold stage, for tracing rows and values."""

from pyspark.sql import DataFrame, SparkSession

from talkmill.functions.times import DEFAULT_HOUR_OFFSET, to_local_time
from talkmill.operators import content
from talkmill.operators.census import profile_json_fields
from talkmill.operators.changes import NO_VERSION, inserts
from talkmill.operators.gold import (
    build_gold_messages,
    join_users,
    build_timestamped_messages,
)
from talkmill.operators.messages import explode_messages, with_activities
from talkmill.operators.transcripts import START, described
from talkmill.operators.users import SENDER_COLUMNS, select_senders
from talkmill.sources.folder import CHANGES, USERS, read_table, read_transcripts

_MESSAGE = ("id", "message_index")


def transcript_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the transcript columns that the load reads."""
    return described(read_transcripts(spark, data_dir)).select(
        *content.METADATA_COLUMNS, "content"
    )


def user_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user rows that the load can join to, with gold column names."""
    return select_senders(read_table(spark, data_dir, USERS))


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit version that a full load would store as its baseline."""
    max_version_expr = f"coalesce(max(_commit_version), {NO_VERSION}) AS version"
    return read_transcripts(spark, data_dir).selectExpr(max_version_expr)


def insert_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed inserts that an incremental load processes."""
    inserted = inserts(read_table(spark, data_dir, CHANGES))
    return described(inserted).select(*content.METADATA_COLUMNS, "_commit_version")


def start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transcript row's start timestamp and its UTC date."""
    transcripts = described(read_transcripts(spark, data_dir))
    return transcripts.select("id", START, "conversation_startdate")


def local_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transcript row's start timestamp and the corresponding local time."""
    local_time_expr = (
        f"{to_local_time(START, DEFAULT_HOUR_OFFSET)} AS conversation_starttime"
    )
    return read_transcripts(spark, data_dir).selectExpr("id", START, local_time_expr)


def content_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leftover CSV quoting from each transcript row's content."""
    unquoted = content.unquote_content(read_transcripts(spark, data_dir))
    return unquoted.select("id", "versionnumber", "was_wrapped", "content")


def content_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and type in the content, including its frequency and age."""
    return profile_json_fields(read_transcripts(spark, data_dir))


def content_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each row's content can be parsed and list its activity types in order."""
    return with_activities(read_transcripts(spark, data_dir)).selectExpr(
        "id",
        "versionnumber",
        "readable",
        "array_join(activities.type, ',', '') AS activity_types",
    )


def content_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transcript row's metadata with the known top-level content fields."""
    return content.flatten_known(read_transcripts(spark, data_dir))


def content_flatten_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transcript row's metadata with all inferred top-level content fields."""
    return content.flatten_inferred(read_transcripts(spark, data_dir))


def activity_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the auto-detected array into one row per activity of any type."""
    return content.explode_array(read_transcripts(spark, data_dir))


def message_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message activities with their transcript id and position."""
    messages = explode_messages(read_transcripts(spark, data_dir), "activity_id")
    return messages.selectExpr("id", "position AS message_index", "activity_id")


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's channel, text, epoch timestamp and sender as typed columns."""
    sender_columns = ("from_aadObjectId", "from_id", "from_role")
    messages = build_timestamped_messages(read_transcripts(spark, data_dir))
    return messages.select(
        *_MESSAGE, "channelId", "text", "conversation_part_timestamp", *sender_columns
    )


def local_message_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's epoch timestamp and its local time in whole seconds."""
    messages = build_timestamped_messages(read_transcripts(spark, data_dir))
    return messages.select(
        *_MESSAGE, "conversation_part_timestamp", "conversation_part_starttime"
    )


def user_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message to every user row that matches its sender's directory id."""
    messages = build_timestamped_messages(read_transcripts(spark, data_dir))
    joined = join_users(messages, read_table(spark, data_dir, USERS))
    return joined.select(*_MESSAGE, "from_aadObjectId", *SENDER_COLUMNS)


def sender_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold row's sender role and display name."""
    return gold_view(spark, data_dir).select(*_MESSAGE, "from_role", "from")


def sender_icon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold row's sender role and display icon."""
    return gold_view(spark, data_dir).select(*_MESSAGE, "from_role", "from_icon")


def gold_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows that a full load would write, computed on the fly."""
    return build_gold_messages(
        read_transcripts(spark, data_dir), read_table(spark, data_dir, USERS)
    )
