"""Silver-to-gold transformation: one row per message, with local times and sender details."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.times import (
    DEFAULT_HOUR_OFFSET,
    to_local_time,
    to_utc_date,
    truncate_epoch_seconds,
)
from talkmill.operators.joins import as_of, join_dimension
from talkmill.operators.messages import AGENT_ROLE, USER_ROLE, explode_messages
from talkmill.operators.transcripts import AGENT_ID, AGENT_NAME, START
from talkmill.operators.users import (
    DIRECTORY_ID,
    deduplicate_by_directory_id,
    select_senders,
)
from talkmill.operators.versions import get_current_rows
from talkmill.sources.scratch import materialize

GOLD_COLUMNS = (
    "id",
    "conversation_starttime",
    "conversation_startdate",
    "bot_conversationtranscriptidname",
    "bot_conversationtranscriptId",
    "channelId",
    "text",
    "conversation_part_timestamp",
    "from_aadObjectId",
    "from_id",
    "from_role",
    "conversation_part_starttime",
    "userid",
    "userentraid",
    "userfullname",
    "useremailaddress",
    "from",
    "from_icon",
    "message_index",
    "_commit_version",
)

# Maps message fields to their gold column names.
_MESSAGE_COLUMNS = {
    "channel": "channelId",
    "text": "text",
    "epoch": "conversation_part_timestamp",
    "directory_id": "from_aadObjectId",
    "sender_id": "from_id",
    "role": "from_role",
}

# Display name and icon for each sender role on the detail page.
SENDER_NAME = f"CASE from_role WHEN {AGENT_ROLE} THEN {AGENT_NAME} WHEN {USER_ROLE} THEN userfullname END"
SENDER_ICON = (
    f"CASE from_role WHEN {AGENT_ROLE} THEN '🤖' WHEN {USER_ROLE} THEN '👤' ELSE '' END"
)


def build_gold_messages(
    transcripts: DataFrame, users: DataFrame, hour_offset: int = DEFAULT_HOUR_OFFSET
) -> DataFrame:
    """Explode transcripts into messages and left join users on directory id.

    Unmatched messages have null user columns. Duplicate transcripts and users fan out into
    duplicate rows; use :func:`build_deduplicated_gold_messages` to avoid this.
    """
    joined = join_users(build_timestamped_messages(transcripts, hour_offset), users)
    return label_senders(joined).select(*GOLD_COLUMNS)


def build_deduplicated_gold_messages(
    transcripts: DataFrame, users: DataFrame, hour_offset: int = DEFAULT_HOUR_OFFSET
) -> DataFrame:
    """Build exactly one gold row per message from the current transcript and user versions."""
    unique_users = deduplicate_by_directory_id(get_current_rows(users, "id"))
    return build_gold_messages(
        get_current_rows(transcripts, "id"), unique_users, hour_offset
    )


def build_messages_for_counts(
    transcripts: DataFrame,
    users: DataFrame,
    *fields: str,
    hour_offset: int = DEFAULT_HOUR_OFFSET,
) -> DataFrame:
    """Build a lightweight substitute for counting gold rows when no gold table is available.

    Returns one row per message with only the requested message fields. Instead of fanning out,
    it records in ``copies`` how many rows the user join would produce.
    """
    user_counts = select_senders(users).groupBy("userentraid").count()
    messages = build_timestamped_messages(
        transcripts, hour_offset, ["directory_id", *fields]
    )
    joined = join_dimension(
        messages, user_counts, "from_aadObjectId", "userentraid", spread_by="id"
    )
    return joined.selectExpr(
        "* EXCEPT (userentraid, count)", "coalesce(count, 1) AS copies"
    )


def build_timestamped_messages(
    transcripts: DataFrame,
    hour_offset: int = DEFAULT_HOUR_OFFSET,
    fields: Collection[str] = _MESSAGE_COLUMNS,
) -> DataFrame:
    """Build the gold columns that depend only on the transcript.

    Timestamps are shifted by ``hour_offset``, but the start date remains in UTC.
    """
    conversations = transcripts.selectExpr(
        "id AS id",
        f"{to_local_time(START, hour_offset)} AS conversation_starttime",
        f"{to_utc_date(START)} AS conversation_startdate",
        AGENT_NAME,
        f"{AGENT_ID} AS bot_conversationtranscriptId",
        "_commit_version",
        "content",
    )
    messages = explode_messages(conversations, *fields)
    if "epoch" in fields:
        sent_at = to_local_time(
            f"timestamp_seconds({truncate_epoch_seconds('epoch')})", hour_offset
        )
        messages = messages.withColumn("conversation_part_starttime", F.expr(sent_at))
    return messages.withColumnsRenamed(
        {"position": "message_index", **_MESSAGE_COLUMNS}
    )


def join_users(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Join user columns on the sender's directory id, regardless of role."""
    return join_dimension(
        messages,
        select_senders(users),
        "from_aadObjectId",
        "userentraid",
        spread_by="id",
    )


def label_senders(messages: DataFrame) -> DataFrame:
    """Add the display name ``from`` and the icon ``from_icon``."""
    return messages.withColumns(
        {"from": F.expr(SENDER_NAME), "from_icon": F.expr(SENDER_ICON)}
    )


def join_senders_as_of(conversations: DataFrame, users: DataFrame) -> DataFrame:
    """Join each user message to its sender's name as of the message timestamp."""
    messages = (
        explode_messages(conversations, "role", "directory_id", "second")
        .filter(f"role = {USER_ROLE}")
        .selectExpr(
            "id",
            "position AS message_index",
            "directory_id",
            "timestamp_seconds(second) AS sent",
        )
    )
    valid_users = users.dropna(subset=[DIRECTORY_ID, "modifiedon"])
    name_history = get_current_rows(valid_users, DIRECTORY_ID, "modifiedon").selectExpr(
        f"{DIRECTORY_ID} AS directory_id",
        "id AS userid",
        "fullname AS userfullname",
        "modifiedon AS name_since",
    )
    materialized = materialize(messages, "user-messages")
    return as_of(
        materialized, name_history, "directory_id", at="sent", since="name_since"
    ).drop("sent")
