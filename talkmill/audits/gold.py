"""Data quality checks that compute the expected silver-to-gold counts without running the load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.text import is_blank, trim_whitespace
from talkmill.operators.columns import with_pushdown_barrier
from talkmill.operators.messages import (
    AGENT_ROLE,
    USER_ROLE,
    explode_messages,
    with_messages,
)
from talkmill.operators.transcripts import described
from talkmill.operators.users import select_senders


def reconcile(transcripts: DataFrame, users: DataFrame) -> DataFrame:
    """Reconcile counts per silver commit, including rows without messages and user join fan-out."""
    # Count transcript-level metrics only on each transcript's first exploded row.
    is_first = "coalesce(place, 0) = 0"
    counts_df = (
        with_messages(transcripts, "directory_id")
        .selectExpr(
            "_commit_version",
            "coalesce(array_size(activities), 0) AS elements",
            "messages.directory_id AS sent_by",
        )
        .selectExpr("*", "posexplode_outer(sent_by) AS (place, directory_id)")
        .groupBy("_commit_version", "directory_id")
        .agg(
            F.expr(f"count_if({is_first}) AS transcript_rows"),
            F.expr("count_if(place IS NULL) AS messageless_rows"),
            F.expr(f"sum(IF({is_first}, elements, 0)) AS activities"),
            F.expr("count(place) AS messages"),
        )
    )
    sum_cols = ("transcript_rows", "messageless_rows", "activities", "messages")
    return (
        counts_df.join(_count_users_per_directory_id(users), "directory_id", "left")
        .groupBy("_commit_version")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in sum_cols),
            F.expr("sum(IF(user_rows IS NULL, messages, 0)) AS unmatched_messages"),
            F.expr("sum(messages * coalesce(user_rows, 1)) AS gold_rows"),
        )
    )


def count_field_defects(transcripts: DataFrame) -> DataFrame:
    """Count messages per agent and channel that have null fields or are out of order in gold."""
    flagged_messages = """concat(
        transform(timed, (m, i) -> (m AS m, m.second < get(timed, i - 1).second AS early)),
        transform(filter(messages, m -> m.second IS NULL), m -> (m AS m, false AS early)))"""
    parsed_df = with_messages(
        described(transcripts), "channel", "text", "role", "second", "directory_id"
    )
    count_conditions = {
        "messages": "true",
        "blank_text": is_blank("m.text"),
        "unknown_role": f"m.role IS NULL OR m.role NOT IN ({AGENT_ROLE}, {USER_ROLE})",
        "no_time": "m.second IS NULL",
        "anonymous": f"m.role = {USER_ROLE} AND m.directory_id IS NULL",
        "out_of_order": "early",
    }
    return (
        with_pushdown_barrier(
            parsed_df, "timed", "filter(messages, m -> m.second IS NOT NULL)"
        )
        .selectExpr("agent_id", f"inline({flagged_messages})")
        .groupBy("agent_id", F.expr("m.channel AS channel"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )


def find_user_join_mismatches(transcripts: DataFrame, users: DataFrame) -> DataFrame:
    """Return the directory IDs on messages that do not match exactly one user row.

    An unmatched ID leaves its messages without a sender name, and a duplicate ID causes join
    fan-out. ``near_match`` flags unmatched IDs that differ from a user's ID only in case or
    surrounding whitespace.
    """
    message_counts_df = (
        explode_messages(transcripts, "directory_id")
        .filter("directory_id IS NOT NULL")
        .groupBy("directory_id")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count(DISTINCT id) AS conversations"),
        )
    )
    normalized_ids_df = (
        select_senders(users)
        .selectExpr(f"lower({trim_whitespace('userentraid')}) AS folded")
        .distinct()
    )
    return (
        message_counts_df.join(
            _count_users_per_directory_id(users), "directory_id", "left"
        )
        .fillna(0, ["user_rows", "user_ids"])
        .filter("user_rows <> 1")
        .join(
            normalized_ids_df,
            F.expr(f"folded = lower({trim_whitespace('directory_id')})"),
            "left",
        )
        .selectExpr(
            "directory_id",
            "user_rows",
            "user_ids",
            "messages",
            "conversations",
            "messages * greatest(user_rows - 1, 0) AS extra_gold_rows",
            "user_rows = 0 AND folded IS NOT NULL AS near_match",
        )
    )


def _count_users_per_directory_id(users: DataFrame) -> DataFrame:
    return (
        select_senders(users)
        .groupBy(F.expr("userentraid AS directory_id"))
        .agg(
            F.expr("count(*) AS user_rows"),
            F.expr("count(DISTINCT userid) AS user_ids"),
        )
    )
