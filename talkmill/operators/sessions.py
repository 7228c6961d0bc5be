"""Sessionize signed-in users' messages across conversations and agents.

Messages are bucketed into time slots the length of the inactivity gap. A user's messages in the
same slot always share a session, so session boundaries are computed over slots, not messages.
This limits skew: even an always-active account sends only one row per slot to its window task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.operators.messages import USER_ROLE, explode_messages

SESSION_GAP_SECONDS = 1800


def to_time_slot(epoch_seconds: str, gap: int) -> str:
    """Return a SQL expression that maps epoch seconds to a time slot index."""
    return f"floor({epoch_seconds} / {gap:d})"


def extract_user_events(transcripts: DataFrame) -> DataFrame:
    """Return distinct user messages with a non-null ``directory_id`` and timestamp (``second``)."""
    messages = explode_messages(transcripts, "role", "directory_id", "second")
    is_user_event = (
        f"role = {USER_ROLE} AND directory_id IS NOT NULL AND second IS NOT NULL"
    )
    return (
        messages.filter(is_user_event)
        .select("directory_id", "second", "id", "position")
        .distinct()
    )


def sessionize(events: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row per session. A session ends after more than ``gap`` seconds of inactivity.

    ``events`` is read twice.
    """
    bucketed_events = events.selectExpr("*", f"{to_time_slot('second', gap)} AS slot")
    user_window = "OVER (PARTITION BY directory_id ORDER BY slot)"
    slot_sessions = (
        bucketed_events.groupBy("directory_id", "slot")
        .agg(F.expr("min(second) AS first"), F.expr("max(second) AS last"))
        .selectExpr(
            "*",
            f"IF(first - lag(last) {user_window} <= {gap:d}, NULL, first) AS opening",
        )
        .selectExpr("directory_id", "slot", f"max(opening) {user_window} AS start")
    )
    return (
        bucketed_events.join(slot_sessions, ["directory_id", "slot"])
        .groupBy("directory_id", "start", "id")
        # The collected set is bounded by the length of one transcript.
        .agg(
            F.expr("max(second) AS last"),
            F.expr("size(collect_set(position)) AS messages"),
        )
        .groupBy("directory_id", F.expr("timestamp_seconds(start) AS session_start"))
        .agg(
            F.expr("timestamp_seconds(max(last)) AS session_end"),
            F.expr("sum(messages) AS messages"),
            F.expr("count(id) AS conversations"),
        )
    )
