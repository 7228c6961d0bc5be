"""Incrementally maintain a table of user sessions, allowing arbitrarily late messages.

Spark's session windows require a watermark and drop older data, and they cannot count distinct
messages when a late message merges two sessions. This job instead stores a narrow events table
alongside the sessions and recomputes only the sessions a batch may affect. Both tables are
partitioned by month, and each batch reads only the relevant partitions.
"""

from pyspark.sql import DataFrame

from talkmill.functions.times import to_partition_month, to_utc_date
from talkmill.operators.sessions import (
    SESSION_GAP_SECONDS,
    sessionize,
    to_time_slot,
    extract_user_events,
)
from talkmill.plans.edits import exclude_keys
from talkmill.sources.scratch import cached
from talkmill.sources.tables import PartitionSpec, Table
from talkmill.streaming.sink import (
    LiveTable,
    BatchProgress,
    is_batch_committed,
    start_stream,
)

_SLOT_KEY = ["directory_id", "slot"]

# The few sessions that cross a month boundary are stored in the null partition.
_OPENED, _CLOSED = (
    to_partition_month(to_utc_date(column))
    for column in ("session_start", "session_end")
)
_BY_SESSION_MONTH = PartitionSpec(
    "month", f"IF({_OPENED} = {_CLOSED}, {_OPENED}, NULL)"
)
_BY_EVENT_MONTH = PartitionSpec(
    "month", to_partition_month(to_utc_date("timestamp_seconds(second)")), ("second",)
)


def maintain_sessions(
    transcripts: DataFrame,
    target: str,
    checkpoint: str,
    name: str = "user_sessions",
    gap: int = SESSION_GAP_SECONDS,
    interval: str | None = None,
) -> LiveTable:
    """Start a stream that writes user sessions, including open ones, to ``target.name``."""
    sessions = Table(transcripts.sparkSession, target, name, _BY_SESSION_MONTH)
    events = Table(transcripts.sparkSession, target, f"{name}_events", _BY_EVENT_MONTH)

    def write_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        if not is_batch_committed(events, progress):
            events.append(extract_user_events(batch_df), **progress)
        commit = events.last_commit
        new_events = events.read(commit.partitions_after(commit.number - 1))
        if sessions.exists:
            _extend_sessions(sessions, events, new_events, gap, progress)
        else:
            sessions.append(sessionize(new_events, gap), **progress)

    return start_stream(transcripts, sessions, checkpoint, write_batch, interval)


def _extend_sessions(
    sessions: Table,
    events: Table,
    new_events: DataFrame,
    gap: int,
    progress: BatchProgress,
) -> None:
    with cached(_find_adjacent_sessions(new_events, sessions, gap)) as affected:
        session_slots = _explode_session_slots(affected, gap)
        bounds_expr = (
            f"explode(array(slot * {gap:d}, (slot + 1) * {gap:d} - 1)) AS second"
        )
        candidates = events.read(
            events.partitions_beside(session_slots.selectExpr(bounds_expr))
        )
        events_with_slot = candidates.selectExpr(
            "*", f"{to_time_slot('second', gap)} AS slot"
        )
        affected_events = events_with_slot.join(
            session_slots, _SLOT_KEY, "left_semi"
        ).drop("slot")

        partitions = sessions.partitions_holding(affected)
        affected_keys = affected.select("directory_id", "session_start")
        unaffected = exclude_keys(sessions.read(partitions), affected_keys)
        recomputed = sessionize(affected_events.unionByName(new_events), gap)
        sessions.rewrite(
            partitions,
            unaffected.select(*recomputed.columns).union(recomputed),
            **progress,
        )


def _find_adjacent_sessions(
    new_events: DataFrame, sessions: Table, gap: int
) -> DataFrame:
    """Return existing sessions a new event may extend: those in the same or an adjacent slot."""
    # Candidates are in a monthly partition within one gap of the event, or in the null partition.
    probe_times = f"array(second - {gap:d}, second, second + {gap:d}, NULL)"
    probes = new_events.selectExpr(f"explode({probe_times}) AS moment").selectExpr(
        "timestamp_seconds(moment) AS session_start",
        "timestamp_seconds(moment) AS session_end",
    )
    candidates = sessions.read(sessions.partitions_beside(probes))
    slot = to_time_slot("second", gap)
    join_keys = new_events.selectExpr(
        "directory_id", f"explode(sequence({slot} - 1, {slot} + 1)) AS slot"
    )
    matched = _explode_session_slots(candidates, gap).join(
        join_keys.distinct(), _SLOT_KEY, "left_semi"
    )
    return matched.drop("slot").distinct()


def _explode_session_slots(sessions: DataFrame, gap: int) -> DataFrame:
    """Return one row per session and slot it spans. Each slot has at least one of its messages."""
    first, last = (
        to_time_slot(f"unix_seconds({column})", gap)
        for column in ("session_start", "session_end")
    )
    return sessions.selectExpr("*", f"explode(sequence({first}, {last})) AS slot")
