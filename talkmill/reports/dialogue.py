"""Conversation flow reports. Each function expects one row per conversation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.text import quote_literal, normalize_text
from talkmill.operators.columns import with_pushdown_barrier
from talkmill.operators.messages import (
    AGENT_ROLE,
    USER_ROLE,
    extract_opening_questions,
    with_messages,
)
from talkmill.operators.ranking import build_histogram, percentile, top_n_per_group

_TURNS_EXPR = f"filter(messages, m -> m.role IN ({AGENT_ROLE}, {USER_ROLE}))"


def compute_response_times(conversations: DataFrame) -> DataFrame:
    """Summarize each agent's latency in seconds from a user message to the reply right after it."""
    latencies_expr = f"""transform(turns, (turn, i) -> IF(
        turn.role = {AGENT_ROLE} AND get(turns, i - 1).role = {USER_ROLE},
        turn.second - get(turns, i - 1).second, NULL))"""
    responses = (
        with_pushdown_barrier(
            with_messages(conversations, "role", "second"), "turns", _TURNS_EXPR
        )
        .selectExpr("agent_id", f"explode({latencies_expr}) AS wait")
        .filter("wait >= 0")
    )
    return (
        build_histogram(responses, "agent_id", "wait")
        .groupBy("agent_id")
        .agg(
            F.expr("sum(occurrences) AS responses"),
            F.expr("sum(IF(wait <= 5, occurrences, 0)) AS within_5s"),
            percentile("wait", 50).alias("median_wait"),
            percentile("wait", 90).alias("p90_wait"),
            percentile("wait", 99).alias("p99_wait"),
        )
    )


def count_conversation_endings(conversations: DataFrame) -> DataFrame:
    """Count conversations per agent and outcome: empty, handoff, silent, unanswered or answered."""
    ending_expr = f"""CASE
        WHEN coalesce(array_size(activities), 0) = 0 THEN 'empty'
        WHEN array_contains(activities.type, 'handoff') THEN 'handoff'
        WHEN user_messages = 0 THEN 'silent'
        WHEN try_element_at({_TURNS_EXPR}, -1).role = {USER_ROLE} THEN 'unanswered'
        ELSE 'answered' END"""
    return (
        with_messages(conversations, "role")
        .selectExpr(
            "*", f"size(filter(messages, m -> m.role = {USER_ROLE})) AS user_messages"
        )
        .selectExpr("agent_id", f"{ending_expr} AS ending", "user_messages")
        .groupBy("agent_id", "ending")
        .agg(
            F.expr("count(*) AS conversations"),
            F.expr("sum(user_messages) AS user_messages"),
        )
        .selectExpr(
            "*",
            "conversations / sum(conversations) OVER (PARTITION BY agent_id) AS agent_share",
        )
    )


def get_top_questions(conversations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each agent's most frequent opening questions, normalizing case and whitespace."""
    counts = (
        extract_opening_questions(conversations)
        .groupBy("agent_id", "question")
        .agg(F.expr("count(*) AS conversations"))
    )
    top_questions = top_n_per_group(
        counts, "agent_id", [F.desc("conversations"), "question"], top_n
    )
    return top_questions.select("agent_id", "place", "question", "conversations")


def find_unanswered_questions(
    conversations: DataFrame, fallback_phrases: Sequence[str]
) -> DataFrame:
    """Find user messages, anywhere in a conversation, that triggered a fallback reply.

    An exchange is a user message and the agent reply right after it, ignoring blank messages. It
    is a fallback if the reply starts with one of ``fallback_phrases``. Case and whitespace are
    normalized in both messages and phrases. For each agent and question with a fallback, return
    the ``exchanges`` and ``fallbacks`` counts, the number of ``conversations`` with such a
    fallback, and their minimum id as an example.
    """
    normalized_turns_expr = f"transform({_TURNS_EXPR}, m -> struct(m.role AS role, {normalize_text('m.text')} AS said))"
    prefix_conditions = (
        f"startswith(turn.said, {normalize_text(quote_literal(p))})"
        for p in fallback_phrases
    )
    exchanges_expr = f"""transform(turns, (turn, i) -> IF(
        turn.role = {AGENT_ROLE} AND get(turns, i - 1).role = {USER_ROLE},
        struct(get(turns, i - 1).said AS question, {" OR ".join(prefix_conditions) or "false"} AS failed),
        NULL))"""
    non_blank_turns_expr = f"filter({normalized_turns_expr}, turn -> turn.said <> '')"
    return (
        with_pushdown_barrier(
            with_messages(conversations, "role", "text"), "turns", non_blank_turns_expr
        )
        .selectExpr("agent_id", "id", f"inline({exchanges_expr})")
        .filter("question IS NOT NULL")
        .groupBy("agent_id", "question")
        .agg(
            F.expr("count(*) AS exchanges"),
            F.expr("count_if(failed) AS fallbacks"),
            F.expr("count(DISTINCT IF(failed, id, NULL)) AS conversations"),
            F.expr("min(id) FILTER (WHERE failed) AS example_id"),
        )
        .filter("fallbacks > 0")
    )


def count_agent_switches(
    conversations: DataFrame, within_seconds: int = 3600
) -> DataFrame:
    """Count agent switches between a user's consecutive conversations within ``within_seconds``.

    A conversation is attributed to its first signed-in user. Each user's conversations are
    partitioned by start time into buckets of ``within_seconds`` to avoid skew from high-volume
    accounts. The last one in each bucket is copied into the next to detect switches across
    bucket boundaries.
    """
    max_gap_micros = within_seconds * 1_000_000
    signed_in_expr = (
        f"filter(messages, m -> m.role = {USER_ROLE} AND m.directory_id IS NOT NULL)"
    )
    valid_conversations = conversations.dropna(
        subset=["agent_id", "conversation_starttime"]
    )
    visits = with_messages(valid_conversations, "role", "directory_id").selectExpr(
        f"explode(slice({signed_in_expr}.directory_id, 1, 1)) AS visitor",
        f"floor(unix_seconds(conversation_starttime) / {within_seconds:d}) AS stretch",
        "struct(unix_micros(conversation_starttime) AS moment, id, agent_id) AS visit",
    )
    bucket_window = "OVER (PARTITION BY visitor, stretch ORDER BY visit)"
    visits_with_overlap = (
        visits.selectExpr("*", f"lead(visit) {bucket_window} IS NULL AS is_last")
        .selectExpr("*", "explode(IF(is_last, array(0, 1), array(0))) AS handed_on")
        .selectExpr("visitor", "stretch + handed_on AS stretch", "visit")
    )
    return (
        visits_with_overlap.selectExpr("*", f"lag(visit) {bucket_window} AS before")
        .filter(
            f"visit.agent_id <> before.agent_id AND visit.moment - before.moment <= {max_gap_micros}"
        )
        .selectExpr(
            "visitor",
            "before.agent_id AS from_agent_id",
            "visit.agent_id AS to_agent_id",
        )
        .groupBy("from_agent_id", "to_agent_id")
        .agg(F.expr("count(*) AS switches"), F.expr("count(DISTINCT visitor) AS users"))
    )
