"""Queries for the report pages and for traffic, dialogue and audience analytics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from talkmill.operators.gold import build_messages_for_counts
from talkmill.operators.transcripts import (
    get_conversation_headers,
    get_parsed_conversations,
    conversations,
)
from talkmill.plans.publish import (
    export_texts,
    store_conversations,
    store_user_sketches,
)
from talkmill.queries.stages import gold_view
from talkmill.reports import audience, dialogue, pages, reading, sketches, traffic
from talkmill.reports.scorecard import build_agent_scorecards
from talkmill.sources.folder import (
    REVIEWS,
    SAVED_VIEWS,
    USERS,
    read_table,
    read_transcripts,
)
from talkmill.sources.scratch import new_scratch_path, create_scratch_namespace

# Reply prefixes that indicate the agent had no answer.
FALLBACK_PHRASES = ("sorry, i did not follow", "i have no answer")

PAGE_FILTER = {
    "first_date": date(2025, 1, 15),
    "last_date": date(2025, 3, 15),
    "agent": "Front Desk",
    "channel": "webchat",
}
SEARCH_WORDS = ("refund", "password")

_SENDER = ("role", "directory_id")


def conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversations, messages and users per day, agent and channel for the summary page."""
    return pages.build_daily_summary(_read_counted_messages(spark, data_dir, "channel"))


def report_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that match the summary page filters in ``PAGE_FILTER``."""
    return pages.filter_messages(gold_view(spark, data_dir), **PAGE_FILTER).select(
        "id",
        "conversation_startdate",
        "message_index",
        "conversation_part_starttime",
        "text",
        "from",
    )


def agent_drillthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each agent's conversations with their first and last message time and message count."""
    return pages.get_agent_conversations(
        _read_counted_messages(spark, data_dir, "epoch")
    )


def conversation_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's numbered messages, with sender and icon, for the detail page."""
    return pages.get_conversation_detail(gold_view(spark, data_dir))


def report_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversation, message and user totals for each saved view."""
    views = read_table(spark, data_dir, SAVED_VIEWS)
    return pages.compute_view_totals(
        _read_counted_messages(spark, data_dir, "channel"), views
    )


def summary_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact totals for every grouping set of month, agent and channel."""
    return pages.compute_subtotals(_read_counted_messages(spark, data_dir, "channel"))


def transcripts_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all transcript rows from newest to oldest for pagination."""
    return reading.rank_transcripts_by_recency(read_transcripts(spark, data_dir))


def messages_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all messages from newest to oldest for pagination."""
    return reading.rank_messages_by_recency(read_transcripts(spark, data_dir))


def conversation_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each conversation as readable text and read the export back."""
    return export_texts(
        read_transcripts(spark, data_dir), new_scratch_path(spark, "texts")
    )


def message_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages containing any of ``SEARCH_WORDS``, with the previous and next message text."""
    return reading.search_messages(_read_conversations(spark, data_dir), SEARCH_WORDS)


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's parent, thread root and depth."""
    return reading.build_reply_threads(_read_conversations(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20 unreviewed conversations per agent."""
    reviews = read_table(spark, data_dir, REVIEWS)
    return reading.sample_unreviewed_conversations(
        _read_conversations(spark, data_dir), reviews
    )


def weekly_agent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's weekly conversation count, share of the weekly total and growth."""
    return traffic.compute_weekly_trend(
        get_conversation_headers(read_transcripts(spark, data_dir))
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's daily conversation count to the same weekday in the prior four weeks."""
    return traffic.detect_volume_anomalies(
        get_conversation_headers(read_transcripts(spark, data_dir))
    )


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and conversations per channel, local weekday and hour."""
    return traffic.count_messages_by_hour(
        _read_conversation_outlines(spark, data_dir, "channel", "role", "second")
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's daily peak number of concurrent conversations."""
    return traffic.compute_daily_peak_concurrency(
        _read_conversation_outlines(spark, data_dir, "second")
    )


def agent_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact response time percentiles per agent."""
    return dialogue.compute_response_times(
        _read_conversation_outlines(spark, data_dir, "role", "second")
    )


def conversation_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agent's conversations by outcome."""
    return dialogue.count_conversation_endings(
        _read_conversation_outlines(spark, data_dir, "role")
    )


def top_opening_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent opening questions per agent."""
    return dialogue.get_top_questions(_read_conversations(spark, data_dir))


def fallback_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the questions that triggered a fallback reply, to identify gaps in agent coverage."""
    conversations = _read_conversation_outlines(spark, data_dir, "role", "text")
    return dialogue.find_unanswered_questions(conversations, FALLBACK_PHRASES)


def agent_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often users switch from one agent to another within an hour."""
    return dialogue.count_agent_switches(
        _read_conversation_outlines(spark, data_dir, *_SENDER)
    )


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's key metrics, parsing and storing the conversations once for reuse."""
    target = create_scratch_namespace(spark, "parsed")
    return build_agent_scorecards(
        store_conversations(read_transcripts(spark, data_dir), target)
    )


def top_users_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's ten most active signed-in users."""
    users = read_table(spark, data_dir, USERS)
    return audience.get_top_users(
        _read_conversation_outlines(spark, data_dir, *_SENDER), users
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts."""
    return audience.count_active_users(
        _read_conversation_outlines(spark, data_dir, *_SENDER)
    )


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention per agent."""
    return audience.compute_weekly_retention(
        _read_conversation_outlines(spark, data_dir, *_SENDER)
    )


def manager_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up agent usage over each user's reporting hierarchy."""
    users = read_table(spark, data_dir, USERS)
    return audience.compute_team_usage(
        _read_conversation_outlines(spark, data_dir, *_SENDER), users
    )


def sender_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each channel sender id to its group of linked ids."""
    return audience.resolve_identity_groups(read_transcripts(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agent's monthly and overall distinct users from stored daily sketches."""
    target = create_scratch_namespace(spark, "sketches")
    return sketches.estimate_monthly_users(
        store_user_sketches(read_transcripts(spark, data_dir), target)
    )


def approx_conversation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate conversation length and duration percentiles per agent."""
    return sketches.estimate_conversation_percentiles(read_transcripts(spark, data_dir))


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent user phrases and canned agent replies, with estimated counts."""
    return sketches.find_frequent_phrases(read_transcripts(spark, data_dir))


def _read_counted_messages(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    users = read_table(spark, data_dir, USERS)
    return build_messages_for_counts(read_transcripts(spark, data_dir), users, field)


def _read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversations(read_transcripts(spark, data_dir))


def _read_conversation_outlines(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return get_parsed_conversations(read_transcripts(spark, data_dir), *fields)
