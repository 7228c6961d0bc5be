"""Datasets for the summary and detail pages, computed from gold rows.

Conversations are distinct transcript ids, messages are gold rows, and users are distinct
directory ids on those rows. Null keys always form their own group. Count-only functions also
accept the output of :func:`talkmill.operators.gold.build_messages_for_counts` in place of gold.
"""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.operators.ranking import number_rows
from talkmill.operators.transcripts import AGENT_NAME
from talkmill.sources.scratch import cached

_AGENT = f"{AGENT_NAME} AS agent_name"
_CHANNEL = "channelId AS channel"
_MEASURES = ("conversations", "messages", "users")


def filter_messages(
    gold: DataFrame,
    first_date: date | None = None,
    last_date: date | None = None,
    agent: str | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Filter gold rows by start date range (inclusive), agent name and channel.

    Each filter is optional. Null values never match a filter that is set.
    """
    if first_date is not None:
        gold = gold.filter(F.col("conversation_startdate") >= first_date)
    if last_date is not None:
        gold = gold.filter(F.col("conversation_startdate") <= last_date)
    if agent is not None:
        gold = gold.filter(F.col(AGENT_NAME) == agent)
    if channel is not None:
        gold = gold.filter(F.col("channelId") == channel)
    return gold


def build_daily_summary(gold: DataFrame) -> DataFrame:
    """Count conversations, messages and users per start date, agent name and channel."""
    members = _members(gold, "conversation_startdate", _AGENT, _CHANNEL)
    return _count_members(members, "conversation_startdate", "agent_name", "channel")


def compute_subtotals(gold: DataFrame) -> DataFrame:
    """Compute exact totals for all eight grouping sets of month, agent name and channel.

    The ``all_`` flags distinguish a rolled-up dimension from an actual null value.
    """
    grouping_flags = {
        "start_month": "all_months",
        "agent_name": "all_agents",
        "channel": "all_channels",
    }
    month_expr = "trunc(conversation_startdate, 'month') AS start_month"
    member_columns = ["is_user", "member"]
    grouping_sets = [
        [*dims, *member_columns]
        for size in range(4)
        for dims in combinations(grouping_flags, size)
    ]
    members = (
        _members(gold, month_expr, _AGENT, _CHANNEL)
        .groupingSets(grouping_sets, *grouping_flags, *member_columns)
        .agg(
            F.expr("sum(gold_rows) AS gold_rows"),
            *(
                F.expr(f"grouping({column}) = 1 AS {flag}")
                for column, flag in grouping_flags.items()
            ),
        )
    )
    return _count_members(members, *grouping_flags.values(), *grouping_flags)


def compute_view_totals(gold: DataFrame, views: DataFrame) -> DataFrame:
    """Compute conversation, message and user totals for each saved view in one pass over gold.

    A view has a ``view_id`` and the optional filters ``date_from``, ``date_to``, ``agent_name``
    and ``channel``. To avoid a cross join, each gold group is equi-joined to the views on
    exploded join keys: its agent or null, and its channel or null (null meaning no filter).
    """
    keyed_members = (
        _members(gold, "conversation_startdate AS day", _AGENT, _CHANNEL)
        .selectExpr(
            "*", "explode(array_distinct(array(agent_name, NULL))) AS asked_agent"
        )
        .selectExpr(
            "*", "explode(array_distinct(array(channel, NULL))) AS asked_channel"
        )
        .drop("agent_name", "channel")
    )
    join_condition = """asked_agent <=> agent_name AND asked_channel <=> channel
        AND (date_from IS NULL OR day >= date_from) AND (date_to IS NULL OR day <= date_to)"""
    members = (
        keyed_members.join(views, F.expr(join_condition))
        .groupBy("view_id", "is_user", "member")
        .agg(F.expr("sum(gold_rows) AS gold_rows"))
    )
    totals = _count_members(members, "view_id")
    return views.select("view_id").join(totals, "view_id", "left").fillna(0, _MEASURES)


def get_agent_conversations(gold: DataFrame, agent: str | None = None) -> DataFrame:
    """List conversations with their time span and message count, optionally for one agent name."""
    return (
        filter_messages(gold, agent=agent)
        .groupBy(F.expr(_AGENT), "id")
        .agg(
            F.expr("min(conversation_part_starttime) AS first_time"),
            F.expr("max(conversation_part_starttime) AS last_time"),
            F.expr(f"sum({_row_weight_expr(gold)}) AS messages"),
        )
    )


def get_conversation_detail(
    gold: DataFrame,
    transcript_id: str | None = None,
    drillthrough: DataFrame | None = None,
) -> DataFrame:
    """Return the messages of one or all conversations, numbered in display order.

    Numbering uses range partitions to avoid skew from ids that were exported many times. If
    ``drillthrough`` (the stored :func:`get_agent_conversations` output for ``gold``) is given,
    only the skewed ids are range-partitioned and all other conversations are numbered in one pass.
    """
    display_columns = (
        "conversation_part_starttime",
        "message_index",
        "from",
        "from_icon",
        "text",
    )
    order = [
        F.asc_nulls_last(name)
        for name in (*display_columns[:2], "text", "from", "from_icon")
    ]

    def add_line_numbers(
        messages: DataFrame, sizes: DataFrame | None = None
    ) -> DataFrame:
        lines = number_rows(messages, order, "line_number", within=["id"], sizes=sizes)
        return lines.select(
            "id", F.expr("int(line_number) AS line_number"), *display_columns
        )

    if transcript_id is None:
        sizes = (
            None
            if drillthrough is None
            else drillthrough.selectExpr("id", "messages AS size")
        )
        return add_line_numbers(gold.select("id", *display_columns), sizes)
    # Range partitioning reads its input twice, so cache it to avoid a second scan of gold.
    with cached(
        gold.filter(F.col("id") == transcript_id).select("id", *display_columns)
    ) as conversation:
        return add_line_numbers(conversation).orderBy("line_number")


def compute_page_totals(
    summary: DataFrame, drillthrough: DataFrame, detail: DataFrame
) -> DataFrame:
    """Compute control totals per agent name to verify that all three pages were fully published.

    A conversation that appears under two agent names counts all its ``detail_rows`` for both.
    """
    line_counts = detail.groupBy(F.expr("id AS _id")).agg(F.expr("count(*) AS lines"))
    conversations = drillthrough.drop("messages").join(
        line_counts, F.expr("id <=> _id"), "left"
    )
    combined = summary.select("agent_name", "messages").unionByName(
        conversations, allowMissingColumns=True
    )
    return combined.groupBy("agent_name").agg(
        F.expr("count(messages) AS summary_rows"),
        F.expr("sum(messages) AS messages"),
        F.expr("count_if(messages IS NULL) AS conversations"),
        F.expr("min(first_time) AS first_time"),
        F.expr("max(last_time) AS last_time"),
        F.expr("coalesce(sum(lines), 0) AS detail_rows"),
    )


def _members(gold: DataFrame, *group_exprs: str) -> DataFrame:
    """Pre-aggregate to a ``gold_rows`` count per group and member (a conversation or a user).

    This turns distinct counts into plain counts. The shuffle key includes the member, so large
    groups do not cause skew.
    """
    unpivot_expr = "stack(2, false, id, true, from_aadObjectId) AS (is_user, member)"
    unpivoted = gold.selectExpr(
        f"{_row_weight_expr(gold)} AS copies", *group_exprs, unpivot_expr
    )
    valid_members = unpivoted.filter("member IS NOT NULL OR NOT is_user")
    return valid_members.groupBy(*unpivoted.columns[1:]).agg(
        F.expr("sum(copies) AS gold_rows")
    )


def _row_weight_expr(gold: DataFrame) -> str:
    """Return a SQL expression for the number of gold rows that each input row represents."""
    return "copies" if "copies" in gold.columns else "1"


def _count_members(members: DataFrame, *group_columns: str) -> DataFrame:
    return members.groupBy(*group_columns).agg(
        F.expr("count(member) FILTER (WHERE NOT is_user) AS conversations"),
        F.expr("sum(gold_rows) FILTER (WHERE NOT is_user) AS messages"),
        F.expr("count_if(is_user) AS users"),
    )
