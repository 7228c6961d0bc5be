"""Audience reports. A user is identified by the directory id on a user message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.operators.graphs import connected_components, compute_subtree_sums
from talkmill.operators.joins import join_dimension
from talkmill.operators.messages import USER_ROLE, explode_messages
from talkmill.operators.ranking import top_n_per_group
from talkmill.operators.users import DIRECTORY_ID, deduplicate_by_directory_id
from talkmill.operators.versions import get_current_rows
from talkmill.sources.scratch import materialize


def get_signed_in_messages(transcripts: DataFrame) -> DataFrame:
    """Return one row per user message that has a ``directory_id``."""
    messages = explode_messages(transcripts, "role", "directory_id")
    return messages.filter(f"role = {USER_ROLE} AND directory_id IS NOT NULL")


def get_top_users(
    conversations: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each agent's top users by message count, with their current names."""
    counts = (
        get_signed_in_messages(conversations)
        .groupBy("agent_id", "directory_id")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count(DISTINCT id) AS conversations"),
        )
    )
    names = deduplicate_by_directory_id(users).selectExpr(
        f"{DIRECTORY_ID} AS directory_id", "fullname AS userfullname"
    )
    return (
        top_n_per_group(counts, "agent_id", [F.desc("messages"), "directory_id"], top_n)
        .join(names, "directory_id", "left")
        .select(
            "agent_id",
            "place",
            "directory_id",
            "userfullname",
            "messages",
            "conversations",
        )
    )


def count_active_users(
    conversations: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Compute exact rolling active user counts per day, omitting days where all counts are zero.

    Each day a user is active opens a validity interval that ends by their next active day. The
    intervals never overlap, so each user counts once per day and plain sums replace a distinct
    count per window.
    """
    max_window_days = max(window_days)
    next_day_expr = "lead(day) OVER (PARTITION BY directory_id ORDER BY day)"
    interval_counts = materialize(
        get_signed_in_messages(
            conversations.filter("conversation_startdate IS NOT NULL")
        )
        .selectExpr("directory_id", "conversation_startdate AS day")
        .distinct()
        .selectExpr(
            "day",
            f"least(datediff({next_day_expr}, day), {max_window_days:d}) AS days_valid",
        )
        .groupBy("day", "days_valid")
        .agg(F.expr("count(*) AS users")),
        "active-days",
    )
    count_exprs = (
        F.expr(f"sum(IF(age < {days:d}, users, 0)) AS users_{days}d")
        for days in window_days
    )
    return (
        interval_counts.selectExpr("*", "explode(sequence(0, days_valid - 1)) AS age")
        .groupBy(F.expr("date_add(day, age) AS activity_date"))
        .agg(*count_exprs)
        .filter(F.col("activity_date") <= interval_counts.select(F.max("day")).scalar())
    )


def compute_weekly_retention(conversations: DataFrame) -> DataFrame:
    """Compute weekly retention per agent, with cohorts based on each user's first week with it."""
    return (
        get_signed_in_messages(
            conversations.dropna(subset=["agent_id", "conversation_startdate"])
        )
        .selectExpr(
            "agent_id", "directory_id", "trunc(conversation_startdate, 'week') AS week"
        )
        .distinct()
        .selectExpr(
            "*", "min(week) OVER (PARTITION BY agent_id, directory_id) AS cohort_week"
        )
        .groupBy(
            "agent_id",
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) / 7) AS weeks_later"),
        )
        .agg(F.expr("count(*) AS active_users"))
        .selectExpr(
            "*",
            """active_users / max(active_users) OVER (PARTITION BY agent_id, cohort_week)
               AS retention""",
        )
    )


def compute_team_usage(conversations: DataFrame, users: DataFrame) -> DataFrame:
    """Roll up team size and agent usage over each user and their direct and indirect reports."""
    message_counts = (
        get_signed_in_messages(conversations).groupBy("directory_id").count()
    )
    user_usage = join_dimension(
        get_current_rows(users, "id"),
        message_counts,
        DIRECTORY_ID,
        "directory_id",
        spread_by="id",
    )
    members = user_usage.selectExpr(
        "id AS node",
        "parentsystemuserid AS parent",
        "1L AS team_size",
        "bigint(count IS NOT NULL) AS active_members",
        "coalesce(count, 0) AS team_messages",
    )
    teams = compute_subtree_sums(
        members, "team_size", "active_members", "team_messages"
    )
    return teams.withColumnRenamed("node", "userid")


def resolve_identity_groups(transcripts: DataFrame) -> DataFrame:
    """Group channel sender ids that are transitively linked by shared directory ids.

    If a group has one directory id, its anonymous messages can be attributed to that user;
    multiple ids suggest a shared device. Each sender id is returned with its group's minimum
    sender id and the group's sender id and directory id counts.
    """
    id_pairs = materialize(
        explode_messages(transcripts, "role", "sender_id", "directory_id")
        .filter(f"role = {USER_ROLE} AND sender_id <> ''")
        .selectExpr("sender_id", "nullif(directory_id, '') AS directory_id")
        .distinct(),
        "identity-links",
    )
    # Represent each sender by its minimum directory id (the anchor). Only senders with multiple
    # directory ids then produce edges, so the algorithm iterates over a small fraction of the links.
    anchor_expr = F.expr("min(directory_id) AS anchor")
    anchors = id_pairs.groupBy(F.expr("sender_id AS sender")).agg(anchor_expr)
    pairs_with_anchor = join_dimension(
        id_pairs, anchors, "sender_id", "sender", spread_by="directory_id"
    )
    components = connected_components(
        pairs_with_anchor.selectExpr("directory_id AS a", "anchor AS b")
    )

    members = materialize(
        join_dimension(
            anchors, components, "anchor", "node", spread_by="sender"
        ).selectExpr("sender AS sender_id", "coalesce(component, anchor) AS component"),
        "identity-members",
    )
    groups = (
        members.unionByName(components, allowMissingColumns=True)
        .groupBy(F.expr("component AS least_directory_id"))
        .agg(
            F.expr("min(sender_id) AS least_sender_id"),
            F.expr("count(sender_id) AS senders"),
            F.expr("count(node) + 1 AS people"),
        )
    )
    return join_dimension(
        members, groups, "component", "least_directory_id", "sender_id"
    ).selectExpr(
        "sender_id",
        "coalesce(least_sender_id, sender_id) AS group_id",
        "coalesce(senders, 1) AS sender_ids",
        "coalesce(people, 0) AS directory_ids",
    )
