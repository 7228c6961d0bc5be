"""Scorecards that summarize the other reports in one row per agent."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.reports.audience import get_signed_in_messages
from talkmill.reports.dialogue import (
    count_conversation_endings,
    compute_response_times,
    get_top_questions,
)


def build_agent_scorecards(conversations: DataFrame) -> DataFrame:
    """Compute each agent's volume, users, failure rates, median latency and top opening question.

    ``conversations`` is scanned once per metric, so pass it already parsed and materialized.
    """
    outcome_exprs = (
        "sum(conversations) AS conversations",
        "sum(IF(ending = 'handoff', agent_share, 0)) AS handoff_share",
        "sum(IF(ending = 'unanswered', agent_share, 0)) AS unanswered_share",
    )
    user_count_expr = F.expr("count(DISTINCT directory_id) AS users")
    metrics = [
        count_conversation_endings(conversations)
        .groupBy("agent_id")
        .agg(*map(F.expr, outcome_exprs)),
        get_signed_in_messages(conversations).groupBy("agent_id").agg(user_count_expr),
        compute_response_times(conversations).select("agent_id", "median_wait"),
        get_top_questions(conversations, 1).selectExpr(
            "agent_id", "question AS top_question"
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metrics
    )
    agg_exprs = (
        F.max(name).alias(name) for name in combined.columns if name != "agent_id"
    )
    return combined.groupBy("agent_id").agg(*agg_exprs).fillna(0, ["users"])
