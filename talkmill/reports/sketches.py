"""Sketch-based approximate aggregations for metrics that need a large shuffle to compute exactly."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.text import is_blank, normalize_text
from talkmill.operators.messages import (
    AGENT_ROLE,
    USER_ROLE,
    explode_messages,
    with_messages,
)
from talkmill.operators.transcripts import described
from talkmill.reports.audience import get_signed_in_messages

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_USER_SKETCH_BITS = 14
_MERGE_SHARDS = 256


def build_daily_user_sketches(transcripts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of signed-in users per agent and start date."""
    keys = ["agent_id", "conversation_startdate"]
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = f"hll_sketch_agg(xxhash64(directory_id), {_USER_SKETCH_BITS}) AS users"
    messages = get_signed_in_messages(described(transcripts).dropna(subset=keys))
    return messages.groupBy(*keys).agg(F.expr(sketch))


def estimate_monthly_users(sketches: DataFrame) -> DataFrame:
    """Estimate each agent's distinct users per month (``yyyy-mm``) and overall (``all``)."""
    periods = "explode(array(left(string(conversation_startdate), 7), 'all')) AS period"
    return _estimate_users(sketches.selectExpr("*", periods), "agent_id", "period")


def estimate_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each agent's distinct users over an inclusive date range."""
    in_period = F.col("conversation_startdate").between(start_date, end_date)
    return _estimate_users(sketches.filter(in_period), "agent_id")


def _estimate_users(sketches: DataFrame, *keys: str) -> DataFrame:
    estimate = F.expr("hll_sketch_estimate(hll_union_agg(users)) AS users_estimate")
    return sketches.groupBy(*keys).agg(estimate)


def estimate_conversation_percentiles(
    transcripts: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of transcript message count and duration in seconds, per agent.

    Each percentile is an observed value, with a relative rank error of at most ``1 / accuracy``.
    """
    duration = "array_max(messages.second) - array_min(messages.second)"
    measures = f"stack(2, 'messages', bigint(size(messages)), 'duration', {duration})"
    return (
        with_messages(described(transcripts), "second")
        .filter("size(messages) > 0")
        .selectExpr("agent_id", f"{measures} AS (measure, value)")
        .filter("value IS NOT NULL")
        .groupBy("agent_id", "measure")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr(
                f"percentile_approx(value, array(0.5, 0.9, 0.99), {accuracy:d}) AS p"
            ),
        )
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )


def find_frequent_phrases(
    transcripts: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find normalized phrases that make up at least ``min_share`` of user or of agent messages.

    Every such phrase is returned, none below half that share is returned, and the count error is
    well under half that share of the messages. Each task builds a frequent-items sketch, so the
    long tail of one-off phrases is never shuffled. The sketches are merged in two stages.
    """
    max_items_tracked = int(20 / min_share)
    top_k = int(2 / min_share)
    merge_aggs = [
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(messages) AS messages"),
    ]
    return (
        explode_messages(transcripts, "role", "text")
        .filter(f"role IN ({AGENT_ROLE}, {USER_ROLE}) AND NOT {is_blank('text')}")
        .selectExpr(
            "role AS from_role",
            f"{normalize_text('text')} AS phrase",
            f"spark_partition_id() % {_MERGE_SHARDS} AS shard",
        )
        .groupBy("from_role", "shard")
        .agg(
            F.expr(f"approx_top_k_accumulate(phrase, {max_items_tracked}) AS sketch"),
            F.expr("count(*) AS messages"),
        )
        .groupBy("from_role")
        .agg(*merge_aggs)
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.col("count") >= F.col("messages") * (0.75 * min_share))
        .selectExpr("from_role", "item AS phrase", "count AS count_estimate")
    )
