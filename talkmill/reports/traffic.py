"""Agent traffic volume and timing reports. Each function takes one row per conversation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.times import DEFAULT_HOUR_OFFSET, to_local_time, to_utc_date
from talkmill.operators.columns import with_pushdown_barrier
from talkmill.operators.messages import (
    AGENT_ROLE,
    USER_ROLE,
    explode_messages,
    with_messages,
)
from talkmill.sources.scratch import materialize

# Ten minutes, so that no bucket crosses midnight.
_TIME_BUCKET_MICROS = 600_000_000


def compute_weekly_trend(conversations: DataFrame) -> DataFrame:
    """Compute each agent's weekly conversation count, share and week-over-week growth.

    Agents are grouped by ID and labeled with their latest name, so a rename does not split a trend.
    """
    versioned_name = "struct(versionnumber, _ingested_at, id, agent_name)"
    by_agent_week = conversations.filter("conversation_startdate IS NOT NULL").groupBy(
        "agent_id", F.expr("trunc(conversation_startdate, 'week') AS week_start")
    )
    prev_week_count = """sum(conversations) OVER (PARTITION BY agent_id ORDER BY unix_date(week_start)
        RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"""
    return by_agent_week.agg(
        F.expr("count(*) AS conversations"),
        F.expr(
            f"max({versioned_name}) FILTER (WHERE agent_name IS NOT NULL) AS naming"
        ),
    ).selectExpr(
        "agent_id",
        "week_start",
        "(max(naming) OVER (PARTITION BY agent_id)).agent_name AS agent_name",
        "conversations",
        "conversations / sum(conversations) OVER (PARTITION BY week_start) AS week_share",
        f"conversations / {prev_week_count} - 1 AS growth",
    )


def compute_daily_volumes(conversations: DataFrame) -> DataFrame:
    """Count conversations per agent ID and start date, skipping rows where either is null."""
    keys = ["agent_id", "conversation_startdate"]
    return (
        conversations.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.expr("count(*) AS conversations"))
    )


def detect_volume_anomalies(
    conversations: DataFrame, weeks: int = 4, threshold: float = 3.0
) -> DataFrame:
    """Score each agent's daily volume against its mean for that weekday in the preceding weeks.

    Each day's count is exploded onto the later dates whose baseline includes it, so days with no
    traffic for an agent appear without joining to a date spine.
    """
    volumes = materialize(compute_daily_volumes(conversations), "daily-volumes")
    min_day, max_day = volumes.selectExpr(
        "min(unix_date(conversation_startdate))",
        "max(unix_date(conversation_startdate))",
    ).collect()[0]
    has_full_history = F.unix_date("conversation_startdate").between(
        F.lit(min_day) + 7 * weeks, max_day
    )
    return (
        volumes.selectExpr("*", f"explode(sequence(0, {weeks:d})) AS weeks_on")
        .groupBy(
            "agent_id",
            F.expr(
                "date_add(conversation_startdate, 7 * weeks_on) AS conversation_startdate"
            ),
        )
        .agg(
            F.expr("sum(IF(weeks_on = 0, conversations, 0)) AS conversations"),
            F.expr(f"sum(IF(weeks_on > 0, conversations, 0)) / {weeks:d} AS expected"),
        )
        .filter(has_full_history)
        .selectExpr("*", "(conversations - expected) / sqrt(expected + 1) AS score")
        .withColumn("unusual", F.abs("score") > threshold)
    )


def count_messages_by_hour(
    conversations: DataFrame, hour_offset: int = DEFAULT_HOUR_OFFSET
) -> DataFrame:
    """Count user and agent messages per channel, local weekday (1 is Monday) and local hour."""
    keys = ("channel", "local_weekday", "local_hour")
    messages = explode_messages(conversations, "channel", "role", "second").filter(
        f"role IN ({AGENT_ROLE}, {USER_ROLE})"
    )
    return (
        with_pushdown_barrier(
            messages, "sent", to_local_time("timestamp_seconds(second)", hour_offset)
        )
        .filter("sent IS NOT NULL")
        .selectExpr(
            "*", "weekday(sent) + 1 AS local_weekday", "hour(sent) AS local_hour"
        )
        .groupBy(*keys, "id")
        .agg(
            F.expr(f"count_if(role = {USER_ROLE}) AS user_messages"),
            F.expr(f"count_if(role = {AGENT_ROLE}) AS agent_messages"),
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(user_messages) AS user_messages"),
            F.expr("sum(agent_messages) AS agent_messages"),
            F.expr("count(id) AS conversations"),
        )
    )


def compute_daily_peak_concurrency(conversations: DataFrame) -> DataFrame:
    """Compute each agent's daily peak of concurrent conversations and when it first occurred.

    A conversation is open from its start to its last message, inclusive. Concurrency is a running
    sum of open and close events, sampled at each start. The sum is computed within short time
    buckets in parallel, and only the bucket totals are accumulated sequentially.
    """
    start_micros = "unix_micros(conversation_starttime)"
    end_micros = f"greatest({start_micros}, array_max(messages.second) * 1000000) + 1"
    valid_conversations = conversations.dropna(
        subset=["agent_id", "conversation_starttime"]
    )
    deltas = (
        with_messages(valid_conversations, "second")
        .selectExpr(
            "agent_id",
            f"stack(2, {start_micros}, 1, {end_micros}, -1) AS (moment, step)",
        )
        .groupBy("agent_id", "moment")
        .agg(F.expr("sum(step) AS change"), F.expr("max(step) = 1 AS is_start"))
        .selectExpr("*", f"moment - pmod(moment, {_TIME_BUCKET_MICROS}) AS stretch")
    )
    running_sum = "sum(change) OVER (PARTITION BY agent_id, stretch ORDER BY moment)"
    bucket_offset = "sum(change) OVER (PARTITION BY agent_id ORDER BY stretch) - change"
    return (
        deltas.selectExpr("*", f"{running_sum} AS load")
        .groupBy("agent_id", "stretch")
        .agg(
            F.expr("sum(change) AS change"),
            F.expr(
                "max(struct(load, -moment AS earliness)) FILTER (WHERE is_start) AS peak"
            ),
        )
        .selectExpr(
            "agent_id",
            "stretch",
            f"peak.load + {bucket_offset} AS load",
            "peak.earliness",
        )
        .filter("load IS NOT NULL")
        .groupBy(
            "agent_id",
            F.expr(
                f"{to_utc_date('timestamp_micros(stretch)')} AS conversation_startdate"
            ),
        )
        .agg(
            F.expr("max(load) AS peak_open"),
            F.expr(
                "timestamp_micros(-max(struct(load, earliness)).earliness) AS peak_at"
            ),
        )
    )
