"""Forecast daily conversation volume per agent."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.reports.traffic import compute_daily_volumes

HALF_LIFE_DAYS = 14

# Spike threshold, in Poisson standard deviations above the weekday median.
_SPIKE_DEVIATIONS = 4

# Daily volume at which an agent's own weekly seasonality and the pooled one have equal weight.
_POOLING_VOLUME = 10


def forecast_volumes(
    conversations: DataFrame, first_date: date, last_date: date, days_ahead: int = 14
) -> DataFrame:
    """Forecast daily conversations per agent from the history in an inclusive date range.

    The forecast is the agent's recent level times a weekday factor. Spikes are replaced by the
    weekday median, and seasonality for low-volume agents is shrunk toward the pooled estimate.
    After the initial aggregation, all steps operate on one row per agent and day.
    """
    history_days = (last_date - first_date).days + 1
    start_date_expr = f"DATE '{first_date.isoformat()}'"
    volumes = compute_daily_volumes(
        conversations.filter(
            F.col("conversation_startdate").between(first_date, last_date)
        )
    )
    entry_expr = (
        f"struct(datediff(conversation_startdate, {start_date_expr}), conversations)"
    )
    calendar = (
        volumes.groupBy("agent_id")
        .agg(F.expr(f"map_from_entries(collect_list({entry_expr})) AS by_day"))
        .selectExpr(
            "*", f"explode(sequence(0, {history_days + days_ahead - 1:d})) AS day"
        )
        .selectExpr(
            "agent_id",
            "day",
            "day % 7 AS weekday",
            f"IF(day < {history_days}, coalesce(try_element_at(by_day, day), 0), NULL) AS actual",
        )
    )
    agent_window = "(PARTITION BY agent_id)"
    agent_weekday_window = "(PARTITION BY agent_id, weekday)"
    column_exprs = {
        "usual": f"median(actual) OVER {agent_weekday_window}",
        "calm": f"IF(actual > usual + {_SPIKE_DEVIATIONS} * sqrt(usual + 1), usual, actual)",
        "pooled": "avg(calm) OVER (PARTITION BY weekday)",
        "rhythm": f"avg(calm) OVER {agent_weekday_window}"
        f" + {_POOLING_VOLUME} * try_divide(pooled, avg(pooled) OVER {agent_window})",
        "weight": f"IF(day < {history_days}, power(0.5, ({history_days} - day) / {HALF_LIFE_DAYS}), 0)",
        "level": f"try_divide(sum(weight * calm) OVER {agent_window}, sum(weight * rhythm) OVER {agent_window})",
        "forecast": f"coalesce(level * rhythm, avg(calm) OVER {agent_window})",
    }
    for name, expression in column_exprs.items():
        calendar = calendar.selectExpr("*", f"{expression} AS {name}")
    return calendar.filter(f"day >= {history_days}").selectExpr(
        "agent_id", f"date_add({start_date_expr}, day) AS forecast_date", "forecast"
    )
