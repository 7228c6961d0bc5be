"""Incrementally maintained summary of transcript row and message counts per day and agent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmill.operators.changes import CHANGE_WEIGHT
from talkmill.operators.messages import with_messages
from talkmill.operators.transcripts import described
from talkmill.plans.baselines import build_baseline_properties, load_baseline
from talkmill.plans.edits import upsert
from talkmill.plans.gold import BY_START_MONTH
from talkmill.sources.silver import Silver, open_silver
from talkmill.sources.tables import Table

DEFAULT_TABLE = "daily_summary"
SUMMARY_COLUMNS = (
    "conversation_startdate",
    "agent_name",
    "transcript_rows",
    "messages",
)


def build_summary(
    spark: SparkSession, source: str | Silver, target: str, table: str = DEFAULT_TABLE
) -> Table:
    """Build the summary from all silver transcripts and record its baseline."""
    silver = open_silver(spark, source)
    summary = Table(spark, target, table, BY_START_MONTH)
    totals = _aggregate_weighted_totals(silver.transcripts(), weight="1")
    summary.overwrite(totals, **build_baseline_properties(silver, silver.table_version))
    return summary


def update_summary(
    spark: SparkSession, source: str | Silver, target: str, table: str = DEFAULT_TABLE
) -> Table:
    """Apply changes since the baseline, adding new rows and subtracting replaced or deleted ones.

    Reads the change feed without rescanning silver. Totals and baseline are committed atomically,
    so each source commit is counted exactly once, even across failures and retries.
    """
    silver = open_silver(spark, source)
    summary = Table(spark, target, table, BY_START_MONTH)
    baseline = load_baseline(summary, silver)
    if silver.latest_version > baseline:
        upsert(
            summary,
            _aggregate_weighted_totals(silver.changes(after=baseline), CHANGE_WEIGHT),
            lambda existing, deltas: _aggregate_totals(existing.unionByName(deltas)),
            **build_baseline_properties(silver, silver.latest_version),
        )
    return summary


def _aggregate_weighted_totals(transcripts: DataFrame, weight: str) -> DataFrame:
    weighted = (
        described(transcripts)
        .withColumn("weight", F.expr(weight))
        .dropna(subset="weight")
    )
    return _aggregate_totals(
        with_messages(weighted).selectExpr(
            "conversation_startdate",
            "agent_name",
            "weight AS transcript_rows",
            "weight * size(messages) AS messages",
        )
    )


def _aggregate_totals(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("conversation_startdate", "agent_name")
        .agg(
            F.expr("sum(transcript_rows) AS transcript_rows"),
            F.expr("sum(messages) AS messages"),
        )
        .filter("transcript_rows <> 0 OR messages <> 0")
    )
