"""Data quality checks on silver tables after ingestion."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.text import is_blank, quote_literal, quote_identifier
from talkmill.functions.times import to_utc_date
from talkmill.operators.messages import with_activities
from talkmill.operators.ranking import build_histogram, percentile, top_n_per_group
from talkmill.operators.transcripts import START
from talkmill.sources.silver import DELIVERY_COLUMNS


def compute_table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row, distinct ID and source file counts and its last ingestion time."""
    return _union_per_table(
        tables,
        lambda df: df.selectExpr(
            "count(*) AS row_count",
            "count(DISTINCT id) AS distinct_ids",
            "count(DISTINCT _source_file) AS source_files",
            "max(_ingested_at) AS last_ingested_at",
        ),
    )


def get_latest_rows(tables: Mapping[str, DataFrame], limit: int = 10) -> DataFrame:
    """Return the most recently ingested rows of each table, with their lineage columns."""
    output_cols = ("id", "_ingested_at", "_source_file")
    sort_cols = [F.desc("_ingested_at"), "id", "_source_file"]
    latest_df = _union_per_table(
        tables, lambda df: df.select(*output_cols).orderBy(*sort_cols).limit(limit)
    )
    return top_n_per_group(latest_df, "table_name", sort_cols, limit).select(
        "table_name", "place", *output_cols
    )


def profile_files(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct IDs and null values per source file, ignoring lineage columns."""

    def profile_table(df: DataFrame) -> DataFrame:
        data_cols = [column for column in df.columns if column not in DELIVERY_COLUMNS]
        null_flags = ", ".join(
            f"{quote_identifier(column)} IS NULL" for column in data_cols
        )
        return df.groupBy("_source_file").agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT id) AS distinct_ids"),
            F.expr(
                f"sum(size(array_remove(array({null_flags}), false))) AS null_values"
            ),
        )

    return _union_per_table(tables, profile_table)


def compute_arrival_lags(
    transcripts: DataFrame, late_after_seconds: int = 172_800
) -> DataFrame:
    """Summarize the lag in seconds from conversation start to first ingestion, per start date."""
    lag_micros = f"unix_micros(min(_ingested_at)) - unix_micros(min({START}))"
    lags_df = transcripts.groupBy("id").agg(
        F.expr(f"{to_utc_date(f'min({START})')} AS conversation_startdate"),
        F.expr(f"unix_seconds(timestamp_micros({lag_micros})) AS lag"),
    )
    late_count = (
        f"sum(IF(lag > {late_after_seconds:d}, occurrences, 0)) AS late_conversations"
    )
    return (
        build_histogram(
            lags_df.filter("lag IS NOT NULL"), "conversation_startdate", "lag"
        )
        .groupBy("conversation_startdate")
        .agg(
            F.expr("sum(occurrences) AS conversations"),
            percentile("lag", 50).alias("median_lag"),
            percentile("lag", 95).alias("p95_lag"),
            F.expr("max(lag) AS max_lag"),
            F.expr(late_count),
        )
    )


def find_transcripts_without_messages(transcripts: DataFrame) -> DataFrame:
    """Return transcripts that produce no gold rows, with all their columns and a ``reason``."""
    reason = f"""CASE
        WHEN array_contains(activities.type, 'message') THEN NULL
        WHEN {is_blank("content")} THEN 'no_content'
        WHEN NOT readable THEN 'unreadable'
        WHEN coalesce(array_size(activities), 0) = 0 THEN 'no_activities'
        ELSE 'no_messages' END"""
    classified_df = with_activities(transcripts).withColumn("reason", F.expr(reason))
    return classified_df.filter("reason IS NOT NULL").drop("readable", "activities")


def extract_time_values(records: DataFrame) -> DataFrame:
    """Unpivot timestamp and date columns, including nulls, to inspect how a format parsed them.

    Dates are converted to timestamps at midnight UTC.
    """
    timestamp_templates = {
        "timestamp": "{}",
        "date": "timestamp_seconds(unix_date({}) * 86400L)",
    }
    structs = (
        f"struct({quote_literal(name)}, {timestamp_templates[dtype].format(quote_identifier(name))})"
        for name, dtype in records.dtypes
        if dtype in timestamp_templates and name != "_ingested_at"
    )
    struct_type = "struct<attribute_name: string, time_value: timestamp>"
    values = ", ".join(f"CAST({value} AS {struct_type})" for value in structs)
    return records.selectExpr(
        "_source_file AS source_file",
        "id AS id",
        f"inline(CAST(array({values}) AS array<{struct_type}>))",
    )


def _union_per_table(
    tables: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    result_dfs = (
        transform(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, result_dfs)
