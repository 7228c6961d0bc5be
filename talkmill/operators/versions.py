"""Deduplicate an append-only table to the current version of each record.

Rows are ranked by ``versionnumber``, then ``_ingested_at``, then the other columns in schema
order, descending with nulls last. This is a total ordering, so the result is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.text import quote_identifier
from talkmill.sources.scratch import materialize

RECENCY_COLUMNS = ("versionnumber", "_ingested_at")


def get_current_rows(df: DataFrame, *keys: str, first: Sequence[str] = ()) -> DataFrame:
    """Return the current row per key, ranking by the ``first`` expressions (descending) before recency."""
    tie_breakers = (
        quote_identifier(column)
        for column in df.columns
        if column not in (*keys, *RECENCY_COLUMNS)
    )
    return _get_top_row_per_key(df, keys, [*first, *RECENCY_COLUMNS, *tie_breakers])


def get_current_values(df: DataFrame, *columns: str, key: str = "id") -> DataFrame:
    """Return selected columns from each key's current row, avoiding a shuffle of full rows.

    The other columns are only needed as tie-breakers when a key's latest rows conflict on
    ``columns``. One aggregation over the selected columns resolves all other keys, and full rows
    are read only for conflicting keys. Usually there are none, so Spark optimizes that scan away.
    """
    selected_columns = [*RECENCY_COLUMNS, *columns]
    # xxhash64 skips nulls, so also hash the JSON to capture which columns are null.
    digest = F.xxhash64(*columns, F.to_json(F.struct(*columns)))
    max_digest_row = F.max(F.struct(*RECENCY_COLUMNS, "_digest", *columns))
    min_digest_row = F.max(F.struct(*RECENCY_COLUMNS, F.expr("~_digest AS _inverted")))
    has_conflict = max_digest_row["_digest"] != F.bitwise_not(
        min_digest_row["_inverted"]
    )
    values = (max_digest_row[name].alias(name) for name in selected_columns)
    grouped = df.withColumn("_digest", digest).groupBy(key)
    latest = materialize(
        grouped.agg(*values, has_conflict.alias("_contested")), "latest"
    )
    # Materialize so that Spark knows how small this side is before planning a shuffle of full rows.
    conflicting_keys = materialize(
        latest.filter("_contested").selectExpr(f"{key} AS _key"), "contested"
    )
    resolved = get_current_rows(
        df.join(conflicting_keys, F.expr(f"{key} <=> _key"), "left_semi"), key
    )
    return (
        latest.filter("NOT _contested")
        .drop("_contested")
        .union(resolved.select(key, *selected_columns))
    )


def _get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Spark applies the rank filter before and after the shuffle, so even a heavily duplicated
    # key shuffles only one row per input partition.
    order_by = ", ".join(f"{expression} DESC NULLS LAST" for expression in order)
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quote_identifier, keys))} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank_expr} AS _rank").filter("_rank = 1").drop("_rank")
