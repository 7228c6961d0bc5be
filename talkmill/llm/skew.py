"""Aggregations, joins and prefix sums that stay balanced under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    salt_by: str,
    **aggregations: tuple[str, str],
) -> DataFrame:
    """Add group aggregates to each row, each given as ``min``, ``max`` or ``sum`` and an expression.

    Each group is salted on ``salt_by`` into as many buckets as there are shuffle partitions. Only
    one partial aggregate per bucket is merged in a single task, and the results are joined back
    on key and salt. Group keys must not be null, and ``df`` is read twice.
    """
    salted = _with_salt(df, salt_by)
    partial_aggs = salted.groupBy(*group_keys, "_salt").agg(
        *(
            F.expr(f"{agg_func}({expr}) AS {name}")
            for name, (agg_func, expr) in aggregations.items()
        )
    )
    group_window = Window.partitionBy(*group_keys)
    group_totals = partial_aggs.withColumns(
        {
            name: F.expr(f"{agg_func}({name})").over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted.join(group_totals, [*group_keys, "_salt"]).drop("_salt")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left join a lookup with one row per key, replicating each row only to the salts its key uses."""
    salted = _with_salt(df, salt_by)
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "_salt"], "left").drop("_salt")


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows, sorted by ``block``, ``order_by``.

    Prefix sums are computed per block and offset by the totals of earlier blocks, so no task has
    to process a whole group. Group keys and ``block`` must not be null, and ``df`` is read twice.
    """
    with_blocks = df.withColumns({"_block": block, "_value": value})
    block_window = Window.partitionBy(*group_keys).orderBy("_block")
    offsets = (
        with_blocks.groupBy(*group_keys, "_block")
        .agg(F.sum("_value").alias("_value"))
        .select(
            *group_keys, "_block", _exclusive_prefix_sum(block_window).alias("_offset")
        )
    )
    row_window = Window.partitionBy(*group_keys, "_block").orderBy(*order_by)
    return (
        with_blocks.join(offsets, [*group_keys, "_block"])
        .withColumn(output_col, F.col("_offset") + _exclusive_prefix_sum(row_window))
        .drop("_block", "_value", "_offset")
    )


def _exclusive_prefix_sum(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("_value").over(cumulative_window) - F.col("_value")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )
