"""Test that salted and blockwise operations match plain windows and joins, and split hot keys."""

import pytest
from pyspark.sql import functions as F

from talkmill.llm.skew import (
    salted_left_join,
    with_group_totals,
    with_exclusive_prefix_sum,
)

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with two thirds of its rows on one key, with AQE and auto-broadcast off."""
    session = spark.newSession()
    for setting, value in {
        **NO_AQE_OR_BROADCAST_CONF,
        "spark.sql.shuffle.partitions": "16",
    }.items():
        session.conf.set(setting, value)
    return session.range(6000).selectExpr("id", "IF(id % 3 = 0, id % 500, -1) AS key")


def max_partition_size(df):
    sizes_df = df.groupBy(F.spark_partition_id()).agg(F.count(df.columns[-1]))
    return max(size for _, size in sizes_df.collect())


def assert_equal_and_balanced(actual_df, expected_df):
    assert sorted(actual_df.select(expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )
    assert max_partition_size(actual_df) < 1500


def test_group_totals(rows):
    totals_df = with_group_totals(
        rows, ["key"], "id", last=("max", "id"), size=("sum", "1")
    )
    window = "OVER (PARTITION BY key)"
    expected_df = rows.selectExpr(
        "*", f"max(id) {window} AS last", f"count(*) {window} AS size"
    )
    assert_equal_and_balanced(totals_df, expected_df)


def test_exclusive_prefix_sum(rows):
    sums_df = with_exclusive_prefix_sum(
        rows, "before", F.col("id"), ["key"], F.expr("id DIV 100"), ["id"]
    )
    expected_df = rows.selectExpr(
        "*", "sum(id) OVER (PARTITION BY key ORDER BY id) - id AS before"
    )
    assert_equal_and_balanced(sums_df, expected_df)


def test_salted_left_join(rows):
    lookup_df = rows.sparkSession.range(-1, 250).selectExpr(
        "id AS key", "id * 2 AS fact"
    )
    assert_equal_and_balanced(
        salted_left_join(rows, lookup_df, "key", "id"),
        rows.join(lookup_df, "key", "left"),
    )
