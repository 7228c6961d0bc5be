"""Prevent repeated evaluation of expensive column expressions."""

from pyspark.sql import DataFrame


def with_pushdown_barrier(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column through a generator to block predicate pushdown.

    Spark inlines a regular column's expression into every filter on it, which would parse each
    document several times. Filters on a generator's output are not pushed down.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")
