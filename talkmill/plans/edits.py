"""Row-level table updates that rewrite only the affected partitions."""

from collections import Counter
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.text import quote_identifier
from talkmill.sources.scratch import cached, materialize
from talkmill.sources.tables import Table, get_partition_segment

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the rows that match ``keys`` on all its columns, using a null-safe join."""
    aliased_keys = keys.toDF(*(f"_key_{i}" for i in range(len(keys.columns))))
    conditions = (
        f"{quote_identifier(column)} <=> _key_{i}"
        for i, column in enumerate(keys.columns)
    )
    return rows.join(aliased_keys, F.expr(" AND ".join(conditions)), how)


def exclude_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of :func:`filter_by_keys`."""
    return filter_by_keys(rows, keys, "left_anti")


def find_keys_and_partitions(
    table: Table, keys: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the ``keys`` found in the table and the partitions containing them, in one scan.

    The matched keys are materialized so that Spark has accurate size statistics. If few match,
    Spark can broadcast them instead of shuffling full rows, however many keys were requested.
    """
    key_columns = [quote_identifier(column) for column in keys.columns]
    key_partitions = (
        filter_by_keys(table.read(), keys)
        .select(*key_columns, *table.partition_columns)
        .distinct()
    )
    matched = materialize(key_partitions, "found-keys")
    return matched.select(*key_columns), table.partitions_holding(matched)


def replace_rows_by_key(
    table: Table,
    keys: DataFrame,
    replacement: DataFrame | None = None,
    *,
    touched: Sequence[str] | None = None,
    **properties: Any,
) -> None:
    """Delete all rows matching ``keys`` and insert ``replacement`` in a single commit.

    Matching rows are located by scanning only the key columns, and ``keys`` is read twice. If all
    affected partitions are already known, pass them as ``touched`` to skip that scan.
    """
    if touched is None:
        touched = table.partitions_holding(filter_by_keys(table.read(), keys))
    if not touched and replacement is None and not properties:
        table.register()
        return
    rows = exclude_keys(table.read(touched), keys)
    if replacement is not None:
        rows = rows.unionByName(replacement, allowMissingColumns=True)
    table.rewrite(touched, rows, **properties)


def upsert(
    table: Table, rows: DataFrame, merge: MergeFunction, **properties: Any
) -> None:
    """Upsert rows, unique by key, into a table whose partition value is derived from that key.

    ``merge`` receives the existing rows of the affected partitions and the incoming rows, and
    returns the new contents of those partitions.
    """
    if not table.last_commit.partitions:
        table.append(_rebalance_partitions(table, rows), **properties)
        return
    with cached(rows):
        affected_partitions = table.partitions_beside(rows)
        existing = table.read(affected_partitions).drop(*table.partition_columns)
        table.rewrite(
            affected_partitions,
            _rebalance_partitions(table, merge(existing, rows)),
            **properties,
        )


def make_last_write_wins_merge(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function in which incoming rows replace existing rows with the same key."""
    return lambda existing, rows: exclude_keys(
        existing, rows.select(*keys)
    ).unionByName(rows)


def compact(table: Table, threshold_bytes: int = 1 << 30) -> None:
    """Compact small partitions from successive loads that share a partition value into larger files."""
    if not table.split:
        raise ValueError(
            f"The partitions of {table.name} are its versions, and must stay apart"
        )
    small_partitions = [
        p for p in table.last_commit.partitions if table.size_of(p) < threshold_bytes
    ]
    segment_counts = Counter(map(get_partition_segment, small_partitions))
    if to_compact := [
        p for p in small_partitions if segment_counts[get_partition_segment(p)] > 1
    ]:
        table.rewrite(to_compact, _rebalance_partitions(table, table.read(to_compact)))


def _rebalance_partitions(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance rows by the table's partition and sort columns, letting AQE even out the sizes."""
    column, expression, order = table.split
    return rows.withColumn(column, F.expr(expression)).hint("rebalance", column, *order)
