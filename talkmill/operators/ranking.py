"""Row numbering, top-N and percentiles that avoid shuffling a whole table or group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkmill.sources.scratch import materialize


def number_rows(
    rows: DataFrame,
    order: Sequence[Column],
    name: str,
    within: Sequence[str] = (),
    slices: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers in the given order, globally or per ``within`` group.

    Rows are range partitioned, numbered within each partition, and offset by the row counts of
    the preceding partitions. The partitions are materialized first because range boundaries are
    sampled, so recomputing them could change the numbering. ``slices`` is the number of range
    partitions and defaults to ``spark.sql.shuffle.partitions``.

    If group counts are already known, pass them as ``sizes``: the ``within`` columns and a
    ``size`` column, with one or more rows per group. Only groups larger than an average partition
    are then range partitioned, and the rest use a single window. ``sizes`` affects only how the
    work is distributed, never the row numbers.
    """
    slices = slices or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if sizes is None:
        return _number_in_slices(rows, order, name, within, slices)
    # Safe to broadcast: there are always fewer skewed groups than range partitions.
    skewed_groups = F.broadcast(
        materialize(_find_skewed_groups(sizes, within, slices), "large-groups")
    )
    is_skewed = F.struct(*within) == F.col("_group")
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    unskewed_rows = rows.join(skewed_groups, is_skewed, "left_anti").withColumn(
        name, row_number.cast("bigint")
    )
    # Usually no group is skewed, so Spark optimizes this scan away.
    skewed_rows = _number_in_slices(
        rows.join(skewed_groups, is_skewed, "left_semi"), order, name, within, slices
    )
    return unskewed_rows.unionByName(skewed_rows)


def _find_skewed_groups(
    sizes: DataFrame, within: Sequence[str], slices: int
) -> DataFrame:
    """Return each ``_group`` with more rows than an average range partition."""
    avg_partition_size = sizes.select(F.sum("size") / slices).scalar()
    group_sizes = sizes.groupBy(*within).agg(F.expr("sum(size) AS size"))
    return group_sizes.filter(F.col("size") > avg_partition_size).select(
        F.struct(*within).alias("_group")
    )


def _number_in_slices(
    rows: DataFrame,
    order: Sequence[Column],
    name: str,
    within: Sequence[str],
    slices: int,
) -> DataFrame:
    # Break ties by input partition id so that identical rows can span multiple range partitions.
    # They compress to almost nothing, so set the partition count explicitly, not by byte size.
    partitioned = materialize(
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(slices, *within, *order, "_origin")
        .sortWithinPartitions(*within, *order)
        .selectExpr(
            "* EXCEPT (_origin)",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        ),
        "slices",
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_slice")
    ) - F.col("_size")
    join_key = F.struct(*within, "_slice")
    offsets = (
        partitioned.groupBy(*within, "_slice")
        .agg(F.expr("count(*) AS _size"), F.expr("min(_row) AS _first"))
        .select(
            join_key.alias("_run"),
            (preceding_count - F.col("_first") + 1).alias("_shift"),
        )
    )
    if not within:
        offsets = F.broadcast(offsets)  # One row per shuffle partition.
    joined = partitioned.withColumn("_run", join_key).join(offsets, "_run")
    numbered = joined.withColumn(name, F.expr("_row + _shift"))
    return numbered.drop("_run", "_slice", "_row", "_shift")


def top_n_per_group(
    rows: DataFrame, key: str, order: Sequence[Column | str], size: int
) -> DataFrame:
    """Return the top ``size`` rows per group, with their rank in ``place``.

    Spark applies the limit within each input partition before the shuffle, for sizes up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("place", rank).filter(f"place <= {size:d}")


def build_histogram(rows: DataFrame, key: str, value_column: str) -> DataFrame:
    """Count ``occurrences`` per key and value, with running and total counts for :func:`percentile`.

    Values are aggregated before sorting, so each key's task processes only its distinct values.
    This works well for discrete values such as whole seconds and counts.
    """
    value_counts = rows.groupBy(key, value_column).agg(
        F.expr("count(*) AS occurrences")
    )
    return value_counts.selectExpr(
        "*",
        f"sum(occurrences) OVER (PARTITION BY {key} ORDER BY {value_column}) AS _reached",
        f"sum(occurrences) OVER (PARTITION BY {key}) AS _all",
    )


def percentile(value_column: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile over :func:`build_histogram` output."""
    return F.expr(
        f"min({value_column}) FILTER (WHERE _reached * 100 >= _all * {percent:d})"
    )
