"""Change data feed operators for transcript rows with ``_change_type`` and ``_commit_version``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.operators.versions import get_current_rows

NO_VERSION = -1

# Each change row's contribution to the table's row count.
CHANGE_WEIGHT = """CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1
                        WHEN _change_type IN ('delete', 'update_preimage') THEN -1 END"""

_COUNT_EXPRS = (
    "count(*) AS change_rows",
    "count_if(_change_type = 'insert') AS inserts",
)


def get_max_version(df: DataFrame, column: str) -> int:
    """Return the maximum version in a column, or -1 if there are no rows."""
    return df.selectExpr(f"coalesce(max({column}), {NO_VERSION})").collect()[0][0]


def filter_version_range(
    changes: DataFrame, after_version: int, end_version: int
) -> DataFrame:
    """Filter to ``(after_version, end_version]``, so adjacent ranges have no overlaps or gaps."""
    return changes.filter(
        f"_commit_version > {after_version:d} AND _commit_version <= {end_version:d}"
    )


def inserts(changes: DataFrame) -> DataFrame:
    """Return inserted rows, excluding updates and deletes."""
    return changes.filter("_change_type = 'insert'")


def count_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Count ``change_rows`` and ``inserts``, optionally grouped by ``keys``."""
    return changes.groupBy(*keys).agg(*map(F.expr, _COUNT_EXPRS))


def get_pending_commits(
    changes: DataFrame, history: DataFrame, baseline: int
) -> DataFrame:
    """Return each commit in ``history`` after ``baseline``, with its change and insert counts."""
    pending = history.filter(f"commit_version > {baseline:d}")
    counts = count_changes(
        changes.filter(f"_commit_version > {baseline:d}"), "_commit_version"
    )
    # The unpartitioned windows process only one row per pending commit.
    return pending.join(
        counts, F.expr("commit_version = _commit_version"), "left"
    ).selectExpr(
        "commit_version",
        "committed_at",
        "coalesce(change_rows, 0) AS change_rows",
        "coalesce(inserts, 0) AS inserts",
        "sum(coalesce(inserts, 0)) OVER (ORDER BY commit_version) AS inserts_so_far",
        "lead(commit_version) OVER (ORDER BY commit_version) IS NULL AS is_latest",
    )


def compute_net_changes(changes: DataFrame, baseline: int = NO_VERSION) -> DataFrame:
    """Reduce the change feed to one net change per id.

    Uses each id's latest commit, treating all commits up to ``baseline`` as one. The result is a
    delete if that commit only deletes the id, and otherwise the current row among its upserts.
    """
    effective_changes = changes.filter(
        "_change_type IN ('insert', 'update_postimage', 'delete')"
    )
    effective_version = f"greatest(_commit_version, {baseline:d})"
    return get_current_rows(
        effective_changes, "id", first=[effective_version, "_change_type <> 'delete'"]
    )


def table_as_of(
    snapshot: DataFrame, changes: DataFrame, baseline: int, version: int
) -> DataFrame:
    """Apply changes to the ``baseline`` snapshot and return one row per id present at ``version``."""
    baseline_rows = snapshot.withColumn("_change_type", F.lit("insert"))
    new_changes = filter_version_range(changes, baseline, version).select(
        *baseline_rows.columns
    )
    net_changes = compute_net_changes(baseline_rows.unionByName(new_changes), baseline)
    return net_changes.filter("_change_type <> 'delete'").drop("_change_type")
