"""Tables maintained incrementally from a stream of transcript, change or user rows.

Each function starts a stream into ``target.name``; see :func:`start_stream` for ``interval``.
Transcripts can arrive weeks late, so none of the streams has a watermark: results are exact
regardless of arrival order. State is stored in tables, and each batch reads only the monthly
partitions it affects. Only the window counts use Spark's state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.text import quote_identifier
from talkmill.functions.times import (
    DEFAULT_HOUR_OFFSET,
    to_partition_month,
    to_utc_date,
)
from talkmill.operators.changes import inserts
from talkmill.operators.gold import build_gold_messages
from talkmill.operators.messages import USER_ROLE, explode_messages
from talkmill.operators.transcripts import START, described
from talkmill.operators.versions import get_current_rows
from talkmill.plans.edits import (
    make_last_write_wins_merge,
    upsert,
    filter_by_keys,
    exclude_keys,
)
from talkmill.plans.gold import BY_START_MONTH, DEFAULT_TABLE, GoldTable
from talkmill.sources.scratch import cached
from talkmill.sources.silver import DELIVERY_COLUMNS
from talkmill.sources.tables import PartitionSpec, Table
from talkmill.streaming.sink import (
    LiveTable,
    BatchProgress,
    is_batch_committed,
    start_stream,
)

RECORD_DIGEST_COLUMN = "_record_digest"

_SUMMARY_GROUP = ("conversation_startdate", "agent_name", "channel")
_SUMMARY_COUNTS = ("conversations", "messages", "users")
_MEMBER_KEY = (*_SUMMARY_GROUP, "is_user", "member", "block")


def append_gold(
    changes: DataFrame,
    users: DataFrame,
    target: str,
    checkpoint: str,
    name: str = DEFAULT_TABLE,
    hour_offset: int = DEFAULT_HOUR_OFFSET,
    interval: str | None = None,
) -> LiveTable:
    """Append the messages from a change feed's inserts to gold, enriched with user names."""
    gold = GoldTable(changes.sparkSession, target, name)
    if "baseline" in gold.properties:
        raise ValueError(
            f"{gold.name} is kept by batch loads, whose rows a stream would repeat"
        )

    def write_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        gold.append(build_gold_messages(batch_df, users, hour_offset), **progress)

    return start_stream(inserts(changes), gold, checkpoint, write_batch, interval)


def upsert_users(
    users: DataFrame,
    target: str,
    checkpoint: str,
    name: str = "current_users",
    buckets: int = 256,
    interval: str | None = None,
) -> LiveTable:
    """Upsert the latest row per user, rewriting only the hash buckets that contain changed users.

    Existing and incoming rows are ranked together, so a late stale row never replaces a newer one.
    """
    by_bucket = PartitionSpec("id_bucket", f"pmod(xxhash64(id), {buckets:d})")
    table = Table(users.sparkSession, target, name, by_bucket)

    def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return get_current_rows(
            existing.unionByName(incoming, allowMissingColumns=True), "id"
        )

    def write_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        with cached(get_current_rows(batch_df, "id")) as updates:
            if table.exists:
                candidates = table.read(table.partitions_beside(updates)).drop(
                    *table.partition_columns
                )
                existing = filter_by_keys(candidates, updates.select("id"))
                latest = merge_latest(existing, updates)
                aligned_existing = latest.limit(0).unionByName(
                    existing, allowMissingColumns=True
                )
                updates = exclude_keys(latest, aligned_existing)
            upsert(table, updates, merge_latest, **progress)

    return start_stream(users, table, checkpoint, write_batch, interval)


def deduplicate_records(
    transcripts: DataFrame,
    target: str,
    checkpoint: str,
    name: str = "distinct_transcripts",
    interval: str | None = None,
) -> LiveTable:
    """Append each distinct record once, ignoring ingestion metadata when comparing records.

    Each record is stored with its SHA-256 digest for deduplication across batches. Duplicates
    within a batch are reduced map-side before the shuffle.
    """
    by_month = PartitionSpec("start_month", to_partition_month(to_utc_date(START)))
    table = Table(transcripts.sparkSession, target, name, by_month)
    data_columns = (
        quote_identifier(column)
        for column in transcripts.columns
        if column not in DELIVERY_COLUMNS
    )
    # JSON preserves column boundaries and null vs. empty; the options keep timestamp precision.
    json_options = (
        "map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    )
    digest = F.expr(
        f"unhex(sha2(to_json(struct({', '.join(data_columns)}), {json_options}), 256))"
    )

    def write_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        with cached(
            batch_df.withColumn(RECORD_DIGEST_COLUMN, digest).dropDuplicates(
                [RECORD_DIGEST_COLUMN]
            )
        ) as new_rows:
            if table.exists:
                existing = table.read(table.partitions_beside(new_rows)).select(
                    RECORD_DIGEST_COLUMN
                )
                new_rows = exclude_keys(
                    new_rows,
                    filter_by_keys(existing, new_rows.select(RECORD_DIGEST_COLUMN)),
                )
            table.append(new_rows, **progress)

    return start_stream(transcripts, table, checkpoint, write_batch, interval)


def maintain_summary(
    transcripts: DataFrame,
    target: str,
    checkpoint: str,
    name: str = "live_summary",
    interval: str | None = None,
) -> LiveTable:
    """Maintain exact counts of conversations, messages and users per day, agent and channel.

    Distinct counts are not additive, so ``<name>_members`` tracks what each group has already
    counted and a batch adds only new entries. Each table commits a batch exactly once.
    """
    summary_table = Table(transcripts.sparkSession, target, name, BY_START_MONTH)
    members_table = Table(
        transcripts.sparkSession, target, f"{name}_members", BY_START_MONTH
    )

    def merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        sums = (F.sum(column).alias(column) for column in _SUMMARY_COUNTS)
        return existing.unionByName(incoming).groupBy(*_SUMMARY_GROUP).agg(*sums)

    def write_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        if not is_batch_committed(members_table, progress):
            with cached(_build_member_bitmaps(batch_df)) as members:
                members_table.append(
                    _filter_uncounted_members(members, members_table), **progress
                )
        commit = members_table.last_commit
        new_members = members_table.read(commit.partitions_after(commit.number - 1))
        upsert(summary_table, _count_members(new_members), merge_counts, **progress)

    return start_stream(transcripts, summary_table, checkpoint, write_batch, interval)


def count_message_windows(
    transcripts: DataFrame,
    target: str,
    checkpoint: str,
    name: str = "message_windows",
    length: str = "1 hour",
    slide: str = "15 minutes",
    interval: str | None = None,
) -> LiveTable:
    """Count total and user messages per channel in sliding event-time windows."""
    counts = (
        explode_messages(transcripts, "channel", "role", "second")
        .groupBy(F.window(F.timestamp_seconds("second"), length, slide), "channel")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr(f"count_if(role = {USER_ROLE}) AS user_messages"),
        )
        .selectExpr(
            "window.start AS window_start", "channel", "messages", "user_messages"
        )
    )
    by_month = PartitionSpec(
        "window_month",
        to_partition_month(to_utc_date("window_start")),
        ("window_start",),
    )
    table = Table(transcripts.sparkSession, target, name, by_month)

    def write_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        upsert(
            table,
            batch_df,
            make_last_write_wins_merge(["window_start", "channel"]),
            **progress,
        )

    return start_stream(
        counts, table, checkpoint, write_batch, interval, output_mode="update"
    )


def _build_member_bitmaps(transcripts: DataFrame) -> DataFrame:
    """Build a ``marks`` bitmap for each member (conversation or user) of each summary group.

    Bit 0 represents the member itself, and bit n + 1 a conversation's message at position n. Each
    row holds one 64-bit ``block``, so long conversations span multiple rows.
    """
    marks_expr = """stack(3, false, id, 0, false, id, position + 1, true, directory_id, 0)
        AS (is_user, member, mark)"""
    return (
        explode_messages(described(transcripts), "channel", "directory_id")
        .selectExpr(*_SUMMARY_GROUP, marks_expr)
        .filter("member IS NOT NULL")
        .withColumn("block", F.expr("mark DIV 64"))
        .groupBy(*_MEMBER_KEY)
        .agg(F.expr("bit_or(shiftleft(1L, mark % 64)) AS marks"))
    )


def _filter_uncounted_members(members: DataFrame, members_table: Table) -> DataFrame:
    if not members_table.exists:
        return members
    candidates = members_table.read(members_table.partitions_beside(members))
    existing = filter_by_keys(candidates, members.select(*_MEMBER_KEY)).selectExpr(
        *_MEMBER_KEY, "marks AS known"
    )
    return (
        members.unionByName(existing, allowMissingColumns=True)
        .groupBy(*_MEMBER_KEY)
        .agg(F.expr("bit_or(marks) & ~coalesce(bit_or(known), 0) AS marks"))
        .filter("marks <> 0")
    )


def _count_members(members: DataFrame) -> DataFrame:
    is_new = "block = 0 AND marks & 1 = 1"
    return members.groupBy(*_SUMMARY_GROUP).agg(
        F.expr(f"count_if({is_new} AND NOT is_user) AS conversations"),
        F.expr(f"sum(bit_count(marks)) - count_if({is_new}) AS messages"),
        F.expr("count_if(is_user) AS users"),
    )
