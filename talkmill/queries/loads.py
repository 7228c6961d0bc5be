"""Queries that build gold and other stored tables, change them, and return what is stored."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmill.operators.changes import (
    filter_version_range,
    get_pending_commits,
    table_as_of,
)
from talkmill.operators.gold import GOLD_COLUMNS, join_senders_as_of
from talkmill.operators.transcripts import AGENT_NAME, START, conversations
from talkmill.plans.edits import compact
from talkmill.plans.gold import (
    GoldTable,
    incremental_load,
    initial_load,
    merge_changes,
    stage_increment,
)
from talkmill.plans.publish import store_user_history
from talkmill.plans.star import Star, load_star
from talkmill.plans.summary import SUMMARY_COLUMNS, build_summary, update_summary
from talkmill.plans.upkeep import (
    archive_expired,
    erase_departed_users,
    iter_erasure_steps,
)
from talkmill.sources.folder import CHANGES, HISTORY, TRANSCRIPTS, USERS, read_table
from talkmill.sources.scratch import materialize, create_scratch_namespace
from talkmill.sources.silver import FolderSilver, Silver, UnloggedFolderSilver

FIRST_INCREMENT = datetime(2025, 4, 8, tzinfo=UTC)
LOOK_BACK_TO = datetime(2025, 4, 20, tzinfo=UTC)
RETENTION_DATE = date(2025, 4, 1)
RETENTION_DAYS = 60
NEXT_RETENTION_DATE = date(2025, 5, 1)


def gold_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after a full load: one row per message and matching user row."""
    return create_scratch_gold(spark, FolderSilver(spark, data_dir)).messages()


def gold_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message times in gold once a second full load, in UTC, has replaced the first."""
    silver = FolderSilver(spark, data_dir)
    gold = create_scratch_gold(spark, silver)
    initial_load(spark, silver, gold.namespace, hour_offset=0)
    return gold.messages().select("id", "message_index", "conversation_part_starttime")


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after a full load and then an append of the transcripts inserted since."""
    return _build_incremental_gold(spark, data_dir, None).messages()


def gold_incremental_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """A restart drill: gold's baseline and size after a full load and each of four increments.

    The second increment finds nothing new. The third is first abandoned between writing its
    rows and storing its baseline, as a lost cluster would leave it, and then run again.
    """
    gold = create_scratch_gold(spark, FolderSilver(spark, data_dir))
    states = [_build_state_row_sql(gold, 0)]
    for run, moment in enumerate(
        [FIRST_INCREMENT, FIRST_INCREMENT, LOOK_BACK_TO, None], start=1
    ):
        silver = FolderSilver(spark, data_dir, moment)
        if moment == LOOK_BACK_TO:
            stage_increment(silver, gold)
        incremental_load(spark, silver, gold.namespace)
        states.append(_build_state_row_sql(gold, run))
    columns = "run_number, baseline_version, gold_rows, conversations"
    return spark.sql(f"SELECT * FROM VALUES {', '.join(states)} AS runs ({columns})")


def gold_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Just the rows that an incremental load added, for consumers that follow gold."""
    gold = _build_incremental_gold(spark, data_dir, None)
    return gold.read(gold.last_commit.partitions_after(0)).select(*GOLD_COLUMNS)


def load_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of a full load and two increments: the baseline and added rows of each."""
    gold = _build_incremental_gold(spark, data_dir, LOOK_BACK_TO, None)
    added = (
        gold.read().groupBy(F.col(gold.commit_column).alias("commit_version")).count()
    )
    return (
        gold.history()
        .join(added, "commit_version", "left")
        .selectExpr(
            "bigint(properties.baseline) AS baseline",
            "coalesce(count, 0) AS added_rows",
        )
    )


def gold_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after a full load and then a merge of all inserts, updates and deletes since."""
    silver = UnloggedFolderSilver(spark, data_dir)
    gold = create_scratch_gold(spark, silver)
    merge_changes(spark, silver, gold.namespace)
    return gold.messages().selectExpr(
        "id",
        f"{AGENT_NAME} AS agent_name",
        "message_index",
        "text",
        "userid",
        "_commit_version",
    )


def gold_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold built from current transcripts and users only, so with each message exactly once."""
    gold = create_scratch_gold(spark, FolderSilver(spark, data_dir), deduplicate=True)
    return gold.messages().selectExpr(
        "id",
        "message_index",
        f"{AGENT_NAME} AS agent_name",
        "text",
        "conversation_part_starttime",
        "userid",
        "`from`",
    )


def gold_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and conversations per start date in gold and its archive, once old ones are moved."""
    gold = create_scratch_gold(spark, FolderSilver(spark, data_dir))
    archive = GoldTable(spark, gold.namespace, "archive")
    archive_expired(gold, archive, RETENTION_DATE, RETENTION_DAYS)
    stored = _union_gold_and_archive(gold, archive)
    return stored.groupBy("stored_in", "conversation_startdate").agg(
        F.expr("count(*) AS gold_rows"), F.expr("count(DISTINCT id) AS conversations")
    )


def gold_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation's gold rows before and after those of leavers are erased."""
    silver = FolderSilver(spark, data_dir)
    gold = create_scratch_gold(spark, silver)
    before = gold.read().groupBy("id").agg(F.expr("count(*) AS rows_before"))
    before = materialize(before, "rows-before")
    erase_departed_users(gold, silver.users())
    after = gold.read().groupBy("id").agg(F.expr("count(*) AS rows_after"))
    return before.join(after, "id", "left").fillna(0, ["rows_after"])


def gold_archive_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of gold and its archive after a merge, an erasure and another month's retention.

    As a restart drill, the erasure is abandoned once it has changed one table, and run again.
    """
    silver = UnloggedFolderSilver(spark, data_dir)
    gold = create_scratch_gold(spark, silver)
    archive = GoldTable(spark, gold.namespace, "archive")
    archive_expired(gold, archive, RETENTION_DATE, RETENTION_DAYS)
    merge_changes(spark, silver, gold.namespace)
    next(iter_erasure_steps(gold, silver.users()))
    erase_departed_users(gold, silver.users())
    archive_expired(gold, archive, NEXT_RETENTION_DATE, RETENTION_DAYS)
    shown = (
        "id",
        "_commit_version",
        "conversation_startdate",
        "message_index",
        "text",
        "userid",
    )
    return _union_gold_and_archive(gold, archive).select("stored_in", *shown)


def report_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message facts with their dimensions' values, after a first load and an increment."""
    silver = UnloggedFolderSilver(spark, data_dir)
    target = create_scratch_namespace(spark, "star")
    load_star(spark, silver, target)
    load_star(spark, silver, target)
    return Star(spark, target).messages()


def gold_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and conversations per month in gold, after two increments have been compacted."""
    gold = _build_incremental_gold(spark, data_dir, LOOK_BACK_TO, None)
    compact(gold)
    month = F.expr("trunc(conversation_startdate, 'month') AS start_month")
    sizes = F.expr("count(*) AS gold_rows"), F.expr(
        "count(DISTINCT id) AS conversations"
    )
    return gold.messages().groupBy(month).agg(*sizes)


def gold_sender_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user message with its sender's name at the time it was sent."""
    current = conversations(read_table(spark, data_dir, TRANSCRIPTS))
    return join_senders_as_of(current, read_table(spark, data_dir, USERS))


def summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily summary, built from silver and then updated from the change feed alone."""
    silver = UnloggedFolderSilver(spark, data_dir)
    target = create_scratch_namespace(spark, "summary")
    build_summary(spark, silver, target)
    return update_summary(spark, silver, target).read().select(*SUMMARY_COLUMNS)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history of each user's identity, with validity periods."""
    return store_user_history(
        read_table(spark, data_dir, USERS), create_scratch_namespace(spark, "users")
    )


def silver_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live transcripts as they stood at the last version before ``LOOK_BACK_TO``."""
    silver = FolderSilver(spark, data_dir, LOOK_BACK_TO)
    table, changes = (
        read_table(spark, data_dir, name) for name in (TRANSCRIPTS, CHANGES)
    )
    return table_as_of(
        table, changes, silver.table_version, silver.latest_version
    ).selectExpr(
        "id",
        START,
        f"{AGENT_NAME} AS agent_name",
        "versionnumber",
        "_commit_version",
        "length(content) AS content_chars",
    )


def change_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change rows between the table's own version and the last before ``LOOK_BACK_TO``."""
    silver = FolderSilver(spark, data_dir, LOOK_BACK_TO)
    changes = read_table(spark, data_dir, CHANGES)
    return filter_version_range(
        changes, silver.table_version, silver.latest_version
    ).selectExpr(
        "id",
        START,
        AGENT_NAME,
        "versionnumber",
        "length(content) AS content_chars",
        "_change_type",
        "_commit_version",
        "_commit_timestamp",
    )


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commits that await the next incremental load, with their change rows and inserts."""
    changes, history = (
        read_table(spark, data_dir, name) for name in (CHANGES, HISTORY)
    )
    return get_pending_commits(
        changes, history, FolderSilver(spark, data_dir).table_version
    )


def create_scratch_gold(
    spark: SparkSession, silver: str | Silver, deduplicate: bool = False
) -> GoldTable:
    """Run the initial load into a new scratch namespace."""
    target = create_scratch_namespace(spark, "gold")
    initial_load(spark, silver, target, deduplicate=deduplicate)
    return GoldTable(spark, target)


def _build_incremental_gold(
    spark: SparkSession, data_dir: str, *moments: datetime | None
) -> GoldTable:
    """New gold after one incremental load per moment, where none stands for the present."""
    gold = create_scratch_gold(spark, FolderSilver(spark, data_dir))
    for moment in moments:
        incremental_load(spark, FolderSilver(spark, data_dir, moment), gold.namespace)
    return gold


def _union_gold_and_archive(gold: GoldTable, archive: GoldTable) -> DataFrame:
    """The rows of both tables, with the one that each is ``stored_in``."""
    stored = gold.messages().withColumn("stored_in", F.lit("gold"))
    if archive.exists:
        stored = stored.unionByName(
            archive.messages().withColumn("stored_in", F.lit("archive"))
        )
    return stored


def _build_state_row_sql(gold: GoldTable, run: int) -> str:
    """A SQL row of what storage holds right now."""
    rows, ids = gold.read().selectExpr("count(*)", "count(DISTINCT id)").collect()[0]
    return f"({run}, {gold.properties['baseline']}L, {rows}L, {ids}L)"
