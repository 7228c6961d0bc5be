"""Reporting star schema: one fact row per message, and dimensions with stable surrogate keys.

Facts store no agent or user names, so a rename only updates a dimension. Each run commits the
dimensions, then the facts, then its checkpoint. This order preserves referential integrity and
makes it safe to retry a run that failed at any point.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmill.functions.times import to_utc_date
from talkmill.operators.changes import inserts
from talkmill.operators.joins import join_dimension
from talkmill.operators.messages import explode_messages, with_activities
from talkmill.operators.ranking import number_rows
from talkmill.operators.transcripts import AGENT_ID, AGENT_NAME, START
from talkmill.operators.users import DIRECTORY_ID, deduplicate_by_directory_id
from talkmill.operators.versions import RECENCY_COLUMNS, get_current_values
from talkmill.plans.baselines import build_baseline_properties
from talkmill.plans.edits import replace_rows_by_key, filter_by_keys
from talkmill.plans.gold import BY_START_MONTH
from talkmill.session import run_concurrently
from talkmill.sources.scratch import materialize
from talkmill.sources.silver import Silver, open_silver
from talkmill.sources.tables import Table

# Surrogate key of the unknown (null) member, present in every dimension.
UNKNOWN_KEY = 0

_MESSAGE_FIELDS = ("role", "channel", "directory_id")
_FACT_COLUMNS = ("id", "message_index", "conversation_startdate", "from_role")


class Dimension(Table):
    """The ``<subject>_dimension`` table: one row per ``member``, keyed by ``<subject>_key``."""

    def __init__(self, spark: SparkSession, namespace: str, subject: str, member: str):
        super().__init__(spark, namespace, f"{subject}_dimension")
        self.key, self.member = f"{subject}_key", member

    def update(
        self, incoming: DataFrame | None, attributes: DataFrame | None = None
    ) -> None:
        """Assign surrogate keys to new ``incoming`` members and refresh all ``attributes``.

        Skips the commit if no row was added or changed.
        """
        members = self._members()
        last_key = self.properties.get("last_key", UNKNOWN_KEY)
        new_count = 0
        if incoming is not None:
            # Avoid an anti join: Spark would push it below the distinct, where the keys are skewed.
            joined = (
                incoming.select(self.member)
                .dropna()
                .distinct()
                .join(members, self.member, "left")
            )
            new_members = materialize(
                joined.filter(f"{self.key} IS NULL").drop(self.key), "new-members"
            )
            if new_count := new_members.count():
                numbered = number_rows(new_members, [F.col(self.member)], "place")
                members = members.union(
                    numbered.select(F.col("place") + last_key, self.member)
                )
        rows = (
            members
            if attributes is None
            else members.join(attributes, self.member, "left")
        )
        if new_count or not self.exists or not rows.subtract(self.rows()).isEmpty():
            self.overwrite(rows.hint("rebalance"), last_key=last_key + new_count)

    def keyed(self, messages: DataFrame) -> DataFrame:
        """Replace the natural key in ``messages`` with this dimension's surrogate key."""
        members = self._members().withColumnRenamed(self.member, "_member")
        matched = join_dimension(
            messages, members, self.member, "_member", spread_by="id"
        )
        return matched.drop(self.member, "_member").fillna(UNKNOWN_KEY, [self.key])

    def described(self, facts: DataFrame) -> DataFrame:
        """Join this dimension's attributes to the facts, salting the unknown key to avoid skew."""
        rows = self.rows().drop(*RECENCY_COLUMNS).withColumnRenamed(self.key, "_key")
        salted_key = (
            f"IF({self.key} = {UNKNOWN_KEY}, -1 - abs(bigint(hash(id))), {self.key})"
        )
        return facts.join(rows, F.expr(f"{salted_key} = _key"), "left").drop("_key")

    def _members(self) -> DataFrame:
        if self.exists:
            return self.read().select(self.key, self.member)
        return self.spark.sql(
            f"SELECT {UNKNOWN_KEY}L AS {self.key}, string(NULL) AS {self.member}"
        )


class Star:
    """The tables of a star schema in one namespace."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.agents = Dimension(spark, namespace, "agent", "agent_id")
        self.channels = Dimension(spark, namespace, "channel", "channel")
        self.users = Dimension(spark, namespace, "user", "directory_id")
        self.dimensions = (self.agents, self.channels, self.users)
        self.facts = Table(spark, namespace, "message_facts", BY_START_MONTH)
        # Tracks the loaded version of each transcript. Its commit stores the baseline.
        self.copies = Table(spark, namespace, "loaded_copies", BY_START_MONTH)

    def messages(self) -> DataFrame:
        """Return all facts joined to their dimension attributes."""
        rows = self.facts.rows()
        for dimension in self.dimensions:
            rows = dimension.described(rows)
        return rows.select(
            *_FACT_COLUMNS,
            *("agent_key", "agent_id", "agent_name"),
            *("channel_key", "channel"),
            *("user_key", "directory_id", "userfullname"),
        )


def load_star(spark: SparkSession, source: str | Silver, target: str) -> None:
    """Update the message facts and their agent, channel and user dimensions.

    Runs a full load the first time and after a silver reset. Later runs read the inserts since the
    baseline, and replace a conversation's facts only if the incoming version is the latest. Every
    run refreshes user names. Surrogate keys never change.
    """
    silver = open_silver(spark, source)
    star = Star(spark, target)
    user_names = deduplicate_by_directory_id(silver.users()).selectExpr(
        f"{DIRECTORY_ID} AS directory_id", "fullname AS userfullname"
    )
    checkpoint = star.copies.properties
    if checkpoint.get("source") != silver.identity:
        _run_full_load(star, silver, user_names)
    elif checkpoint["baseline"] < silver.latest_version:
        _run_incremental_load(star, silver, checkpoint["baseline"], user_names)
    else:
        star.users.update(None, user_names)
    for table in (*star.dimensions, star.facts):
        table.register()


def _run_full_load(star: Star, silver: Silver, user_names: DataFrame) -> None:
    transcripts = silver.transcripts()
    latest, _ = run_concurrently(
        star.spark,
        lambda: _parse_latest_transcripts(transcripts),
        lambda: star.agents.update(
            _select_agent_ids(transcripts), _get_latest_agent_names(transcripts)
        ),
    )
    star.facts.overwrite(_load_dimensions_and_build_facts(star, latest, user_names))
    star.copies.overwrite(
        _select_version_columns(latest),
        **build_baseline_properties(silver, silver.table_version),
    )


def _run_incremental_load(
    star: Star, silver: Silver, baseline: int, user_names: DataFrame
) -> None:
    snapshot = silver.transcripts()
    incoming = inserts(silver.changes(baseline)).select(*snapshot.columns)
    history = snapshot.union(
        inserts(silver.changes(silver.table_version)).select(*snapshot.columns)
    )
    get_candidates = partial(_get_dedup_candidates, incoming, history)
    loaded_versions = star.copies.read().select("id", *RECENCY_COLUMNS)
    loaded_names = star.agents.read().selectExpr(
        f"agent_id AS {AGENT_ID}", f"agent_name AS {AGENT_NAME}", *RECENCY_COLUMNS
    )
    latest, _ = run_concurrently(
        star.spark,
        lambda: _parse_latest_transcripts(get_candidates(loaded_versions, "id")),
        lambda: star.agents.update(
            _select_agent_ids(incoming),
            _get_latest_agent_names(get_candidates(loaded_names, AGENT_ID)),
        ),
    )
    ids = latest.select("id")
    checkpoint = build_baseline_properties(silver, silver.latest_version)
    replace_rows_by_key(
        star.facts, ids, _load_dimensions_and_build_facts(star, latest, user_names)
    )
    replace_rows_by_key(star.copies, ids, _select_version_columns(latest), **checkpoint)


def _get_dedup_candidates(
    arrived: DataFrame, history: DataFrame, held: DataFrame, key: str
) -> DataFrame:
    """Return the candidate rows for selecting the latest record per key.

    Previously loaded records are represented by the narrow placeholder rows in ``held``, with all
    other columns null. Full rows are fetched from ``history`` only when an incoming row ties on
    recency, and they outrank their placeholder. Usually there are no ties, so Spark skips the scan.
    """
    version_columns = [key, *RECENCY_COLUMNS]
    ties = materialize(
        arrived.select(*version_columns)
        .distinct()
        .intersect(held.select(*version_columns)),
        "ties",
    )
    return arrived.union(filter_by_keys(history, ties)).unionByName(
        held, allowMissingColumns=True
    )


def _parse_latest_transcripts(candidates: DataFrame) -> DataFrame:
    """Return each id's latest transcript with parsed activities, unless it is a placeholder."""
    parsed = with_activities(candidates, *_MESSAGE_FIELDS)
    flagged = parsed.withColumn("is_whole", F.expr("_commit_version IS NOT NULL"))
    latest = get_current_values(
        flagged, START, AGENT_ID, "activities", "is_whole"
    ).filter("is_whole")
    projected = latest.selectExpr(
        "id AS id",
        f"{to_utc_date(START)} AS conversation_startdate",
        f"{AGENT_ID} AS agent_id",
        "activities",
        *RECENCY_COLUMNS,
    )
    return materialize(projected, "outlines")


def _select_version_columns(transcripts: DataFrame) -> DataFrame:
    return transcripts.select("id", "conversation_startdate", *RECENCY_COLUMNS)


def _select_agent_ids(transcripts: DataFrame) -> DataFrame:
    return transcripts.selectExpr(f"{AGENT_ID} AS agent_id")


def _get_latest_agent_names(transcripts: DataFrame) -> DataFrame:
    """Return each agent's latest non-null name, with its recency columns."""
    named = transcripts.dropna(subset=[AGENT_ID, AGENT_NAME])
    return get_current_values(named, AGENT_NAME, key=AGENT_ID).selectExpr(
        f"{AGENT_ID} AS agent_id", f"{AGENT_NAME} AS agent_name", *RECENCY_COLUMNS
    )


def _load_dimensions_and_build_facts(
    star: Star, transcripts: DataFrame, user_names: DataFrame
) -> DataFrame:
    """Upsert the channel and user dimensions, and return message facts with surrogate keys."""
    messages = explode_messages(transcripts, *_MESSAGE_FIELDS).withColumnsRenamed(
        {"position": "message_index", "role": "from_role"}
    )
    run_concurrently(
        star.spark,
        partial(star.channels.update, messages),
        partial(star.users.update, messages, user_names),
    )
    for dimension in star.dimensions:
        messages = dimension.keyed(messages)
    return messages.select(
        *_FACT_COLUMNS, *(dimension.key for dimension in star.dimensions)
    )
