"""Reports for browsing conversations: listings, search, reply threads and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.text import quote_literal, words
from talkmill.functions.times import DEFAULT_HOUR_OFFSET, to_local_time
from talkmill.operators.columns import with_pushdown_barrier
from talkmill.operators.messages import (
    AGENT_ROLE,
    USER_ROLE,
    explode_messages,
    with_messages,
)
from talkmill.operators.ranking import number_rows, top_n_per_group
from talkmill.operators.transcripts import described

_SAMPLE_SHARDS = 1024


def rank_transcripts_by_recency(transcripts: DataFrame) -> DataFrame:
    """Rank all transcript rows by start time, newest first, with the rank in ``place``."""
    display_columns = (
        "id",
        "conversation_starttime",
        "conversation_startdate",
        "agent_name",
        "agent_id",
    )
    order = [
        F.desc_nulls_last("conversation_starttime"),
        *map(F.asc_nulls_last, ("id", "agent_name", "agent_id")),
    ]
    metadata = described(transcripts).select(*display_columns)
    return number_rows(metadata, order, "place").select("place", *display_columns)


def rank_messages_by_recency(
    transcripts: DataFrame,
    hour_offset: int = DEFAULT_HOUR_OFFSET,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rank the messages of all transcript rows, newest first, with the rank in ``place``.

    The sort uses ``num_partitions`` range partitions, defaulting to the shuffle partition count.
    """
    messages = explode_messages(transcripts, "second", "role", "text").selectExpr(
        "id",
        "position AS message_index",
        f"{to_local_time('timestamp_seconds(second)', hour_offset)} AS conversation_part_starttime",
        "role AS from_role",
        "text",
    )
    order = [
        F.desc_nulls_last("conversation_part_starttime"),
        F.asc_nulls_last("id"),
        F.desc("message_index"),
        F.asc_nulls_last("from_role"),
        F.asc_nulls_last("text"),
    ]
    return number_rows(messages, order, "place", slices=num_partitions).select(
        "place", *messages.columns
    )


def build_conversation_texts(conversations: DataFrame) -> DataFrame:
    """Render each conversation as a single string, with one entry per non-null message text."""
    speaker_expr = f"""CASE m.role WHEN {AGENT_ROLE} THEN 'agent: ' WHEN {USER_ROLE} THEN 'user: '
                  ELSE 'other: ' END"""
    entries_expr = (
        f"array_compact(transform(messages, m -> concat({speaker_expr}, m.text)))"
    )
    return (
        with_pushdown_barrier(
            with_messages(conversations, "role", "text"), "entries", entries_expr
        )
        .filter("size(entries) > 0")
        .selectExpr(
            "id",
            "agent_id",
            "conversation_startdate",
            "bigint(size(entries)) AS messages",
            r"array_join(entries, '\n') AS transcript_text",
        )
    )


def search_messages(conversations: DataFrame, search_words: Sequence[str]) -> DataFrame:
    """Find messages containing any search word, ignoring case, with the previous and next text."""
    search_words_expr = (
        f"array({', '.join(f'lower({quote_literal(word)})' for word in search_words)})"
    )
    # Prefilter by substring to avoid tokenizing most messages. Normalize the two forms of sigma,
    # the only letter whose lowercase form depends on context.
    prefilter_expr = " OR ".join(
        f"contains(replace(lower(m.text), 'ς', 'σ'), replace(lower({quote_literal(word)}), 'ς', 'σ'))"
        for word in search_words
    )
    match_count_expr = f"size(filter({words('m.text')}, word -> array_contains({search_words_expr}, word)))"
    candidates_expr = f"""transform(messages, (m, i) -> named_struct(
        'message_index', m.position,
        'matches', IF({prefilter_expr or "false"}, {match_count_expr if search_words else 0}, 0),
        'text', m.text,
        'previous_text', get(messages, i - 1).text,
        'next_text', get(messages, i + 1).text))"""
    hits_expr = f"inline(filter({candidates_expr}, candidate -> candidate.matches > 0))"
    return with_messages(conversations, "text").selectExpr("id", hits_expr)


def build_reply_threads(conversations: DataFrame) -> DataFrame:
    """Resolve each message's parent, thread root and depth.

    The parent is the nearest earlier message whose activity id matches ``reply_to``. Links never
    cross transcripts, so they are resolved within each row in O(n log n) time.
    """
    # Sorting by id, then message index, puts each reply right after its candidate parents. Its
    # sorted position minus the number of preceding replies is the number of preceding activity ids.
    links_expr = """array_sort(filter(flatten(transform(messages, (m, i) -> array(
        named_struct('key', m.reply_to, 'index', i, 'is_own_id', false),
        named_struct('key', m.activity_id, 'index', i, 'is_own_id', true)))),
        link -> link.key IS NOT NULL OR NOT link.is_own_id))"""
    replies_expr = """filter(transform(links, (link, place) -> (link AS link, place AS place)),
        entry -> NOT entry.link.is_own_id)"""
    candidate_expr = "get(own_ids, reply.place - earlier - 1)"
    parents_expr = f"""sort_array(transform({replies_expr}, (reply, earlier) -> named_struct(
        'index', reply.link.index,
        'parent', IF({candidate_expr}.key = reply.link.key, {candidate_expr}.index, NULL)))).parent"""
    # Find the roots by pointer jumping: each pass doubles the distance covered up the thread.
    roots_expr = """aggregate(
        sequence(0, int(log2(size(parents) + 1))),
        transform(parents, (parent, i) ->
            named_struct('root', coalesce(parent, i), 'depth', IF(parent IS NULL, 0, 1))),
        (jumps, pass) -> transform(jumps, jump -> named_struct(
            'root', jumps[jump.root].root, 'depth', jump.depth + jumps[jump.root].depth)))"""
    threads_expr = f"""inline(transform({roots_expr}, (jump, i) -> named_struct(
        'message_index', messages[i].position,
        'parent_index', messages[parents[i]].position,
        'root_index', messages[jump.root].position,
        'depth', jump.depth)))"""
    df = with_pushdown_barrier(
        with_messages(conversations, "activity_id", "reply_to"), "links", links_expr
    )
    df = with_pushdown_barrier(df, "own_ids", "filter(links, link -> link.is_own_id)")
    return with_pushdown_barrier(df, "parents", parents_expr).selectExpr(
        "id", threads_expr
    )


def sample_unreviewed_conversations(
    conversations: DataFrame, reviews: DataFrame, sample_size: int = 20
) -> DataFrame:
    """Sample each agent's unreviewed conversations that contain a user message.

    Rows are selected by a hash of the id, so the sample is deterministic regardless of row order.
    """
    eligible = (
        with_messages(conversations, "role")
        .filter(f"array_contains(messages.role, {USER_ROLE})")
        .join(reviews.selectExpr("transcript_id AS id"), "id", "left_anti")
        .selectExpr("agent_id", "id", "sha2(id, 256) AS digest")
    )
    # Count each agent's conversations and keep the top N per shard, in a single pass over content.
    shard_window = f"PARTITION BY agent_id, pmod(hash(digest), {_SAMPLE_SHARDS})"
    candidates = (
        eligible.selectExpr(
            "*",
            f"row_number() OVER ({shard_window} ORDER BY digest) AS shard_place",
            f"count(*) OVER ({shard_window}) AS shard_size",
        )
        .filter(f"shard_place <= {sample_size:d}")
        .selectExpr(
            "*",
            "sum(IF(shard_place = 1, shard_size, 0)) OVER (PARTITION BY agent_id) AS eligible",
        )
    )
    sample = top_n_per_group(candidates, "agent_id", ["digest"], sample_size)
    return sample.select("agent_id", "place", "id", "eligible")
