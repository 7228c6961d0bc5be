"""Parse a transcript's JSON content into activities and messages.

Only the message fields that the caller requests are decoded. Each document is parsed once, and
unparseable content yields no activities.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from talkmill.functions.documents import parse_json_object
from talkmill.functions.quoting import unquote_csv
from talkmill.functions.text import is_blank, normalize_text
from talkmill.functions.times import truncate_epoch_seconds
from talkmill.functions.values import matches, cast_or_null
from talkmill.operators.columns import with_pushdown_barrier

AGENT_ROLE = 0
USER_ROLE = 1

# JSON path of each field in an activity. All are read as strings because source types vary.
JSON_PATHS = {
    "activity_id": "id",
    "reply_to": "replyToId",
    "channel": "channelId",
    "text": "text",
    "epoch": "timestamp",
    "second": "timestamp",
    "sender_id": "from.id",
    "directory_id": "from.aadObjectId",
    "role": "from.role",
}

# Casts for non-string fields. The most common formats use a fast path that skips the general cast.
_EPOCH = cast_or_null("activity.timestamp", "double")
_TYPED_FIELDS = {
    "epoch": _EPOCH,
    "second": f"""IF({matches("activity.timestamp", "[0-9]{1,11}+")},
                  bigint(activity.timestamp), {truncate_epoch_seconds(_EPOCH)})""",
    "role": f"""CASE activity.from.role WHEN '0' THEN 0L WHEN '1' THEN 1L
                ELSE {cast_or_null("activity.from.role", "bigint")} END""",
}


def build_activity_schema(*fields: str) -> str:
    """Return the SQL struct type for an activity with ``type`` and the given message fields."""
    return _build_struct_type(["type", *(JSON_PATHS[field] for field in fields)])


def with_activities(transcripts: DataFrame, *fields: str) -> DataFrame:
    """Add an ``activities`` array and a ``readable`` flag, true if the content is a JSON object."""
    if _is_parsed(transcripts):
        return transcripts
    return with_pushdown_barrier(
        transcripts, "_document", _parse_content(fields)
    ).selectExpr(
        "* EXCEPT (_document)",
        "_document IS NOT NULL AS readable",
        "_document.activities",
    )


def parse_transcripts(transcripts: DataFrame) -> DataFrame:
    """Replace ``content`` with parsed activities, which this module reuses without reparsing."""
    return with_activities(transcripts, *JSON_PATHS).drop("content")


def explode_activities(transcripts: DataFrame, *fields: str) -> DataFrame:
    """Explode the activities array into one row per ``activity``, with its ``position``."""
    activities_expr = (
        "activities"
        if _is_parsed(transcripts)
        else f"{_parse_content(fields)}.activities"
    )
    exploded = transcripts.selectExpr(
        "*", f"posexplode({activities_expr}) AS (position, activity)"
    )
    return exploded.drop("content", "activities")


def explode_messages(transcripts: DataFrame, *fields: str) -> DataFrame:
    """Return one row per message, with the given fields and its ``position`` in the activities."""
    messages = explode_activities(transcripts, *fields).filter(
        "activity.type = 'message'"
    )
    field_exprs = (f"{_get_field_expr(field)} AS {field}" for field in fields)
    return messages.selectExpr("* EXCEPT (activity)", *field_exprs)


def with_messages(transcripts: DataFrame, *fields: str) -> DataFrame:
    """Add an ordered ``messages`` array of structs with ``position`` and the given fields.

    Logic that depends on message order within a conversation can run on this array without a
    shuffle. Also adds the columns from :func:`with_activities`.
    """
    struct_args = "".join(f", '{field}', {_get_field_expr(field)}" for field in fields)
    message_expr = f"IF(activity.type = 'message', named_struct('position', place{struct_args}), NULL)"
    array_expr = f"filter(transform(activities, (activity, place) -> {message_expr}), m -> m IS NOT NULL)"
    return with_pushdown_barrier(
        with_activities(transcripts, *fields),
        "messages",
        f"coalesce({array_expr}, array())",
    )


def extract_opening_questions(conversations: DataFrame) -> DataFrame:
    """Add the first non-blank user message, normalized, as ``question``. Drop rows without one."""
    user_messages_expr = (
        f"filter(messages, m -> m.role = {USER_ROLE} AND NOT {is_blank('m.text')})"
    )
    return (
        with_messages(conversations, "role", "text")
        .selectExpr("*", f"explode(slice({user_messages_expr}, 1, 1)) AS _opening")
        .selectExpr(
            "* EXCEPT (_opening)", f"{normalize_text('_opening.text')} AS question"
        )
    )


def _is_parsed(transcripts: DataFrame) -> bool:
    return "content" not in map(str.lower, transcripts.columns)


def _parse_content(fields: Iterable[str]) -> str:
    return parse_json_object(
        unquote_csv("content"), f"activities: array<{build_activity_schema(*fields)}>"
    )


def _get_field_expr(field: str) -> str:
    return _TYPED_FIELDS.get(field, f"activity.{JSON_PATHS[field]}")


def _build_struct_type(paths: Iterable[str]) -> str:
    subpaths_by_key: dict[str, list[str]] = {}
    for path in paths:
        key, _, subpath = path.partition(".")
        subpaths_by_key.setdefault(key, []).extend([subpath] if subpath else [])
    fields = (
        f"`{key}`: {_build_struct_type(subpaths) if subpaths else 'string'}"
        for key, subpaths in subpaths_by_key.items()
    )
    return f"struct<{', '.join(fields)}>"
