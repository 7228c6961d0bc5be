"""Clean and flatten transcript content, and infer its schema from all rows."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.documents import (
    END_MARKER,
    parse_json_object,
    parse_variant_object,
    quote_json_numbers,
)
from talkmill.functions.quoting import is_csv_quoted, unquote_csv
from talkmill.functions.text import quote_literal, quote_identifier
from talkmill.operators.columns import with_pushdown_barrier
from talkmill.operators.messages import build_activity_schema
from talkmill.operators.transcripts import AGENT_ID, AGENT_NAME, described

METADATA_COLUMNS = (
    "id",
    "conversation_starttime",
    "conversation_startdate",
    AGENT_NAME,
    AGENT_ID,
)

_CONTENT_JSON_EXPR = unquote_csv("content")
_TOP_LEVEL_FIELDS_EXPR = parse_variant_object(
    _CONTENT_JSON_EXPR, "map<string, variant>"
)

# Maps inferred variant types to column types. Mixed-type and all-null fields become strings.
_COLUMN_TYPES = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}


def unquote_content(transcripts: DataFrame) -> DataFrame:
    """Strip leftover CSV quoting from content and flag the affected rows in ``was_wrapped``."""
    return transcripts.withColumns(
        {
            "was_wrapped": F.expr(is_csv_quoted("content")),
            "content": F.expr(_CONTENT_JSON_EXPR),
        }
    )


def flatten_known(transcripts: DataFrame) -> DataFrame:
    """Return each row's metadata and known top-level fields, which are null if parsing fails."""
    document = parse_json_object(
        quote_json_numbers(_CONTENT_JSON_EXPR, "schemaVersion"),
        "locale: string, schemaVersion: string, tags: array<string>, activities: array<struct<>>",
    )
    return with_pushdown_barrier(
        described(transcripts), "document", document
    ).selectExpr(
        *METADATA_COLUMNS,
        "document.locale",
        "document.schemaVersion AS schema_version",
        "document.tags",
        "array_size(document.activities) AS activity_count",
    )


def infer_fields(transcripts: DataFrame) -> str:
    """Infer a merged schema for all valid content and return its top-level fields as DDL.

    Scans every row so that no field is missed.
    """
    schema_df = transcripts.selectExpr(
        f"schema_of_variant_agg({parse_variant_object(_CONTENT_JSON_EXPR)})"
    )
    # Skip quoted identifiers and words followed by a colon: they are field names, not types.
    schema = re.sub(
        r"`[^`]*`|\b(OBJECT|VARIANT|VOID)\b(?!:)",
        lambda match: _COLUMN_TYPES.get(match[1], match[0]),
        schema_df.collect()[0][0],
    )
    return schema.partition("<")[2].removesuffix(">")


def flatten_inferred(transcripts: DataFrame) -> DataFrame:
    """Return each row's metadata and every top-level field of the inferred schema.

    Field names that collide (case-insensitively) are prefixed with ``content_``.
    """
    document = parse_json_object(_CONTENT_JSON_EXPR, infer_fields(transcripts))
    flattened = described(transcripts).selectExpr(
        *METADATA_COLUMNS, f"inline(array({document}))"
    )
    names: list[str] = []
    for name in flattened.columns:
        while name.lower() in map(str.lower, names):
            name = f"content_{name}"
        names.append(name)
    return flattened.toDF(*names).drop(END_MARKER)


def find_first_array_name(transcripts: DataFrame) -> str | None:
    """Return the first top-level key, in code point order, that holds an array in any row."""
    is_array = "(key, value) -> try_cast(value AS array<boolean>) IS NOT NULL"
    array_keys = (
        f"sort_array(map_keys(map_filter({_TOP_LEVEL_FIELDS_EXPR}, {is_array})))"
    )
    first_key_expr = f"explode(slice({array_keys}, 1, 1)) AS name"
    # Any row's result is an upper bound, so only rows with a smaller key need a full parse.
    sample_row = transcripts.selectExpr(first_key_expr).first()
    if sample_row is None:
        return None
    upper_bound = quote_literal(sample_row.name)
    candidates = transcripts.filter(
        f"array_min(json_object_keys({_CONTENT_JSON_EXPR})) < {upper_bound}"
    )
    return (
        candidates.selectExpr(first_key_expr)
        .selectExpr(f"least(min(name), {upper_bound})")
        .collect()[0][0]
    )


def explode_array(transcripts: DataFrame, array_name: str | None = None) -> DataFrame:
    """Return one row per activity of any type, or one with null activity fields if there are none.

    ``array_name`` defaults to the result of :func:`find_first_array_name`.
    """
    if array_name is None:
        array_name = find_first_array_name(transcripts)
    array_type = f"array<{build_activity_schema('channel', 'sender_id', 'text')}>"
    name_expr = "CAST(NULL AS string)"
    activities = f"CAST(NULL AS {array_type})"
    if array_name is not None:
        name_expr = quote_literal(array_name)
        key = quote_identifier(array_name)
        # The fast parse returns null if the array contains anything but objects and nulls.
        fast_parse = (
            f"{parse_json_object(_CONTENT_JSON_EXPR, f'{key}: {array_type}')}.{key}"
        )
        lenient_parse = f"try_cast(try_element_at({_TOP_LEVEL_FIELDS_EXPR}, {name_expr}) AS {array_type})"
        activities = f"coalesce({fast_parse}, {lenient_parse})"
    explode_expr = f"posexplode_outer({activities}) AS (activity_index, activity)"
    return transcripts.selectExpr("id", explode_expr).selectExpr(
        "id",
        f"{name_expr} AS array_name",
        "activity_index",
        "activity.type AS activity_type",
        "activity.channelId AS channel",
        "activity.from.id AS sender_id",
        "activity.text",
    )
