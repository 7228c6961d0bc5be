"""Profile every JSON field in transcript content.

Each document is fully traversed breadth-first within its own row, in the JVM, using Spark's
variant parser. Valid documents that the parser rejects (duplicate keys, long numbers or deep
nesting) fall back to a text-based traversal. Only one partial aggregate per task, path and JSON
type is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.documents import parse_json_object
from talkmill.functions.quoting import unquote_csv
from talkmill.functions.text import quote_literal
from talkmill.operators.columns import with_pushdown_barrier

# Possible first characters of each JSON type. Any other character starts a number.
JSON_KINDS = {"object": "{", "array": "[", "string": '"', "boolean": "tf", "null": "n"}

# Maps variant scalar types to JSON types. Any other scalar type is a number.
_VARIANT_KINDS = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_BODY}"'
_OPENING, _CLOSING = r"{\[", r"}\]"
_NO_BRACKETS = f'{_STRING}|[^"{_OPENING}{_CLOSING}]++'
_EMPTY_STRING_ARRAY = "CAST(array() AS array<string>)"

# Maximum nesting depth matched by a single regular expression.
_MAX_REGEX_DEPTH = 12


def profile_json_fields(transcripts: DataFrame) -> DataFrame:
    """Return counts and the commit version range of each JSON path and type in valid content.

    Paths look like ``$.activities[].from.role``. A path with mixed types gets one row per type.
    """
    documents = with_pushdown_barrier(transcripts, "document", unquote_csv("content"))
    valid_documents = documents.filter(
        f"{parse_json_object('document', '')} IS NOT NULL"
    )
    parsed = with_pushdown_barrier(valid_documents, "tree", "try_parse_json(document)")
    fallback_expr = f"transform(array({_build_json_skeleton('document')}), skeleton -> {_extract_skeleton_fields('skeleton')})[0]"
    fields_expr = f"IF(tree IS NULL, {fallback_expr}, {_extract_variant_fields('tree', _compute_nesting_depth('document'))})"
    return (
        with_pushdown_barrier(parsed, "fields", fields_expr)
        .selectExpr(
            "_commit_version",
            "stack(2, false, fields, true, array_distinct(fields)) AS (once_per_row, listed)",
        )
        .selectExpr("_commit_version", "once_per_row", "explode(listed) AS field")
        .groupBy("field")
        .agg(
            F.expr("substring(field, instr(field, '$')) AS json_path"),
            F.expr("substring_index(field, '$', 1) AS json_kind"),
            F.expr("count_if(NOT once_per_row) AS value_count"),
            F.expr("count_if(once_per_row) AS transcript_rows"),
            F.expr("min(_commit_version) AS first_version"),
            F.expr("max(_commit_version) AS last_version"),
        )
        .drop("field")
    )


def _extract_variant_fields(variant: str, depth: str) -> str:
    """Build SQL that lists each non-root value of a variant as its type followed by its path."""
    scalar_cases = " ".join(
        f"WHEN '{name}' THEN '{json_type}'"
        for name, json_type in _VARIANT_KINDS.items()
    )
    field = f"""CASE
        WHEN child.members IS NOT NULL THEN 'object'
        WHEN child.elements IS NOT NULL THEN 'array'
        ELSE CASE schema_of_variant(child.value) {scalar_cases} ELSE 'number' END END || child.path"""
    member = _build_variant_node("node.path || '.' || member.key", "member.value")
    element = _build_variant_node("node.path || '[]'", "element")
    children = f"""flatten(transform(walk.unopened, node -> coalesce(
        transform(node.members, member -> {member}),
        transform(node.elements, element -> {element}))))"""
    next_state = f"""transform(array({children}), level -> named_struct(
        'unopened', filter(level, child -> child.members IS NOT NULL OR child.elements IS NOT NULL),
        'seen', concat(walk.seen, transform(level, child -> {field}))))[0]"""
    return f"""aggregate(
        sequence({depth}, 1),
        named_struct('unopened', array({_build_variant_node("'$'", variant)}), 'seen', {_EMPTY_STRING_ARRAY}),
        (walk, levels_left) -> {next_state}).seen"""


def _build_variant_node(path: str, value: str) -> str:
    """Build a SQL struct of ``path``, ``value``, and object ``members`` or array ``elements``."""
    return f"""named_struct(
        'path', {path},
        'value', {value},
        'members', map_entries(try_variant_get({value}, '$', 'map<string, variant>')),
        'elements', try_variant_get({value}, '$', 'array<variant>'))"""


def _build_json_skeleton(document: str) -> str:
    """Build SQL that minifies valid JSON and empties its string values, preserving keys."""
    pattern = quote_literal(rf'({_STRING})(?=\s*+:)|("){_STRING_BODY}(")|\s++')
    return f"regexp_replace({document}, {pattern}, '$1$2$3')"


def _extract_skeleton_fields(skeleton: str) -> str:
    """Build SQL that lists each non-root value of a skeleton as its type followed by its path."""
    type_cases = (
        f"WHEN '{c}' THEN '{json_type}'"
        for json_type, chars in JSON_KINDS.items()
        for c in chars
    )
    field = f"CASE child.start {' '.join(type_cases)} ELSE 'number' END || child.path"
    members = f"""IF(levels_left <= {_MAX_REGEX_DEPTH},
        {_split_members_by_regex("node.json")}, {_split_members_by_bracket_count("node.json")})"""
    children = f"""flatten(transform(walk.unopened,
        node -> transform({members}, member -> {_build_child_node("node.path", "member")})))"""
    # Bind the children to a lambda argument so they are evaluated once for both uses.
    next_state = f"""transform(array({children}), level -> named_struct(
        'unopened', filter(level, child -> child.start IN ('{{', '[')),
        'seen', concat(walk.seen, transform(level, child -> {field}))))[0]"""
    root = f"array(named_struct('path', '$', 'start', '{{', 'json', {skeleton}))"
    return f"""aggregate(
        sequence({_compute_nesting_depth(skeleton)}, 1),
        named_struct('unopened', {root}, 'seen', {_EMPTY_STRING_ARRAY}),
        (walk, levels_left) -> {next_state}).seen"""


def _compute_nesting_depth(document: str) -> str:
    """Build SQL for the maximum nesting depth of a JSON document."""
    return f"""aggregate(
        split(regexp_replace({document}, {quote_literal(f"(?:{_NO_BRACKETS})++")}, ''), ''),
        named_struct('now', 0, 'most', 0),
        (open, bracket) -> named_struct(
            'now', open.now + IF(bracket IN ('{{', '['), 1, -1),
            'most', greatest(open.most, open.now))).most"""


def _build_child_node(parent_path: str, member: str) -> str:
    """Build a SQL struct of a member's ``path``, first character and ``json``; its key is optional."""
    key = f"regexp_extract({member}, {quote_literal(f'^{_STRING}:')}, 0)"
    path_segment = r"""CASE
        WHEN key = '' THEN '[]'
        WHEN NOT contains(key, '\\') THEN '.' || substring(key, 2, length(key) - 3)
        ELSE '.' || json_object_keys('{' || key || '0}')[0] END"""
    return f"""transform(array({key}), key -> named_struct(
        'path', {parent_path} || {path_segment},
        'start', substring({member}, length(key) + 1, 1),
        'json', substring({member}, length(key) + 1)))[0]"""


def _split_members_by_regex(container: str) -> str:
    """Build SQL that splits an object or array into members, up to ``_MAX_REGEX_DEPTH`` deep."""
    nested_pattern = "(?!)"
    for _ in range(_MAX_REGEX_DEPTH):
        nested_pattern = (
            f"[{_OPENING}](?:{_NO_BRACKETS}|{nested_pattern})*+[{_CLOSING}]"
        )
    member_pattern = (
        f'[{_OPENING},]((?:{_STRING}|[^",{_OPENING}{_CLOSING}]++|{nested_pattern})++)'
    )
    return f"regexp_extract_all({container}, {quote_literal(member_pattern)}, 1)"


def _split_members_by_bracket_count(container: str) -> str:
    """Build SQL for members at any depth: split on commas, then rejoin until brackets balance."""
    body = f"substring({container}, 2, length({container}) - 2)"
    part_pattern = quote_literal(f'(?:{_STRING}|[^",]++)++')
    open_count, close_count = (
        f"length(regexp_replace(part, {quote_literal(f'{_STRING}|[^{brackets}]')}, ''))"
        for brackets in (_OPENING, _CLOSING)
    )
    rejoined = "array_prepend(slice(done.texts, 2, size(done.texts)), done.texts[0] || ',' || part)"
    return f"""aggregate(
        regexp_extract_all({body}, {part_pattern}, 0),
        named_struct('depth', 0, 'texts', {_EMPTY_STRING_ARRAY}),
        (done, part) -> named_struct(
            'depth', done.depth + {open_count} - {close_count},
            'texts', IF(done.depth = 0, array_prepend(done.texts, part), {rejoined}))).texts"""
