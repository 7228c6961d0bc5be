"""Strict JSON parsing: anything other than one complete, valid JSON object parses to null.

By default, Spark's parsers accept single quotes, ignore trailing content after the first value
and return partial results on error. To detect trailing content, the text is parsed as the first
element of an array that ends with a marker. The marker is the second element only if the text
was exactly one value.
"""

import secrets

from talkmill.functions.text import quote_literal

# Randomly generated per process so that input data cannot spoof the marker.
END_MARKER = f"_end_of_document_{secrets.token_hex(16)}"

_OBJECT_START = r"\A\s*\{"
_NO_LIMIT = 2**31 - 1
_STRICT_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxNumLen', '{_NO_LIMIT}', 'maxNestingDepth', '{_NO_LIMIT}', 'maxStringLen', '{_NO_LIMIT}',
    'columnNameOfCorruptRecord', 'flawed')"""


def parse_json_object(text: str, fields_ddl: str) -> str:
    """Parse a JSON object into a struct defined by ``fields_ddl``, e.g. ``"a: string, b: int"``.

    Keys are case-sensitive. A type mismatch nulls that field and leaves the others intact. Keys
    outside the schema are skipped without being decoded. The struct has one extra field, named
    ``END_MARKER``, which callers should ignore.
    """
    # "flawed" is set by both type mismatches and syntax errors. A second parse with no data
    # fields can only fail on syntax, and runs only for the few flagged documents.
    is_valid_syntax = (
        f"parse.flawed IS NULL OR {_parse_with_end_marker(text, '')}.flawed IS NULL"
    )
    is_single_value = f"size(parse.pair) = 2 AND get(parse.pair, 1).{END_MARKER}"
    validated = _null_unless(
        _parse_with_end_marker(text, fields_ddl),
        f"parse -> {is_single_value} AND ({is_valid_syntax})",
    )
    return f"{validated}.pair[0]"


def parse_variant_object(text: str, sql_type: str = "variant") -> str:
    """Parse a JSON object with unknown keys or types as a variant and cast it to ``sql_type``."""
    is_single_value = (
        f"try_variant_get(pair, '$[1].{END_MARKER}', 'boolean')"
        " AND try_variant_get(pair, '$[2]') IS NULL"
    )
    is_object = f"{text} RLIKE {quote_literal(_OBJECT_START)}"
    validated = _null_unless(
        f"try_parse_json({_append_end_marker(text)})",
        f"pair -> {is_single_value} AND {is_object}",
    )
    return f"try_variant_get({validated}, '$[0]', {quote_literal(sql_type)})"


def quote_json_numbers(text: str, key: str) -> str:
    """Quote the numeric values of ``key`` in JSON text to preserve their original formatting."""
    number_pattern = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
    pattern = quote_literal(rf'("\Q{key}\E"\s*:\s*)({number_pattern})')
    return f"""regexp_replace({text}, {pattern}, '$1"$2"')"""


def _null_unless(value: str, predicate: str) -> str:
    """Return ``value`` if the lambda ``predicate`` holds, else null, evaluating it only once."""
    return f"get(filter(array({value}), {predicate}), 0)"


def _append_end_marker(text: str) -> str:
    return f"""concat('[', {text}, ',{{"{END_MARKER}":true}}]')"""


def _parse_with_end_marker(text: str, fields_ddl: str) -> str:
    element_ddl = ", ".join(filter(None, [fields_ddl, f"{END_MARKER}: boolean"]))
    schema = quote_literal(
        f"struct<pair: array<struct<{element_ddl}>>, flawed: string>"
    )
    return f"""from_json(concat('{{"pair":', {_append_end_marker(text)}, '}}'), {schema}, {_STRICT_JSON_OPTIONS})"""
