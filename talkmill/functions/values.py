"""Strict conversion of text to typed values.

Spark's casts are lenient: they trim input and parse ``1`` as true, ``2025`` as a date and ``5d``
as a number. Here a value must first match its type's pattern, and anything else becomes null.
"""

import re

from talkmill.functions.text import quote_literal
from talkmill.functions.times import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS

_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(\d++\.?\d*+|\.\d++)"
_NUMBER = _DECIMAL + r"([eE][+-]?\d++)?"
_SHORT_NUMBER = r"-?\d{1,20}+(\.\d++(E\d)?)?"
_DATE = r"\d{4}-\d\d-\d\d"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"

# Validation pattern for each type. String and binary types accept any value.
TYPE_PATTERNS = {
    "bigint": _INTEGER,
    "int": _INTEGER,
    "smallint": _INTEGER,
    "decimal(18,6)": _DECIMAL,
    "double": _NUMBER,
    "float": _NUMBER,
    "boolean": "(?i)true|false",
    "timestamp": _DATE + rf"(T\d\d:\d\d(:\d\d(\.\d++)?)?{_OFFSET}?)?",
    "date": _DATE,
}


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches the regular expression."""
    anchored_pattern = quote_literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def cast_or_null(text: str, sql_type: str) -> str:
    """Cast the text to ``sql_type``, returning null if it is not valid for that type."""
    if sql_type not in TYPE_PATTERNS:
        return f"CAST({text} AS {sql_type})"
    value = f"try_cast({_with_offset(text) if sql_type == 'timestamp' else text} AS {sql_type})"
    is_well_formed = matches(text, TYPE_PATTERNS[sql_type])
    if sql_type in ("double", "float"):
        # Overflow casts to infinity. Most numbers are too short to overflow and skip the check.
        is_finite = f"{is_well_formed} AND abs({value}) < double('Infinity')"
        return f"IF({matches(text, _SHORT_NUMBER)} OR {is_finite}, {value}, NULL)"
    return f"IF({is_well_formed}, {value}, NULL)"


def parse_datetime(text: str, sql_type: str, pattern: str) -> str:
    """Parse a date or timestamp using a Spark datetime pattern.

    Invalid values and years outside 1 to 9999 become null. Timestamps without a time zone are
    interpreted as UTC.
    """
    if sql_type == "date":
        parsed_date = f"try_to_date({text}, {quote_literal(pattern)})"
        return f"IF(year({parsed_date}) BETWEEN 1 AND 9999, {parsed_date}, NULL)"
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        text = f"concat({text}, '|Z')"
        pattern = f"{pattern}|X"
    timestamp = f"try_to_timestamp({text}, {quote_literal(pattern)})"
    return f"IF(unix_seconds({timestamp}) BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}, {timestamp}, NULL)"


def is_valid(text: str, type_expr: str) -> str:
    """Check whether the text can be cast to the type named by the SQL expression ``type_expr``."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {cast_or_null(text, name)} IS NOT NULL"
        for name in TYPE_PATTERNS
    )
    return f"CASE {type_expr} {when_clauses} ELSE true END"


def _with_offset(timestamp: str) -> str:
    return (
        f"CASE WHEN length({timestamp}) = 10 THEN concat({timestamp}, 'T00:00:00Z')"
        f" WHEN {timestamp} RLIKE {quote_literal(_OFFSET + '$')} THEN {_with_seconds(timestamp)}"
        f" ELSE concat({_with_seconds(timestamp)}, 'Z') END"
    )


def _with_seconds(timestamp: str) -> str:
    # Spark parses a UTC offset only if the timestamp includes seconds.
    padded = f"overlay({timestamp} PLACING ':00' FROM 17 FOR 0)"
    return f"IF(substring({timestamp}, 17, 1) = ':', {timestamp}, {padded})"
