"""CSV parsing for the export, which double-quotes fields and escapes quotes by doubling them."""

from talkmill.functions.text import quote_literal

# Line breaks and commas inside quotes are not delimiters. Possessive quantifiers keep matching
# linear and avoid stack overflows on long fields. Quantifiers over a single character class
# already use no stack, and Java runs them faster when they are greedy.
_RECORD_PATTERN = r'(?:"[^"]*"|[^"\r\n]+|\r(?!\n)|")++'
_FIELD_PATTERN = r'((?:"[^"]*"|[^",]+|")*+),'


def is_csv_quoted(text: str) -> str:
    """Check that the text has two or more characters and starts and ends with a double quote."""
    return (
        f"""coalesce(startswith({text}, '"') AND endswith({text}, '"')"""
        f" AND octet_length({text}) > 1, false)"
    )


def unquote_csv(text: str) -> str:
    """Strip the outer quotes and unescape ``""`` to ``"``. Unquoted text is left unchanged."""
    # A quote is one byte, so slicing bytes avoids two passes over the characters.
    stripped = f"string(substring(binary({text}), 2, octet_length({text}) - 2))"
    unescaped = f"""replace({stripped}, '""', '"')"""
    return f"IF({is_csv_quoted(text)}, {unescaped}, {text})"


def split_records(body: str) -> str:
    """Split a file body into records, in order, dropping line terminators and empty lines."""
    return f"regexp_extract_all({body}, {quote_literal(_RECORD_PATTERN)}, 0)"


def split_fields(record: str, max_fields: int | None = None) -> str:
    """Split a record into unquoted fields, including empty ones, up to ``max_fields`` if given."""
    raw_fields = (
        f"regexp_extract_all(concat({record}, ','), {quote_literal(_FIELD_PATTERN)}, 1)"
    )
    if max_fields is not None:
        raw_fields = f"slice({raw_fields}, 1, {max_fields:d})"
    return f"transform({raw_fields}, field -> {unquote_csv('field')})"


def extract_first_field(record: str) -> str:
    """Extract and unquote the first field of a record."""
    return unquote_csv(
        f"regexp_extract({record}, {quote_literal(_FIELD_PATTERN.removesuffix(','))}, 1)"
    )
