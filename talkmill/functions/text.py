"""Text expressions. Whitespace is defined as space, tab, CR and LF only."""

WHITESPACE = " \t\r\n"


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    if "${" in name:
        raise ValueError(f"Spark would take part of the name {name!r} for a variable")
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: str) -> str:
    """Quote ``value`` as a SQL string literal, also escaping Spark's ``${...}`` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def decode_path(path: str) -> str:
    """URL-decode a path from Spark's file metadata, preserving plus signs."""
    return f"url_decode(replace({path}, '+', '%2B'))"


def trim_whitespace(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"btrim({text}, {quote_literal(WHITESPACE)})"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace."""
    return f"({text} IS NULL OR {text} NOT RLIKE {quote_literal(f'[^{WHITESPACE}]')})"


def normalize_text(text: str) -> str:
    """Lowercase and trim the text, collapsing each run of whitespace to a single space."""
    # Single spaces are by far the most common case and need no replacement.
    whitespace_pattern = quote_literal(f"[{WHITESPACE}]{{2,}}|[\t\r\n]")
    return f"trim(regexp_replace(lower({text}), {whitespace_pattern}, ' '))"


def words(text: str) -> str:
    """Tokenize the text into lowercase words of consecutive Unicode letters and digits."""
    word_pattern = quote_literal(r"[\p{L}\p{Nd}]+")
    return (
        f"transform(regexp_extract_all({text}, {word_pattern}, 0), run -> lower(run))"
    )


def extract_terms(text: str) -> str:
    """Extract distinct letter sequences and symbols, such as emoji, for use as model features."""
    pattern = quote_literal(r"\p{L}[\p{L}\p{M}]*|\p{So}")
    return (
        f"array_distinct(regexp_extract_all(lower(coalesce({text}, '')), {pattern}, 0))"
    )
