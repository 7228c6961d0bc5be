"""Detect license notices anywhere in a document using patience alignment against templates.

Every task holds the same fixed list of templates, so the scan needs no shuffle. The number of
shared words is an upper bound on alignment length, so only passages that could match are aligned.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from talkmill.llm.documents import with_struct_fields
from talkmill.llm.license_templates import TEMPLATES, Template
from talkmill.llm.patience import align
from talkmill.llm.tasks import apply_text_udf
from talkmill.llm.words import ALPHANUMERIC

# UTF-8 byte patterns for Latin-1 symbols and general punctuation, such as curly quotes and dashes.
_PUNCTUATION = (re.compile(rb"\xc2[\xa0-\xbf]"), re.compile(rb"\xe2\x80[\x80-\xbf]"))

_RESULT_SCHEMA = """license string,
    licenses array<struct<license: string, coverage: double, start: bigint, stop: bigint>>"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    max_length_ratio: float = 1.5,
) -> DataFrame:
    """Scan each full text and add ``licenses`` (matches in text order) and the best ``license``.

    A match must align all of a template's keywords and at least ``min_coverage`` of its words,
    within a passage at most ``max_length_ratio`` times the template's length. Case and punctuation
    are ignored. Each match contains the license, its ``coverage`` and a half-open character range.
    Matches are ranked by most aligned words, then highest coverage, earliest position and license
    name. Matches that overlap a higher-ranked retained match are dropped.

    Null or empty text has no matches and a null license. Rows are processed independently, so ids
    may be null or duplicated. Empty input returns no rows.
    """
    patterns = [
        _CompiledTemplate(template, min_coverage, max_length_ratio)
        for template in templates
    ]
    return with_struct_fields(
        documents, apply_text_udf(partial(_scan_texts, patterns), _RESULT_SCHEMA)
    )


class _Match(NamedTuple):
    aligned: int
    coverage: float
    first: int
    last: int
    license: str

    def precedence(self) -> tuple:
        """Return a sort key that puts better matches first."""
        return -self.aligned, -self.coverage, self.last, -self.first, self.license


class _CompiledTemplate:
    """A license template preprocessed for matching."""

    def __init__(
        self, template: Template, min_coverage: float, max_length_ratio: float
    ):
        self.license = template.license
        self.words = _normalize_bytes(template.text.encode()).split()
        self.key_words = set(_normalize_bytes(template.key_words.encode()).split())
        self.counts = Counter(self.words)
        self.needed = max(math.ceil(round(min_coverage * len(self.words), 9)), 1)
        self.reach = int(max_length_ratio * len(self.words))

    def matches(self, words: list[bytes]) -> Iterator[_Match]:
        """Yield this template's matches in ``words``. Matches may overlap."""
        for start in self._promising_starts(words):
            pairs = align(words[start : start + self.reach], self.words)
            matched_words = {self.words[pos] for _, pos in pairs}
            if len(pairs) >= self.needed and self.key_words <= matched_words:
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                yield _Match(
                    len(pairs), len(pairs) / len(self.words), first, last, self.license
                )

    def _promising_starts(self, words: list[bytes]) -> Iterator[int]:
        """Yield start positions of sliding windows with enough template words, in any order."""
        missing_counts = dict(self.counts)
        n_shared = 0
        right = 0
        positions = [pos for pos, word in enumerate(words) if word in missing_counts]
        for start in positions:
            while right < len(positions) and positions[right] < start + self.reach:
                word = words[positions[right]]
                n_shared += missing_counts[word] > 0
                missing_counts[word] -= 1
                right += 1
            if n_shared >= self.needed:
                yield start
            missing_counts[words[start]] += 1
            n_shared -= missing_counts[words[start]] > 0


def _normalize_bytes(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace non-word bytes with spaces, preserving byte offsets."""
    for pattern in _PUNCTUATION:
        text = pattern.sub(lambda match: b" " * len(match[0]), text)
    return text.translate(ALPHANUMERIC)


def _scan_texts(
    patterns: list[_CompiledTemplate], texts: list[bytes]
) -> Iterator[tuple]:
    all_keywords = set().union(*(pattern.key_words for pattern in patterns))
    results = []
    for text in texts:
        words = _normalize_bytes(text).split()
        found_keywords = all_keywords.intersection(words)
        candidates = (
            pattern for pattern in patterns if pattern.key_words <= found_keywords
        )
        matches = _drop_overlapping_matches(
            [match for candidate in candidates for match in candidate.matches(words)]
        )
        results.append(
            (matches[0].license, _to_char_offsets(matches, text))
            if matches
            else (None, [])
        )
    return zip(*results)


def _drop_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    selected_matches, covered_positions = [], set()
    for match in sorted(matches, key=_Match.precedence):
        if covered_positions.isdisjoint(
            positions := range(match.first, match.last + 1)
        ):
            selected_matches.append(match)
            covered_positions.update(positions)
    return selected_matches


def _to_char_offsets(matches: list[_Match], text: bytes) -> list[tuple]:
    """Return the matches in text order, with word indices converted to character offsets."""
    word_offsets = [
        word.span() for word in re.finditer(rb"[^ ]+", _normalize_bytes(text))
    ]
    results, prev_byte_stop, char_stop = [], 0, 0
    for match in sorted(matches, key=lambda match: match.first):
        byte_start = word_offsets[match.first][0]
        byte_stop = word_offsets[match.last][1]
        char_start = char_stop + len(
            text[prev_byte_stop:byte_start].decode(errors="replace")
        )
        prev_byte_stop = byte_stop
        char_stop = char_start + len(
            text[byte_start:byte_stop].decode(errors="replace")
        )
        results.append((match.license, match.coverage, char_start, char_stop))
    return results
