"""Vectorized tokenization and hashing for batches of texts."""

import re
import sys
import unicodedata
from typing import NamedTuple

import numpy as np

SPACE = ord(" ")

# Byte translation table that lowercases A-Z and maps non-alphanumeric ASCII to spaces.
ALPHANUMERIC = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower())

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class WordBuffer(NamedTuple):
    """A contiguous buffer of words, each followed by one space."""

    data: bytes
    starts: np.ndarray
    """The byte offset of each word, followed by the end offset."""
    firsts: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @property
    def lengths(self) -> np.ndarray:
        """Each word's length in bytes."""
        return np.diff(self.starts) - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over eight-byte blocks."""
        lengths = self.lengths
        word_idx, block_idx = enumerate_groups((lengths + 7) // 8)
        values = self.leading_bytes(
            self.starts[word_idx] + 8 * block_idx, lengths[word_idx] - 8 * block_idx
        )
        block_hashes = mix64(
            values + block_idx.view(np.uint64) * np.uint64(_GOLDEN_RATIO)
        )
        return np.add.reduceat(block_hashes, np.flatnonzero(block_idx == 0))

    def leading_bytes(
        self, offsets: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Pack one to eight bytes from each offset into an unsigned 64-bit integer."""
        unaligned = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        return unaligned[offsets] << np.uint64(64 - 8 * np.minimum(lengths, 8))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word n-gram within a text."""
        text_idx, positions = enumerate_groups(
            np.maximum(np.diff(self.firsts) - size + 1, 0)
        )
        return text_idx, self.firsts[text_idx] + positions

    def phrases(self, first: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """Return the bytes of each half-open word index range ``[first, stop)``."""
        data = self.data
        bounds = zip(self.starts[first].tolist(), (self.starts[stop] - 1).tolist())
        return [data[start:end] for start, end in bounds]


def split_words(texts: list[bytes]) -> WordBuffer:
    """Split texts on ASCII whitespace."""
    joined = b" ".join([*texts, b""]).translate(_WHITESPACE_TO_SPACE)
    data, bounds = _collapse_spaces(np.frombuffer(joined, np.uint8), texts)
    starts = np.append(0, np.flatnonzero(data == SPACE) + 1)
    return WordBuffer(data.tobytes(), starts, np.searchsorted(starts, bounds))


def build_letter_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to spaces."""
    table = np.full(sys.maxunicode + 1, SPACE, "<u4")
    for char in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(char)[0] in "LM":
            table[ord(char)] = ord(char.lower()[0])
    return table


def extract_letter_words(
    texts: list[bytes], table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the texts' lowercased letter runs, each followed by one space.

    Also returns the offset of each text, followed by the end offset.
    """
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer(" ".join([*decoded, ""]).encode("utf-32-le"), "<u4")
    return _collapse_spaces(table.take(code_points), decoded)


def _collapse_spaces(chars: np.ndarray, texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Remove leading and repeated spaces, assuming one space was appended to each text."""
    is_redundant = chars == SPACE
    is_redundant[1:] &= is_redundant[:-1].copy()
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return chars[~is_redundant], bounds - np.searchsorted(
        np.flatnonzero(is_redundant), bounds
    )


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(changed)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values. Zero maps to zero."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial rolling hash over each window of ``size`` consecutive hashes."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), pow(_GOLDEN_RATIO, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.cumulative_sum(hashes * powers, include_initial=True)
    window_sums = prefix_sums[size:] - prefix_sums[:-size]
    return mix64(window_sums * inverse_powers[: len(window_sums)])


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def find_gaps(spans: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Return the gaps around sorted, disjoint spans in ``[0, length)``. End gaps may be empty."""
    bounds = [0, *(bound for span in spans for bound in span), length]
    return list(zip(bounds[::2], bounds[1::2]))
