"""Public tokenizers, loaded from file once and then distributed to the executors."""

import base64
import os
import re
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from talkmill.llm.words import SPACE, split_words

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex used by the byte-level vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The lookahead only serves to leave the last character of a whitespace run for the next pre-token.
_LOOK_AHEAD = r"\s+(?!\S)|"
_BEFORE_LAST_SPACE = re.compile(r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")

TOKEN_ID_DTYPE = np.dtype("<u4")

# Used to detect whether a tokenizer ignores whitespace and case, and splits punctuation from words.
_PROBE_TEXT = "  It's 10 o'clock, Sam.\n\n\tThe Café  in New York closed.. Did it?\r\n"
_WORD_CACHE_SIZE = 800_000
_WORDS_PER_CALL = 500


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Pass the tokenizer's path, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(directory, name)


def load_byte_encoding(
    path: str, pattern: str = PRE_TOKEN_PATTERN
) -> tiktoken.Encoding:
    """Load a byte-level BPE encoding without special tokens from a rank file."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        Path(path).stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


class TokenCounter:
    """Counts the tokens in a text using an encoding from :func:`load_byte_encoding`.

    The pattern's lookahead overflows the encoder's stack on very long runs of whitespace, so it is
    removed and the text is instead split wherever the lookahead would have affected the result.
    """

    def __init__(self, path: str):
        self.encoding = load_byte_encoding(
            path, PRE_TOKEN_PATTERN.replace(_LOOK_AHEAD, "")
        )

    def __call__(self, text: str) -> int:
        return sum(
            map(len, map(self.encoding.encode_ordinary, _BEFORE_LAST_SPACE.split(text)))
        )


class TextEncoder:
    """Encodes text as packed token IDs using a ``tokenizers`` file, adding no special tokens.

    If the tokenizer encodes each word independently, results are cached per process and only cache
    misses are tokenized. This is several times faster and produces the same IDs.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_bytes()
        self.known: dict[bytes, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, built lazily and only in the processes that encode."""
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def separator(self) -> bytes:
        """A special token used to delimit the words batched into one tokenizer call."""
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        return next((token.content.encode() for token in added_tokens), b"")

    @cached_property
    def by_word(self) -> bool:
        """Whether the tokenizer encodes each word independently."""
        probe = _PROBE_TEXT.encode()
        return bool(self.separator) and self._by_word([probe]) == [self._whole(probe)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token IDs of each UTF-8 text, packed as little-endian uint32 values."""
        return self._by_word(texts) if self.by_word else list(map(self._whole, texts))

    def _whole(self, text: bytes) -> bytes:
        encoded = self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoded.ids, TOKEN_ID_DTYPE).tobytes()

    def _by_word(self, texts: list[bytes]) -> list[bytes]:
        pieces, text_offsets = _split_normalized_words(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = pa.array(
            self._look_up(dict_encoded.dictionary.to_pylist()), pa.large_binary()
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            text_offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self.known) > _WORD_CACHE_SIZE:
            self.known.clear()
        ids_by_word = list(map(self.known.get, words))
        cache_misses = [index for index, ids in enumerate(ids_by_word) if ids is None]
        separator_id = self._whole(self.separator)
        for indices in batched(cache_misses, _WORDS_PER_CALL):
            uncached_words = [words[index] for index in indices]
            encoded = self._whole(self.separator.join(uncached_words)).split(
                separator_id
            )
            if len(encoded) != len(uncached_words):
                encoded = map(self._whole, uncached_words)
            for index, word, ids in zip(indices, uncached_words, encoded):
                ids_by_word[index] = self.known[word] = ids
        return ids_by_word


def _split_normalized_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the words, normalised to reduce cardinality, and the index of each text's first word.

    A leading capital is lowercased unless a combining mark might follow it. A trailing full stop
    or comma that follows a letter is split into a separate piece.
    """
    words = split_words(texts)
    data = np.frombuffer(words.data, np.uint8).copy()
    starts = words.starts[:-1]
    stops = words.starts[1:] - 1
    should_lowercase = (
        (data[starts] >= ord("A"))
        & (data[starts] <= ord("Z"))
        & (data[starts + 1] < 0x80)
    )
    data[starts[should_lowercase]] += ord("a") - ord("A")
    last_bytes = data[stops - 1]
    prev_bytes = data[stops - 2]
    has_trailing_punct = (
        np.isin(last_bytes, list(b".,"))
        & (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
    )

    word_offsets = words.starts - np.arange(len(words.starts))
    piece_offsets = np.insert(
        word_offsets,
        np.flatnonzero(has_trailing_punct) + 1,
        word_offsets[1:][has_trailing_punct] - 1,
    )
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data[data != SPACE])]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(piece_offsets) - 1, buffers)
    return pieces, np.searchsorted(piece_offsets, word_offsets[words.firsts])
