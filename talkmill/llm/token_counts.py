"""Incrementally maintain exact token counts across edits, without re-encoding whole documents.

Each document has a segment tree. Its leaves are short runs of whole pre-tokens, and each node
stores the character and token counts of its subtree. An edit locates the affected leaves by
character offset, re-encodes only those, and updates their ancestors' sums. The trees are ordinary
columns, so they can be stored with the corpus, and neither building nor editing needs a shuffle.
"""

import re
from collections.abc import Callable, Iterable
from functools import partial
from itertools import accumulate, pairwise, zip_longest

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmill.llm.documents import with_struct_fields
from talkmill.llm.tasks import apply_text_udf, broadcast_by_value
from talkmill.llm.vocabularies import BYTE_BPE, TokenCounter, resolve_vocabulary_path

# The pre-tokenizer never matches or looks across a transition from non-whitespace to whitespace,
# so a leaf ends at the first such boundary after 96 characters.
_LEAF_PATTERN = re.compile(r".{96}.*?(?<=\S)(?=[ \n])|.+", re.DOTALL)

_TREE_SCHEMA = (
    "token_tree struct<chars: array<int>, tokens: array<int>>, n_tokens bigint"
)


def with_token_trees(
    documents: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Add ``token_tree`` and ``n_tokens`` to each document, using a byte-level BPE rank file.

    Null or empty text has zero tokens. Each row's count depends only on its full text, so IDs may
    be null or duplicated. Empty input produces empty output.
    """
    build_trees = partial(_build_trees, _broadcast_counter(documents, vocabulary_path))
    return with_struct_fields(documents, apply_text_udf(build_trees, _TREE_SCHEMA))


def apply_edits(
    documents: DataFrame, edits: Column, vocabulary_path: str | None = None
) -> DataFrame:
    """Apply edits to ``text`` and update the existing ``token_tree`` and ``n_tokens`` columns.

    ``edits`` is an array of structs with ``start``, ``stop`` and ``replacement``. Edits are applied
    sequentially, each replacing a half-open character range in the result of the previous one.
    Ranges are clamped to the text, and a range that is reversed or has a null stop is empty. A null
    replacement is treated as empty. Null edits and edits with a null start are skipped. Null text
    is treated as empty, but stays null if it has no edits. A null tree is built from the text first.
    The vocabulary must match the one used to build the trees.

    Adds ``reencoded_chars``, the number of characters re-encoded while applying the edits.
    """
    edit_batch = partial(
        _apply_edits_to_batch, _broadcast_counter(documents, vocabulary_path)
    )
    schema = f"text string, {_TREE_SCHEMA}, reencoded_chars bigint"
    result = apply_text_udf(
        edit_batch, schema, F.isnull("text"), F.col("token_tree"), edits
    )
    return with_struct_fields(documents, result)


class SegmentTree:
    """A text's leaves and their sums, stored in heap order: node n has children 2n and 2n + 1."""

    def __init__(
        self, text: str, count: Callable[[str], int], stored_sums: dict | None = None
    ):
        """Restore the tree from ``stored_sums`` if given, otherwise build it from the full text."""
        self.count = count
        if stored_sums:
            self.chars = stored_sums["chars"]
            self.tokens = stored_sums["tokens"]
            offsets = accumulate(self.chars[len(self.chars) // 2 :], initial=0)
            self.leaves = [text[start:stop] for start, stop in pairwise(offsets)]
        else:
            leaves = _LEAF_PATTERN.findall(text)
            self._lay_out(leaves, list(map(count, leaves)))

    @property
    def total(self) -> int:
        """The token count of the full text."""
        return self.tokens[1]

    def replace(self, start: int, stop: int, replacement: str) -> int:
        """Replace a character range and return the number of characters re-encoded."""
        length = self.chars[1]
        start = min(max(start, 0), length)
        stop = min(max(stop, start), length)
        # Include one unedited character on each side to keep the region on pre-token boundaries.
        first, offset = self._leaf_at(start - 1)
        last, _ = self._leaf_at(min(stop, length - 1))
        region = "".join(self.leaves[first : last + 1])
        region = region[: start - offset] + replacement + region[stop - offset :]
        leaves = _LEAF_PATTERN.findall(region)
        leaf_indices = range(first, last + 1)
        # Merge a short trailing leaf into the previous one, so small insertions need no new leaf.
        if len(leaves) == len(leaf_indices) + 1 and len(leaves[-1]) < len(leaves[-2]):
            leaves[-2:] = [leaves[-2] + leaves[-1]]
        if len(leaves) <= len(leaf_indices):
            for index, leaf in zip_longest(leaf_indices, leaves, fillvalue=""):
                self._set_leaf(index, leaf)
        else:
            token_counts = self.tokens[len(self.leaves) :]
            token_counts[first : last + 1] = map(self.count, leaves)
            self.leaves[first : last + 1] = leaves
            self._lay_out(
                list(filter(None, self.leaves)), list(filter(None, token_counts))
            )
        return len(region)

    def _lay_out(self, leaves: list[str], token_counts: list[int]) -> None:
        """Build the tree from leaves and token counts, padding with empty leaves to a power of two."""
        padding = (1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves)
        self.leaves = leaves + [""] * padding
        self.chars = _build_heap_sums(list(map(len, self.leaves)))
        self.tokens = _build_heap_sums(token_counts + [0] * padding)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at ``position`` (the first leaf for -1)."""
        node, offset = 1, 0
        while node < len(self.leaves):
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node - len(self.leaves), offset

    def _set_leaf(self, index: int, leaf: str) -> None:
        self.leaves[index] = leaf
        node = len(self.leaves) + index
        char_delta = len(leaf) - self.chars[node]
        token_delta = self.count(leaf) - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


def _build_heap_sums(leaves: list[int]) -> list[int]:
    sums = [0] * len(leaves) + leaves
    for node in reversed(range(1, len(leaves))):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _broadcast_counter(documents: DataFrame, path: str | None) -> Broadcast:
    return broadcast_by_value(
        documents.sparkSession, TokenCounter(path or resolve_vocabulary_path(BYTE_BPE))
    )


def _build_trees(counter: Broadcast, texts: list[bytes]) -> Iterable[tuple]:
    trees = (
        SegmentTree(text.decode(errors="replace"), counter.value) for text in texts
    )
    return zip(*(((tree.chars, tree.tokens), tree.total) for tree in trees))


def _apply_edits_to_batch(
    counter: Broadcast,
    texts: list[bytes],
    nulls: list[bool],
    trees: list[dict],
    edits: list,
) -> Iterable[tuple]:
    results = []
    for text, is_null, stored_sums, row_edits in zip(texts, nulls, trees, edits):
        tree = SegmentTree(text.decode(errors="replace"), counter.value, stored_sums)
        reencoded_lengths = [
            tree.replace(edit["start"], edit["stop"] or 0, edit["replacement"] or "")
            for edit in row_edits or []
            if edit and edit["start"] is not None
        ]
        edited_text = (
            None if is_null and not reencoded_lengths else "".join(tree.leaves)
        )
        results.append(
            (edited_text, (tree.chars, tree.tokens), tree.total, sum(reencoded_lengths))
        )
    return zip(*results)
