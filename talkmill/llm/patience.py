"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise, takewhile

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matching words, increasing in both sequences.

    Words that occur exactly once on each side are candidate anchors, and their longest common
    subsequence is kept. The gaps between anchors are aligned the same way, since more words are
    unique within a gap. A gap without anchors falls back to matching its common prefix or suffix.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        text_pos, template_pos = _index_unique_words(
            text, text_span
        ), _index_unique_words(template, template_span)
        anchors = longest_increasing_subsequence(
            [
                (text_pos[word], template_pos[word])
                for word in text_pos
                if word in template_pos
            ]
        )
        anchors = anchors or _match_prefix_or_suffix(
            text, text_span, template, template_span
        )
        if anchors:
            pairs += anchors
            boundaries = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            new_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(boundaries)
            )
            gaps += filter(all, new_gaps)
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, pile_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _index_unique_words(words: Sequence[Hashable], span: range) -> dict[Hashable, int]:
    positions = {}
    for pos in span:
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}


def _match_prefix_or_suffix(
    text: Sequence, text_span: range, template: Sequence, template_span: range
) -> list[Pair]:
    """Return the index pairs of the gap's common prefix, falling back to its common suffix."""
    for index_pairs in (
        zip(text_span, template_span),
        zip(reversed(text_span), reversed(template_span)),
    ):
        if matches := list(
            takewhile(lambda pair: text[pair[0]] == template[pair[1]], index_pairs)
        ):
            return sorted(matches)
    return []
