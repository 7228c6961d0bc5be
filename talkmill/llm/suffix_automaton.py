"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987)."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

_ROOT_STATE = 0


class BenchmarkItem(NamedTuple):
    """A benchmark item, matched by any text containing ``window`` of its consecutive words."""

    item_id: str
    words: Sequence[bytes]
    window: int


class SuffixAutomaton:
    """Accepts every word-level substring of any item, using fewer than two states per word.

    Each state represents the substrings that share the same end positions: the longest, whose
    length is in ``longest``, and its suffixes down to those of its suffix link in ``links``.
    """

    def __init__(self, items: Sequence[BenchmarkItem]):
        self.moves: list[dict[bytes, int]] = [{}]
        self.links = [_ROOT_STATE]
        self.longest = [0]
        for item in items:
            state = _ROOT_STATE
            for word in item.words:
                state = self._extend(state, word)
        self.windows = self._window_states(items)
        self.nearest_window = self._nearest(self.windows)

    def scan(self, words: Iterable[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the half-open span of every matching window, and the IDs of the matched items.

        Runs in a single pass, tracking the longest substring of any item that ends at each word.
        """
        transitions = self.moves
        links = self.links
        max_lengths = self.longest
        nearest_window = self.nearest_window
        spans, matches = [], set()
        state = match_length = 0
        for stop, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = links[state]
                match_length = max_lengths[state]
            if state := transitions[state].get(word, _ROOT_STATE):
                match_length += 1
                window_state = nearest_window[state]
                while window_state:
                    for length in self.windows[window_state]:
                        if length <= match_length:
                            spans.append((stop - length, stop))
                            matches.add((window_state, length))
                    window_state = nearest_window[links[window_state]]
        return spans, {
            item_id
            for window_state, length in matches
            for item_id in self.windows[window_state][length]
        }

    def _extend(self, last_state: int, word: bytes) -> int:
        """Return the state for ``last_state`` extended by ``word``, creating it if needed."""
        if word in self.moves[last_state]:
            return self._exact_move(last_state, word)
        new_state = self._add_state({}, _ROOT_STATE, self.longest[last_state] + 1)
        state = last_state
        while word not in self.moves[state]:
            self.moves[state][word] = new_state
            if state == _ROOT_STATE:
                return new_state
            state = self.links[state]
        self.links[new_state] = self._exact_move(state, word)
        return new_state

    def _exact_move(self, state: int, word: bytes) -> int:
        """Follow a transition, cloning the target first if it also represents longer substrings."""
        target = self.moves[state][word]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while self.moves[state][word] == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _window_states(
        self, items: Sequence[BenchmarkItem]
    ) -> dict[int, dict[int, list[str]]]:
        """Index item IDs by the state and length of each of their windows."""
        windows = defaultdict(dict)
        for item_id, words, window in items:
            state = _ROOT_STATE
            for prefix_length, word in enumerate(words, 1):
                state = self.moves[state][word]
                while self.longest[self.links[state]] >= window:
                    state = self.links[state]
                if prefix_length >= window:
                    windows[state].setdefault(window, []).append(item_id)
        return dict(windows)

    def _nearest(self, marked_states: dict) -> list[int]:
        """Map each state to its nearest marked suffix-link ancestor (inclusive), or the root."""
        nearest = [_ROOT_STATE] * len(self.moves)
        for state in sorted(range(len(nearest)), key=self.longest.__getitem__):
            nearest[state] = (
                state if state in marked_states else nearest[self.links[state]]
            )
        return nearest
