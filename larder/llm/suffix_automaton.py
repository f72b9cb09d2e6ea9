"""A generalised suffix automaton over word ids, used to find overlaps between a text and benchmark items.

Based on Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0
_NONE = -1


class SuffixAutomaton:
    """Accepts every substring (sequence of consecutive words) of any item.

    A state represents the substrings with the same end positions: its longest substring, and every suffix of it
    that is longer than the suffix link's longest substring. States are marked with the *windows* they represent.
    A window is any ``window`` consecutive words of an item, or the entire item if it is shorter.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [_NONE]
        self._longest = [0]
        for item in items:
            state = _ROOT
            for word in item:
                state = self._extend(state, word)
        self._windows = self._mark_windows(items, window)
        self._nearest_marked = [_ROOT] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            self._nearest_marked[state] = (
                state
                if state in self._windows
                else self._nearest_marked[self._link[state]]
            )

    def occurrences(
        self, words: Iterable[int]
    ) -> Iterator[tuple[int, int, int, tuple[int, ...]]]:
        """Yield (start, end, length of the longest match ending there, item indices) for each window in ``words``."""
        transitions = self._moves
        links = self._link
        max_lengths = self._longest
        nearest_marked = self._nearest_marked
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = links[state]
                match_length = max_lengths[state]
            state = transitions[state].get(word, _ROOT)
            match_length = match_length + 1 if state else 0
            marked_state = nearest_marked[state]
            while marked_state:
                for length, item_indices in self._windows[marked_state].items():
                    if length <= match_length:
                        yield end - length, end, match_length, item_indices
                marked_state = nearest_marked[links[marked_state]]

    def _extend(self, last: int, word: int) -> int:
        if word in self._moves[last]:
            return self._solid_target(last, word)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        while last != _NONE and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._link[last]
        if last != _NONE:
            self._link[new_state] = self._solid_target(last, word)
        return new_state

    def _solid_target(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, creating a clone if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state != _NONE and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _mark_windows(
        self, items: Sequence[Sequence[int]], window: int
    ) -> dict[int, dict[int, tuple[int, ...]]]:
        items_by_window = defaultdict(set)
        for item_index, item in enumerate(items):
            length, state = min(window, len(item)), _ROOT
            for end, word in enumerate(item, 1):
                state = self._moves[state][word]
                while self._longest[self._link[state]] >= length:
                    state = self._link[state]
                if end >= length:
                    items_by_window[state, length].add(item_index)
        windows: dict[int, dict[int, tuple[int, ...]]] = {}
        for (state, length), item_indices in items_by_window.items():
            windows.setdefault(state, {})[length] = tuple(item_indices)
        return windows
