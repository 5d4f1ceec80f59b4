"""A generalised suffix automaton over tokenized test items that maps each window to the items containing it."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Accepts every contiguous token sequence that occurs in an item, using at most two states per token.

    A state represents the substrings that share the same end positions: ``length`` is the token count of the longest,
    and ``link`` is the suffix link. A window is ``window_size`` consecutive tokens, or the entire item if shorter.
    """

    def __init__(
        self, items: Iterable[tuple[str, Sequence[int]]], window_size: int
    ) -> None:
        self._edges: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        items = [(item_id, tokens) for item_id, tokens in items if tokens]
        for _, tokens in items:
            state = _ROOT
            for token in tokens:
                state = self._extend(state, token)

        self.shortest_window = min([window_size, *(len(tokens) for _, tokens in items)])
        self._window = window_size
        self._items: dict[int, set[str]] = defaultdict(set)
        for item_id, tokens in items:
            self._mark_windows(item_id, tokens)
        self._nearest_window = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            self._nearest_window[state] = (
                state
                if state in self._items
                else self._nearest_window[self._link[state]]
            )

    def windows_in(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Scan tokens and yield ``(start, end, window_state, match_length)`` per matching window, ordered by ``end``.

        ``match_length`` is the length of the longest substring that ends at ``end`` and occurs in an item.
        """
        edges = self._edges
        link = self._link
        length = self._length
        nearest_window = self._nearest_window
        state = match_length = 0
        for end, token in enumerate(tokens, 1):
            while state != _ROOT and token not in edges[state]:
                state = link[state]
                match_length = length[state]
            state = edges[state].get(token, _ROOT)
            match_length = 0 if state == _ROOT else match_length + 1
            window_state = nearest_window[state]
            while window_state != _ROOT:
                size = min(length[window_state], self._window)
                if size <= match_length:
                    yield end - size, end, window_state, match_length
                window_state = nearest_window[link[window_state]]

    def items_with(self, window_states: Iterable[int]) -> set[str]:
        """Return the ids of the items that contain any of the given windows."""
        return set().union(*(self._items[state] for state in window_states))

    def _mark_windows(self, item_id: str, tokens: Sequence[int]) -> None:
        """Record the item on the state of each of its windows.

        An entire item is the longest substring of its state, so no state represents two windows.
        """
        state = _ROOT
        for end, token in enumerate(tokens, 1):
            state = self._edges[state][token]
            while self._length[self._link[state]] >= self._window:
                state = self._link[state]
            if end >= min(self._window, len(tokens)):
                self._items[state].add(item_id)

    def _extend(self, state: int, token: int) -> int:
        if token in self._edges[state]:
            return self._successor(state, token)
        new_state = self._new_state({}, _ROOT, self._length[state] + 1)
        while state != -1 and token not in self._edges[state]:
            self._edges[state][token] = new_state
            state = self._link[state]
        if state != -1:
            self._link[new_state] = self._successor(state, token)
        return new_state

    def _successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self._edges[state][token]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._new_state(
            dict(self._edges[target]), self._link[target], self._length[state] + 1
        )
        self._link[target] = clone
        while state != -1 and self._edges[state].get(token) == target:
            self._edges[state][token] = clone
            state = self._link[state]
        return clone

    def _new_state(self, edges: dict[int, int], link: int, length: int) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._length.append(length)
        return len(self._link) - 1
