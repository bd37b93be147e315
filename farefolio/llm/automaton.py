"""A generalised suffix automaton that matches any contiguous word sequence from a set of items."""

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """A suffix automaton over a set of items, with an index of their windows.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. The
    number of states is less than twice the total word count.
    """

    def __init__(self, items: Sequence[tuple[str | None, Sequence[int]]], window: int):
        self._edges: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        # Mark each window's state with the window length and the IDs of the items containing it.
        self._marks: dict[int, tuple[int, set[str | None]]] = {}
        for item_id, words in items:
            length, state = min(window, len(words)), _ROOT
            for count, word in enumerate(words, 1):
                state = self._edges[state][word]
                while self._longest[self._link[state]] >= length:
                    state = self._link[state]
                if count >= length:
                    self._marks.setdefault(state, (length, set()))[1].add(item_id)
        self.shortest_window = min(
            (length for length, _ in self._marks.values()), default=window
        )

        self._marked_suffix = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            link = self._link[state]
            self._marked_suffix[state] = (
                link if link in self._marks else self._marked_suffix[link]
            )

    def scan(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(end, length, marked_state, match_length)`` for each window found in ``words``.

        ``match_length`` is the length of the longest match with any item that ends at ``end``.
        """
        edges = self._edges
        suffix_links = self._link
        max_lengths = self._longest
        marks = self._marks
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = edges[state].get(word, _ROOT)
            match_length = match_length + 1 if state else 0
            if match_length >= self.shortest_window:
                marked_state = state if state in marks else self._marked_suffix[state]
                while marked_state:
                    if marks[marked_state][0] <= match_length:
                        yield end, marks[marked_state][0], marked_state, match_length
                    marked_state = self._marked_suffix[marked_state]

    def items_at(self, marked_states: Iterable[int]) -> set[str | None]:
        """Return the IDs of the items that contain a window from any of ``marked_states``."""
        return set().union(*(self._marks[state][1] for state in marked_states))

    def _extend(self, state: int, word: int) -> int:
        """Get or create the state for the longest sequence in ``state`` followed by ``word``."""
        if word in self._edges[state]:
            return self._exact_successor(state, word)
        new_state = self._add({}, _ROOT, self._longest[state] + 1)
        while state >= 0 and word not in self._edges[state]:
            self._edges[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Follow a transition, cloning the target state if it also represents longer sequences."""
        target = self._edges[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add(dict(self._edges[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone

    def _add(self, edges: dict[int, int], suffix_link: int, max_length: int) -> int:
        self._edges.append(edges)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1
