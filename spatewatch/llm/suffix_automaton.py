"""A word-level generalised suffix automaton over multiple items (Blumer et al., 1985).

It recognises every word n-gram of every item. Scanning a text yields the longest match ending at
each word, in time linear in the text length. A *window* is an n-gram long enough to be reported
as a match; each item specifies its own window length.
"""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

ROOT = 0
NONE = -1


@dataclass(frozen=True)
class Automaton:
    """A compiled automaton stored in flat arrays, using about 70 bytes per indexed word."""

    vocabulary: dict[bytes, int]
    item_ids: list[str | None]
    # Per state: max n-gram length, suffix link, edge offset, longest window (own or inherited).
    length: array
    link: array
    first_edge: array
    longest_window: array
    # Per edge, sorted by state and word id.
    edge_word: array
    edge_target: array
    # Per window: length, next shorter window that is a suffix of it, and offset into owners.
    window_length: array
    shorter_window: array
    first_owner: array
    owners: array

    def matches(self, word_ids: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (words read, longest window, longest match length) wherever a window ends."""
        first_edge = self.first_edge
        edge_word = self.edge_word
        state, match_length = ROOT, 0
        for n_read, word_id in enumerate(word_ids, 1):
            while True:
                end = first_edge[state + 1]
                edge = bisect_left(edge_word, word_id, first_edge[state], end)
                if edge < end and edge_word[edge] == word_id:
                    state = self.edge_target[edge]
                    match_length = match_length + 1
                    break
                if state == ROOT:
                    break
                state = self.link[state]
                match_length = self.length[state]
            window = self.longest_window[state]
            while window != NONE and self.window_length[window] > match_length:
                window = self.shorter_window[window]
            if window != NONE:
                yield n_read, window, match_length

    def items_of(self, windows: Iterable[int]) -> set[str]:
        """Return the ids of the items that own any of these windows or their suffix windows."""
        seen, items = {NONE}, set()
        for window in windows:
            while window not in seen:
                seen.add(window)
                items.update(
                    self.owners[self.first_owner[window] : self.first_owner[window + 1]]
                )
                window = self.shorter_window[window]
        return {self.item_ids[item] for item in items} - {None}


class AutomatonBuilder:
    """Builds an automaton incrementally, one item at a time."""

    def __init__(self) -> None:
        self.n_words = 0
        self._vocabulary: dict[bytes, int] = {}
        self._items: list[tuple[str | None, list[int], int]] = []
        self._length, self._link = [0], [NONE]
        self._edges: list[dict[int, int]] = [{}]

    def add(
        self, item_id: str | None, words: Sequence[bytes], window_length: int
    ) -> None:
        word_ids = [
            self._vocabulary.setdefault(word, len(self._vocabulary)) for word in words
        ]
        self._items.append((item_id, word_ids, window_length))
        self.n_words += len(word_ids)
        state = ROOT
        for word_id in word_ids:
            state = self._extend(state, word_id)

    def build(self) -> Automaton:
        owners = self._window_owners()
        longest_window = [NONE] * len(self._length)
        window_lengths = []
        shorter_window = []
        window_owners = []
        for state in sorted(range(1, len(self._length)), key=self._length.__getitem__):
            longest_window[state] = longest_window[self._link[state]]
            for length, items in sorted(owners.get(state, {}).items()):
                shorter_window.append(longest_window[state])
                longest_window[state] = len(window_lengths)
                window_lengths.append(length)
                window_owners.append(items)
        edges = self._edges
        return Automaton(
            vocabulary=self._vocabulary,
            item_ids=[item_id for item_id, _, _ in self._items],
            length=array("i", self._length),
            link=array("i", self._link),
            first_edge=array("i", accumulate(map(len, edges), initial=0)),
            longest_window=array("i", longest_window),
            edge_word=array("i", (word_id for out in edges for word_id in sorted(out))),
            edge_target=array(
                "i", (out[word_id] for out in edges for word_id in sorted(out))
            ),
            window_length=array("i", window_lengths),
            shorter_window=array("i", shorter_window),
            first_owner=array("i", accumulate(map(len, window_owners), initial=0)),
            owners=array("i", (item for items in window_owners for item in items)),
        )

    def _extend(self, last: int, word_id: int) -> int:
        """Return the state whose longest n-gram is that of ``last`` followed by ``word_id``."""
        if word_id in self._edges[last]:
            return self._exact_target(last, word_id)
        new_state = self._new_state(self._length[last] + 1, ROOT, {})
        while last != NONE and word_id not in self._edges[last]:
            self._edges[last][word_id] = new_state
            last = self._link[last]
        if last != NONE:
            self._link[new_state] = self._exact_target(last, word_id)
        return new_state

    def _exact_target(self, state: int, word_id: int) -> int:
        """Follow an edge, cloning the target state first if it also represents longer n-grams."""
        target = self._edges[state][word_id]
        if self._length[target] == self._length[state] + 1:
            return target
        edges = dict(self._edges[target])
        clone = self._new_state(self._length[state] + 1, self._link[target], edges)
        self._link[target] = clone
        while state != NONE and self._edges[state].get(word_id) == target:
            self._edges[state][word_id] = clone
            state = self._link[state]
        return clone

    def _new_state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self._length.append(length)
        self._link.append(link)
        self._edges.append(edges)
        return len(self._length) - 1

    def _window_owners(self) -> dict[int, dict[int, list[int]]]:
        """Return the indices of the items that own each window, keyed by state and length."""
        owners: dict[int, dict[int, list[int]]] = defaultdict(dict)
        for item, (_, word_ids, window_length) in enumerate(self._items):
            state = ROOT
            for n_read, word_id in enumerate(word_ids, 1):
                state = self._edges[state][word_id]
                while self._length[self._link[state]] >= window_length:
                    state = self._link[state]
                if n_read >= window_length:
                    owners[state].setdefault(window_length, []).append(item)
        return owners
