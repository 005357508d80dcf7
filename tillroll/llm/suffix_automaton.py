"""Generalised suffix automaton over multiple word sequences (Blumer et al., 1987)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Accepts every word-level substring of the sequences. A state groups substrings with the same end positions.

    `longest[state]` is the length of the state's longest substring. `link[state]` is its suffix link: the state of the
    longest suffix with more end positions. `ends[state]` lists its end positions as (sequence index, exclusive end
    offset) pairs.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self._next: list[dict] = [{}]
        self.link, self.longest = [-1], [0]
        prefixes = []
        for sequence_index, words in enumerate(sequences):
            state = 0
            for end, word in enumerate(words, 1):
                state = self._extend(state, word)
                prefixes.append((state, sequence_index, end))
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.link]
        for state, sequence_index, end in prefixes:
            while state > 0:
                self.ends[state].append((sequence_index, end))
                state = self.link[state]

    def matching_statistics(
        self, words: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end offset, length, state) for the longest match at each end offset, if at least `min_length` long."""
        transitions = self._next
        link = self.link
        longest = self.longest
        vocabulary = self._next[0]
        state = length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = link[state]
                length = longest[state]
            state = transitions[state][word]
            length = length + 1
            if length >= min_length:
                yield end, length, state

    def suffix(self, state: int, length: int) -> int:
        """Return the state for the last `length` words of a substring in `state`."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _extend(self, state: int, word: Hashable) -> int:
        if word in self._next[state]:
            return self._solid_target(state, word)
        new_state = self._add(self.longest[state] + 1, 0, {})
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        target = self._next[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        self.link[target] = clone = self._add(
            self.longest[state] + 1, self.link[target], dict(self._next[target])
        )
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self.link[state]
        return clone

    def _add(self, longest: int, link: int, transitions: dict) -> int:
        self.longest.append(longest)
        self.link.append(link)
        self._next.append(transitions)
        return len(self.link) - 1
