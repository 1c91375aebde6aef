"""Words near a lexicon: a trie of terms crossed with Levenshtein automata, run over many words at once."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

NONE, EXACT, MISSPELLED = 0, 1, 2
LETTERS_AT_ONCE = 8_000_000
_MATCHED = (-1, 0)


class Lexicon:
    """Tells which words equal a term, begin with a stem, or are one edit away from a term of five letters or more.

    The trie's nodes, each with the edits used so far, are the states of an automaton
    over all terms at once.  It is made deterministic here, so that a word costs one
    table lookup per letter however many terms there are.
    """

    def __init__(self, terms: Iterable[str], stems: Iterable[str] = ()):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.stems: set[int] = set()
        self.longest: list[int] = [0]
        terms, stems = list(terms), list(stems)
        for term in sorted({t for t in terms if t}):
            self.ends[self._add(term, len(term))] = len(term)
        for stem in sorted({s for s in stems if s}):
            self.stems.add(self._add(stem, 0))
        # Longer words can be cut here: they match a stem by then or nothing.
        self.width = max(map(len, [*terms, *stems]), default=0) + 2
        letters = sorted({c for node in self.children for c in node})
        self.symbols = np.full(max(map(ord, letters), default=0) + 2, 1, dtype=np.int16)
        self.symbols[0] = 0
        for i, letter in enumerate(letters):
            self.symbols[ord(letter)] = i + 2
        self._determinise(["", *letters])

    def _add(self, term: str, length: int) -> int:
        node = 0
        for letter in term:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
                self.longest.append(0)
            node = self.children[node][letter]
            self.longest[node] = max(self.longest[node], length)
        return node

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the states reached by leaving out a letter of the term."""
        if any(e == 0 and n in self.stems for n, e in states) or _MATCHED in states:
            return frozenset([_MATCHED])
        skipped = {(child, 1) for n, e in states if e == 0 for child in self.children[n].values() if self.longest[child] >= 5}
        return frozenset(s for s in states | skipped if s[1] == 0 or (s[0], 0) not in states)

    def _after(self, states: frozenset, letter: str) -> frozenset:
        if _MATCHED in states:
            return states
        out = set()
        for node, edits in states:
            if letter in self.children[node]:
                out.add((self.children[node][letter], edits))
            if edits == 0:
                out |= {(child, 1) for child in self.children[node].values() if self.longest[child] >= 5}
                out.add((node, 1))
        return self._closed(out)

    def _determinise(self, letters: list[str]) -> None:
        start = self._closed({(0, 0)})
        numbers, queue, table = {start: 0}, [start], []
        for states in queue:
            row = [numbers[states]]
            for letter in letters:
                after = self._after(states, letter)
                if after not in numbers:
                    numbers[after] = len(queue)
                    queue.append(after)
                row.append(numbers[after])
            table.append(row)
        self.table = np.array(table, dtype=np.int32)
        self.kinds = np.array([self._kind(states) for states in queue], dtype=np.int8)

    def _kind(self, states: frozenset) -> int:
        if _MATCHED in states or any(e == 0 and n in self.ends for n, e in states):
            return EXACT
        return MISSPELLED if any(self.ends.get(n, 0) >= 5 for n, _ in states) else NONE

    def match(self, words: list[str]) -> np.ndarray:
        """``NONE``, ``EXACT`` or ``MISSPELLED`` for each word."""
        most = max(1, LETTERS_AT_ONCE // self.width)
        found = [self._kinds_of(words[i : i + most]) for i in range(0, len(words), most)]
        return np.concatenate([np.zeros(0, dtype=np.int8), *found])

    def _kinds_of(self, words: list[str]) -> np.ndarray:
        codes = np.array(words, dtype=f"<U{self.width}").view(np.uint32).reshape(len(words), self.width)
        codes = np.minimum(codes, len(self.symbols) - 1)
        state = np.zeros(len(words), dtype=np.int32)
        for i in range(self.width):
            state = self.table[state, self.symbols[codes[:, i]]]
        return self.kinds[state]
