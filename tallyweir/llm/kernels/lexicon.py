"""Fuzzy matching of words against lexicon terms by edit distance.

The automaton is the intersection of a Levenshtein automaton with the trie of the terms: a state is
the set of trie nodes reachable from the input so far, each with its minimum edit distance.
States are determinised lazily, so a word costs one table lookup per character, and most words are
rejected after three.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_DEAD, _START, _UNEXPLORED = 0, 1, -1
# The cache of states and transitions is reset once it exceeds this many entries.
_MAX_ENTRIES = 4_000_000

_State = tuple[tuple[int, int], ...]


class Term(NamedTuple):
    """A lower-case word matched within `max_edits`, or a stem matched as an exact prefix."""

    text: str
    max_edits: int = 0
    is_stem: bool = False


class Automaton:
    """Matches words to `terms`, preferring fewest edits, then whole words, then earlier terms."""

    def __init__(self, terms: Sequence[Term]) -> None:
        self._terms = terms
        self._letters = sorted({char for term in terms for char in term.text})
        # Symbol 0 represents any character that does not occur in a term.
        self._symbol_of = np.zeros(
            max(map(ord, self._letters), default=0) + 2, np.int64
        )
        self._symbol_of[list(map(ord, self._letters))] = range(
            1, len(self._letters) + 1
        )
        self._longest = max(
            (len(term.text) + term.max_edits for term in terms), default=0
        )

        self._children: list[dict[int, int]] = [{}]
        self._budget, self._ending = [0], [[]]
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._forget_states()

    def _add_node(self) -> int:
        self._children.append({})
        self._budget.append(0)
        self._ending.append([])
        return len(self._children) - 1

    def _insert(self, term_id: int, term: Term) -> None:
        path = [0]
        for symbol in self._symbol_of[[ord(char) for char in term.text]].tolist():
            if symbol not in self._children[path[-1]]:
                self._children[path[-1]][symbol] = self._add_node()
            path.append(self._children[path[-1]][symbol])
        for node in path:
            self._budget[node] = max(self._budget[node], term.max_edits)
        self._ending[path[-1]].append(term_id)

    def _forget_states(self) -> None:
        self._states: list[tuple[_State, int]] = []
        self._numbers: dict[tuple[_State, int], int] = {}
        self._matches: list[tuple[int, bool, int]] = []
        self._table = np.full((64, len(self._letters) + 1), _UNEXPLORED, np.int32)
        self._entries = 0
        self._number([], -1)
        self._number([(0, 0)], -1)

    def _number(self, reachable: list[tuple[int, int]], stem_id: int) -> int:
        """Get or create the state id for the given (node, edits) pairs and matched stem."""
        min_edits: dict[int, int] = {}
        while reachable:
            node, edits = reachable.pop()
            if edits < min_edits.get(node, self._budget[node] + 1):
                min_edits[node] = edits
                # Deletion: a character of the term is missing from the word.
                reachable += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
        matches = [
            (edits, self._terms[term_id].is_stem, term_id)
            for node, edits in min_edits.items()
            for term_id in self._ending[node]
            if edits <= self._terms[term_id].max_edits
        ] + [(0, True, stem_id)] * (stem_id >= 0)
        stem_ids = [term_id for _, is_stem, term_id in matches if is_stem]
        state = (tuple(sorted(min_edits.items())), min(stem_ids, default=-1))
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._matches.append(min(matches, default=(0, False, -1)))
            self._entries += len(min_edits) + len(self._letters)
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNEXPLORED)]
                )
        return self._numbers[state]

    def _explore(self, state: int, symbol: int) -> None:
        nodes, stem_id = self._states[state]
        # The character is an insertion, or a match or substitution for a term's next character.
        reachable = [(node, edits + 1) for node, edits in nodes] + [
            (child, edits + (expected != symbol))
            for node, edits in nodes
            for expected, child in self._children[node].items()
        ]
        next_state = self._number(reachable, stem_id)
        self._table[state, symbol] = next_state

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the term id (or -1) and edit distance for each non-empty `code_points` range."""
        if self._entries > _MAX_ENTRIES:
            self._forget_states()
        num_symbols = self._table.shape[1]
        final_states = np.empty(len(starts), np.int64)
        words = np.arange(len(starts))
        states = np.full(len(starts), _START)
        pos = starts
        # Beyond the longest term, only an existing stem match can still apply.
        for _ in range(self._longest + 1):
            transitions = states * num_symbols + self._symbol_of.take(
                code_points[pos], mode="clip"
            )
            for transition in np.unique(
                transitions[self._table.take(transitions) == _UNEXPLORED]
            ).tolist():
                self._explore(*divmod(transition, num_symbols))
            final_states[words] = states = self._table.take(transitions)
            active = np.flatnonzero((states != _DEAD) & (pos + 1 < ends))
            words = words[active]
            states = states[active]
            pos = pos[active] + 1
            ends = ends[active]
        edits, _, term_ids = np.array(self._matches).T
        return term_ids[final_states], edits[final_states]
