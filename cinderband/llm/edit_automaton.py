"""Fuzzy matching of words against a lexicon, using a Levenshtein automaton over a trie.

A state is the set of trie nodes reachable from the characters read so far, each with its minimum
edit distance. States and transitions are built lazily and cached in a transition table, so all
words in a slice advance with one vectorized lookup per character.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from cinderband.llm.text import CharacterMap, Words

_SUFFIX_WILDCARD = ""
_DEAD, _UNKNOWN = 0, -1


@dataclass(frozen=True)
class Term:
    """A lexicon entry: either a whole word or a stem that matches any suffix."""

    text: str
    is_stem: bool = False

    @property
    def max_edits(self) -> int:
        """The edit limit. It grows with length and is lower for stems, which allow any suffix."""
        return int(len(self.text) >= 6) if self.is_stem else min(2, len(self.text) // 4)


@dataclass(eq=False)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    max_edits: int = 0
    term: int | None = None
    is_ending: bool = False


class EditAutomaton:
    """Matches each word to its closest term by edit distance. Ties go to the earlier term."""

    def __init__(self, terms: Sequence[Term]):
        self._alphabet = [
            None,
            *sorted({letter for term in terms for letter in term.text}),
        ]
        symbols = {letter: symbol for symbol, letter in enumerate(self._alphabet)}
        self._symbols = CharacterMap(lambda character: symbols.get(character, 0))
        self._depth = 1 + max(
            (len(term.text) + term.max_edits for term in terms), default=0
        )
        self._states: list[frozenset] = []
        self._numbers: dict[frozenset, int] = {}
        self._accepted = np.empty((0, 2), np.int32)
        self._moves = np.empty((0, len(self._alphabet)), np.int32)
        self._number({})
        self._start = self._number(_epsilon_closure([(_build_trie(terms), 0)]))

    def match(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word indices, term indices and edit distances of the matches."""
        final_states = np.full(len(words.starts), _DEAD, np.int32)
        active = np.arange(len(final_states))
        states = np.full(len(final_states), self._start, np.int32)
        for depth in range(self._depth):
            states = self._advance(
                states, self._symbols(words.codes[words.starts[active] + depth])
            )
            final_states[active] = states
            still_active = (states != _DEAD) & (words.lengths[active] > depth + 1)
            active = active[still_active]
            states = states[still_active]
        edits, terms = self._accepted[final_states].T
        matched = np.flatnonzero(terms >= 0)
        return matched, terms[matched], edits[matched]

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        targets = self._moves[states, symbols]
        misses = np.flatnonzero(targets == _UNKNOWN)
        for state, symbol in set(
            zip(states[misses].tolist(), symbols[misses].tolist(), strict=True)
        ):
            target = self._number(_step(self._states[state], self._alphabet[symbol]))
            self._moves[state, symbol] = target
        targets[misses] = self._moves[states[misses], symbols[misses]]
        return targets

    def _number(self, distances: dict[_Node, int]) -> int:
        state = frozenset(distances.items())
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._moves):
                padding = ((0, state_id + 1), (0, 0))
                self._moves = np.pad(self._moves, padding, constant_values=_UNKNOWN)
                self._accepted = np.pad(self._accepted, padding)
            matches = (
                (edits, node.term) for node, edits in state if node.term is not None
            )
            self._accepted[state_id] = min(matches, default=(0, -1))
        return self._numbers[state]


def _build_trie(terms: Sequence[Term]) -> _Node:
    root = _Node(max_edits=max((term.max_edits for term in terms), default=0))
    for index, term in enumerate(terms):
        node = root
        for label in [*term.text, _SUFFIX_WILDCARD] if term.is_stem else term.text:
            node = node.children.setdefault(
                label, _Node(is_ending=label == _SUFFIX_WILDCARD)
            )
            node.max_edits = max(node.max_edits, term.max_edits)
        node.term = index if node.term is None else node.term
    return root


def _step(state: frozenset, letter: str | None) -> dict[_Node, int]:
    """Consume a letter as an insertion (free in a stem's suffix), a match or a substitution."""
    candidates = [(node, edits + (not node.is_ending)) for node, edits in state]
    for node, edits in state:
        candidates += [
            (child, edits + (label != letter)) for label, child in node.children.items()
        ]
    return _epsilon_closure(candidates)


def _epsilon_closure(stack: list[tuple[_Node, int]]) -> dict[_Node, int]:
    """Follow deletions and return the minimum distance of each node within its edit limit."""
    distances: dict[_Node, int] = {}
    while stack:
        node, edits = stack.pop()
        if edits < distances.get(node, node.max_edits + 1):
            distances[node] = edits
            stack += [
                (child, edits + (x != _SUFFIX_WILDCARD))
                for x, child in node.children.items()
            ]
    return distances
