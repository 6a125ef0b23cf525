"""Compile regular expressions into minimal deterministic finite automata (DFAs) over UTF-8 bytes.

Supports literals, character classes, ``.``, groups, ``|``, greedy quantifiers and a leading ``(?i)``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = 0xFF

_TOKEN = re.compile(
    r"\[\^?\]?(?:\\.|[^]\\])*\]|\\x..|\\.|\(\?:|\{\d+,?\d*\}|.", re.DOTALL
)
_UNSUPPORTED = re.compile(r"[$^*+?]|\{.+|\\[AbBZ0-9]")
_QUANTIFIERS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}
_MAX_STATES = 50_000
_LANE_BYTES = 512


@dataclass(frozen=True)
class Automaton:
    """A DFA: ``transitions[state, byte]`` is the next state, and ``accepts[state]`` a bitmask of accepted patterns."""

    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    @classmethod
    def compile(
        cls, patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
    ) -> Self:
        """Compile up to 63 patterns into one DFA. Matches are anchored at the first byte read unless ``anywhere``."""
        if len(patterns) > 63:
            raise ValueError("One automaton holds at most 63 patterns.")
        nfa = _GlushkovNfa(backwards)
        last_sets = [nfa.add(pattern) for pattern in patterns]
        # Group bytes that no pattern distinguishes into equivalence classes.
        class_masks, byte_class = np.unique(nfa.bytes, axis=1, return_inverse=True)
        positions_by_class = [
            frozenset(np.flatnonzero(column).tolist()) for column in class_masks.T
        ]
        restart_states = frozenset({0} if anywhere else ())

        subsets = [frozenset({0})]
        state_ids = {frozenset({0}): 0}
        table = []
        for subset in subsets:
            reachable = frozenset().union(
                *(nfa.follow[position] for position in subset)
            )
            targets = [
                reachable & allowed | restart_states for allowed in positions_by_class
            ]
            for target in targets:
                if state_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
            table.append([state_ids[target] for target in targets])
            if len(subsets) > _MAX_STATES:
                raise ValueError(
                    f"The patterns need over {_MAX_STATES} states; use fewer counted repeats."
                )
        accepts = np.array(
            [
                sum(1 << i for i, last in enumerate(last_sets) if last & subset)
                for subset in subsets
            ]
        )
        table = np.array(table)

        # Moore's DFA minimization: refine the partition until each class contains only equivalent states.
        n_classes, classes = 0, accepts
        while True:
            signatures = np.column_stack([classes, classes[table]])
            _, representatives, classes = np.unique(
                signatures, axis=0, return_index=True, return_inverse=True
            )
            if len(representatives) == n_classes:
                transitions = np.ascontiguousarray(
                    classes[table[representatives]][:, byte_class], np.int32
                )
                return cls(transitions, accepts[representatives], int(classes[0]))
            n_classes = len(representatives)

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes for a vectorized scan, each assumed to begin in the start state. A lane that
        actually begins in another state is then rescanned until both runs converge, usually within a few bytes.
        """
        lanes = np.full(
            (len(data) // _LANE_BYTES + 1, _LANE_BYTES), SEPARATOR, np.uint8
        )
        lanes.ravel()[: len(data)] = data
        flat_transitions = self.transitions.ravel()
        states = np.empty(lanes.shape[::-1], np.int32)
        current = np.full(len(lanes), self.start, np.int32)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            current = states[step] = flat_transitions.take(current << 8 | column)
        states = states.T.ravel()[: len(data)]

        table = memoryview(flat_transitions)
        states_view = memoryview(states)
        symbols = memoryview(lanes.ravel())
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for pos in range(lane_start, len(data)):
                state = table[states_view[pos - 1] << 8 | symbols[pos]]
                if state == states_view[pos]:
                    break
                states_view[pos] = state
        return states

    def match_ends(self, data: bytes, start: int) -> list[int]:
        """Return the end offsets of all matches that begin at ``start``, in ascending order."""
        table = memoryview(self.transitions)
        accepts = memoryview(self.accepts)
        state = self.start
        ends = []
        dead_state = table[state, SEPARATOR]
        for pos in range(start, len(data) + 1):
            if accepts[state]:
                ends.append(pos)
            if pos == len(data) or (state := table[state, data[pos]]) == dead_state:
                break
        return ends


class _Fragment(NamedTuple):
    """A subexpression: whether it matches the empty string, and its first and last position sets."""

    optional: bool = True
    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()


class _GlushkovNfa:
    """A Glushkov NFA with one state per byte position in the patterns, plus start state 0."""

    def __init__(self, backwards: bool):
        self._backwards = backwards
        self.bytes, self.follow = [[False] * 256], [set()]

    def add(self, pattern: str) -> frozenset[int]:
        """Add a pattern and return its accepting positions."""
        self._flags = re.IGNORECASE if pattern.startswith("(?i)") else 0
        self._tokens, self._at = [*_TOKEN.findall(pattern.removeprefix("(?i)")), ")"], 0
        re.compile(pattern.encode("ascii"))
        root = self._alternatives()
        self.follow[0] |= root.first
        return root.last | ({0} if root.optional else set())

    def _take(self) -> str:
        self._at += 1
        return self._tokens[self._at - 1]

    def _alternatives(self) -> _Fragment:
        branch = _Fragment()
        while self._tokens[self._at] not in ("|", ")"):
            branch = self._then(branch, self._repeated())
        if self._take() == ")":
            return branch
        return _Fragment(
            *(left | right for left, right in zip(branch, self._alternatives()))
        )

    def _repeated(self) -> _Fragment:
        atom_start, atom = self._at, self._atom()
        quantifier = _QUANTIFIERS.get(self._tokens[self._at], self._tokens[self._at])
        if not (counts := re.fullmatch(r"\{(\d+)(,?)(\d*)\}", quantifier)):
            return atom
        min_count = int(counts[1])
        max_count = counts[3] if counts[2] else counts[1]
        end = self._at + 1
        copies = [atom]
        while len(copies) < int(max_count or min_count):
            self._at = atom_start
            copies.append(self._atom())
        if not max_count:
            self._then(copies[-1], copies[-1])
        self._at = end
        optional = [
            copy._replace(optional=True)
            for copy in copies[min_count : int(max_count or 1)]
        ]
        return reduce(self._then, copies[:min_count] + optional, _Fragment())

    def _atom(self) -> _Fragment:
        token = self._take()
        if token in ("(", "(?:"):
            return self._alternatives()
        if _UNSUPPORTED.fullmatch(token):
            raise ValueError(
                f"An automaton has no anchors, lookarounds, lazy repeats or back references: {token}"
            )
        matches = re.compile(token.encode(), self._flags).fullmatch
        self.bytes.append(
            [byte != SEPARATOR and bool(matches(bytes([byte]))) for byte in range(256)]
        )
        self.follow.append(set())
        position = frozenset({len(self.follow) - 1})
        return _Fragment(False, position, position)

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        if self._backwards:
            left, right = right, left
        for position in left.last:
            self.follow[position] |= right.first
        first = left.first | right.first if left.optional else left.first
        last = right.last | left.last if right.optional else right.last
        return _Fragment(left.optional and right.optional, first, last)
