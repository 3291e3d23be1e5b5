"""Compile multiple regular expressions into one minimal DFA over bytes.

Patterns use `re` syntax, must be ASCII, and may use literals, character classes, groups, alternation, greedy
quantifiers and `(?i:...)`. Anchors, lookarounds, backreferences and lazy quantifiers are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from re import _compiler as regex_compiler
from re import _parser as regex_parser

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = 0xFF
START_STATE = 0
MAX_STATES = 20_000
# Lane size in bytes. A scan splits its input into lanes and vectorises each step across them.
LANE = 256

_ALL_BYTES = bytes(range(SEPARATOR))


@dataclass(frozen=True)
class DFA:
    """`moves[state, byte_class[byte]]` is the next state; bit `i` of `accepts[state]` is set if pattern `i` matches."""

    byte_class: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray

    @classmethod
    def compile(
        cls, patterns: Sequence[str], *, anywhere: bool = False, backwards: bool = False
    ) -> DFA:
        """Compile the patterns, anchored at the first byte unless `anywhere` and reversed if `backwards`."""
        if not 0 < len(patterns) <= 64:
            raise ValueError("An automaton takes 1 to 64 patterns.")
        nfa = _NFA(backwards)
        if anywhere:
            nfa.edges[START_STATE].append((frozenset(range(256)), START_STATE))
        final_states = [
            nfa.add(regex_parser.parse(pattern.encode("ascii")), START_STATE)
            for pattern in patterns
        ]
        byte_class, transitions, subsets = nfa.determinise()
        accepts = [
            sum(1 << i for i, state in enumerate(final_states) if state in subset)
            for subset in subsets
        ]
        if accepts[START_STATE]:
            raise ValueError("A pattern must not match the empty text.")
        return cls(
            byte_class,
            *_minimise(
                transitions,
                np.array(accepts, np.min_scalar_type(2 ** len(patterns) - 1)),
            ),
        )

    def scan(self, data: np.ndarray) -> np.ndarray:
        """Return the bitmask of patterns accepted after each byte.

        Every lane first runs speculatively from the start state. If the previous lane ends in a different
        state, the leading bytes are rescanned until the states converge, which takes a few steps.
        """
        num_lanes = -(-len(data) // LANE)
        classes = np.zeros((num_lanes, LANE), np.uint8)
        classes.ravel()[: len(data)] = self.byte_class[data]
        transitions = self.moves.ravel()
        num_classes = self.moves.shape[1]
        steps = np.empty((LANE, num_lanes), np.int32)
        state = np.full(num_lanes, START_STATE, np.int32)
        for step, column in zip(steps, np.ascontiguousarray(classes.T)):
            state = transitions.take(
                state * num_classes + column, out=step, mode="clip"
            )

        states = np.ascontiguousarray(steps.T).ravel()
        state_view = memoryview(states)
        symbols = memoryview(classes.ravel())
        table = self._move_lists
        for pos in ((np.flatnonzero(steps[-1] != START_STATE) + 1) * LANE).tolist():
            while (
                pos < len(data)
                and (state := table[state_view[pos - 1]][symbols[pos]])
                != state_view[pos]
            ):
                state_view[pos] = state
                pos += 1
        return self.accepts[states[: len(data)]]

    def longest(self, pattern_index: int, data: bytes, start: int, stop: int) -> int:
        """Return the end offset of the pattern's longest match from `start` up to `stop`, or `start` if none."""
        table, byte_class, accepts, reachable = self._move_lists, *self._lookups
        end = start
        state = START_STATE
        pattern_bit = 1 << pattern_index
        for pos in range(start, stop):
            state = table[state][byte_class[data[pos]]]
            if accepts[state] & pattern_bit:
                end = pos + 1
            elif not reachable[state] & pattern_bit:
                break
        return end

    @cached_property
    def _move_lists(self) -> list[list[int]]:
        return self.moves.tolist()

    @cached_property
    def _lookups(self) -> tuple[list[int], list[int], list[int]]:
        """The byte classes and the per-state bitmasks of accepted and still reachable patterns, as lists."""
        reachable = self.accepts
        while (
            (
                expanded := reachable
                | np.bitwise_or.reduce(reachable[self.moves], axis=1)
            )
            != reachable
        ).any():
            reachable = expanded
        return self.byte_class.tolist(), self.accepts.tolist(), reachable.tolist()


class _NFA:
    """An NFA built by Thompson's construction. Edge labels are sets of bytes, or None for epsilon transitions."""

    def __init__(self, backwards: bool) -> None:
        self.edges: list[list[tuple[frozenset[int] | None, int]]] = [[]]
        self._direction = -1 if backwards else 1

    def add(
        self, pattern: regex_parser.SubPattern, state: int, flags: int | None = None
    ) -> int:
        """Add a parsed pattern starting at `state` and return its final state."""
        flags = pattern.state.flags if flags is None else flags
        for opcode, argument in list(pattern)[:: self._direction]:
            match opcode.name:
                case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY":
                    atom = regex_parser.SubPattern(
                        regex_parser.State(), [(opcode, argument)]
                    )
                    matched_bytes = b"".join(
                        regex_compiler.compile(atom, flags).findall(_ALL_BYTES)
                    )
                    state = self._follow([state], frozenset(matched_bytes))
                case "SUBPATTERN":
                    _, add_flags, del_flags, subpattern = argument
                    state = self.add(
                        subpattern, state, (flags | add_flags) & ~del_flags
                    )
                case "BRANCH":
                    state = self._follow(
                        [self.add(branch, state, flags) for branch in argument[1]]
                    )
                case "MAX_REPEAT":
                    state = self._repeat(*argument, state, flags)
                case _:
                    raise re.error(
                        f"{opcode.name} cannot be part of a finite automaton here"
                    )
        return self._follow([state])

    def determinise(self) -> tuple[np.ndarray, np.ndarray, list[frozenset[int]]]:
        """Convert to a DFA by subset construction over byte equivalence classes."""
        labels = {
            label for edges in self.edges for label, _ in edges if label is not None
        }
        signatures = np.array(
            [
                [byte in label for label in sorted(labels, key=sorted)]
                for byte in range(256)
            ]
        )
        _, representatives, byte_class = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )

        subsets = [self._closure([START_STATE])]
        state_ids = {subsets[0]: START_STATE}
        transitions = []
        for subset in subsets:
            byte_edges = [
                edge
                for state in subset
                for edge in self.edges[state]
                if edge[0] is not None
            ]
            for byte in representatives.tolist():
                next_subset = self._closure(
                    target for label, target in byte_edges if byte in label
                )
                if next_subset not in state_ids:
                    state_ids[next_subset] = len(subsets)
                    subsets.append(next_subset)
                transitions.append(state_ids[next_subset])
            if len(subsets) > MAX_STATES:
                raise ValueError(
                    f"These patterns need over {MAX_STATES} states; use fewer counted repeats."
                )
        return (
            byte_class.ravel().astype(np.uint8),
            np.array(transitions).reshape(len(subsets), -1),
            subsets,
        )

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        pattern: regex_parser.SubPattern,
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self.add(pattern, state, flags)
        if max_count == regex_parser.MAXREPEAT:
            loop_state = self._follow([state])
            self.edges[self.add(pattern, loop_state, flags)].append((None, loop_state))
            return self._follow([loop_state])
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self.add(pattern, exit_states[-1], flags))
        return self._follow(exit_states)

    def _follow(
        self, states: Sequence[int], label: frozenset[int] | None = None
    ) -> int:
        """Add and return a new state with an incoming edge from each of `states`."""
        for state in states:
            self.edges[state].append((label, len(self.edges)))
        self.edges.append([])
        return len(self.edges) - 1

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        stack = list(states)
        visited = set(stack)
        while stack:
            new_states = {
                target for label, target in self.edges[stack.pop()] if label is None
            } - visited
            visited |= new_states
            stack += new_states
        return frozenset(visited)


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise with Moore's algorithm: partition states by accept mask, then refine by transitions until stable."""
    block_ids = np.unique(accepts, return_inverse=True)[1]
    num_blocks = 0
    while num_blocks <= block_ids.max():
        num_blocks = block_ids.max() + 1
        block_ids = np.unique(
            np.column_stack([block_ids, block_ids[transitions]]),
            axis=0,
            return_inverse=True,
        )[1].ravel()
    # Represent each block by its first state so that the start state keeps its id.
    first_states = np.sort(np.unique(block_ids, return_index=True)[1])
    return (
        np.argsort(block_ids[first_states])[
            block_ids[transitions[first_states]]
        ].astype(np.int32),
        accepts[first_states],
    )
