"""Compile one or more regular expressions into a minimal byte-level DFA."""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe text delimiter.
SEPARATOR = 0xFF

_LANE_BYTES = 256

_QUANTIFIERS = {"?": (0, 1), "*": (0, None), "+": (1, None)}
_COUNTED_QUANTIFIER = re.compile(r"\{(\d+)(,?)(\d*)\}")
_REGEX_TOKEN = re.compile(
    r"\[\^?\]?(?:\\.|[^]\\])*\]|\\x..|\\.|\{\d+,?\d*\}|\(\?:|.", re.DOTALL
)
_UNSUPPORTED_SYNTAX = re.compile(r"[?*+^$]|\{.+|\\[AbBZ1-9]")


@dataclass(frozen=True)
class Pattern:
    """An ASCII regex limited to character classes, groups, alternation and greedy quantifiers."""

    expression: str
    ignore_case: bool = False


@dataclass(frozen=True)
class Automaton:
    """A DFA whose next state is `moves[state, classes[byte]]`.

    Bit i of `accepts[state]` is set if the state accepts pattern i.
    """

    classes: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int

    def longest_match(self, data: np.ndarray, start: int) -> int:
        """Return the end offset of the longest match at `start`, or `start` if there is none."""
        state, end = self.start, start
        for position in range(start, len(data)):
            state = self.moves.item(state, self.classes.item(data.item(position)))
            if state == self.dead:
                break
            if self.accepts.item(state):
                end = position + 1
        return end

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into vectorized lanes, each run speculatively from the start state. A
        fix-up pass then propagates the true state into each lane until the two converge, which
        usually takes only a few bytes.
        """
        num_classes = self.moves.shape[1]
        transitions = self.moves.ravel()
        classes = np.pad(self.classes[data], (0, -len(data) % _LANE_BYTES))
        steps = np.ascontiguousarray(classes.reshape(-1, _LANE_BYTES).T)
        states = np.empty(steps.shape, np.int32)
        current = np.int32(self.start)
        for step, step_states in zip(steps, states, strict=True):
            step_states[:] = current = transitions.take(current * num_classes + step)
        states = states.T.ravel()[: len(data)]

        unverified = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(unverified):
            corrected = transitions.take(
                states[unverified - 1] * num_classes + classes[unverified]
            )
            is_mismatch = corrected != states[unverified]
            states[unverified] = corrected
            unverified = unverified[is_mismatch & (unverified + 1 < len(data))] + 1
        return states


def compile_matcher(pattern: Pattern) -> Automaton:
    """Compile a DFA that accepts exactly the strings matching `pattern`."""
    nfa = _NFA(backwards=False)
    return nfa.determinise([nfa.add_pattern(pattern)])


def compile_start_finder(patterns: Sequence[Pattern]) -> Automaton:
    """Compile a DFA that scans reversed text and accepts wherever a match of any pattern starts."""
    if len(patterns) > 63:
        raise ValueError("one automaton holds at most 63 patterns")
    nfa = _NFA(backwards=True)
    nfa.reads[0].append((frozenset(range(256)), 0))
    return nfa.determinise([nfa.add_pattern(pattern) for pattern in patterns])


def _parse_alternatives(tokens: deque[str], flags: int) -> list[list[tuple]]:
    """Parse alternatives up to a closing parenthesis.

    Each alternative is a list of (byte set or group, min repeats, max repeats) terms.
    """
    alternatives = [[]]
    while tokens and (token := tokens.popleft()) != ")":
        if token == "|":
            alternatives.append([])
        elif _UNSUPPORTED_SYNTAX.fullmatch(token):
            raise ValueError(f"a finite automaton cannot express {token!r} here")
        elif token in ("(", "(?:"):
            alternatives[-1].append(
                (_parse_alternatives(tokens, flags), *_parse_quantifier(tokens))
            )
        else:
            matched_bytes = re.findall(
                token.encode("ascii"), bytes(range(SEPARATOR)), flags
            )
            alternatives[-1].append(
                (frozenset(b"".join(matched_bytes)), *_parse_quantifier(tokens))
            )
    return alternatives


def _parse_quantifier(tokens: deque[str]) -> tuple[int, int | None]:
    if tokens and tokens[0] in _QUANTIFIERS:
        return _QUANTIFIERS[tokens.popleft()]
    if tokens and _COUNTED_QUANTIFIER.fullmatch(tokens[0]):
        min_repeats, comma, max_repeats = _COUNTED_QUANTIFIER.fullmatch(
            tokens.popleft()
        ).groups()
        return int(min_repeats), (
            None if comma and not max_repeats else int(max_repeats or min_repeats)
        )
    return 1, 1


class _NFA:
    """Builder for a nondeterministic finite automaton. Node 0 is the start node."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.reads: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        self.skips: dict[int, list[int]] = defaultdict(list)
        self.numbers = count(1)

    def add_pattern(self, pattern: Pattern) -> int:
        """Add `pattern` at the start node and return its accepting node."""
        flags = re.compile(
            pattern.expression.encode("ascii"), re.I * pattern.ignore_case
        ).flags
        return self._add(
            _parse_alternatives(deque(_REGEX_TOKEN.findall(pattern.expression)), flags),
            0,
        )

    def determinise(self, accepting_nodes: Sequence[int]) -> Automaton:
        """Convert to a DFA by subset construction, then minimise it."""
        byte_sets = list(
            {byte_set for edges in self.reads.values() for byte_set, _ in edges}
        )
        signatures = [
            [True, *(byte in byte_set for byte_set in byte_sets)] for byte in range(256)
        ]
        _, representatives, classes = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        subsets = [self._closure([0]), frozenset()]
        state_ids = {subset: state for state, subset in enumerate(subsets)}
        transitions = []
        for subset in subsets:
            edges = [edge for node in subset for edge in self.reads[node]]
            for byte in representatives.tolist():
                next_subset = self._closure(
                    node for byte_set, node in edges if byte in byte_set
                )
                if next_subset not in state_ids:
                    state_ids[next_subset] = len(subsets)
                    subsets.append(next_subset)
                transitions.append(state_ids[next_subset])
        accepts = [
            sum((node in nodes) << bit for bit, node in enumerate(accepting_nodes))
            for nodes in subsets
        ]
        return _minimise_dfa(
            classes, np.reshape(transitions, (len(subsets), -1)), np.array(accepts)
        )

    def _add(self, atom: frozenset[int] | list, source: int) -> int:
        end = next(self.numbers)
        if isinstance(atom, frozenset):
            self.reads[source].append((atom, end))
            return end
        for alternative in atom:
            node = source
            for term in reversed(alternative) if self.backwards else alternative:
                node = self._add_repeated(*term, node)
            self.skips[node].append(end)
        return end

    def _add_repeated(
        self,
        atom: frozenset[int] | list,
        min_repeats: int,
        max_repeats: int | None,
        node: int,
    ) -> int:
        for _ in range(min_repeats):
            node = self._add(atom, node)
        end = next(self.numbers)
        self.skips[node].append(end)
        if max_repeats is None:
            self.skips[self._add(atom, end)].append(end)
        for _ in range(min_repeats, max_repeats or 0):
            node = self._add(atom, node)
            self.skips[node].append(end)
        return end

    def _closure(self, nodes: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += self.skips[node]
        return frozenset(visited)


def _minimise_dfa(
    classes: np.ndarray, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Merge equivalent states by partition refinement.

    In the input, state 0 is the start state and state 1 is the dead state.
    """
    _, representatives, groups = np.unique(
        accepts, return_index=True, return_inverse=True
    )
    previous_count = 0
    while len(representatives) > previous_count:
        previous_count = len(representatives)
        signatures = np.column_stack([groups, groups[transitions]])
        _, representatives, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    merged_transitions = groups[transitions[representatives]].astype(np.int32)
    return Automaton(
        classes.astype(np.uint8),
        merged_transitions,
        accepts[representatives],
        *groups[:2].tolist(),
    )
