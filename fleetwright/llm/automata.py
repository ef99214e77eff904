"""Compile regular expressions to minimal deterministic finite automata (DFAs) over UTF-8 bytes.

Patterns may use characters, classes, groups, ``(?i:...)``, ``|`` and the greedy quantifiers. They
match bytes, as Python's ``re`` does for a bytes pattern.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe text delimiter.
SEPARATOR = b"\xff"

_LANE_BYTES = 512
_TOKEN = re.compile(
    rb"\((?:\?i?:)?|\{\d+(?:,\d*)?\}|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9a-fA-F]{2}|\\.|.",
    re.DOTALL,
)
_UNSUPPORTED = re.compile(rb"[$^*+?]|\{.+|\\[AZbB0-9]")
_SHORTHANDS = {b"*": b"{0,}", b"+": b"{1,}", b"?": b"{0,1}"}


@dataclass(frozen=True, eq=False)
class Automaton:
    """A DFA with start state 0 and transition table ``transitions[state, byte]``.

    Bit i of ``accepts[state]`` is set if the state accepts pattern i.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each input byte.

        The input is split into lanes that run speculatively in parallel from state 0. Each lane is
        then replayed from its actual start state until the runs converge, usually at the first byte.
        """
        table = (self.transitions << 8).ravel()
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES))
        steps = padded.reshape(-1, _LANE_BYTES).T.astype(np.int32, order="C")
        states = np.zeros(steps.shape[1], np.int32)
        for step in steps:
            states = step[:] = table.take(states + step)
        states = steps.T.flatten()

        table_view = memoryview(table)
        data_view = memoryview(padded)
        states_view = memoryview(states)
        for lane_start in range(_LANE_BYTES, len(padded), _LANE_BYTES):
            for pos in range(lane_start, lane_start + _LANE_BYTES):
                state = table_view[states_view[pos - 1] + data_view[pos]]
                if state == states_view[pos]:
                    break
                states_view[pos] = state
        return states[: len(data)] >> 8

    def match_ends(self, data: bytes, start: int) -> list[int]:
        """Return the end offsets of all matches that begin at ``start``, in ascending order."""
        transitions, accepts, is_dead = self._as_lists
        state, ends = 0, [start] if accepts[0] else []
        for pos in range(start, len(data)):
            state = transitions[state][data[pos]]
            if accepts[state]:
                ends.append(pos + 1)
            elif is_dead[state]:
                break
        return ends

    @cached_property
    def _as_lists(self) -> tuple[list, list, list]:
        is_sink = (self.transitions == np.arange(len(self.accepts))[:, None]).all(
            axis=1
        )
        return self.transitions.tolist(), self.accepts.tolist(), is_sink.tolist()


def compile_patterns(
    patterns: Sequence[str], *, backwards: bool = False, anywhere: bool = False
) -> Automaton:
    """Build the minimal DFA that reports which patterns match the bytes read so far.

    With ``backwards``, the DFA expects its input in reverse order. With ``anywhere``, matches are
    unanchored and may start at any offset.
    """
    nfa = _NFA(backwards)
    finals = [nfa.add() for _ in patterns]
    entries = [
        nfa.build(_parse(pattern), final) for pattern, final in zip(patterns, finals)
    ]
    start = nfa.closure(entries)

    # Group bytes that no pattern distinguishes into classes, with one column each while building.
    byte_sets = sorted({allowed for allowed, _ in nfa.moves.values()}, key=sorted)
    membership = [
        [True, *(byte in allowed for allowed in byte_sets)] for byte in range(256)
    ]
    _, representatives, byte_class = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )

    state_ids, subsets, rows = {start: 0}, [start], []
    for subset in subsets:
        moves = [nfa.moves[state] for state in subset if state in nfa.moves]
        rows.append([])
        for byte in representatives.tolist():
            next_subset = nfa.closure(
                target for allowed, target in moves if byte in allowed
            )
            next_subset = next_subset | start if anywhere else next_subset
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            rows[-1].append(state_ids[next_subset])
    masks = [
        sum(1 << final for final in finals if final in subset) for subset in subsets
    ]
    accepts = np.array(masks, np.min_scalar_type(2 ** len(patterns) - 1))
    transitions, accepts = _minimise(np.array(rows), accepts)
    return Automaton(
        transitions[:, byte_class.ravel()].astype(np.int32, order="C"), accepts
    )


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a DFA with Moore's partition refinement algorithm."""
    groups = np.unique(accepts, return_inverse=True)[1]
    num_groups = 0
    while groups.max() + 1 > num_groups:
        num_groups = groups.max() + 1
        signatures = np.column_stack([groups, groups[transitions]])
        groups = np.unique(signatures, axis=0, return_inverse=True)[1].ravel()
    first_states = np.unique(groups, return_index=True)[1]
    representatives = np.sort(first_states)
    return (
        np.searchsorted(representatives, first_states[groups])[
            transitions[representatives]
        ],
        accepts[representatives],
    )


@dataclass(frozen=True)
class _Repeat:
    """A regex AST node: a byte set or an alternation, repeated ``least`` to ``most`` times."""

    body: frozenset[int] | list[list[_Repeat]]
    least: int = 1
    most: int | None = 1


def _parse(pattern: str) -> _Repeat:
    tokens = deque([*_TOKEN.findall(pattern.encode()), b")"])

    def parse_group(flags: int) -> list[list[_Repeat]]:
        alternatives: list[list[_Repeat]] = [[]]
        while tokens:
            token = tokens.popleft()
            if token == b")":
                return alternatives
            if token == b"|":
                alternatives.append([])
            elif _UNSUPPORTED.fullmatch(token):
                raise ValueError(f"{token.decode()} is not supported here: {pattern}")
            elif token.startswith(b"("):
                subgroup = parse_group(
                    flags | re.IGNORECASE if token == b"(?i:" else flags
                )
                alternatives[-1].append(_Repeat(subgroup, *parse_quantifier()))
            else:
                allowed = b"".join(re.findall(token, bytes(range(SEPARATOR[0])), flags))
                alternatives[-1].append(
                    _Repeat(frozenset(allowed), *parse_quantifier())
                )
        raise ValueError(f"unbalanced brackets: {pattern}")

    def parse_quantifier() -> tuple[int, int | None]:
        token = tokens[0] if tokens else b""
        bounds = re.fullmatch(rb"\{(\d+)(,?)(\d*)\}", _SHORTHANDS.get(token, token))
        if not bounds:
            return 1, 1
        tokens.popleft()
        lower, comma, upper = bounds.groups()
        return int(lower), int(upper or lower) if upper or not comma else None

    tree = parse_group(0)
    if tokens:
        raise ValueError(f"unbalanced brackets: {pattern}")
    return _Repeat(tree)


class _NFA:
    """An NFA whose states have either one byte-set transition or epsilon transitions."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.jumps: list[list[int]] = []
        self.moves: dict[int, tuple[frozenset[int], int]] = {}

    def add(self, *epsilon_targets: int) -> int:
        self.jumps.append(list(epsilon_targets))
        return len(self.jumps) - 1

    def build(self, node: _Repeat, target: int) -> int:
        """Build a fragment that matches ``node`` and ends at ``target``; return its entry state."""
        entry = self.add(target)
        if node.most is None:
            self.jumps[entry].append(self._once(node, entry))
        else:
            for _ in range(node.most - node.least):
                entry = self.add(self._once(node, entry), target)
        for _ in range(node.least):
            entry = self._once(node, entry)
        return entry

    def _once(self, node: _Repeat, target: int) -> int:
        entry = self.add()
        if isinstance(node.body, frozenset):
            self.moves[entry] = (node.body, target)
            return entry
        for sequence in node.body:
            state = target
            for child in sequence if self.backwards else reversed(sequence):
                state = self.build(child, state)
            self.jumps[entry].append(state)
        return entry

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            state = stack.pop()
            if state not in visited:
                visited.add(state)
                stack.extend(self.jumps[state])
        return frozenset(visited)
