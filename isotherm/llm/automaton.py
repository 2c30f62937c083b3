"""One deterministic automaton for many search rules.

:func:`compile_rules` turns regular expressions over ASCII into a single
minimal automaton by subset construction and partition refinement.
:class:`RuleScanner` runs its transition array over many texts in one pass
over their bytes and tells where matches end; :class:`StartFinder` reads back
from there to where they begin.
"""

from __future__ import annotations

import re
from re import _constants as kinds
from re import _parser

import numpy as np

from isotherm.llm.texts import SCAN_WIDTH, scan_rows


class _Fragments:
    """Nondeterministic automaton that grows one parsed expression at a time."""

    def __init__(self):
        self.empty: list[list[int]] = []
        self.steps: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.empty.append([])
        self.steps.append(None)
        return len(self.steps) - 1

    def add(self, parsed, at: int, any_case: bool = False) -> int:
        """Append ``parsed`` behind state ``at`` and return the state where it ends."""
        for kind, value in parsed:
            if kind in (kinds.LITERAL, kinds.IN):
                chars = self._chars([(kind, value)] if kind is kinds.LITERAL else value)
                if any_case:
                    chars |= {ord(chr(c).swapcase()) for c in chars if chr(c).isalpha()}
                after = self.state()
                self.steps[at], at = (frozenset(chars), after), after
            elif kind is kinds.SUBPATTERN:
                at = self.add(value[3], at, any_case or bool(value[1] & re.IGNORECASE))
            elif kind is kinds.BRANCH:
                end = self.state()
                for branch in value[1]:
                    start = self.state()
                    self.empty[at].append(start)
                    self.empty[self.add(branch, start, any_case)].append(end)
                at = end
            elif kind is kinds.MAX_REPEAT:
                at = self._repeat(*value, at, any_case)
            else:
                raise ValueError(f"search rules cannot use {kind}")
        return at

    def _repeat(self, least: int, most: int, body, at: int, any_case: bool) -> int:
        for _ in range(least):
            at = self.add(body, at, any_case)
        start, end = self.state(), self.state()
        self.empty[at] += [start, end]
        if most is kinds.MAXREPEAT:
            self.empty[self.add(body, start, any_case)] += [start, end]
            return end
        for _ in range(most - least):
            at = self.add(body, start, any_case)
            start = self.state()
            self.empty[at] += [start, end]
        return end

    @staticmethod
    def _chars(items) -> set[int]:
        chars: set[int] = set()
        for kind, value in items:
            if kind is kinds.LITERAL:
                chars.add(value)
            elif kind is kinds.RANGE:
                chars.update(range(value[0], value[1] + 1))
            else:
                raise ValueError(f"search rules cannot use {kind} in a set")
        if max(chars) > 127:
            raise ValueError("search rules are limited to ASCII")
        return chars

    def closure(self, states) -> frozenset[int]:
        found, open_ = set(states), list(states)
        while open_:
            for x in self.empty[open_.pop()]:
                if x not in found:
                    found.add(x)
                    open_.append(x)
        return frozenset(found)


def compile_rules(patterns: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compile ``patterns`` for an unanchored search.

    Returns the class of each byte, the next state by state and class, and
    per state the rules that end there as a bit mask.  State 0 is the start
    and class 0 holds the bytes that no rule mentions.
    """
    nfa = _Fragments()
    starts, ends = [], {}
    for i, pattern in enumerate(patterns):
        starts.append(nfa.state())
        ends[nfa.add(_parser.parse(pattern, re.ASCII), starts[-1])] = 1 << i
    # Bytes that every rule treats alike share a class.
    sets = sorted({step[0] for step in nfa.steps if step}, key=sorted)
    members = [tuple(b in chars for chars in sets) for b in range(256)]
    numbers = {members[255]: 0}
    classes = np.array([numbers.setdefault(m, len(numbers)) for m in members], np.uint8)
    sample = [int(np.argmax(classes == c)) for c in range(len(numbers))]

    start = nfa.closure(starts)
    known, queue, rows = {start: 0}, [start], []
    for states in queue:  # grows while new subsets turn up
        row = []
        for byte in sample:
            moved = {step[1] for x in states if (step := nfa.steps[x]) and byte in step[0]}
            target = nfa.closure(moved) | start
            if target not in known:
                known[target] = len(queue)
                queue.append(target)
            row.append(known[target])
        rows.append(row)
    table = np.array(rows)
    masks = np.array([sum(ends.get(x, 0) for x in states) for states in queue])

    # Minimise: split groups of states until all members of a group move to the same groups.
    _, group = np.unique(masks, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack((group, group[table])), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    # Number the groups so that the start's is 0.
    order = np.arange(group.max() + 1)
    order[[0, group[0]]] = order[[group[0], 0]]
    group = order[group]
    first = np.unique(group, return_index=True)[1]
    return classes, group[table][first], masks[first]


class RuleScanner:
    """Tells where in each text the matches of which rules end."""

    def __init__(self, patterns: list[str]):
        self.classes, table, masks = compile_rules(patterns)
        self.width = table.shape[1]
        self.next = (table * self.width).astype(np.int32).ravel()
        self.found = np.repeat(masks, self.width).astype(np.min_scalar_type(int(masks.max())))

    def _run(self, rows: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last state of each column, and the rules that match up to each byte."""
        ends = np.empty(rows.shape, self.found.dtype)
        for i, step in enumerate(rows):
            state = self.next[state + step]
            ends[i] = self.found[state]
        return state, ends

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every byte that ends a match: number of the text, place in it, and the rules as a bit mask, in order.

        Long texts are scanned in pieces side by side.  A piece whose
        predecessor did not end in the start state is scanned again from the
        right state, until all pieces fit together.
        """
        rows, owner = scan_rows(texts, self.classes)
        begin = np.zeros(len(owner), np.int32)
        end, ends = self._run(rows, begin)
        follows = np.flatnonzero(owner[1:] == owner[:-1]) + 1
        while len(again := follows[end[follows - 1] != begin[follows]]):
            begin[again] = end[again - 1]
            end[again], ends[:, again] = self._run(np.ascontiguousarray(rows[:, again]), begin[again])
        hit = np.flatnonzero(ends.any(axis=0))
        column, at = np.nonzero(ends[:, hit].T)
        piece = hit[column]
        return owner[piece], (piece - np.searchsorted(owner, owner[piece])) * SCAN_WIDTH + at, ends[at, piece]


class StartFinder:
    """Finds where a match of ``pattern`` begins, reading backwards from its end."""

    def __init__(self, pattern: str):
        forward, self.back = _Fragments(), _Fragments()
        self.first = forward.state()
        last = forward.add(_parser.parse(pattern, re.ASCII), self.first)
        for _ in forward.steps:
            self.back.state()
        for state, (targets, step) in enumerate(zip(forward.empty, forward.steps, strict=True)):
            for target in targets:
                self.back.empty[target].append(state)
            if step:
                self.back.steps[step[1]] = (step[0], state)
        self.last = self.back.closure([last])
        self.moves: dict[tuple[frozenset[int], int], frozenset[int]] = {}

    def start(self, data: bytes, end: int, least: int) -> int | None:
        """The first place, ``least`` or later, where a match that ends at ``end`` begins."""
        states, found = self.last, None
        for at in range(end - 1, least - 1, -1):
            key = states, data[at]
            if key not in self.moves:
                steps = filter(None, map(self.back.steps.__getitem__, states))
                self.moves[key] = self.back.closure([before for chars, before in steps if data[at] in chars])
            states = self.moves[key]
            if not states:
                break
            if self.first in states:
                found = at
        return found
