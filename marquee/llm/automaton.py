"""One deterministic automaton that finds the matches of many patterns in a single pass over bytes.

Each pattern becomes a nondeterministic automaton, subset construction makes it
deterministic, and the automata of all patterns run side by side as one, minimised,
whose transition table is all that a scan looks at.  Only where a match ends does a
second small automaton, of the pattern read backwards, walk back to where it began.

A pattern's matches are those of a search from left to right: the leftmost, then the
longest, then on from its end.  One pass is enough for patterns whose match, once there,
only grows byte by byte; :class:`Scanner` refuses others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np

from marquee.shipping import ship_by_value

_TOKENS = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|\(\?i:|\(\?:|\{[0-9]+(?:,[0-9]*)?\}|.", re.DOTALL)
_REPEATS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


def parsed(pattern: str) -> tuple:
    """Tree of a pattern of ASCII characters, ``[]``, groups, ``(?i:)``, ``|``, ``?``, ``*``, ``+`` and ``{}``."""
    tokens = [*_TOKENS.findall(pattern), ""][::-1]

    def byte(token: str) -> int:
        return int(token[2:], 16) if token.startswith("\\x") else ord(token[-1])

    def one_of() -> frozenset[int]:
        chosen: set[int] = set()
        while tokens[-1] != "]":
            low = high = byte(tokens.pop())
            if tokens[-1] == "-" and tokens[-2] != "]":
                tokens.pop()
                high = byte(tokens.pop())
            chosen.update(range(low, high + 1))
        tokens.pop()
        return frozenset(chosen)

    def either_case(chosen: frozenset[int]) -> frozenset[int]:
        return chosen | {ord(case) for b in chosen if chr(b).isalpha() for case in (chr(b).lower(), chr(b).upper())}

    def choice(any_case: bool) -> tuple:
        branches: list[list[tuple]] = [[]]
        while tokens[-1] not in ("", ")"):
            token = tokens.pop()
            if token == "|":
                branches.append([])
                continue
            if token.startswith("(") and not token.startswith("\\"):
                node = choice(any_case or token == "(?i:")
                tokens.pop()
            else:
                chosen = one_of() if token == "[" else frozenset([byte(token)])
                node = "bytes", either_case(chosen) if any_case else chosen
            if tokens[-1] in _REPEATS:
                node = "repeat", node, *_REPEATS[tokens.pop()]
            elif tokens[-1].startswith("{"):
                low, _, high = tokens[-1][1:-1].partition(",")
                node = "repeat", node, int(low), int(high or low) if high or "," not in tokens[-1] else None
                tokens.pop()
            branches[-1].append(node)
        return "choice", [("row", branch) for branch in branches]

    return choice(False)


class _Threads:
    """Nondeterministic automaton of a tree, read forwards or backwards; state 0 is the match."""

    def __init__(self, tree: tuple, backwards: bool = False):
        self.takes: list[frozenset[int] | None] = [None]
        self.leads: list[list[int]] = [[]]
        self.backwards = backwards
        self.start = self.closed([self._wire(tree, 0)])

    def _state(self, takes: frozenset[int] | None, leads: list[int]) -> int:
        self.takes.append(takes)
        self.leads.append(leads)
        return len(self.takes) - 1

    def _wire(self, node: tuple, goal: int) -> int:
        """A state from which the node's text leads to ``goal``."""
        kind, body, *limits = node
        if kind == "bytes":
            return self._state(body, [goal])
        if kind == "choice":
            return self._state(None, [self._wire(branch, goal) for branch in body])
        if kind == "row":
            for part in body if self.backwards else reversed(body):
                goal = self._wire(part, goal)
            return goal
        low, high = limits
        if high is None:
            goal = self._state(None, [goal])
            self.leads[goal].append(self._wire(body, goal))
        for _ in range((high or low) - low):
            goal = self._state(None, [self._wire(body, goal), goal])
        for _ in range(low):
            goal = self._wire(body, goal)
        return goal

    def closed(self, states: list[int]) -> frozenset[int]:
        """States that take a byte, and the match, reachable without taking one."""
        found, open_states = set(), list(states)
        while open_states:
            state = open_states.pop()
            if state not in found:
                found.add(state)
                if self.takes[state] is None:
                    open_states += self.leads[state]
        return frozenset(s for s in found if s == 0 or self.takes[s] is not None)

    def after(self, states: frozenset[int], byte: int) -> frozenset[int]:
        return self.closed([self.leads[s][0] for s in states if self.takes[s] and byte in self.takes[s]])


def _explored(start: object, step: Callable, letters: list[int]) -> tuple[list, np.ndarray]:
    """All states reachable from ``start``, and the table of their next states by letter."""
    number, states, table = {start: 0}, [start], []
    for state in states:
        row = []
        for letter in letters:
            after = step(state, letter)
            if after not in number:
                number[after] = len(states)
                states.append(after)
            row.append(number[after])
        table.append(row)
    return states, np.array(table)


def minimised(table: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest automaton with the same marks along every text; its first state stays the first."""
    kinds, group = np.unique(marks, return_inverse=True)
    count = kinds.size
    while True:
        found, first, group = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
        group = group.ravel()
        if len(found) == count:
            break
        count = len(found)
    # Numbered by first appearance.
    order = np.argsort(first)
    place = np.argsort(order)
    return place[group[table[first[order]]]].astype(np.int32), marks[first[order]]


def _search(threads: _Threads, pattern: str, letters: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Automaton of a search for one pattern, marked 1 while a match is there and may grow.

    A state holds one set of threads for every place where a match may have begun, the
    leftmost first, and whether it has matched.
    """

    def step(state: tuple[bool, tuple[frozenset[int], ...]], byte: int) -> tuple:
        matched, begun = state
        if matched:
            grown = threads.after(begun[0], byte)
            if 0 in grown:
                return True, (grown,)
            if grown:
                raise ValueError(f"a match may pause and go on, so one pass cannot tell its end: {pattern}")
            begun = ()
        after, taken = [], set()
        for group in (*begun, threads.start):
            left = threads.after(group, byte) - taken
            if 0 in left:
                if after or group is threads.start:
                    raise ValueError(f"a match may begin within another that is open, or take one byte only: {pattern}")
                return True, (left,)
            if left:
                after.append(left)
                taken |= left
        return False, tuple(after)

    states, table = _explored((False, ()), step, letters)
    return minimised(table, np.array([matched for matched, _ in states], dtype=np.int64))


class Scanner:
    """All matches of several patterns in one pass over a text's bytes."""

    def __init__(self, patterns: list[str]):
        trees = [parsed(pattern) for pattern in patterns]
        forwards = [_Threads(tree) for tree in trees]
        # Bytes that no pattern tells apart are one letter.
        sets = [takes for threads in forwards for takes in threads.takes if takes]
        letter_of: dict[tuple[bool, ...], int] = {}
        self.letters = bytes(letter_of.setdefault(tuple(b in s for s in sets), len(letter_of)) for b in range(256))
        examples = [self.letters.index(letter) for letter in range(len(letter_of))]

        searches = [_search(threads, pattern, examples) for threads, pattern in zip(forwards, patterns, strict=True)]
        nexts = [table.tolist() for table, _ in searches]
        both, table = _explored(
            (0,) * len(searches), lambda state, letter: tuple(n[s][letter] for n, s in zip(nexts, state, strict=True)),
            list(range(len(examples))),
        )
        marks = sum(marks[np.array(both)[:, k]] << k for k, (_, marks) in enumerate(searches))
        self.table, self.marks = minimised(table, marks)

        self.backwards = []
        for tree in trees:
            threads = _Threads(tree, backwards=True)
            states, back = _explored(threads.start, threads.after, examples)
            # 1 where a match may have begun, -1 where none can have begun from here on.
            self.backwards.append((back.tolist(), [-1 if not state else int(0 in state) for state in states]))
        self._rows: list[list] | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_rows": None}

    def _linked(self) -> list[list]:
        """The table as rows that hold the next rows themselves, each ending with its marks."""
        if self._rows is None:
            rows: list[list] = [[] for _ in self.table]
            for row, nexts, marks in zip(rows, self.table.tolist(), self.marks.tolist(), strict=True):
                row += [rows[state] for state in nexts]
                row.append(marks)
            self._rows = rows
        return self._rows

    def matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """``(pattern, start, end)`` of every match, in order of their ends."""
        read = data.translate(self.letters)
        last = [0] * len(self.backwards)
        state, growing = self._linked()[0], 0
        for at, letter in enumerate(read):
            state = state[letter]
            if state[-1] != growing:
                yield from self._ended(read, growing & ~state[-1], at, last)
                growing = state[-1]
        yield from self._ended(read, growing, len(read), last)

    def _ended(self, read: bytes, patterns: int, end: int, last: list[int]) -> Iterator[tuple[int, int, int]]:
        for k, (table, begins) in enumerate(self.backwards):
            if patterns >> k & 1:
                state, start = 0, end
                for at in range(end - 1, last[k] - 1, -1):
                    state = table[state][read[at]]
                    if begins[state] < 0:
                        break
                    if begins[state]:
                        start = at
                last[k] = end
                yield k, start, end


ship_by_value(__name__)
