"""Many regular expressions compiled into one byte automaton.

Each rule's expression becomes a non-deterministic automaton; subset construction
turns their union into a deterministic one, which is then minimised.  One pass over
the bytes gives, for every position, the rules with a match ending there.  A second,
reversed automaton per rule walks back from such an end to the leftmost start.

The syntax covers literals, ``\\xHH`` and escaped characters, ``[...]`` classes, groups,
``|``, ``?``, ``*``, ``+``, ``{n}`` and ``{n,}``, all over ASCII characters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np

MASK = 256  # index of a state's rule mask, behind its 256 transitions


@dataclass(frozen=True)
class Rule:
    """A kind of match: its expression and how long group ``group`` has to be.

    ``rest``, in the full syntax of ``re``, is what belongs to a match behind its end.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    ignore_case: bool = False
    rest: str = ""


# -- expressions as nested tuples: ("set", frozenset), ("seq", [...]), ("alt", [...]), ("many", x, low, open)


def _parse(pattern: str, ignore_case: bool) -> tuple:
    at = 0

    def peek() -> str:
        return pattern[at] if at < len(pattern) else ""

    def take() -> str:
        nonlocal at
        at += 1
        return pattern[at - 1]

    def char() -> int:
        c = take()
        if c == "\\":
            c = take()
            if c == "x":
                return int(take() + take(), 16)
        return ord(c)

    def chars(found: set[int]) -> tuple:
        if ignore_case:
            found |= {ord(x) for c in list(found) if chr(c).isalpha() for x in chr(c).lower() + chr(c).upper()}
        return ("set", frozenset(found))

    def one_class() -> tuple:
        inverted = peek() == "^" and bool(take())
        found: set[int] = set()
        while peek() != "]":
            low = char()
            high = low
            if peek() == "-" and pattern[at + 1] != "]":
                take()
                high = char()
            found |= set(range(low, high + 1))
        take()
        return chars(set(range(256)) - found if inverted else found)

    def item() -> tuple:
        if peek() == "(":
            take()
            inner = alternatives()
            take()
        elif peek() == "[":
            take()
            inner = one_class()
        else:
            inner = chars({char()})
        while peek() and peek() in "?*+{":
            sign = take()
            low, high = {"?": (0, 1), "*": (0, None), "+": (1, None), "{": (0, 0)}[sign]
            if sign == "{":
                text = ""
                while peek() != "}":
                    text += take()
                take()
                first, comma, last = text.partition(",")
                low, high = int(first), int(last) if last else None if comma else int(first)
            inner = ("many", inner, low, high)
        return inner

    def alternatives() -> tuple:
        options = [[]]
        while peek() and peek() != ")":
            if peek() == "|":
                take()
                options.append([])
            else:
                options[-1].append(item())
        return ("alt", [("seq", x) for x in options])

    return alternatives()


def _reversed(tree: tuple) -> tuple:
    kind = tree[0]
    if kind == "seq":
        return ("seq", [_reversed(x) for x in reversed(tree[1])])
    if kind == "alt":
        return ("alt", [_reversed(x) for x in tree[1]])
    if kind == "many":
        return ("many", _reversed(tree[1]), *tree[2:])
    return tree


class _Graph:
    """Non-deterministic automaton: free moves and moves on a set of bytes."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, tree: tuple, start: int) -> int:
        """Adds ``tree`` behind ``start`` and returns the state behind it."""
        kind = tree[0]
        if kind == "set":
            end = self.state()
            hop = self.state()
            self.free[start].append(hop)
            self.moves[hop] = (tree[1], end)
            return end
        if kind == "seq":
            for x in tree[1]:
                start = self.add(x, start)
            return start
        if kind == "alt":
            end = self.state()
            for x in tree[1]:
                self.free[self.add(x, start)].append(end)
            return end
        _, inner, low, high = tree
        for _ in range(low):
            start = self.add(inner, start)
        if high is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(inner, loop)].append(loop)
            return loop
        end = self.state()
        self.free[start].append(end)
        for _ in range(high - low):
            start = self.add(inner, start)
            self.free[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(x for x in seen if self.moves[x] or not self.free[x])


def _deterministic(trees: list[tuple], anywhere: bool) -> tuple[np.ndarray, np.ndarray]:
    """Transitions (states x 256) and rule masks; ``anywhere`` lets a match start at any byte."""
    graph = _Graph()
    start = graph.state()
    ends = {}
    for k, tree in enumerate(trees):
        first = graph.state()
        graph.free[start].append(first)
        last = graph.state()  # without moves, so closures keep it
        graph.free[graph.add(tree, first)].append(last)
        ends[last] = 1 << k
    begin = graph.closure({start})
    number, todo, table, masks = {begin: 0}, [begin], [], []
    while todo:
        current = todo.pop(0)
        masks.append(sum(ends.get(x, 0) for x in current))
        reached: list[set[int]] = [set() for _ in range(256)]
        for x in current | begin if anywhere else current:
            if graph.moves[x]:
                for b in graph.moves[x][0]:
                    reached[b].add(graph.moves[x][1])
        row, known = [], {}
        for targets in reached:
            key = frozenset(targets)
            if key not in known:
                known[key] = graph.closure(targets)
                if known[key] not in number:
                    number[known[key]] = len(number)
                    todo.append(known[key])
            row.append(number[known[key]])
        table.append(row)
    return np.array(table), np.array(masks)


def _minimal(table: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges states that no input tells apart, by refining classes until they are stable."""
    classes = np.unique(masks, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([classes, classes[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == classes.max():
            break
        classes = finer
    order = np.unique(classes, return_index=True)[1]
    return np.vstack([classes[table[order]]]), np.append(masks[order], classes[0])


def _linked(trees: list[tuple], anywhere: bool) -> list:
    """The start state: each state is a list of its 256 next states, then its rule mask."""
    table, masks = _minimal(*_deterministic(trees, anywhere))
    states: list[list] = [[] for _ in table]
    for state, row, mask in zip(states, table.tolist(), masks.tolist()):
        state.extend(states[x] for x in row)
        state.append(mask)
    return states[masks[-1]]


class Scanner:
    """Finds every rule's leftmost, longest, non-overlapping matches in one pass."""

    def __init__(self, rules: list[Rule]):
        if len(rules) > 8:
            raise ValueError("a scanner takes at most 8 rules: their mask is one byte")
        trees = [_parse(r.pattern, r.ignore_case) for r in rules]
        self.rules = rules
        self.forward = _linked(trees, anywhere=True)
        self.backward = [_linked([_reversed(t)], anywhere=False) for t in trees]
        self.exact = [re.compile(r.pattern.encode(), re.I if r.ignore_case else 0) for r in rules]
        self.rest = [re.compile(r.rest.encode()) for r in rules]

    def ends(self, data: bytes) -> bytes:
        """For each byte, the mask of rules with a match that ends with it."""
        return bytes(map(itemgetter(MASK), accumulate(data, getitem, initial=self.forward)))[1:]

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of all matches that are long enough, in that order."""
        masks = self.ends(data)
        if not masks.strip(b"\0"):
            return []
        found = []
        flags = np.frombuffer(masks, dtype=np.uint8)
        for k, rule in enumerate(self.rules):
            hit = np.append(flags >> k & 1, 0)
            free = 0  # a match may start here at the earliest
            for end in (np.flatnonzero(hit[:-1] > hit[1:]) + 1).tolist():
                state, start = self.backward[k], None
                for at in range(end - 1, free - 1, -1):
                    state = state[data[at]]
                    if state[MASK]:
                        start = at
                    elif state is state[0] and state is state[65]:  # no way on
                        break
                if start is None:
                    continue
                group = self.exact[k].match(data, start, end)
                if rule.rest and (more := self.rest[k].match(data, end)):
                    end = more.end()
                free = end
                if group.end(rule.group) - group.start(rule.group) >= rule.min_length:
                    found.append((start, k, end))
        return sorted(found)
