"""Find credentials in texts with one automaton for all rules.

Each rule is a regular expression. Subset construction turns all of them, read
backwards, into one deterministic automaton, which is then minimised. One pass
over a text's bytes, from the last to the first, tells at every byte which rules
have a match that starts there. From the leftmost start a small automaton of the
rule itself, read forwards, finds the longest match; the search for that rule goes
on behind it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A match is ``lead`` and after it one or more characters of the class
    ``value``. It is reported if the latter are at least ``least``; a shorter one
    still uses up its text."""

    kind: str
    lead: str
    value: str
    least: int
    any_case: bool = False


# Assignments to names that promise a secret, cloud access keys and long hexadecimal keys.
KEY_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 8, any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32),
)

# Formats that carry their own mark: private keys, signed web tokens, access tokens
# of code hosts and chat services, and addresses with a login.
MARKED_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY", "[-]", 5),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 16),
    Rule("host_token", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    Rule("chat_token", "xox[abprs]-", "[A-Za-z0-9-]", 20),
    Rule("login_url", r"[a-z][a-z]*://[A-Za-z0-9_.~%-]+:[A-Za-z0-9_.~%!$&*+=-]+", "[@]", 1),
)

RULES = KEY_RULES + MARKED_RULES

_OVER, _SHORT, _ENOUGH = -1, 1, 2
_REPEATS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class _Pattern:
    """Reads the part of regular expressions that the rules use: characters,
    ``\\xHH``, escaped characters, classes, groups, ``|``, ``?``, ``*`` and ``+``."""

    def __init__(self, text: str):
        self.text, self.at = text, 0

    def _next(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _character(self) -> int:
        char = self._next()
        if char == "\\":
            char = self._next()
            if char == "x":
                self.at += 2
                return int(self.text[self.at - 2:self.at], 16)
        return ord(char)

    def _class(self) -> frozenset[int]:
        held: set[int] = set()
        while self.text[self.at] != "]":
            low = high = self._character()
            if self.text[self.at] == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                high = self._character()
            held.update(range(low, high + 1))
        self.at += 1
        return frozenset(held)

    def read(self) -> tuple:
        """The expression as nested tuples: ("any", of these), ("all", in this
        order), ("repeat", this, least, most) or ("byte", one of these)."""
        choices: list[list[tuple]] = [[]]
        while self.at < len(self.text) and self.text[self.at] != ")":
            if self.text[self.at] == "|":
                self.at += 1
                choices.append([])
                continue
            if self.text[self.at] == "(":
                self.at += 1
                part = self.read()
                self.at += 1
            elif self.text[self.at] == "[":
                self.at += 1
                part = "byte", self._class()
            else:
                part = "byte", frozenset([self._character()])
            if self.at < len(self.text) and self.text[self.at] in _REPEATS:
                part = "repeat", part, *_REPEATS[self._next()]
            choices[-1].append(part)
        return "any", [("all", parts) for parts in choices]


class _Graph:
    """A nondeterministic automaton: byte sets and silent steps between nodes."""

    def __init__(self, backwards: bool, any_case: bool = False):
        self.steps: list[list[tuple[frozenset[int] | None, int]]] = []
        self.backwards, self.any_case = backwards, any_case

    def node(self) -> int:
        self.steps.append([])
        return len(self.steps) - 1

    def add(self, part: tuple, start: int) -> int:
        """Lay ``part`` from the node ``start`` on and return its last node."""
        if part[0] == "byte":
            held, end = part[1], self.node()
            if self.any_case:
                held = frozenset(ord(x) for y in held for x in (chr(y).lower(), chr(y).upper()))
            self.steps[start].append((held, end))
            return end
        if part[0] == "all":
            for one in reversed(part[1]) if self.backwards else part[1]:
                start = self.add(one, start)
            return start
        if part[0] == "any":
            end = self.node()
            for one in part[1]:
                self.steps[self.add(one, start)].append((None, end))
            return end
        _, one, least, most = part
        for _ in range(least):
            start = self.add(one, start)
        loop, end = self.node(), self.node()
        self.steps[start].append((None, loop))
        last = self.add(one, loop)
        self.steps[last].append((None, end if most else loop))
        self.steps[loop].append((None, end))
        return end

    def reach(self, nodes: set[int]) -> frozenset[int]:
        """The nodes and all that silent steps lead to."""
        found, todo = set(nodes), list(nodes)
        while todo:
            for held, end in self.steps[todo.pop()]:
                if held is None and end not in found:
                    found.add(end)
                    todo.append(end)
        return frozenset(found)


class Automaton(NamedTuple):
    """``moves[state, byte]`` is the next state and ``marks[state]`` what holds
    there; state 0 is the first."""

    moves: np.ndarray
    marks: np.ndarray


def determine(graph: _Graph, start: int, marks: dict[int, int], anywhere: bool) -> Automaton:
    """Subset construction. ``marks`` are bits that hold at a node; with
    ``anywhere``, a match may begin at every byte."""
    again = {start} if anywhere else set()
    sets = list({held for steps in graph.steps for held, _ in steps if held is not None})
    looks = np.array([[byte in held for held in sets] for byte in range(256)])
    _, one_of, alike = np.unique(looks, axis=0, return_index=True, return_inverse=True)
    states = {graph.reach({start}): 0}
    moves: list[list[int]] = []
    for state in (todo := list(states)):
        own = [(held, end) for node in state for held, end in graph.steps[node] if held is not None]
        row = []
        for byte in one_of.tolist():
            after = graph.reach({end for held, end in own if byte in held} | again)
            if after not in states:
                states[after] = len(states)
                todo.append(after)
            row.append(states[after])
        moves.append(row)
    own_marks = [reduce(or_, (marks.get(node, 0) for node in state), 0) for state in states]
    return _minimise(Automaton(np.array(moves)[:, alike.ravel()], np.array(own_marks)))


def _minimise(full: Automaton) -> Automaton:
    """Join states that no text can tell apart: split them by their marks, then
    by where their moves lead, until nothing splits."""
    _, part = np.unique(full.marks, return_inverse=True)
    while True:
        _, first, finer = np.unique(np.c_[part, part[full.moves]], axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(first) == part.max() + 1:
            break
        part = finer
    order = np.argsort(first != first[finer[0]], kind="stable")  # the part of state 0 comes first
    place = np.argsort(order)
    return Automaton(place[finer[full.moves[first[order]]]], full.marks[first[order]])


def _linked(automaton: Automaton) -> list:
    """The first state as a list that holds the next state for each byte, itself
    such a list, and at its end the marks: the fastest table for a loop in Python.
    A state without marks that nothing leads out of is marked as over."""
    rows = [[None] * 257 for _ in automaton.marks]
    over = (automaton.marks == 0) & (automaton.moves == np.arange(len(rows))[:, None]).all(axis=1)
    marks = np.where(over, _OVER, automaton.marks)
    for row, moves, mark in zip(rows, automaton.moves.tolist(), marks.tolist(), strict=True):
        row[:256] = [rows[i] for i in moves]
        row[256] = mark
    return rows[0]


def starts_automaton(rules: tuple[Rule, ...]) -> Automaton:
    """Reads a text backwards; bit i of a mark: a match of rule i starts here.
    Without a lead, only matches that are long enough count, as a shorter one
    uses up nothing that another could."""
    graph = _Graph(backwards=True)
    start, marks = graph.node(), {}
    for i, rule in enumerate(rules):
        graph.any_case = rule.any_case
        value = _Pattern(rule.value).read()
        end = graph.add(("repeat", value, 1 if rule.lead else rule.least, None), start)
        marks[graph.add(_Pattern(rule.lead).read(), end)] = 1 << i
    return determine(graph, start, marks, anywhere=True)


def match_automaton(rule: Rule) -> Automaton:
    """Reads a match forwards; marks tell whether its value is long enough."""
    graph = _Graph(backwards=False, any_case=rule.any_case)
    first = graph.node()
    end = graph.add(_Pattern(rule.lead).read(), first)
    value, marks = _Pattern(rule.value).read(), {}
    for _ in range(rule.least - 1):
        end = graph.add(value, end)
        marks[end] = _SHORT
    marks[graph.add(("repeat", value, 1, None), end)] = _ENOUGH
    return determine(graph, first, marks, anywhere=False)


class Scanner:
    """The linked automata of a set of rules."""

    def __init__(self, starts: Automaton, matches: list[Automaton]):
        self.starts, self.matches = _linked(starts), [_linked(x) for x in matches]

    def find(self, data: bytes) -> list[tuple[int, int, int]]:
        """All matches as (start, rule, end) in bytes, by start, then rule."""
        state, marked, at = self.starts, [], len(data)
        for byte in reversed(data):
            at -= 1
            state = state[byte]
            if state[256]:
                marked.append((at, state[256]))
        free, found = [0] * len(self.matches), []
        for at, rules in reversed(marked):
            for i, first in enumerate(self.matches):
                if rules >> i & 1 and at >= free[i]:
                    free[i], enough = self._longest(first, data, at)
                    if enough:
                        found.append((at, i, free[i]))
        return found

    @staticmethod
    def _longest(state: list, data: bytes, at: int) -> tuple[int, bool]:
        end, mark = at, 0
        while at < len(data):
            state = state[data[at]]
            at += 1
            if state[256] > 0:
                end, mark = at, state[256]
            elif state[256] == _OVER:
                break
        return end, mark == _ENOUGH


def _in_characters(data: bytes, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    if not found or data.isascii():
        return found
    before = np.r_[0, np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)].tolist()
    return [(before[start], rule, before[end]) for start, rule, end in found]


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, *, id_column: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Per row: its id and ``secrets``, the spans that look like credentials.

    Each has the ``kind`` of its rule and ``start`` and ``end`` in characters, the
    end exclusive. They are in the order of their start, then of the rules. Matches
    of one rule never overlap, those of different rules may. Whole texts are read;
    a null or empty text has no secrets. Rows with equal or unset ids are read one
    by one.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    automata = starts_automaton(rules), [match_automaton(rule) for rule in rules]
    shared = rows.sparkSession.sparkContext.broadcast(automata)
    kinds = [rule.kind for rule in rules]
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(*shared.value)
        for batch in batches:
            texts = (x.as_buffer().to_pybytes() if x.is_valid else b"" for x in batch.column("text"))
            found = [[{"kind": kinds[i], "start": start, "end": end} for start, i, end in _in_characters(data, scanner.find(data))]
                     for data in texts]
            yield pa.record_batch({"id": batch.column("id"), "secrets": pa.array(found, pa.list_(span))})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scanned, f"id {kind}, secrets array<struct<kind string, start int, end int>>").withColumnRenamed("id", id_column)
