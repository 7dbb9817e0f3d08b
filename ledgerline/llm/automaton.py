"""Byte automata compiled from regular expressions.

Expressions know literal characters, ``\\xHH`` and other escaped characters,
sets in square brackets, groups ``(...)``, ``|``, ``?``, ``*``, ``+``,
``{m,}`` and ``{m,n}``. Subset construction turns the expressions of several
rules into one deterministic automaton, minimisation merges its equal states,
and the result is one flat transition array: the next state is at
``state + byte``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

_TOKEN = re.compile(r"\\x([0-9A-Fa-f]{2})|\\(.)|\{(\d+)(,?)(\d*)\}|(.)", re.DOTALL)


def parse(expression: str, ignore_case: bool = False) -> tuple:
    """The expression as nested ("set", bytes), ("join", parts), ("any", parts) and ("repeat", part, least, most)."""
    tokens = [(m[0], int(m[1], 16) if m[1] else ord(m[2] or m[6] or "\0"), m) for m in _TOKEN.finditer(expression)]
    at = 0

    def peek() -> str:
        return tokens[at][0] if at < len(tokens) else ""

    def cased(codes: set[int]) -> tuple:
        if ignore_case:
            codes = codes | {ord(chr(c).swapcase()) for c in codes if c < 128 and chr(c).isalpha()}
        return ("set", frozenset(codes))

    def choice() -> tuple:
        nonlocal at
        options = [sequence()]
        while peek() == "|":
            at += 1
            options.append(sequence())
        return ("any", options) if len(options) > 1 else options[0]

    def sequence() -> tuple:
        nonlocal at
        parts = []
        while peek() not in ("", "|", ")"):
            part = single()
            while True:
                text, _, match = tokens[at] if at < len(tokens) else ("", 0, None)
                if text in ("?", "*", "+"):
                    part = ("repeat", part, int(text == "+"), 1 if text == "?" else None)
                elif match and match[3]:
                    most = int(match[5]) if match[5] else None if match[4] else int(match[3])
                    part = ("repeat", part, int(match[3]), most)
                else:
                    break
                at += 1
            parts.append(part)
        return ("join", parts)

    def single() -> tuple:
        nonlocal at
        text, code, _ = tokens[at]
        at += 1
        if text == "(":
            inner = choice()
            at += 1
            return inner
        if text != "[":
            return cased({code})
        codes: set[int] = set()
        while peek() != "]":
            low = tokens[at][1]
            at += 1
            if peek() == "-" and tokens[at + 1][0] != "]":
                codes.update(range(low, tokens[at + 1][1] + 1))
                at += 2
            else:
                codes.add(low)
        at += 1
        return cased(codes)

    return choice()


def backwards(node: tuple) -> tuple:
    """The expression that matches the reversed texts."""
    kind, inner, *rest = node
    if kind == "join":
        return ("join", [backwards(part) for part in reversed(inner)])
    if kind == "any":
        return ("any", [backwards(part) for part in inner])
    return (kind, backwards(inner), *rest) if kind == "repeat" else node


@dataclass(frozen=True)
class Automaton:
    """Transition array and, for each state (a multiple of 256), the rules that end there."""

    table: list[int]
    rules: dict[int, tuple[int, ...]]
    dead: int

    def longest(self, data: bytes, start: int) -> int:
        """Where the longest match from ``start`` ends; -1: none."""
        state, end = 0, start if 0 in self.rules else -1
        for at in range(start, len(data)):
            state = self.table[state + data[at]]
            if state == self.dead:
                break
            if state in self.rules:
                end = at + 1
        return end


def compile_rules(nodes: list[tuple], search: bool) -> Automaton:
    """One automaton for all rules; with ``search`` a match may start anywhere."""
    moves: list[list[tuple[frozenset[int], int]]] = []
    silent: list[list[int]] = []

    def state() -> int:
        moves.append([])
        silent.append([])
        return len(moves) - 1

    def build(node: tuple, start: int) -> int:
        """Add the node's states after ``start`` and return the last."""
        kind, inner, *bounds = node
        if kind == "set":
            end = state()
            moves[start].append((inner, end))
            return end
        if kind == "join":
            for part in inner:
                start = build(part, start)
            return start
        end = state()
        if kind == "any":
            for part in inner:
                first = state()
                silent[start].append(first)
                silent[build(part, first)].append(end)
            return end
        least, most = bounds
        for _ in range(least):
            start = build(inner, start)
        if most is None:
            loop = state()
            silent[start].append(loop)
            silent[build(inner, loop)].append(loop)
            start = loop
        for _ in range((most or least) - least):
            silent[start].append(end)
            start = build(inner, start)
        silent[start].append(end)
        return end

    starts = [state() for _ in nodes]
    ends = {build(node, start): rule for rule, (node, start) in enumerate(zip(nodes, starts))}

    def closure(states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for other in silent[todo.pop()]:
                if other not in states:
                    states.add(other)
                    todo.append(other)
        return frozenset(states)

    # Bytes that no set tells apart share a column during the construction.
    kinds: dict[tuple[bool, ...], list[int]] = {}
    sets = list({codes for move in moves for codes, _ in move})
    for byte in range(256):
        kinds.setdefault(tuple(byte in codes for codes in sets), []).append(byte)
    first = closure(set(starts))
    known, rows, todo = {first: 0}, [], [first]
    for subset in todo:
        row = []
        for _, (byte, *_) in kinds.items():
            reached = {to for s in subset for codes, to in moves[s] if byte in codes}
            target = closure(reached | set(starts) if search else reached)
            if target not in known:
                known[target] = len(known)
                todo.append(target)
            row.append(known[target])
        rows.append(row)
    table = np.array(rows)
    accepted = [tuple(sorted({ends[s] for s in subset if s in ends})) for subset in known]

    # States stay together while they accept the same rules and their
    # successors are together.
    group = np.unique([repr(rules) for rules in accepted], return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    order = np.unique(group, return_index=True)[1]
    number = np.argsort(np.argsort(np.where(order == order[group[0]], -1, order)))[group]
    merged = np.zeros((number.max() + 1, 256), dtype=np.int64)
    for column, members in enumerate(kinds.values()):
        merged[number[:, None], members] = number[table[:, column]][:, None] * 256
    rules = {int(number[i]) * 256: own for i, own in enumerate(accepted) if own}
    stuck = [s * 256 for s in range(len(merged)) if (merged[s] == s * 256).all() and s * 256 not in rules]
    return Automaton(merged.ravel().tolist(), rules, stuck[0] if stuck else -1)
