"""Regular expressions compiled together into one deterministic byte automaton.

Supported syntax: literals, ``.``, escapes (``\\xHH``, ``\\n``, ``\\t``, escaped
punctuation), classes with ranges, groups, ``(?i:...)``, alternation and the
repetitions ``? * + {m} {m,} {m,n}``.  Patterns match bytes.
"""

from __future__ import annotations

from collections import deque
from typing import NamedTuple


class Node(NamedTuple):
    """Part of a parsed pattern: ``bytes``, ``sequence``, ``choice`` or ``repeat``."""

    kind: str
    parts: tuple = ()
    allowed: frozenset[int] = frozenset()
    least: int = 1
    most: int | None = 1


ANY = frozenset(range(256)) - {10}


class _Parser:
    def __init__(self, pattern: str):
        self.text, self.at, self.fold = pattern, 0, False

    def peek(self, token: str) -> bool:
        return self.text.startswith(token, self.at)

    def take(self, token: str) -> bool:
        if found := self.peek(token):
            self.at += len(token)
        return found

    def choice(self) -> Node:
        options = [self.sequence()]
        while self.take("|"):
            options.append(self.sequence())
        return options[0] if len(options) == 1 else Node("choice", tuple(options))

    def sequence(self) -> Node:
        parts = []
        while self.at < len(self.text) and self.text[self.at] not in "|)":
            parts.append(self.repeated(self.atom()))
        return Node("sequence", tuple(parts))

    def repeated(self, node: Node) -> Node:
        for sign, least, most in (("?", 0, 1), ("*", 0, None), ("+", 1, None)):
            if self.take(sign):
                return Node("repeat", (node,), least=least, most=most)
        if self.take("{"):
            inside, self.at = self.text[self.at : self.text.index("}", self.at)], self.text.index("}", self.at) + 1
            low, comma, high = inside.partition(",")
            return Node("repeat", (node,), least=int(low), most=int(high) if high else None if comma else int(low))
        return node

    def atom(self) -> Node:
        if self.take("("):
            outer = self.fold
            if self.take("?i:"):
                self.fold = True
            else:
                self.take("?:")
            node = self.choice()
            if not self.take(")"):
                raise ValueError(f"unclosed group in {self.text!r}")
            self.fold = outer
            return node
        if self.take("["):
            return self.bytes(self.members())
        if self.take("."):
            return Node("bytes", allowed=ANY)
        return self.bytes({self.single()})

    def single(self) -> int:
        char = self.text[self.at]
        self.at += 1
        if char == "\\":
            char = self.text[self.at]
            self.at += 1
            if char == "x":
                self.at += 2
                return int(self.text[self.at - 2 : self.at], 16)
            char = {"n": "\n", "t": "\t", "r": "\r"}.get(char, char)
        if ord(char) > 127:
            raise ValueError(f"only ASCII is supported in {self.text!r}")
        return ord(char)

    def members(self) -> set[int]:
        negated, found = self.take("^"), set()
        while not self.take("]"):
            low = high = self.single()
            if self.peek("-") and not self.peek("-]"):
                self.at += 1
                high = self.single()
            found |= set(range(low, high + 1))
        return set(range(256)) - found if negated else found

    def bytes(self, allowed: set[int]) -> Node:
        if self.fold:
            allowed = allowed | {ord(chr(b).swapcase()) for b in allowed if b < 128}
        return Node("bytes", allowed=frozenset(allowed))


def parse(pattern: str) -> Node:
    """Parse one pattern."""
    parser = _Parser(pattern)
    node = parser.choice()
    if parser.at < len(pattern):
        raise ValueError(f"unexpected {pattern[parser.at]!r} in {pattern!r}")
    return node


def backwards(node: Node) -> Node:
    """The node that matches the reversed strings."""
    parts = tuple(map(backwards, node.parts))
    return node._replace(parts=parts[::-1] if node.kind == "sequence" else parts)


def shortest(node: Node) -> Node:
    """``node`` without the repetitions at its end: it accepts where a match of ``node`` first could end."""
    if node.kind == "repeat":
        return node._replace(most=node.least)
    if node.kind == "sequence" and node.parts:
        return node._replace(parts=(*node.parts[:-1], shortest(node.parts[-1])))
    return node


class _Graph:
    """Nondeterministic automaton: byte edges and free moves per state."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, node: Node, start: int) -> int:
        """Add ``node`` from ``start`` on; returns the state behind it."""
        if node.kind == "bytes":
            end = self.state()
            self.edges[start].append((node.allowed, end))
            return end
        if node.kind == "sequence":
            for part in node.parts:
                start = self.add(part, start)
            return start
        end = self.state()
        if node.kind == "choice":
            for part in node.parts:
                self.free[self.add(part, start)].append(end)
            return end
        for _ in range(node.least):
            start = self.add(node.parts[0], start)
        if node.most is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(node.parts[0], loop)].append(loop)
            self.free[loop].append(end)
            return end
        for _ in range(node.most - node.least):
            self.free[start].append(end)
            start = self.add(node.parts[0], start)
        self.free[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


class Automaton(NamedTuple):
    """``moves[state][byte]`` is the next state, ``accepts[state]`` the patterns that end there."""

    moves: list[list[int]]
    accepts: list[tuple[int, ...]]


def _byte_kinds(graph: _Graph) -> list[int]:
    """One representative byte for every set of bytes that no edge tells apart."""
    sets = {allowed for edges in graph.edges for allowed, _ in edges}
    kinds: dict[tuple[bool, ...], int] = {}
    return [kinds.setdefault(tuple(b in s for s in sets), b) for b in range(256)]


def compile_patterns(nodes: list[Node], anywhere: bool) -> Automaton:
    """Subset construction over all patterns, then minimisation.

    With ``anywhere`` a match may begin at every byte, otherwise only at the first.
    """
    graph = _Graph()
    root = graph.state()
    ends = {graph.add(node, root): i for i, node in enumerate(nodes)}
    kind = _byte_kinds(graph)
    first = graph.closure({root})
    number, todo, moves = {first: 0}, deque([first]), []
    while todo:
        states = todo.popleft()
        row: dict[int, int] = {}
        for b in set(kind):
            reached = {t for s in states for allowed, t in graph.edges[s] if b in allowed}
            subset = graph.closure(reached | ({root} if anywhere else set()))
            if subset not in number:
                number[subset] = len(number)
                todo.append(subset)
            row[b] = number[subset]
        moves.append([row[k] for k in kind])
    accepts = [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in number]
    return _minimal(Automaton(moves, accepts), sorted(set(kind)))


def _minimal(machine: Automaton, symbols: list[int]) -> Automaton:
    """Merge the states that no continuation tells apart, by refining classes of states."""
    classes = {a: i for i, a in enumerate(dict.fromkeys(machine.accepts))}
    block = [classes[a] for a in machine.accepts]
    while True:
        signs: dict[tuple, int] = {}
        finer = [signs.setdefault((block[s], *(block[row[b]] for b in symbols)), len(signs)) for s, row in enumerate(machine.moves)]
        if len(signs) == len(set(block)):
            break
        block = finer
    some = {b: s for s, b in reversed(list(enumerate(finer)))}
    states = sorted(some)
    return Automaton([[finer[t] for t in machine.moves[some[b]]] for b in states], [machine.accepts[some[b]] for b in states])
