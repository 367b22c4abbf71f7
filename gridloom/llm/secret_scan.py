"""Secrets in text, found by all rules at once in one pass over its bytes.

All rules are compiled into one minimal automaton.  Where it first accepts for a
rule, the rule's reversed automaton finds the leftmost start and its forward one
the longest end; the rule then rests until that end, so matches don't overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.automaton import Automaton, backwards, compile_patterns, parse, shortest
from gridloom.llm.tables import new_name
from gridloom.session import read_table, ship_library


class Rule(NamedTuple):
    """``pattern`` proposes spans of kind ``name``.

    A span counts if the part behind its separator (``:`` or ``=``, blanks and an
    opening quote), or all of it without ``assigned``, has ``least`` characters.
    No match of a pattern may lie within the shortest beginning of another one.
    Give lengths as ``least`` rather than ``{m,}`` where a match can begin within
    another one: the automaton would need a state for every mix of counts.
    """

    name: str
    pattern: str
    least: int = 1
    assigned: bool = False


# Value assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        least=12,
        assigned=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Published token formats of common services, and private key headers.
TOKEN_RULES = (
    Rule("github", r"gh[opsur]_[A-Za-z0-9]+", least=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=15),
    Rule("google", r"AIza[A-Za-z0-9_-]+", least=39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


class Scanner(NamedTuple):
    """Rows of ``rows`` hold the next row per byte, and at 256 the rules that end there."""

    rules: tuple[Rule, ...]
    rows: list[list]
    forward: tuple[Automaton, ...]
    reverse: tuple[Automaton, ...]


@lru_cache(maxsize=8)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """Compile ``rules``; every Python worker does so once."""
    nodes = [parse(r.pattern) for r in rules]
    together = compile_patterns([shortest(n) for n in nodes], anywhere=True)
    rows: list[list] = [[] for _ in together.moves]
    for row, moves, accepts in zip(rows, together.moves, together.accepts):
        row += [rows[t] for t in moves]
        row.append(accepts)
    return Scanner(
        rules,
        rows,
        tuple(compile_patterns([n], anywhere=False) for n in nodes),
        tuple(compile_patterns([backwards(n)], anywhere=False) for n in nodes),
    )


def _furthest(machine: Automaton, data: Iterator[int]) -> int:
    """Length of the longest beginning of ``data`` that the machine accepts, else 0."""
    dead = next((i for i, row in enumerate(machine.moves) if not machine.accepts[i] and set(row) == {i}), -1)
    state = best = 0
    for n, byte in enumerate(data, 1):
        state = machine.moves[state][byte]
        if state == dead:
            break
        if machine.accepts[state]:
            best = n
    return best


def _long_enough(rule: Rule, match: bytes) -> bool:
    if rule.assigned:
        at = min(i for i in (match.find(b":"), match.find(b"=")) if i >= 0)
        match = match[at + 1 :].lstrip(b" ")
        match = match[1:] if match[:1] in (b'"', b"'") else match
    return len(match) >= rule.least


def find_secrets(text: str | None, scan: Scanner) -> list[tuple[int, int, int]]:
    """Spans ``(start, end, rule)`` in code points, in order of start, then rule."""
    data = (text or "").encode("utf-8", "replace")
    rest = [0] * len(scan.rules)
    found = []
    row = scan.rows[0]
    for i, byte in enumerate(data):
        row = row[byte]
        if row[256]:
            for k in row[256]:
                if i < rest[k]:
                    continue
                start = i + 1 - _furthest(scan.reverse[k], (data[j] for j in range(i, rest[k] - 1, -1)))
                if start > i:  # it would begin within the previous match
                    continue
                end = start + _furthest(scan.forward[k], (data[j] for j in range(start, len(data))))
                rest[k] = end
                if _long_enough(scan.rules[k], data[start:end]):
                    found.append((start, end, k))
    found.sort(key=lambda s: (s[0], s[2]))
    spans, at, points = [], 0, 0
    for start, end, k in found:
        points += len(data[at:start].decode("utf-8"))
        at = start
        spans.append((points, points + end - start, k))  # all rules match ASCII only
    return spans


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES, column: str = "secrets") -> DataFrame:
    """``docs`` with the array of secrets in ``text``: ``kind``, ``start`` and ``end``.

    Positions count code points, the end is exclusive.  Spans are in order of
    start, then of ``rules``.  A null text has none.  If ``docs`` has the
    column already, the new one gets underscores in front.
    """
    ship_library(docs.sparkSession)

    def find(text: pd.Series) -> pd.Series:
        scan = scanner(rules)
        return pd.Series([[{"kind": rules[k].name, "start": a, "end": b} for a, b, k in find_secrets(t, scan)] for t in text], dtype=object)

    found = F.pandas_udf(find, "array<struct<kind: string, start: int, end: int>>").asNondeterministic()
    return docs.withColumn(new_name(docs, column), found(F.col("text")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts, a digest of the base kinds, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    written = "concat_ws(':', s.kind, s.start, s.end)"
    base = ", ".join(f"'{r.name}'" for r in BASE_RULES)
    return with_secrets(docs).select(
        "doc_id",
        *(F.expr(f"cast(size(filter(secrets, s -> s.kind = '{r.name}')) as bigint)").alias(f"n_{r.name}") for r in BASE_RULES),
        F.expr(f"sha2(concat_ws(',', transform(filter(secrets, s -> s.kind in ({base})), s -> {written})), 256)").alias("base_sha256"),
        F.expr(f"concat_ws(',', transform(secrets, s -> {written}))").alias("spans"),
    )
