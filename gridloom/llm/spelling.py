"""Words that differ by one letter, grouped under their most frequent spelling.

The vocabulary is compiled into a minimal acceptor, an automaton whose equal
endings are shared.  Composed with a transducer that allows one edit, and with the
acceptor again, it accepts exactly the pairs of words that are one edit apart.

Two such words share their first half or their last half, so the pairs are
enumerated per initial state: the one reached after a half that is shared.  The
states are dealt to tasks, each of which compiles only the words that start there;
for last halves, words are read backwards.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.tables import stored
from gridloom.session import ship_library

LETTERS = "A-Za-zÀ-ÿ"
KEPT_WORDS = 500_000
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def vocabulary(docs: DataFrame, least_length: int = 6, least_count: int = 5, letters: str = LETTERS) -> DataFrame:
    """``(word, n)``: runs of ``letters`` in ``docs (text)`` and how often they occur, A-Z in lower case.

    Shorter and rarer words are left out; null texts have none.  Each task counts
    its words before they are shuffled, ``KEPT_WORDS`` at a time.
    """
    ship_library(docs.sparkSession)
    pattern = f"[{letters}]{{{least_length},}}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(pattern).findall, Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column("text"):
                counts.update(find(text.as_buffer().to_pybytes().translate(LOWER).decode("utf-8", "replace")) if text.is_valid else ())
                if len(counts) > KEPT_WORDS:
                    yield flush()
        yield flush()

    counted = docs.select("text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Acceptor:
    """States that accept sets of words, each state existing once for all sets.

    ``arcs[s]`` leads from state ``s`` to others by letter; ``several[s]`` tells if
    more than one word is accepted from there.  State 0 accepts the end.
    """

    def __init__(self):
        self.arcs: list[dict[str, int]] = [{}]
        self.several = [False]
        self.known: dict[tuple, int] = {(): 0}

    def state(self, arcs: dict[str, int]) -> int:
        """The one state with these arcs."""
        key = tuple(arcs.items())
        found = self.known.get(key)
        if found is None:
            found = self.known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.several.append(len(arcs) > 1 or any(map(self.several.__getitem__, arcs.values())))
        return found

    def add(self, words: list[str], skip: int) -> int:
        """The state that accepts exactly the ``words`` without their first ``skip`` letters.

        Words are distinct, in order and of one length.
        """
        open_arcs: list[dict[str, int]] = [{}]
        last = ""
        for word in words:
            shared = skip
            while shared < len(last) and word[shared] == last[shared]:
                shared += 1
            self._close(open_arcs, last, shared, skip)
            open_arcs += [{} for _ in range(len(word) - shared)]
            last = word
        self._close(open_arcs, last, skip, skip)
        return self.state(open_arcs[0])

    def _close(self, open_arcs: list[dict[str, int]], word: str, depth: int, skip: int) -> None:
        """Settle the states of ``word`` that lie deeper than ``depth``; nothing more is added to them."""
        for at in range(len(open_arcs) - 1 + skip, depth, -1):
            done = self.state(open_arcs.pop())
            open_arcs[-1][word[at - 1]] = done

    def common(self, a: int, b: int, but: str = "") -> Iterator[str]:
        """Words accepted from both states, which accept words of one length; ``but`` may not come first."""
        waiting = [(a, b, "")]
        while waiting:
            a, b, head = waiting.pop()
            if a == 0:
                yield head
                continue
            left, right = self.arcs[a], self.arcs[b]
            for letter in left.keys() & right.keys() if a != b else left:
                if head or letter != but:
                    waiting.append((left[letter], right[letter], head + letter))

    def replaced(self, start: int) -> Iterator[tuple[str, str]]:
        """Pairs of words accepted from ``start`` that differ in one letter."""
        waiting = [(start, "")]
        while waiting:
            state, head = waiting.pop()
            arcs = list(self.arcs[state].items())
            for i, (letter, to) in enumerate(arcs):
                if self.several[to]:
                    waiting.append((to, head + letter))
                for other, beside in arcs[:i]:
                    for tail in self.common(to, beside):
                        yield head + letter + tail, head + other + tail

    def inserted(self, start: int, longer: int) -> Iterator[tuple[str, str]]:
        """Pairs of a word accepted from ``start`` and one from ``longer`` that has one letter more.

        In a row of equal letters the new one counts as the last, so a pair is found once.
        """
        waiting = [(start, longer, "")]
        while waiting:
            short, long, head = waiting.pop()
            arcs = self.arcs[short]
            for letter, to in self.arcs[long].items():
                for tail in self.common(short, to, letter):
                    yield head + tail, head + letter + tail
                if letter in arcs:
                    waiting.append((arcs[letter], to, head + letter))


def pairs_by_state(words: list[tuple[int, bool, str]]) -> Iterator[tuple[str, str]]:
    """Pairs of words one edit apart, from rows of ``(base, backwards, word)``.

    ``base`` is the length of the shorter word of a pair.  Pairs that share their
    first half are left to the rows that aren't read backwards.
    """
    starts: dict[tuple[int, bool, str], dict[int, list[str]]] = {}
    for base, backwards, word in words:
        half = base // 2
        shared = base - half if backwards else half
        turned = word[::-1] if backwards else word
        starts.setdefault((base, backwards, turned[:shared]), {}).setdefault(len(word), []).append(turned)
    acceptor = Acceptor()
    for (base, backwards, head), sets in starts.items():
        if base not in sets:
            continue
        short, long = (acceptor.add(sorted(sets.get(n, ())), len(head)) for n in (base, base + 1))
        half = base // 2
        pairs = [*acceptor.replaced(short), *(acceptor.inserted(short, long) if long else ())]
        for a, b in pairs:
            a, b = head + a, head + b
            if not backwards:
                yield a, b
            elif a[: -half - 1 : -1] != b[: -half - 1 : -1]:
                yield a[::-1], b[::-1]


def near_words(words: DataFrame, per_part: int = 100_000) -> DataFrame:
    """``(word, n, near, near_n)``: every ordered pair of ``words (word, n)`` that are one edit apart.

    An edit inserts, deletes or replaces one code point.  Words are distinct; null
    and empty ones are left out.  A task compiles about ``per_part`` words, each of
    which takes part four times: with either half, as the shorter and as the longer.
    """
    ship_library(words.sparkSession)
    words = words.where("word <> ''")
    length, word = F.length("word"), F.col("word")

    def role(base, backwards: bool):
        half = F.floor(base / 2).cast("int")
        shared = F.right(word, base - half) if backwards else F.left(word, half)
        return F.struct(base.alias("base"), F.lit(backwards).alias("backwards"), shared.alias("shared"))

    roles = F.array(*(role(base, side) for base in (length, length - 1) for side in (False, True)))
    parts = max(1, -(-4 * words.count() // per_part))
    part = F.pmod(F.xxhash64("role"), F.lit(parts)).alias("part")
    dealt = words.select("word", "n", F.explode(roles).alias("role")).where("role.base > 0").select(part, "role.base", "role.backwards", "word", "n")

    def compose(group: pa.Table) -> pa.Table:
        columns = [group.column(c).to_pylist() for c in ("base", "backwards", "word", "n")]
        n = dict(zip(columns[2], columns[3]))
        a, b = list(zip(*pairs_by_state(list(zip(*columns[:3]))))) or ((), ())
        columns = [pa.array(a, pa.string()), pa.array([n[w] for w in a], pa.int64()), pa.array(b, pa.string()), pa.array([n[w] for w in b], pa.int64())]
        return pa.table(columns, ["word", "n", "near", "near_n"])

    pairs = dealt.groupBy("part").applyInArrow(compose, "word string, n bigint, near string, near_n bigint")
    turned = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), turned)))


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for all ``words (word, n)``.

    ``n_near`` counts the words one edit apart.  The most frequent of them is the
    word's ``form`` if it occurs at least ``ratio`` times as often (2 at least);
    of equally frequent ones the first in code-point order.  ``root`` is reached by
    following forms to the last, a word without a form being its own.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms may lead in circles")
    words = stored(words, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = -F.col("best.n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"),
        F.when(often, -F.col("best.n")).alias("form_n"),
    )
    found = stored(found, "forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``ratio`` times as frequent as the word before, which bounds the steps; every turn doubles those taken.
    steps = math.log(found.agg(F.max("n")).first()[0] or 1, ratio)
    for _ in range(math.ceil(math.log2(steps + 1))):
        roots = stored(roots, "roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
