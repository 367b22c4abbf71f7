"""Spelling variants against a comparison of all words, and odd texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from gridloom.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    form, out = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * n else None
        out[w] = (n, len(near))
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, *out[w], counts.get(form[w]))
    return out


@pytest.mark.parametrize("per_part", [100_000, 40])
def test_pairs_are_those_of_a_full_comparison(spark, per_part):
    rng = random.Random(3)
    words = {"".join(rng.choice("abç") for _ in range(rng.randint(1, 9))) for _ in range(400)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa"}
    found = spelling.near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n bigint"), per_part)
    pairs = [(r.word, r.near) for r in found.collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_and_roots_follow_frequencies(spark):
    rng = random.Random(4)
    counts = {"".join(rng.choice("ab") for _ in range(6)): 3 ** rng.randint(0, 8) for _ in range(50)}
    counts |= {"zaaaaa": 1, "zzaaaa": 5, "zzzaaa": 25, "zzzzaa": 125, "zzzzza": 625, "zzzzzz": 3125, "alone": 7}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    assert {r.word: tuple(r)[1:] for r in found.collect()} == expected(counts, 5)
    assert expected(counts, 5)["zaaaaa"][1] == "zzzzzz"


def test_words_of_odd_texts(spark):
    long_word = "ab" * 20_000
    texts = [None, "", "!?", "ÀBCDEF àbcdef", f"{long_word} {long_word}x", "Letter1letter LETTER_letter"] * 5
    found = spelling.vocabulary(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n string"))
    lower = {i: i + 32 for i in range(65, 91)}
    wanted = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]{6,}", t.translate(lower)))
    assert {r.word: r.n for r in found.collect()} == wanted
    variants = {r.word: r.n_near for r in spelling.spelling_variants(found).collect()}
    assert variants[long_word] == variants[f"{long_word}x"] == variants["Àbcdef"] == 1


def test_no_words(spark):
    none = spelling.vocabulary(spark.createDataFrame([], "doc_id int, text string"))
    assert spelling.spelling_variants(none).collect() == []
