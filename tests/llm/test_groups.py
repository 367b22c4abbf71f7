"""Near copies, benchmark items, neighbours and revisits against brute force."""

from __future__ import annotations

import datetime as dt
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gridloom.llm import components, decontamination, neighbours, revisits, simhash


def text_of(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def test_fingerprints_follow_the_definition(spark):
    rng = random.Random(1)
    for text in ["", " \t", "One", "one  TWO", text_of(rng, 40), "é " + text_of(rng, 3)]:
        words = text.encode().lower().split()
        runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        assert simhash.fingerprint(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0] % 2**64 == xxhash.xxh64_intdigest(b"a b c", 42)


@pytest.mark.parametrize(("max_bits", "block"), [(3, 4096), (3, 16), (1, 4096)])
def test_links_connect_what_all_pairs_connect(spark, max_bits, block):
    rng = random.Random(7)
    prints = {0, *(rng.getrandbits(64) for _ in range(60))}
    for seed in rng.sample(sorted(prints), 8):  # dense groups and chains of small changes
        for _ in range(25):
            near = seed
            for _ in range(rng.randint(1, 3)):
                near ^= 1 << rng.randrange(64)
            prints.add(near)
            seed = near if rng.random() < 0.3 else seed
    prints = sorted(prints)
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for b in prints[i + 1 :]:
            if (a ^ b).bit_count() <= max_bits:
                root[find(b)] = find(a)
    signed = [(p - (1 << 64) if p >= 1 << 63 else p,) for p in prints]
    links = simhash.close_pairs(spark.createDataFrame(signed, "print bigint"), max_bits, block)
    found = {r.node % 2**64: r.root for r in components.components(links).collect()}
    groups, wanted = {}, {}
    for p in prints:
        groups.setdefault(found.get(p, f"alone {p}"), set()).add(p)
        wanted.setdefault(find(p), set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_near_duplicates_on_odd_rows(spark):
    rows = [(5, "a b c d", 1), (3, "A b  c d", 2), (3, "A b  c d", 2), (9, None, 3), (8, "", 4), (None, "a b c d", 5), (1, "z y x", 6)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, print int")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(df).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (3, 3), (9, 8), (8, 8), (None, 3), (1, 1)], key=str)
    assert simhash.near_duplicates(df.where("false")).count() == 0


def test_contained_items_equal_exact_shingles(spark):
    rng = random.Random(3)
    items = [(i, text_of(rng, rng.choice([3, 5, 12, 40]))) for i in range(12)] + [(99, None), (98, "")]
    docs = []
    for i in range(80):
        words = text_of(rng, rng.randint(0, 200)).split()
        item = rng.choice(items)[1] or ""
        part = item.split()[: rng.choice([1000, 30, 9])]
        docs.append((i, " ".join([*words, ", ".join(part).upper(), *words[:5]])))
    docs += [(200, items[0][1]), (200, items[0][1]), (201, None), (None, items[1][1])]

    def shingles(text, n):
        w = re.findall("[a-z0-9]+", (text or "").lower())
        return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()

    want = set()
    for i, u in items:
        n = min(5, len((u or "").split()))
        wanted = shingles(u, n)
        want |= {(d, i) for d, t in docs if d is not None and wanted and len(shingles(t, n) & wanted) >= 0.8 * len(wanted)}
    assert len(want) > 20
    got = decontamination.contained_items(
        spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("size", F.lit(1)), spark.createDataFrame(items, "item_id bigint, text string")
    ).collect()
    assert len(got) == len(want) and {(r.doc_id, r.item_id) for r in got} == want


def test_short_items_are_found_inside_documents(spark):
    docs = [(1, "well, To be or  not is asked"), (2, "to be not or"), (3, "to be"), (4, "or not"), (5, "x " * 300 + "be OR not x")]
    items = [(10, "to be or not"), (11, "be, or not!"), (12, "absent"), (13, "to be or not is asked")]
    got = decontamination.contained_items(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 10), (1, 11), (1, 13), (5, 11)}
    assert decontamination.contained_items(spark.createDataFrame([], "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")).collect() == []


def test_curve_visits_adjacent_cells():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    order = np.argsort(neighbours.hilbert_keys(cells, 3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 16)).astype(np.float32)
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5050, [0.0] * 16), (5001, [None] + [1.0] * 15), (5002, [float("nan")] * 16), (5003, [1.0]), (None, x[0].tolist()), rows[7]]
    df = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<float>")
    got = neighbours.nearest(df, F.col("vec_id") % 50 == 0, block=500).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -9
        want = np.lexsort((np.arange(3000), -near))[:5].tolist()
        mine = [r for r in sorted(got, key=lambda r: r.rank) if r.query_id == q]
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in mine], [unit[r.vec_id] @ unit[q] for r in mine], atol=1e-14)
        hits += len({r.vec_id for r in mine} & set(want))
        if q == 100:
            assert [r.vec_id for r in mine] == [101, 102, 103, 104, 105]
    assert len(got) == 300 and hits / 300 >= 0.9


def test_revisits_find_the_latest_earlier_response(spark):
    def at(hours):
        return dt.datetime(2024, 3, 1) + dt.timedelta(hours=hours)

    records = [
        (1, "https://www.Example.org/a?y=2&x=1#top", at(0), "response", 200, {"ETag": '"v1"', "Content-Length": "10", "X": "old"}, "d1"),
        (2, "http://example.org:80/a?x=1&y=2", at(50), "response", 200, {"ETag": '"v2"', "Content-Length": "20"}, "d2"),
        (3, "http://example.org/a?x=1&y=2", at(49), "revisit", 304, {"etag": 'W/"v1"', "Content-Length": "0", "X": "new"}, None),
        (4, "http://example.org/a?x=1&y=2", at(50), "revisit", 304, {"etag": '"v2"'}, None),
        (5, "http://example.org/a?x=1&y=2", at(99), "revisit", 304, None, None),
        (6, "http://example.org/b", at(99), "revisit", 304, {}, "d1"),
        (7, None, at(99), "revisit", 304, {}, "d1"),
        (8, "http://example.org/a?x=1&y=2", at(98), "response", 500, {}, None),
    ]
    schema = "record_id bigint, url string, captured_at timestamp, kind string, status int, headers map<string,string>, payload_digest string"
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(records, schema)).collect()}
    assert {i: (r.response_id, r.outcome) for i, r in got.items()} == {
        3: (1, "resolved"),
        4: (1, "changed"),
        5: (2, "unverified"),
        6: (None, "missing"),
        7: (None, "missing"),
    }
    assert got[3].headers == {"etag": 'W/"v1"', "content-length": "10", "x": "new"}
