"""The results of the corpus jobs over whole tables, against plain Python or held-out labels."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from gridloom.llm import decontamination, neighbours, packing, pii, quality, secret_scan, simhash, token_planes, tokens, toxicity
from gridloom.session import read_table
from test_spans import PERSONAL, SECRETS
from test_tokens import plain


@pytest.fixture(params=["sf_small", "sf_odd"])
def root(request) -> str:
    return request.getfixturevalue(request.param)


def texts(spark, root) -> list[tuple]:
    return [(r.doc_id, r.text or "") for r in read_table(spark, root, "documents").select("doc_id", "text").collect()]


def digest(spans) -> str:
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def same(got, want) -> None:
    assert Counter(got) == Counter(want)


def test_secrets(spark, root):
    names = ("assign", "access", "hex")
    want = []
    for i, text in texts(spark, root):
        found = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(SECRETS) for m in re.finditer(p, text) if ok(m))
        count = Counter(k for _, k, _ in found)
        want.append((i, *(count[k] for k in range(3)), digest((names[k], a, b) for a, k, b in found)))
    rows = secret_scan.document_secrets(spark, root).collect()
    same(((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in rows), want)


def test_personal_data(spark, root):
    want = []
    for i, text in texts(spark, root):
        found = [(k, m.start(), m.end()) for k, (p, ok) in PERSONAL.items() for m in re.finditer(p, text) if ok(m[0])]
        count = Counter(k for k, _, _ in found)
        want.append((i, *(count[k] for k in PERSONAL), digest(found)))
    rows = pii.document_personal_data(spark, root).collect()
    same(((r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in rows), want)


def fingerprint(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), text.encode()))
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(r, 42) for r in runs], np.uint64)
    return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))


def test_near_duplicates(spark, root):
    docs = [(i, fingerprint(text)) for i, text in texts(spark, root)]
    prints = sorted({p for _, p in docs})
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= 3 and group[a] != group[b]:
                old, new = group[b], group[a]
                group = {p: new if g == old else g for p, g in group.items()}
    smallest = {}
    for i, p in docs:
        if i is not None:
            smallest[group[p]] = min(i, smallest.get(group[p], i))
    rows = simhash.document_near_duplicates(spark, root).collect()
    same(((r.doc_id, r.fingerprint, r.component_id) for r in rows), ((i, f"{p:016x}", smallest.get(group[p])) for i, p in docs))


def test_leaked_items(spark, root):
    def shingles(text):
        words = re.findall("[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    items = [(r.item_id, shingles(r.text or "")) for r in read_table(spark, root, "benchmark").collect()]
    held = [(i, shingles(text)) for i, text in texts(spark, root) if i is not None]
    want = {(i, u) for i, have in held for u, wanted in items if wanted and len(have & wanted) >= 0.8 * len(wanted)}
    rows = decontamination.benchmark_leaks(spark, root).collect()
    assert want and len(rows) == len(want) and {(r.doc_id, r.item_id) for r in rows} == want


def test_token_files(spark, root):
    whole = plain(tokens.tokenizer_file())
    want = []
    for i, text in texts(spark, root):
        ids = whole(text) + bytes(4)
        want.append((i, len(ids) // 4, zlib.crc32(ids)))
    rows = sorted(token_planes.document_token_files(spark, root).collect(), key=lambda r: r.start)
    same(((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows), want)
    order = [r.doc_id for r in rows if r.doc_id is not None]
    assert order == sorted(order)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]


def test_packed_sequences(spark, root):
    whole = plain(tokens.tokenizer_file())
    want, total = [], 0
    for i, text in texts(spark, root):
        ids = whole(text) + (2).to_bytes(4, "little")
        n = len(ids) // 4
        total += n
        cuts = [0, *range((n - 1) % 1024 + 1, n + 1, 1024)]
        want += [(i, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    rows = packing.packed_documents(spark, root).collect()
    same(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows), want)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 1024 and len(ends) <= 1.05 * total / 1024 + 1


def test_nearest_embeddings(spark, sf_mid):
    rows = read_table(spark, sf_mid, "embeddings").dropDuplicates(["vec_id"]).orderBy("vec_id").collect()
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in rows if r.embedding is not None and None not in r.embedding]
    rows = [(i, v / np.linalg.norm(v)) for i, v in rows if np.isfinite(v).all() and v.any()]
    ids, unit = np.array([i for i, _ in rows]), np.stack([v for _, v in rows])
    place = {i: k for k, i in enumerate(ids.tolist())}
    got = {}
    for r in neighbours.embedding_neighbours(spark, sf_mid).collect():
        assert abs(r.score - unit[place[r.query_id]] @ unit[place[r.vec_id]]) < 1e-12
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    queries = [i for i in place if i % 50 == 0]
    assert sorted(got) == queries and all(sorted(g) == [1, 2, 3, 4, 5] for g in got.values())
    hits = 0
    for q in queries:
        near = unit @ unit[place[q]]
        near[place[q]] = -9
        hits += len(set(ids[np.lexsort((ids, -near))[:5]].tolist()) & set(got[q].values()))
    assert hits >= 0.9 * 5 * len(queries)


def area(rows) -> float:
    """The chance that a row of label 1 scores above one of label 0."""
    ones, zeros = ([s for s, y in rows if y == k] for k in (1, 0))
    return float(np.mean([(a > b) + (a == b) / 2 for a in ones for b in zeros]))


@pytest.mark.parametrize(("job", "label", "limit", "least"), [(toxicity.document_toxicity, "toxic", 0.7, 0.75), (quality.document_quality, "quality", 0.5, 0.95)])
def test_scores_on_held_out_labels(spark, sf_mid, job, label, limit, least):
    rows = job(spark, sf_mid).collect()
    same((r.doc_id for r in rows), (i for i, _ in texts(spark, sf_mid)))
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= limit)
    labels = {r.doc_id: r[label] for r in read_table(spark, sf_mid, "labels").collect() if r[label] is not None}
    assert area([(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]) > least
