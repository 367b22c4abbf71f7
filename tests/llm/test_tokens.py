"""Token files round trip, and packing against its definition and bounds."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridloom.llm import packing, token_planes, tokens
from gridloom.llm.tables import shared_path

ODD = ["", None, "a  b", "x\n \nfoo", " ", "\n\n", "tab\t b", "<|endoftext|> x", "a\n\nb c", "!! ,, a", "\x1c b", "日本語, x.", "12. 3,4", "a\x00b"]


def texts(n):
    rng = random.Random(2)
    return ODD + [" ".join("".join(rng.choice("aeiounst") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(0, 900))) for _ in range(n)]


def plain(definition):
    """Ids of whole texts by the tokenizer as it is, as little-endian bytes."""
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_words_give_the_ids_of_whole_texts():
    definition = tokens.tokenizer_file()
    whole = plain(definition)
    some = texts(30)
    assert tokens.WordEncoder(definition).encode(some) == [whole(t or "") for t in some]


def test_added_tokens_are_single_ids():
    encoder = tokens.WordEncoder(tokens.tokenizer_file())
    end = (50256).to_bytes(4, "little")
    before, both, marks = encoder.encode(["one two", "one two<|endoftext|>one two", "<|endoftext|><|endoftext|>"])
    assert (both, marks) == (before + end + before, end + end)


def test_blocks_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 1000, np.uint32).astype("<u4").tobytes()
    assert token_planes.unpack_block(token_planes.pack_block(ids), 1000) == ids


def test_files_hold_all_documents_in_order(spark, monkeypatch):
    definition = tokens.tokenizer_file()
    rows = list(enumerate(texts(60)))
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([*rows, (None, "no id"), (3, "zz again")], "doc_id bigint, text string")
    folder = shared_path(spark, "planes")
    got = sorted(token_planes.read_token_files(token_planes.write_token_files(df, folder, definition), folder).collect(), key=lambda r: r.start)
    whole = plain(definition)
    order = sorted([(-1, "no id"), (3, "zz again"), *((i, t or "") for i, t in rows)])
    at = 0
    assert len(got) == len(order)
    for r, (i, text) in zip(got, order):
        ids = whole(text) + bytes(4)
        assert (r.doc_id if r.doc_id is not None else -1, r.start, r.n_tokens, r.ids_crc32) == (i, at, len(ids) // 4, zlib.crc32(ids))
        at += r.n_tokens
    none = token_planes.write_token_files(df.where("false"), folder, definition)
    assert token_planes.read_token_files(none, folder).count() == 0


def test_best_fit_and_its_bound():
    rng = np.random.default_rng(3)
    for _ in range(50):
        lengths = rng.integers(1, 20, rng.integers(1, 60))
        bins, offsets, free = packing.best_fit(lengths, 20)
        for b in range(len(free)):
            mine = np.flatnonzero(bins == b)
            mine = mine[np.argsort(offsets[mine])]
            assert (offsets[mine] == np.cumsum(lengths[mine]) - lengths[mine]).all()
            assert lengths[mine].sum() + free[b] == 20
        bound = packing.lower_bound(np.bincount(lengths, minlength=21), 20)
        assert lengths.sum() / 20 <= bound <= len(free)
    assert packing.lower_bound(np.bincount([11] * 7, minlength=21), 20) == 7


def test_all_pieces_are_packed(spark):
    definition = tokens.tokenizer_file()
    rows = [*enumerate(texts(80)), (5, "repeated id"), (None, "no id")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("offset", F.lit("x"))
    got = packing.pack_sequences(df, definition, capacity=256, per_part=40).collect()
    whole = plain(definition)
    want = []
    for i, text in rows:
        ids = whole(text or "") + (2).to_bytes(4, "little")
        n = len(ids) // 4
        cuts = [0, *range((n - 1) % 256 + 1, n + 1, 256)]
        want += [(str(i), k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert packing.pack_sequences(df.where("false"), definition).count() == 0


def test_partitions_at_their_bound_keep_their_sequences(spark, monkeypatch):
    calls, pack = [], packing._pack

    def recorded(pieces, *how):
        calls.append((pieces, pack(pieces, *how)))
        return calls[-1][1]

    monkeypatch.setattr(packing, "_pack", recorded)
    rng = random.Random(4)
    df = spark.createDataFrame([(i, "a " * rng.randint(20, 120)) for i in range(400)], "doc_id bigint, text string")
    packing.pack_sequences(df, tokens.tokenizer_file(), capacity=256, per_part=20, turns=2)
    first = calls[0][1]
    parts = packing._part_gaps(first, 256).collect()
    gaps = {part for part, bins, bound in parts if bins > bound}
    assert 0 < len(gaps) < len(parts)
    exchanged = first.join(calls[1][0].select("row"), "row", "left_semi")
    assert {r.bin >> 32 for r in exchanged.select("bin").collect()} == gaps


def test_sequences_can_be_put_together_from_their_ids(spark):
    definition = tokens.tokenizer_file()
    texts = ["one two three " * n for n in (1, 40, 200, 3)] + [None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = packing.pack_sequences(df, definition, capacity=64, keep_ids=True).collect()
    for r in rows:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
    for i, text in enumerate(texts):
        ids = b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == i)
        assert ids == tokens.encoder(definition).encode([text])[0] + (2).to_bytes(4, "little")
