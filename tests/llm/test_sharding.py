"""Shards by their laws: balance, gapless places, and equal texts together."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridloom.llm import sharding


def placed(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(texts)], "doc_id int, text string, place string, shard int")
    text = F.coalesce("text", F.lit(""))
    rows = sharding.with_shards(docs, sharding.text_size(F.col("text")), sharding.text_shape(text), text, **options)
    assert rows.columns == ["doc_id", "text", "place", "shard", "_place"]
    rows = rows.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all((r.text, r.place, r.shard) == (texts[r.doc_id], "kept", 7) for r in rows)
    shards = defaultdict(list)
    for r in rows:
        shards[r._place.shard].append(r)
    for members in shards.values():
        assert sorted(r._place.slot for r in members) == list(range(len(members)))
    return shards


def size(rows):
    return sum(len((r.text or "").encode()) + 1 for r in rows)


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_weigh_the_same_and_keep_copies_together(spark, shards):
    texts = [f"{'wörd ' * (i % 37)}{i % 1900}" for i in range(4000)] + [None, "", ""]
    found = placed(spark, texts, shards=shards)
    assert set(found) == set(range(shards))
    fair = sum(map(size, found.values())) / shards
    assert all(abs(size(rows) - fair) < 0.03 * fair for rows in found.values())
    homes = defaultdict(set)
    for shard, rows in found.items():
        for r in rows:
            homes[r.text or ""].add(shard)
    assert all(len(h) == 1 for h in homes.values())


def test_a_group_heavier_than_a_shard_is_dealt_out(spark):
    found = placed(spark, ["the same text"] * 3000 + [f"text {i}" for i in range(3000)], shards=6)
    fair = sum(map(size, found.values())) / 6
    assert all(abs(size(rows) - fair) < 0.05 * fair for rows in found.values())


def test_target_bytes_set_the_number_of_shards(spark):
    assert set(placed(spark, ["12345678 "] * 1000, target=2_500)) == {0, 1, 2, 3}


def test_few_rows_and_none(spark):
    assert sum(map(len, placed(spark, ["a", None], shards=16).values())) == 2
    assert placed(spark, [], shards=4) == {}


def test_documents_by_size_and_checksum(spark, sf_odd):
    rows = sharding.document_shards(spark, sf_odd).collect()
    docs = {(r.doc_id, r.size, r.crc) for r in spark.read.parquet(f"{sf_odd}/documents.parquet").selectExpr("doc_id", "octet_length(coalesce(text, '')) + 1 size", "crc32(coalesce(text, '')) crc").collect()}
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == docs
    assert {r.law for r in rows} == {"bytes"}
