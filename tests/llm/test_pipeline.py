"""The corpus pipeline on made-up documents: each stage's decision takes effect."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_mask_and_pack(spark, tmp_path):
    rng = random.Random(6)
    plain = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(400)]

    def text(n=60):
        return " ".join(rng.choice(plain) for _ in range(n))

    item = text(20)
    docs = [(i, text() + (" grolk snivex grolk snivex" if i % 4 == 0 else "")) for i in range(400)]
    toxic = {i for i, _ in docs if i % 4 == 0}
    copy, leak, private = (401, docs[1][1]), (402, f"{text(30)} {item} {text(30)}"), (403, text() + " write to someone@example.org")
    docs += [copy, leak, private, (404, None), (None, text()), docs[3]]
    # A leak without an id goes; a clean document that shares its id with a leak stays.
    docs += [(None, f"{text(25)} {item} {text(25)}"), (405, text()), (405, f"{item} {text(25)}")]
    root = str(tmp_path)
    table = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in docs], "doc_id bigint, text string, n_chars bigint, toxicity string")
    table.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(400)], "doc_id bigint, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")

    kept = table
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, kept, root).write.parquet(f"{root}/{i}")
        kept = spark.read.parquet(f"{root}/{i}")
        assert kept.columns == table.columns, name
    rows = kept.collect()
    ids = [r.doc_id for r in rows]
    assert len(ids) == len(set(ids))
    assert set(ids) == ({i for i, _ in docs} - toxic - {copy[0], leak[0]})
    (masked,) = [r for r in rows if r.doc_id == private[0]]
    assert masked.text.endswith("write to [EMAIL]") and masked.n_chars == len(masked.text)

    assert not any(item in (r.text or "") for r in rows)

    packed = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in packed} == set(ids)
    assert all(len(r.ids) == 4 * r.length for r in packed)
