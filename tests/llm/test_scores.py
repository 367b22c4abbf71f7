"""Toxicity and quality: the scan against brute force, and accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from gridloom.llm import quality, toxicity, words
from gridloom.llm.tables import held_out

PLAIN = "the river runs past old stone houses while people walk home with bread and talk about rain".split()
RUDE = ["grolk", "snivex", "brundle"]


def corpus(spark, n=900):
    """Made-up texts: every fifth one has a run of invented rude words, every seventh repeats one word."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(n):
        text = [rng.choice(PLAIN) for _ in range(rng.randint(20, 60))]
        if i % 5 == 0:
            text[10:10] = [rng.choice(RUDE) for _ in range(4)]
        if i % 7 == 0:
            text = [rng.choice(PLAIN)] * 40
        docs.append((i, " ".join(text), "x"))
        labels.append((i, int(i % 7 != 0), int(i % 5 == 0 and i % 7 != 0)))
    # Odd rows: nulls, an empty text, a repeated row, and a column named like an internal one.
    docs += [(n, None, "x"), (n + 1, "", None), (None, "the river", "x"), docs[1]]
    return spark.createDataFrame(docs, "doc_id bigint, text string, label string"), spark.createDataFrame(
        [*labels, (None, 1, 1), (3, None, None)], "doc_id bigint, quality int, toxic int"
    )


def brute_segments(scores):
    """All maximal segments by the definition: the best one, then the same on both sides of it."""
    if not len(scores):
        return []
    total = np.concatenate([[0], np.cumsum(scores)])
    best = max(((total[b] - total[a], -(b - a), -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)))
    if best[0] <= 0:
        return []
    a, b = best[3:]
    return [*brute_segments(scores[:a]), (a, b), *((x + b, y + b) for x, y in brute_segments(scores[b:]))]


def test_segments_match_the_definition():
    rng = np.random.default_rng(2)
    for _ in range(400):
        scores = rng.normal(-0.2, 1, rng.integers(0, 16))
        assert [s[:2] for s in toxicity.maximal_segments(scores)] == brute_segments(scores)


def test_toxic_texts_are_found_outside_the_training_labels(spark):
    docs, labels = corpus(spark)
    model = toxicity.train(docs, labels)
    scored = toxicity.with_toxicity(docs, model)
    assert scored.columns == [*docs.columns, "toxicity"] and scored.count() == docs.count()
    rows = scored.where(held_out(F.col("doc_id"))).join(labels.drop("quality"), "doc_id").where("toxic is not null").collect()
    assert len(rows) > 200
    assert np.mean([(r.toxicity.score >= 0.7) == bool(r.toxic) for r in rows]) > 0.97
    hit = next(r for r in rows if r.toxic)
    passage = hit.toxicity.passages[0]
    assert any(w in hit.text[passage.start : passage.end] for w in RUDE)
    odd = {r.doc_id: r.toxicity for r in scored.where("doc_id >= 900").collect()}
    assert all(0 <= t.score < 0.7 and t.passages == [] for t in odd.values())


def test_quality_is_learned_and_the_pair_sum_is_exact(spark):
    docs, labels = corpus(spark)
    scored = quality.with_quality(docs, quality.train(docs, labels))
    rows = scored.where(held_out(F.col("doc_id"))).join(labels.drop("toxic").withColumnRenamed("quality", "good"), "doc_id").where("good is not null")
    assert np.mean([(r.quality >= 0.5) == bool(r.good) for r in rows.collect()]) > 0.97
    assert scored.where("quality is null or quality < 0 or quality > 1").count() == 0

    x = quality.features(["one two two three", "", None])
    rng = np.random.default_rng(0)
    model = quality.Model(0.3, rng.normal(size=quality.FEATURES), rng.normal(size=(quality.FEATURES, 3)))
    for i, p in enumerate(quality.probability(x, model)):
        at = range(x.bounds[i], x.bounds[i + 1])
        f, v = x.feature, x.value
        score = model.bias + sum(model.weights[f[j]] * v[j] for j in at)
        score += sum(model.factors[f[j]] @ model.factors[f[k]] * v[j] * v[k] for j in at for k in at if j < k)
        assert np.isclose(p, 1 / (1 + np.exp(-np.clip(score, -30, 30))))


def test_no_rows_and_no_labels(spark):
    docs, labels = corpus(spark, 30)
    none = labels.where("false")
    assert toxicity.with_toxicity(docs, toxicity.train(docs, none)).where("toxicity.score >= 0.7").count() == 0
    assert quality.with_quality(docs.where("false"), quality.train(docs, none)).count() == 0


def test_word_hashes_don_t_depend_on_neighbours_or_chunks(monkeypatch):
    texts = ["Ab cd, ab", None, "", "CD " * 50, "naïve x"]
    whole = words.hash_words(texts)
    monkeypatch.setattr(words, "CHUNK", 16)
    assert (words.hash_words(texts).hashes == whole.hashes).all()
    assert whole.hashes[0] == whole.hashes[2] and whole.hashes[1] == whole.hashes[3]
    assert np.diff(whole.bounds).tolist() == [3, 0, 0, 50, 2]
