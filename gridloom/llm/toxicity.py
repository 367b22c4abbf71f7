"""Toxic passages by maximum-scoring segments of token log-odds.

A model holds, per word, how much likelier it is in toxic than in clean text.
Dirichlet priors grow with the word's share of the whole corpus and expect the
toxic share of its stem, so a rare inflection behaves like its relatives.  One
linear scan per text then finds all maximal segments of positive total score.
Scores of the best segment of a clean text follow an extreme-value distribution
whose location grows with the text's length; it turns segment scores into
expected chance hits, and the evidence of all significant segments into the
probability that the text is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.tables import held_out, labelled_sample, new_name
from gridloom.llm.words import Words, hash_words, text_slices
from gridloom.session import read_table, ship_library

BUCKETS = 1 << 18
CORPUS_WEIGHT = 2_000.0
COUNTS = "is_stem boolean, bucket int, seen bigint, toxic bigint, clean bigint"


class Segment(NamedTuple):
    """A maximal segment: words ``first:last`` of its text and their total score."""

    first: int
    last: int
    score: float


class Model(NamedTuple):
    """Counts and prior weights per hashed word, toxic share per hashed stem, and the calibration.

    ``rate`` and ``scale`` are the extreme-value parameters, ``intercept`` and
    ``slope`` map the evidence of a text to the log-odds of being toxic.
    """

    weight: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    stem: np.ndarray
    average: float
    drift: float
    rate: float = 1.0
    scale: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0


def _toxic_share(toxic, clean, weight, expected):
    """Share of toxic uses after ``weight`` pseudo-counts with the ``expected`` share."""
    return (toxic + weight * expected) / (toxic + clean + weight)


def _log_odds(share):
    return np.log(share / (1 - share))


def word_scores(words: Words, model: Model) -> np.ndarray:
    """Log-odds of every word against the average word, less the drift that keeps neutral text negative."""
    stem = model.stem[(words.stems % np.uint64(BUCKETS)).astype(np.int64)]
    at = (words.hashes % np.uint64(BUCKETS)).astype(np.int64)
    share = _toxic_share(model.toxic[at], model.clean[at], model.weight[at], stem)
    return _log_odds(share) - _log_odds(model.average) - model.drift


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """All maximal scoring segments of one text, in linear time.

    Each positive word opens a candidate; it absorbs an earlier one when the
    stretch between them costs less than it gains.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    left: list[float] = []
    right: list[float] = []
    first: list[int] = []
    last: list[int] = []
    lower: list[int] = []
    for i in np.flatnonzero(scores > 0).tolist():
        begin, low, high = i, total[i], total[i + 1]
        j = len(left) - 1
        while True:
            while j >= 0 and left[j] >= low:
                j = lower[j]
            if j < 0 or right[j] >= high:
                break
            begin, low = first[j], left[j]
            for column in (left, right, first, last):
                del column[j:]
            j, kept = lower[j], j
            del lower[kept:]
        left.append(low)
        right.append(high)
        first.append(begin)
        last.append(i + 1)
        lower.append(j)
    return [Segment(a, b, float(h - l)) for a, b, l, h in zip(first, last, left, right)]


def _segments(texts: list[str | None], model: Model) -> Iterator[tuple[int, list[Segment], Words, int]]:
    """Per text: number of words, its segments, and where they lie."""
    for part in text_slices(texts):
        words = hash_words(texts[part])
        scores = word_scores(words, model)
        for i in range(part.stop - part.start):
            a, b = words.bounds[i], words.bounds[i + 1]
            yield int(b - a), maximal_segments(scores[a:b]), words, i


def _evidence(n_words: int, scores: list[float], model: Model, significance: float) -> float:
    """Sum of the normalised scores of all significant segments, else that of the best one."""
    location = np.log(max(n_words, 1) * model.scale)
    normal = [model.rate * s - location for s in scores]
    significant = [x for x in normal if x > -np.log(significance)]
    # A text without any passage is as clearly harmless as a significant one is toxic.
    x = sum(significant) or max(normal, default=np.log(significance))
    return float(np.sign(x) * np.log1p(abs(x)))


def count_words(labelled: DataFrame) -> DataFrame:
    """Words and stems per bucket in all texts, in toxic and in clean ones.

    ``labelled`` has ``text`` and ``label`` (1, 0 or null).  Every task adds up
    its own rows first, so at most two rows per bucket and task are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 3, BUCKETS), np.int64)
        for batch in batches:
            texts, labels = batch.column("text").to_pylist(), batch.column("label").to_pylist()
            for part in text_slices(texts):
                words = hash_words(texts[part])
                kind = np.array([{1: 1, 0: 2}.get(x, 0) for x in labels[part]])
                kind = np.repeat(kind, np.diff(words.bounds))
                for k, hashes in enumerate((words.hashes, words.stems)):
                    at = (hashes % np.uint64(BUCKETS)).astype(np.int64)
                    counts[k] += np.bincount(kind * BUCKETS + at, minlength=3 * BUCKETS).reshape(3, BUCKETS)
        for k in (0, 1):
            seen = counts[k].sum(axis=0)
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict(
                {
                    "is_stem": pa.array(np.full(len(at), bool(k))),
                    "bucket": pa.array(at.astype(np.int32)),
                    "seen": pa.array(seen[at]),
                    "toxic": pa.array(counts[k, 1][at]),
                    "clean": pa.array(counts[k, 2][at]),
                }
            )

    return (
        labelled.select("text", "label")
        .mapInArrow(count, COUNTS)
        .groupBy("is_stem", "bucket")
        .agg(*(F.sum(c).alias(c) for c in ("seen", "toxic", "clean")))
    )


def fit_counts(counts: DataFrame, prior: float, drift: float) -> Model:
    """Model without calibration; the driver gets one row per bucket at most."""
    table = counts.toArrow().to_pydict()
    stem, at = np.array(table["is_stem"], bool), np.array(table["bucket"], np.int64)
    full = np.zeros((2, 3, BUCKETS))
    for k, name in enumerate(("seen", "toxic", "clean")):
        full[stem.astype(int), k, at] = table[name]
    weight = prior + CORPUS_WEIGHT * full[:, 0] / np.maximum(full[:, 0].sum(axis=1, keepdims=True), 1)
    toxic, clean = full[0, 1].sum(), full[0, 2].sum()
    average = float((toxic + 1) / (toxic + clean + 2))
    stem = _toxic_share(full[1, 1], full[1, 2], weight[1], average)
    f = np.float32
    return Model(weight[0].astype(f), full[0, 1].astype(f), full[0, 2].astype(f), stem.astype(f), average, drift)


def fit_extremes(n_words: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """Most likely rate and scale for the best segment scores of clean texts.

    Chance segments above ``s`` in ``n`` words are taken as Poisson with mean
    ``scale * n * exp(-rate * s)``; the scale has a closed form for each rate.
    """
    if not len(best):
        return 1.0, 1.0
    n = np.maximum(n_words, 1).astype(float)
    choices = []
    for rate in np.geomspace(0.2, 3.0, 60):
        hits = n * np.exp(-rate * best)
        scale = 1 / hits.mean()
        choices.append((np.sum(np.log(rate * scale * hits) - scale * hits), rate, scale))
    _, rate, scale = max(choices)
    return float(rate), float(scale)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Intercept and slope of a one-feature logistic regression by Newton's method."""
    a = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        hessian = (a * (p * (1 - p))[:, None]).T @ a + ridge * np.eye(2)
        step = np.linalg.solve(hessian, a.T @ (y - p) - ridge * w)
        w = w + step / max(1.0, np.abs(step).max() / 2)
    return float(w[0]), float(max(w[1], 0.0))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    prior: float = 10.0,
    drift: float = 1.0,
    significance: float = 0.01,
) -> Model:
    """Fit a model to ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Word shares come from all texts.  Labels are used for at most
    ``max_labelled`` texts outside the held-out fold: three quarters of them give
    the word counts, the rest, unseen by these, the calibration.  ``prior`` is
    the least number of pseudo-counts of a word.  Without usable labels every
    text gets the same neutral score.
    """
    spark = docs.sparkSession
    ship_library(spark)
    sample = labelled_sample(labels, "toxic", max_labelled)
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    texts = docs.select("doc_id", "text")
    counted = texts.join(F.broadcast(sample.where(~calibrates)), "doc_id", "left")
    model = fit_counts(count_words(counted), prior, drift)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<n_words: bigint, scores: array<double>>")
    def scan(text: pd.Series) -> pd.DataFrame:
        rows = [(n, [s.score for s in found]) for n, found, _, _ in _segments(text.tolist(), shared.value)]
        return pd.DataFrame(rows, columns=["n_words", "scores"])

    found = texts.join(F.broadcast(sample.where(calibrates)), "doc_id").select("label", scan("text").alias("s")).select("label", "s.*").toArrow().to_pydict()
    label = np.array(found["label"], float)
    n_words = np.array(found["n_words"], float)
    best = np.array([max(s, default=0.0) for s in found["scores"]])
    rate, scale = fit_extremes(n_words[label == 0], best[label == 0])
    model = model._replace(rate=rate, scale=scale)
    evidence = np.array([_evidence(n, s, model, significance) for n, s in zip(n_words, found["scores"])])
    intercept, slope = fit_logistic(evidence, label) if len(label) else (0.0, 0.0)
    return model._replace(intercept=intercept, slope=slope)


def with_toxicity(docs: DataFrame, model: Model, column: str = "toxicity", significance: float = 0.01) -> DataFrame:
    """``docs`` with a struct of ``score`` (0 to 1) and the significant ``passages``.

    A passage has its ``start`` and ``end`` in code points and its expected
    number of chance hits.  Null and empty texts have no passage and get the
    score of a text without evidence.  If ``docs`` has the column already, the new
    one gets underscores in front.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def point(words: Words, text: int, byte: int) -> int:
        return len(words.data[words.text_start[text] : byte].tobytes().decode("utf-8", "replace"))

    def score(text: pd.Series) -> pd.DataFrame:
        model = shared.value
        rows = []
        for n, found, words, i in _segments(text.tolist(), model):
            x = _evidence(n, [s.score for s in found], model, significance)
            probability = 1 / (1 + np.exp(-np.clip(model.intercept + model.slope * x, -30, 30)))
            passages = []
            for s in found:
                chance = float(model.scale * n * np.exp(-model.rate * s.score))
                if chance < significance:
                    a, b = words.start[words.bounds[i] + s.first], words.end[words.bounds[i] + s.last - 1]
                    passages.append({"start": point(words, i, a), "end": point(words, i, b), "expected": chance})
            rows.append((float(probability), passages))
        return pd.DataFrame(rows, columns=["score", "passages"])

    # Nondeterministic, so that a filter on the score doesn't run the scan a second time.
    scored = F.pandas_udf(
        score, "struct<score: double, passages: array<struct<start: int, end: int, expected: double>>>"
    ).asNondeterministic()
    return docs.withColumn(new_name(docs, column), scored(F.col("text")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = train(docs, read_table(spark, root, "labels"))
    scored = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"),
        F.size("toxicity.passages").alias("n_passages"),
    )
