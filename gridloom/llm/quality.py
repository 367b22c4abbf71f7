"""Text quality by a factorisation machine.

A text becomes a sparse vector: its hashed words, and binned statistics of its
structure and size.  A factorisation machine scores it from single features and
from all pairs of features, whose interactions come from low-rank factors.  The
sum over pairs equals half the difference between the square of the factors' sum
and the sum of their squares, so scoring takes time linear in the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.tables import held_out, labelled_sample, new_name
from gridloom.llm.words import hash_words, text_slices
from gridloom.session import read_table, ship_library

WORD_FEATURES = 1 << 15
BINS = 16
STATISTICS = (
    "words",
    "bytes",
    "bytes_per_word",
    "distinct_words",
    "most_frequent_word",
    "repeated_neighbours",
    "upper_case",
    "digits",
    "symbols",
    "spaces",
    "lines",
    "other_scripts",
)
FEATURES = WORD_FEATURES + BINS * len(STATISTICS)


class Model(NamedTuple):
    """Bias, weight per feature, and ``rank`` factors per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray


class Sparse(NamedTuple):
    """Rows of (feature, value) pairs; row ``i`` owns ``bounds[i]:bounds[i + 1]``."""

    feature: np.ndarray
    value: np.ndarray
    bounds: np.ndarray


def _byte_classes() -> np.ndarray:
    """Columns: upper case, digit, symbol, white space, line end, above ASCII."""
    b = np.arange(256)
    letter = ((b >= 65) & (b <= 90)) | ((b >= 97) & (b <= 122))
    digit = (b >= 48) & (b <= 57)
    space = (b == 32) | ((b >= 9) & (b <= 13))
    symbol = (b < 128) & ~letter & ~digit & ~space & ~np.isin(b, [ord(c) for c in ".,"])
    return np.column_stack([(b >= 65) & (b <= 90), digit, symbol, space, b == 10, b >= 128])


CLASSES = _byte_classes()


def features(texts: list[str | None]) -> Sparse:
    """Sparse vectors of ``texts``.

    Each distinct word has the value ``1 / sqrt(distinct words)``, so long texts
    don't outweigh short ones; each statistic puts 1 into one of its bins.
    """
    words = hash_words(texts)
    n = len(texts)
    count = np.diff(words.bounds)
    text = np.repeat(np.arange(n), count)
    key = text * WORD_FEATURES + (words.hashes % np.uint64(WORD_FEATURES)).astype(np.int64)
    distinct, times = np.unique(key, return_counts=True)
    owner = distinct // WORD_FEATURES
    n_distinct = np.bincount(owner, minlength=n)
    most = np.zeros(n)
    np.maximum.at(most, owner, times)
    same = (key[1:] == key[:-1]).astype(float) if len(key) else np.zeros(0)
    neighbours = np.bincount(text[1:], same, minlength=n) if len(key) else np.zeros(n)

    at = words.text_start
    size = np.maximum(np.diff(at) - 1, 0)
    classes = np.empty((n, CLASSES.shape[1]))
    for i in range(n):
        histogram = np.bincount(words.data[at[i] : at[i] + size[i]], minlength=256)
        classes[i] = histogram @ CLASSES
    share = classes / np.maximum(size, 1)[:, None]
    some = np.maximum(count, 1)
    scaled = np.column_stack(
        [
            np.log2(count + 1),
            np.log2(size + 1) * 0.8,
            size / some,
            n_distinct / some * (BINS - 1),
            np.log2(most / some * 2**12 + 1),
            neighbours / some * (BINS - 1),
            share[:, 0] * (BINS - 1),
            share[:, 1] * 4 * (BINS - 1),
            np.log2(share[:, 2] * 2**10 + 1),
            share[:, 3] * 2 * (BINS - 1),
            np.log2(classes[:, 4] / some * 2**10 + 1),
            share[:, 5] * 2 * (BINS - 1),
        ]
    )
    bins = np.clip(scaled, 0, BINS - 1).astype(np.int64) + WORD_FEATURES + BINS * np.arange(len(STATISTICS))

    width = n_distinct + len(STATISTICS)
    bounds = np.concatenate([[0], np.cumsum(width)])
    feature = np.empty(bounds[-1], np.int64)
    value = np.ones(bounds[-1])
    structure = bounds[:-1, None] + np.arange(len(STATISTICS))
    feature[structure] = bins
    rest = np.ones(bounds[-1], bool)
    rest[structure] = False
    feature[rest] = distinct % WORD_FEATURES
    value[rest] = (1 / np.sqrt(np.maximum(n_distinct, 1)))[owner]
    return Sparse(feature, value, bounds)


def _sums(x: Sparse, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds per row, and the factors' sums that the gradient needs."""
    start = x.bounds[:-1]
    part = model.factors[x.feature] * x.value[:, None]
    total = np.add.reduceat(part, start, axis=0)
    squares = np.add.reduceat((part * part).sum(axis=1), start)
    linear = np.add.reduceat(model.weights[x.feature] * x.value, start)
    return model.bias + linear + 0.5 * ((total * total).sum(axis=1) - squares), total


def probability(x: Sparse, model: Model) -> np.ndarray:
    """Probability of label 1 per row."""
    return 1 / (1 + np.exp(-np.clip(_sums(x, model)[0], -30, 30)))


def fit(x: Sparse, label: np.ndarray, rank: int = 8, epochs: int = 12, rate: float = 0.02, decay: float = 1e-4) -> Model:
    """Fit a model by mini-batches of logistic loss with per-weight step sizes."""
    rng = np.random.default_rng(7)
    share = (label.sum() + 1) / (len(label) + 2)
    bias = float(np.log(share / (1 - share)))
    # The last column of the parameters is the feature's own weight.
    theta = np.column_stack([rng.normal(0, 0.05, (FEATURES, rank)), np.zeros(FEATURES)])
    mean, spread, step = np.zeros_like(theta), np.zeros_like(theta), 0
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for rows in np.array_split(order, max(1, len(order) // 256)):
            if not len(rows):
                continue
            width = x.bounds[rows + 1] - x.bounds[rows]
            bounds = np.concatenate([[0], np.cumsum(width)])
            at = np.repeat(x.bounds[rows] - bounds[:-1], width) + np.arange(bounds[-1])
            batch = Sparse(x.feature[at], x.value[at], bounds)
            score, total = _sums(batch, Model(bias, theta[:, -1], theta[:, :-1]))
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label[rows]) / len(rows)
            each = np.repeat(error, width) * batch.value
            own = theta[batch.feature, :-1] * batch.value[:, None]
            slopes = np.column_stack([each[:, None] * (np.repeat(total, width, axis=0) - own), each])
            used, place = np.unique(batch.feature, return_inverse=True)
            gradient = decay * theta[used]
            for k in range(rank + 1):
                gradient[:, k] += np.bincount(place, slopes[:, k], minlength=len(used))
            step += 1
            mean[used] = 0.9 * mean[used] + 0.1 * gradient
            spread[used] = 0.99 * spread[used] + 0.01 * gradient**2
            theta[used] -= rate * mean[used] / (np.sqrt(spread[used] / (1 - 0.99**step)) + 1e-6)
            bias -= rate * float(error.sum())
    return Model(bias, theta[:, -1].astype(np.float32), theta[:, :-1].astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000) -> Model:
    """Fit a model to at most ``max_labelled`` labelled texts outside the held-out fold.

    The bound keeps the vectors that the driver fits in memory.  Without usable
    labels every text scores one half.
    """
    ship_library(docs.sparkSession)

    @F.pandas_udf("struct<feature: array<int>, value: array<float>>")
    def vectors(text: pd.Series) -> pd.DataFrame:
        rows = []
        texts = text.tolist()
        for part in text_slices(texts):
            x = features(texts[part])
            cut = x.bounds[1:-1]
            rows += zip(np.split(x.feature.astype(np.int32), cut), np.split(x.value.astype(np.float32), cut))
        return pd.DataFrame(rows, columns=["feature", "value"])

    sample = F.broadcast(labelled_sample(labels, "quality", max_labelled))
    found = docs.select("doc_id", "text").join(sample, "doc_id").select("label", vectors("text").alias("x")).select("label", "x.*").toArrow()
    feature, value = found.column("feature").combine_chunks(), found.column("value").combine_chunks()
    if not len(feature):
        return Model(0.0, np.zeros(FEATURES, np.float32), np.zeros((FEATURES, 1), np.float32))
    bounds = np.concatenate([[0], np.cumsum(feature.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    x = Sparse(feature.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy().astype(float), bounds)
    return fit(x, found.column("label").to_numpy().astype(float))


def with_quality(docs: DataFrame, model: Model, column: str = "quality") -> DataFrame:
    """``docs`` with the probability that ``text`` is of good quality.

    A null text counts as empty; it is scored by its statistics alone.  All
    other columns pass unchanged.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(text: pd.Series) -> pd.Series:
        texts = text.tolist()
        parts = [probability(features(texts[part]), shared.value) for part in text_slices(texts)]
        return pd.Series(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn(new_name(docs, column), F.pandas_udf(score, "double").asNondeterministic()(F.col("text")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, root, "labels"))
    return with_quality(docs, model, "score").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
