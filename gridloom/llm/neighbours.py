"""Approximate nearest neighbours by cosine along shifted Hilbert curves.

Every vector is projected to a few dimensions, several times and each time with
other directions and another shift.  Its place along the Hilbert curve through
each projection is a sort key.  The keys are cut into ranges of equal numbers of
rows; a query meets the rows of its own range and of the two beside it, on every
curve.  The best of all ranges are merged and ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.llm.tables import stored
from gridloom.session import read_table, ship_library

TARGETS = 6
BITS = 5
LEAST_ROWS = 256


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of every grid cell (row of coordinates below ``2 ** bits``) along the Hilbert curve.

    From the highest bit down, coordinates are reflected and exchanged so that
    each sub-cube is entered where the last one was left; Gray decoding and
    interleaving of the bits then give the place.
    """
    x = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for b in range(bits - 1, 0, -1):
        top = np.uint64(1 << b)
        low = top - one
        for row in x:
            set_here = (row & top) != 0
            swap = np.where(set_here, np.uint64(0), (x[0] ^ row) & low)
            x[0] ^= np.where(set_here, low, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.uint64)
    for b in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(b)) & one, np.uint64((1 << b) - 1), np.uint64(0))
    x ^= turn
    keys = np.zeros(x.shape[1], np.uint64)
    for b in range(bits - 1, -1, -1):
        for row in x:
            keys = (keys << one) | ((row >> np.uint64(b)) & one)
    return keys.astype(np.int64)


def curve_keys(vectors: np.ndarray, curves: int) -> np.ndarray:
    """Keys of unit vectors on every curve, one column per curve."""
    rng = np.random.default_rng(11)
    size = vectors.shape[1]
    keys = np.empty((len(vectors), curves), np.int64)
    for c in range(curves):
        place = vectors @ rng.normal(size=(size, TARGETS)) + rng.uniform(-0.5, 0.5, TARGETS)
        # The logistic curve spreads normally distributed places evenly over the cells.
        cells = (1 / (1 + np.exp(-1.702 * place)) * (1 << BITS)).astype(np.int64)
        keys[:, c] = hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS)
    return keys


def _matrix(column) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    largest = np.abs(x).max(axis=1, keepdims=True)
    x = x / largest
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def nearest_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per query: its id, and the ids and cosines of its ``k`` nearest rows; ties go to smaller ids."""
    a, b = _unit(queries), _unit(rows)
    for i in range(0, len(a), 256):
        # Products of equal rows may differ in the last digits, so ties are told by rounded values.
        near = np.round(a[i : i + 256] @ b.T, 12)
        near[query_ids[i : i + 256, None] == ids] = -np.inf
        for j, row in enumerate(near):
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            kept = np.flatnonzero((row >= least) & (row > -np.inf))
            kept = kept[np.lexsort((ids[kept], -row[kept]))[:k]]
            yield np.full(len(kept), query_ids[i + j]), ids[kept], (b[kept] * a[i + j]).sum(axis=1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, curves: int = 16, share: float = 1 / 64, block: int = 20_000) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for every query.

    ``vectors`` has vec_id and embedding; ``is_query`` is the condition that picks
    the queries.  A range holds ``share`` of all rows, ``LEAST_ROWS`` at least, so
    recall doesn't fall as the table grows.  Ranges are compared in blocks of
    ``block`` rows, so one that holds many copies of a vector fits in memory.

    Vectors that are null or zero or hold a null or non-finite number take no
    part, nor do those of another length than the most common one, nor rows
    without an id.  Of repeated ids the smallest vector counts.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~wrong & F.exists("embedding", lambda x: x != 0))
    common = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = common["n"] if common else 0

    @F.pandas_udf("array<bigint>")
    def keys(embedding: pd.Series) -> pd.Series:
        if not len(embedding):
            return pd.Series([], dtype=object)
        return pd.Series(list(curve_keys(_unit(np.stack(embedding.to_numpy()).astype(float)), curves)))

    keyed = stored(
        sound.where(F.size("embedding") == width)
        .select("vec_id", "embedding", is_query.alias("is_query"))
        .groupBy("vec_id")
        .agg(F.min(F.struct("embedding", "is_query")).alias("row"))
        .select("vec_id", "row.*")
        .withColumn("keys", keys("embedding")),
        "curve-keys",
    )
    ranges = max(1, min(round(1 / share), keyed.count() // LEAST_ROWS))
    placed = keyed.select("vec_id", "embedding", "is_query", F.posexplode("keys").alias("curve", "key"))
    inner = [i / ranges for i in range(1, ranges)]
    cuts = placed.groupBy("curve").agg(F.array_distinct(F.percentile_approx("key", inner or [0.5], 10_000)).alias("cuts"))
    # A key that many copies share is one cut, so that ranges side by side have numbers side by side.
    # One row per curve, so the broadcast has a fixed size.
    at = F.size(F.filter("cuts", lambda c: c < F.col("key"))) if inner else F.lit(0)
    ranged = placed.join(F.broadcast(cuts), "curve").withColumn("range", at).drop("cuts", "key")
    # One row per curve and range.
    counts = F.broadcast(ranged.groupBy("curve", "range").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"), F.ceil(F.count_if("is_query") / block * 3).cast("int").alias("turns")))

    def spread(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.greatest(F.col(n), F.lit(1)) - 1))

    part = F.pmod(F.xxhash64("vec_id"), F.greatest(F.col("parts"), F.lit(1))).cast("int")
    rows = ranged.join(counts, ["curve", "range"]).select("curve", "range", part.alias("part"), spread("turns").alias("turn"), "vec_id", "embedding")
    beside = F.explode(F.array(F.col("range") - 1, F.col("range"), F.col("range") + 1))
    asked = ranged.where("is_query").select("curve", beside.alias("range"), "vec_id", "embedding")
    turn = F.pmod(F.xxhash64("vec_id"), F.greatest(F.col("turns"), F.lit(1))).cast("int")
    asked = asked.join(counts, ["curve", "range"]).select("curve", "range", spread("parts").alias("part"), turn.alias("turn"), "vec_id", "embedding")
    # Both sides stem from one table; new aliases tell their columns apart.
    asked = asked.select(*(F.col(c).alias(c) for c in asked.columns))

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(rows):
            found = list(
                nearest_of(
                    queries.column("vec_id").to_numpy(), _matrix(queries.column("embedding")), rows.column("vec_id").to_numpy(), _matrix(rows.column("embedding")), k
                )
            )
        q, v, s = (np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query_id": q, "vec_id": v, "score": s})

    keys_of = ("curve", "range", "part", "turn")
    met = asked.groupBy(*keys_of).cogroup(rows.groupBy(*keys_of)).applyInArrow(compare, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every vector whose id is divisible by 50."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
