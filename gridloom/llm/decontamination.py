"""Benchmark items that documents contain, by size-partitioned MinHash search.

Items are partitioned by their number of shingles.  Of each item the smallest
shingle hashes are its sketch, as many as the partition's upper bound needs: a
document that holds the wanted share of the item misses so few shingles that it
must hold one of these.  Short items are thus found inside documents of any
length, and documents too small for a partition are not compared with it.  The
candidates are then verified by the exact share of shingles they contain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.tables import stored
from gridloom.llm.words import hash_words, shingle_hashes, text_slices
from gridloom.session import read_table, ship_library

FILTER_BITS = 22


def _distinct_shingles(texts: list[str | None], lengths: list[int]) -> list[tuple[int, np.ndarray]]:
    """Per text: its words, and the hashes of its runs of each of the ``lengths``."""
    found = []
    for part in text_slices(texts):
        words = hash_words(texts[part])
        for a, b in zip(words.bounds, words.bounds[1:]):
            found.append((int(b - a), np.unique(np.concatenate([shingle_hashes(words.hashes[a:b], n) for n in lengths]))))
    return found


def item_sketches(items: DataFrame, shingle: int, containment: float) -> DataFrame:
    """``(item_id, length, size, shingles, needed, sketch)`` per item with at least one word.

    Sizes are partitioned at powers of two.  ``length`` is that of the item's
    shingles in words, ``needed`` the least number of shared ones; ``sketch`` holds
    the smallest hashes.
    """
    ship_library(items.sparkSession)

    def sketch(text: pd.Series) -> pd.DataFrame:
        rows = []
        for n_words, hashes in _distinct_shingles(text.tolist(), [shingle]):
            n = len(hashes)
            upper = (1 << n.bit_length()) - 1
            probes = upper - int(np.ceil(containment * upper - 1e-9)) + 1
            rows.append((min(n_words, shingle), n, hashes.view(np.int64), max(1, int(np.ceil(containment * n - 1e-9))), hashes[:probes].view(np.int64)))
        return pd.DataFrame(rows, columns=["length", "size", "shingles", "needed", "sketch"])

    kind = "struct<length: int, size: int, shingles: array<bigint>, needed: int, sketch: array<bigint>>"
    return items.select("item_id", F.pandas_udf(sketch, kind)("text").alias("s")).select("item_id", "s.*").where("size > 0")


def _filter(hashes: DataFrame) -> np.ndarray:
    """Bit table of the hashes' lowest bits, of fixed size however many items there are."""
    slots = hashes.select(F.col("h").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).cast("int").alias("slot")).distinct()
    table = np.zeros(1 << FILTER_BITS, bool)
    table[slots.toArrow().column("slot").to_numpy()] = True
    return np.packbits(table)


def contained_items(docs: DataFrame, items: DataFrame, shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, shared, size, containment)`` of every item that a document contains.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Words are runs of
    letters and digits, whatever their case.  An item of fewer than ``shingle``
    words is one shingle and found wherever these words follow each other.  Empty
    texts contain nothing; rows without a doc_id are left out.  Repeated rows of an
    id give one row per item, that of the largest share.
    """
    spark = docs.sparkSession
    sketches = stored(item_sketches(items, shingle, containment), "sketches")
    probes = sketches.select("item_id", "needed", F.explode("sketch").alias("h"))
    # At most ``shingle`` numbers: the common length, and those of shorter items.
    lengths = sorted({shingle, *(r.length for r in sketches.select("length").distinct().collect())})
    tables = spark.sparkContext.broadcast((_filter(sketches.select(F.explode("shingles").alias("h"))), _filter(probes)))

    def search(text: pd.Series) -> pd.DataFrame:
        rows = []
        every, sketched = tables.value
        for _, hashes in _distinct_shingles(text.tolist(), lengths):
            slot = (hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
            held = hashes[(every[slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool)]
            slot = (held & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
            probe = held[(sketched[slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool)]
            rows.append((len(hashes), held.view(np.int64), probe.view(np.int64)))
        return pd.DataFrame(rows, columns=["n", "held", "probes"])

    searched = F.pandas_udf(search, "struct<n: int, held: array<bigint>, probes: array<bigint>>").asNondeterministic()
    hits = stored(
        docs.where("doc_id is not null").select("doc_id", searched("text").alias("s")).select("doc_id", "s.*").where("size(probes) > 0"),
        "hits",
    )
    candidates = (
        hits.select("doc_id", "n", F.explode("probes").alias("h")).join(probes, "h").where("n >= needed").select("doc_id", "item_id").distinct()
    )
    shared = F.size(F.array_intersect("held", "shingles"))
    return (
        candidates.join(hits.select("doc_id", "held"), "doc_id")
        .join(sketches.select("item_id", "size", "needed", "shingles"), "item_id")
        .select("doc_id", "item_id", shared.alias("shared"), "size", "needed")
        .where("shared >= needed")
        .groupBy("doc_id", "item_id")
        .agg(F.max("shared").alias("shared"), F.max("size").alias("size"))
        .withColumn("containment", F.col("shared") / F.col("size"))
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of the item's shingles found."""
    return contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
