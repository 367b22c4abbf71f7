"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints that differ in at most ``d`` bits agree in at least
``8 - d`` of their 8 bytes.  An inverted index over byte positions finds the
pairs that could: its lists hold the fingerprints that share the same values at a
few positions, chosen so that every such pair meets in some list.  Within a list
the shared positional bytes of a pair are counted, pairs with fewer than the
guaranteed number are dropped, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.components import components
from gridloom.llm.tables import stored
from gridloom.session import read_table, ship_library

BYTES = 8
SEED = 42
PIECE = 50_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the runs of ``shingle`` words: bit ``i`` is set if most run hashes have it.

    Words are separated by ASCII white space, with A-Z as a-z.  A shorter text is
    one run, a text without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n = len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, PIECE):
        ones += np.unpackbits(hashes[i : i + PIECE].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, column: str, shingle: int) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed 64-bit integer."""
    ship_library(docs.sparkSession)

    def prints(text: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle) for t in text), np.uint64, len(text))
        return pd.Series(values.view(np.int64))

    return docs.withColumn(column, F.pandas_udf(prints, "bigint")(F.col("text")))


def position_masks(max_bits: int) -> list[int]:
    """Masks of byte positions such that any ``8 - max_bits`` equal bytes fill one of them.

    Split into two halves, one half has at least half of the equal bytes, so all
    subsets of that size within either half will do.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError(f"max_bits must be from 0 to {BYTES - 1}")
    size = -(-(BYTES - max_bits) // 2)
    half = BYTES // 2
    chosen = [*combinations(range(half), size), *combinations(range(half, BYTES), size)]
    return [sum(0xFF << 8 * i for i in positions) for positions in chosen]


def _close(one: np.uint64, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of ``others`` share enough positional bytes with ``one`` and differ in few enough bits."""
    differ = one ^ others
    shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    kept = np.flatnonzero(shared >= BYTES - max_bits)
    return kept[np.bitwise_count(differ[kept]) <= max_bits]


def _links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the same fingerprints as all close pairs of a list would.

    Each fingerprint reached is compared with those not reached yet, so a list
    gives fewer links than it has members, however dense it is.
    """
    left = np.unique(prints)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _close(one, left, max_bits)
            if len(near):
                yield np.full(len(near), one), left[near]
                reached += list(left[near])
                left = np.delete(left, near)


def close_pairs(prints: DataFrame, max_bits: int, block: int = 4_096) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints of ``prints (print)``.

    They connect exactly what the pairs of at most ``max_bits`` different bits
    connect.  A list of more than ``block`` members is cut into blocks, and every
    two blocks are compared in a task's turn of their own, so no list has to fit
    in memory.
    """
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in position_masks(max_bits)]
    lists = F.explode(F.array(*(F.struct(F.lit(i).alias("slot"), F.col("print").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(masks))))
    entries = prints.select("print", lists.alias("l")).select("print", "l.*")
    sizes = entries.groupBy("slot", "value").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    turns = F.expr("explode(transform(sequence(0, blocks - 1), j -> struct(least(part, j) as i, greatest(part, j) as j)))")
    dealt = (
        entries.join(sizes, ["slot", "value"])
        .withColumn("blocks", blocks)
        .withColumn("part", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
        .select("slot", "value", "print", turns.alias("turn"))
        .select(F.xxhash64("slot", "value", "turn.i", "turn.j").alias("key"), "slot", "value", "turn.i", "turn.j", "print")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 5), np.int64)

        def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            edge = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
            first, size = np.concatenate([[0], edge]), np.diff(np.concatenate([[0], edge, [len(rows)]]))
            value = rows[:, 4].view(np.uint64) if rows[:, 4].flags.c_contiguous else np.ascontiguousarray(rows[:, 4]).view(np.uint64)
            pair = first[size == 2]
            differ = value[pair] ^ value[pair + 1]
            shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            pair = pair[(shared >= BYTES - max_bits) & (np.bitwise_count(differ) <= max_bits)]
            found = [(value[pair], value[pair + 1])]
            for a, n in zip(first[size > 2], size[size > 2]):
                found += _links(value[a : a + n], max_bits)
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})

        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("slot", "value", "i", "j", "print")])
            rows = np.concatenate([held, rows])
            if not len(rows):
                continue
            whole = np.flatnonzero((rows[:, :4] != rows[-1, :4]).any(axis=1))
            cut = whole[-1] + 1 if len(whole) else 0
            held = rows[cut:]
            if cut:
                yield from linked(rows[:cut])
        if len(held):
            yield from linked(held)

    return dealt.repartition("key").sortWithinPartitions("key", "slot", "value", "i", "j").select("slot", "value", "i", "j", "print").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text)``.

    Texts are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that a text reaches over links,
    its own included.  Null and empty texts share the fingerprint 0.  Rows with a
    null id belong to a component too, whose id is null only if it has no other.
    """
    prints = stored(with_fingerprint(docs.select("doc_id", "text"), "print", shingle).select("doc_id", "print"), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "fingerprints")
    roots = components(close_pairs(distinct.select("print"), max_bits)).withColumnRenamed("node", "print")
    linked = distinct.join(roots, "print").select("print", "root", "least")
    best = linked.groupBy("root").agg(F.min("least").alias("best"))
    named = distinct.join(linked.join(best, "root").select("print", "best"), "print", "left").select("print", F.coalesce("best", "least").alias("component_id"))
    return prints.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of the documents, from runs of three words and three bits."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=3, max_bits=3)
