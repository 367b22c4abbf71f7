"""Token sequences packed by best-fit decreasing, certified by lower bounds.

Texts are cut into pieces that fit a sequence.  Pieces are dealt to partitions,
and each is packed by best-fit decreasing.  Dual-feasible functions give a number
of sequences below which no packing of the same pieces can go; a partition that
reaches it is optimal.  Partitions with a gap give up the pieces of their
sequences that aren't full; these are exchanged, packed anew, and the result kept
if it needs fewer sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.tables import stored
from gridloom.llm.tokens import encoder, tokenizer_file
from gridloom.llm.words import text_slices
from gridloom.session import read_table, ship_library

IDS = "array<struct<start: bigint, length: bigint, ids_crc32: bigint, ids: binary>>"
PIECES = "row bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED = PIECES + ", bin bigint, offset bigint, free bigint"


def cut_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Pieces of ``docs (doc_id, text)`` of at most ``capacity`` ids, ``end_id`` after each text.

    Only longer texts are cut; their first piece takes the remainder and all
    others are full.  A null text counts as empty.  ``keep_ids`` adds the ids as
    little-endian unsigned 32-bit integers.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = int(end_id).to_bytes(4, "little")

    def pieces(text: pd.Series) -> pd.Series:
        rows = []
        texts = text.tolist()
        for part in text_slices(texts):
            for ids in encoder(shared.value).encode(texts[part]):
                ids += end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                cut = [(a, b - a, ids[4 * a : 4 * b]) for a, b in zip(edges, edges[1:])]
                rows.append([{"start": a, "length": n, "ids_crc32": zlib.crc32(part), "ids": part if keep_ids else None} for a, n, part in cut])
        return pd.Series(rows, dtype=object)

    cut = F.pandas_udf(pieces, IDS).asNondeterministic()
    found = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), cut("text").alias("p"))
        .select("doc_id", F.posexplode("p").alias("piece", "p"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "piece", "p.*")
    )
    return found if keep_ids else found.drop("ids")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every length, and the free space of every bin, by best-fit decreasing.

    Open bins are stacked by free space; the set bits of one integer tell which
    stacks are in use, so the tightest fit is found at once.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    used, free = 0, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = used >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = stacks[room].pop()
            if not stacks[room]:
                used ^= 1 << room
        else:
            b, room = len(free), capacity
            free.append(capacity)
        bins[i], offsets[i] = b, capacity - room
        free[b] = room - size
        if free[b]:
            stacks[free[b]].append(b)
            used |= 1 << free[b]
    return bins, offsets, np.array(free, np.int64)


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Fewest bins for ``counts[length]`` pieces, by the best of two families of dual-feasible functions."""
    size = np.arange(capacity + 1)
    best = counts @ size / capacity
    for small in range(1, capacity // 2 + 1):
        value = np.where(size > capacity - small, capacity, np.where(size >= small, size, 0))
        best = max(best, counts @ value / capacity)
    for k in range(1, 33):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size / capacity, scaled // capacity / k)
        best = max(best, counts @ value)
    return int(np.ceil(best - 1e-6))


def _pack(pieces: DataFrame, parts: int, capacity: int, turn: int) -> DataFrame:
    """Deal pieces to ``parts`` partitions and pack each; bins get numbers no other turn uses."""

    def pack(group: pa.Table) -> pa.Table:
        bins, offsets, free = best_fit(group.column("length").to_numpy(), capacity)
        first = (turn << 58) + (group.column("part")[0].as_py() << 32)
        table = group.drop_columns(["part"])
        for name, values in (("bin", bins + first), ("offset", offsets), ("free", free[bins])):
            table = table.append_column(name, pa.array(values))
        return table

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)))
    return stored(dealt.groupBy("part").applyInArrow(pack, PACKED), "packed")


def _part_gaps(packed: DataFrame, capacity: int) -> DataFrame:
    """``(part, bins, bound)``: per partition its bins, and their lower bound from the counts of its lengths."""
    part = F.shiftright("bin", 32).alias("part")
    bins = packed.where("offset = 0").groupBy(part).agg(F.count("*").alias("bins"))
    sizes = packed.groupBy(part, "length").agg(F.count("*").alias("n")).groupBy("part").agg(F.collect_list(F.struct("length", "n")).alias("sizes"))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for sizes in batch.column("sizes").to_pylist():
                counts = np.zeros(capacity + 1)
                for s in sizes:
                    counts[s["length"]] = s["n"]
                found.append(lower_bound(counts, capacity))
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("bins"), pa.array(found, pa.int64())], ["part", "bins", "bound"])

    return bins.join(sizes, "part").select("part", "bins", "sizes").mapInArrow(bound, "part bigint, bins bigint, bound bigint")


def pack_sequences(
    docs: DataFrame, definition: str, capacity: int = 1024, end_id: int = 2, per_part: int = 50_000, turns: int = 4, keep_ids: bool = False
) -> DataFrame:
    """Place every piece of ``docs (doc_id, text)`` in a sequence of at most ``capacity`` ids.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``;
    the pieces of a sequence follow each other without gaps from offset 0.  A
    partition has about ``per_part`` pieces.  Repeated rows are packed like any
    others.  ``keep_ids`` adds the ids of each piece as ``ids``, little-endian
    unsigned 32-bit integers, so a sequence is its pieces' ids in the order of
    ``offset``.
    """
    cut = stored(cut_pieces(docs, definition, capacity, end_id, keep_ids), "pieces")
    pieces = cut.drop("ids")
    whole = pieces.where(F.col("length") == capacity).withColumn("bin", F.col("row")).withColumn("offset", F.lit(0).cast("bigint"))
    rest = pieces.where(F.col("length") < capacity)
    kept = [whole]
    packed = _pack(rest, max(1, -(-rest.count() // per_part)), capacity, 1)
    for turn in range(2, turns + 1):
        gaps = stored(_part_gaps(packed, capacity).where("bins > bound").select("part", F.lit(True).alias("gap")), "gaps")
        marked = packed.withColumn("part", F.shiftright("bin", 32)).join(gaps, "part", "left").drop("part")
        given_up = (F.col("free") > 0) & F.coalesce("gap", F.lit(False))
        exchanged = marked.where(given_up).drop("gap")
        n, before = exchanged.agg(F.count("*"), F.count(F.when(F.col("offset") == 0, 1))).first()
        if not n:
            break
        again = _pack(exchanged.drop("bin", "offset", "free"), max(1, -(-n // per_part)), capacity, turn)
        if again.where("offset = 0").count() >= before:
            break
        kept.append(marked.where(~given_up).drop("free", "gap"))
        packed = again
    kept.append(packed.drop("free"))
    out = kept[0]
    for more in kept[1:]:
        out = out.unionByName(more)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", F.col("bin").alias("sequence_id"), "offset"]
    return out.join(cut.select("row", "ids"), "row").select(*columns, "ids") if keep_ids else out.select(*columns)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 token ids."""
    return pack_sequences(read_table(spark, root, "documents"), tokenizer_file())
