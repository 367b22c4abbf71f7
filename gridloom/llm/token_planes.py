"""Token ids in binary files of compressed byte planes.

Layout of a file, all integers little-endian:

* ``IDPLANE1``
* blocks of ``BLOCK`` ids, the last one shorter.  A block is transposed into four
  planes, the first bytes of all ids, then the second ones, and so on; each plane
  is compressed with zstandard.  The upper planes are nearly constant and vanish.
* the document table (doc_id, n_tokens) as a compressed Arrow stream
* the index as JSON: offset, ids and plane sizes of every block, and the place of
  the document table
* the length of the index in 8 bytes, then ``IDPLANE1``

Blocks can be read on their own: the index tells where each begins.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.llm.tables import shared_path, stored
from gridloom.llm.tokens import encoder, tokenizer_file
from gridloom.llm.words import text_slices
from gridloom.session import read_table, ship_library

MAGIC = b"IDPLANE1"
BLOCK = 1 << 16
WIDTH = 4


def pack_block(ids: bytes) -> list[bytes]:
    """Compressed planes of up to ``BLOCK`` ids, given as 4 bytes each."""
    planes = np.ascontiguousarray(np.frombuffer(ids, np.uint8).reshape(-1, WIDTH).T)
    return [zstandard.compress(p.tobytes(), 3) for p in planes]


def unpack_block(planes: list[bytes], n: int) -> bytes:
    """The ids of a block of ``n`` ids, as 4 bytes each."""
    rows = np.stack([np.frombuffer(zstandard.decompress(p, max_output_size=n), np.uint8) for p in planes])
    return np.ascontiguousarray(rows.T).tobytes()


class Writer:
    """Writes one file from documents in order; at most one block is held."""

    def __init__(self, out):
        self.out, self.at, self.held = out, 0, bytearray()
        self.blocks: list[tuple[int, int, list[int]]] = []
        self.doc_ids: list[int | None] = []
        self.sizes: list[int] = []
        self.write(MAGIC)

    def write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def block(self, ids: bytes) -> None:
        planes = pack_block(ids)
        self.blocks.append((self.at, len(ids) // WIDTH, [len(p) for p in planes]))
        self.write(b"".join(planes))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.sizes.append(len(ids) // WIDTH)
        self.held += ids
        whole = len(self.held) - len(self.held) % (BLOCK * WIDTH)
        for a in range(0, whole, BLOCK * WIDTH):
            self.block(bytes(self.held[a : a + BLOCK * WIDTH]))
        del self.held[:whole]

    def finish(self) -> None:
        if self.held:
            self.block(bytes(self.held))
        table = pa.table({"doc_id": pa.array(self.doc_ids, pa.int64()), "n_tokens": pa.array(self.sizes, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        documents = zstandard.compress(sink.getvalue().to_pybytes())
        index = {"blocks": self.blocks, "documents": [self.at, len(documents)]}
        self.write(documents)
        text = json.dumps(index).encode()
        self.write(text + len(text).to_bytes(8, "little") + MAGIC)


def read_index(source) -> tuple[list, pa.Table]:
    """Block index and document table of an open file."""
    size = source.size()
    source.seek(size - 16)
    tail = source.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a file of id planes")
    length = int.from_bytes(tail[:8], "little")
    source.seek(size - 16 - length)
    index = json.loads(source.read(length))
    at, n = index["documents"]
    source.seek(at)
    return index["blocks"], pa.ipc.open_stream(zstandard.decompress(source.read(n))).read_all()


def read_blocks(source, blocks: list) -> Iterator[bytes]:
    """Ids of the given blocks, one block at a time."""
    for at, n, sizes in blocks:
        source.seek(at)
        yield unpack_block([source.read(s) for s in sizes], n)


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs (doc_id, text)`` into files under ``folder``, in ascending order of doc_id.

    ``end_id`` follows every document.  Null texts count as empty, null ids come
    first, rows of the same id are in the order of their texts.  Returns the
    manifest ``(part, path, n_tokens)``, whose parts follow each other.  Each
    attempt of a task writes a file of its own, and only files in the manifest
    count, so repeated and lost tasks do no harm.
    """
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(definition)
    end = int(end_id).to_bytes(WIDTH, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        system, root = fs.FileSystem.from_uri(folder)
        path, out, writer = f"{root}/part-{part:06d}-{uuid.uuid4().hex}.ids", None, None
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for some in text_slices(texts):
                for doc_id, encoded in zip(ids[some], encoder(shared.value).encode(texts[some])):
                    if writer is None:
                        system.create_dir(root, recursive=True)
                        out = system.open_output_stream(path)
                        writer = Writer(out)
                    writer.add(doc_id, encoded + end)
        if writer is not None:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_tokens": [sum(writer.sizes)]})

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, "part bigint, path string, n_tokens bigint"), "manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files of a manifest.

    ``start`` counts the ids of all documents before it.  Files are read block by
    block, each in a task of its own.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                with system.open_input_file(path) as source:
                    blocks, table = read_index(source)
                    sizes = table.column("n_tokens").to_numpy()
                    ends = np.cumsum(sizes) * WIDTH
                    sums, doc, at, crc = np.zeros(len(sizes), np.int64), 0, 0, 0
                    for ids in read_blocks(source, blocks):
                        used = 0
                        while used < len(ids):
                            take = min(len(ids) - used, int(ends[doc]) - at)
                            crc = zlib.crc32(memoryview(ids)[used : used + take], crc)
                            used, at = used + take, at + take
                            if at == ends[doc]:
                                sums[doc], doc, crc = crc, doc + 1, 0
                starts = first + ends // WIDTH - sizes
                found = table.append_column("start", pa.array(starts)).append_column("ids_crc32", pa.array(sums))
                yield from found.select(["doc_id", "start", "n_tokens", "ids_crc32"]).combine_chunks().to_batches()

    tasks = max(1, manifest.count())
    return files.select("path", "first").repartition(tasks).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to files and read their places and checksums back."""
    folder = shared_path(spark, "token-planes")
    manifest = write_token_files(read_table(spark, root, "documents"), folder, tokenizer_file())
    return read_token_files(manifest, folder)
