"""Distributed ingest of model files: a caller's decoder over many files, and zipped
deliveries expanded into their members.

Both run one ``mapInArrow`` pass in which each executor handles the files of
its own partition, so thousands of files decode in parallel and no file
content passes through the driver.  A file that fails becomes an error row
instead of failing the job.
"""

from __future__ import annotations

import fnmatch
import hashlib
import io
import mmap
import os
import shutil
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloom.session import ship_library
from gridloom.sources import stores
from gridloom.sources.pww import StoredFile, _arrow, _files, _files_of, _sources

# Member kinds of a reanalysis delivery, found in member names as stepType-<kind>.
MEMBER_KIND = r"stepType-(instant|accum|max)"

Decoder = Callable[[str, bytes], pa.Table]


def _decode_files(decoder: Decoder, schema: T.StructType):
    fields = schema.fieldNames()
    out_schema = _arrow(T.StructType([T.StructField("path", T.StringType()), T.StructField("error", T.StringType()), *schema.fields]))
    value_schema = _arrow(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, buf in _files(batches):
            try:
                if buf is None:
                    raise OSError("file cannot be opened")
                table = decoder(path, buf if isinstance(buf, bytes) else buf[:]).select(fields).cast(value_schema)
            except Exception as exc:  # a bad file is reported as a row; the others still decode
                message = f"{type(exc).__name__}: {exc}"
                yield pa.RecordBatch.from_pylist([{"path": path, "error": message}], schema=out_schema)
                continue
            for batch in table.to_batches(max_chunksize=1 << 16):
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * n, pa.string()), pa.nulls(n, pa.string()), *batch.columns],
                    schema=out_schema,
                )

    return run


def ingest_files(files: DataFrame, decoder: Decoder, schema: T.StructType) -> DataFrame:
    """Decode every file of ``files`` with ``decoder(path, bytes) -> pyarrow.Table``.

    ``files`` has ``path`` and ``content``, or only ``path`` for files on
    storage the executors can open.

    Returns ``path, error`` and the columns of ``schema``: the decoded rows of
    each good file with ``error`` NULL, and one row per bad file with the
    error text and NULL values.  ``decoder`` runs on the executors.
    """
    out = T.StructType([T.StructField("path", T.StringType()), T.StructField("error", T.StringType()), *schema.fields])
    return _files_of(files).mapInArrow(_decode_files(decoder, schema), out)


def decoded_rows(ingested: DataFrame) -> DataFrame:
    """The observation rows of an ingest (good files only)."""
    return ingested.filter(F.col("error").isNull()).drop("error")


def failed_files(ingested: DataFrame) -> DataFrame:
    """One row per file that could not be decoded."""
    return ingested.filter(F.col("error").isNotNull()).select("path", "error")


MEMBERS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)
UNPACKED = T.StructType([T.StructField("file", T.StringType()) if f.name == "content" else f for f in MEMBERS])


# What unpacking a damaged or protected archive or member raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, OSError, EOFError, RuntimeError, NotImplementedError)


def _members_of(buf, member_glob: str, unpack: Callable[[zipfile.ZipFile, zipfile.ZipInfo], dict]) -> Iterator[dict]:
    """Name, size and what ``unpack`` returns for each member of one archive; an unreadable one gives its error."""
    try:
        if buf is None:
            raise OSError("file cannot be opened")
        z = zipfile.ZipFile(buf.file if isinstance(buf, StoredFile) else buf if isinstance(buf, mmap.mmap) else io.BytesIO(buf))
    except UNREADABLE as exc:
        yield {"error": f"{type(exc).__name__}: {exc}"}
        return
    with z:
        for info in z.infolist():
            if info.is_dir() or not fnmatch.fnmatch(info.filename, member_glob):
                continue
            row = {"member": info.filename, "size": info.file_size}
            try:
                yield {**row, **unpack(z, info)}
            except UNREADABLE as exc:
                yield {**row, "error": f"{type(exc).__name__}: {exc}"}


def _in_memory(z: zipfile.ZipFile, info: zipfile.ZipInfo) -> dict:
    return {"content": z.read(info)}


def _to_file(folder: str):
    """Copies a member to a file in ``folder``, a block at a time; its place in the archive keeps names apart."""

    def unpack(z: zipfile.ZipFile, info: zipfile.ZipInfo) -> dict:
        target = f"{folder}/{info.header_offset}-{os.path.basename(info.filename)}"
        with z.open(info) as member, stores.new_file(target) as out:
            shutil.copyfileobj(member, out, 1 << 20)
        return {"file": target}

    return unpack


def _members(member_glob: str, schema: T.StructType, out_dir: str | None = None):
    fields = _arrow(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, buf, _, _ in _sources(batches):
            unpack = _to_file(f"{out_dir}/{hashlib.sha256(path.encode()).hexdigest()[:32]}") if out_dir else _in_memory
            for row in _members_of(buf, member_glob, unpack):
                yield pa.RecordBatch.from_pylist([{"path": path, **row}], schema=fields)

    return run


def _kind() -> Column:
    kind = F.regexp_extract("member", MEMBER_KIND, 1)
    return F.when(kind != "", kind).alias("kind")


def expand_archives(archives: DataFrame, member_glob: str = "*") -> DataFrame:
    """One row per member of every zip in ``archives`` (``path`` and ``content``, or
    only ``path``) matching ``member_glob``.

    ``kind`` is instant, accum or max from the member name (NULL for other
    members); a file that is not a readable zip gives one row with ``error``, and
    so does a damaged member, beside the good ones.
    """
    members = _files_of(archives).mapInArrow(_members(member_glob, MEMBERS), MEMBERS)
    return members.select("path", "member", _kind(), "size", "content", "error")


def unpack_archives(archives: DataFrame, out_dir: str, member_glob: str = "*") -> DataFrame:
    """``expand_archives`` for members of any size: each becomes a file below ``out_dir``.

    Members are copied a block at a time, so memory doesn't grow with them.  ``file``
    takes the place of ``content``; pass it as ``path`` to ``ingest_files``.  ``out_dir``
    is a folder or URI that every executor reaches.  Reading the result twice unpacks
    twice, to the same files.
    """
    ship_library(archives.sparkSession)
    members = _files_of(archives).mapInArrow(_members(member_glob, UNPACKED, out_dir.rstrip("/")), UNPACKED)
    return members.select("path", "member", _kind(), "size", "file", "error")
