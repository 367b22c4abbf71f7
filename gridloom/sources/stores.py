"""Files opened on executors by path or URI: mounted folders and object stores alike."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

SCHEMES = {"s3a": "s3", "s3n": "s3"}


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path inside it."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}:{rest}")


def open_file(path: str) -> pa.NativeFile:
    """The file for reading at any position; only the ranges asked for are fetched."""
    store, inside = locate(path)
    return store.open_input_file(inside)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """The file for writing from start to end; it appears when it is complete.

    Object stores show an object once its upload has ended.  Elsewhere the file is
    written beside its place and renamed.  What a failed block has written is removed.
    """
    store, inside = locate(path)
    whole = store.type_name in ("s3", "gcs", "abfs")
    beside = inside if whole else f"{inside}.tmp-{uuid.uuid4().hex}"
    if not whole:
        store.create_dir(os.path.dirname(inside) or ".", recursive=True)
    try:
        with store.open_output_stream(beside) as out:
            yield out
    except BaseException:
        if store.get_file_info(beside).type == fs.FileType.File:
            store.delete_file(beside)
        raise
    if not whole:
        store.move(beside, inside)


def file_size(path: str) -> int:
    store, inside = locate(path)
    return store.get_file_info(inside).size


def remove(paths: list[str]) -> None:
    """Delete files that the caller has written; those already gone are passed over."""
    for path in paths:
        store, inside = locate(path)
        if store.get_file_info(inside).type == fs.FileType.File:
            store.delete_file(inside)
