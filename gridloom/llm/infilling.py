"""Texts rearranged so that a model learns to fill in their middle, and restored again.

A text is cut into prefix, middle and suffix.  Marks are put in front of the parts
in one byte array, and the parts change places inside it: two neighbouring blocks
are exchanged by reversing each and then both.  The same turn backwards restores
the text.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.tables import new_name
from gridloom.session import read_table, ship_library

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FORMS = "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string>"


class Filled(NamedTuple):
    """``n`` units of a text and how it was rearranged; a plain text has no parts."""

    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: str


def _letters() -> np.ndarray:
    byte = np.arange(256) & ~32
    return (np.arange(256) < 128) & (byte >= 65) & (byte <= 90)


IS_LETTER = _letters()


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where the units of UTF-8 bytes begin: runs of the letters A-Z and a-z, and every other character."""
    letter = IS_LETTER[data]
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def exchange(data: np.ndarray, first: int, second: int, end: int) -> None:
    """Let the blocks ``first:second`` and ``second:end`` change places, by three reversals in place."""
    for a, b in ((first, second), (second, end), (first, end)):
        data[a:b] = data[a:b][::-1]


def fill_in_middle(text: str, draws: tuple[int, int, int, int], share: float = 0.9, suffix_first: float = 0.2) -> Filled:
    """Rearrange ``text`` by four random numbers: two cuts, whether to, and in which order.

    ``psm`` is prefix, suffix, middle; ``spm`` suffix, prefix, middle.  Empty texts
    and those that hold a mark stay plain.
    """
    raw = text.encode("utf-8")
    starts = unit_starts(np.frombuffer(raw, np.uint8))
    n = len(starts)
    if not raw or any(mark in raw for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 * share:
        return Filled(n, "plain", None, None, text)
    first, second = (int(starts[c]) if c < n else len(raw) for c in sorted(d % (n + 1) for d in draws[:2]))
    form = "spm" if draws[3] % 100 < 100 * suffix_first else "psm"
    marked = bytearray(raw)
    marked[second:second] = SUFFIX
    marked[first:first] = MIDDLE
    marked[:0] = PREFIX
    turned_from = 0 if form == "spm" else first + len(PREFIX)
    exchange(np.frombuffer(marked, np.uint8), turned_from, second + len(PREFIX) + len(MIDDLE), len(marked))
    return Filled(n, form, len(raw[:first].decode()), len(raw[first:second].decode()), marked.decode())


def restore(output: str, form: str) -> str:
    """The text that ``fill_in_middle`` turned into ``output``."""
    if form == "plain":
        return output
    marked = bytearray(output.encode("utf-8"))
    # The suffix stands first or behind the prefix; turned back, it is last.
    start = marked.find(SUFFIX)
    length = marked.find(PREFIX if form == "spm" else MIDDLE) - start
    exchange(np.frombuffer(marked, np.uint8), start, start + length, len(marked))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = marked.find(mark)
        del marked[at : at + len(mark)]
    return marked.decode()


def draws_of(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    """Four 32-bit numbers that depend only on the id and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return tuple(int(digest[i : i + 8], 16) for i in range(0, 32, 8))


def with_infilling(docs: DataFrame, seed: int = 1, share: float = 0.9, suffix_first: float = 0.2, column: str = "infilling") -> DataFrame:
    """``docs (doc_id, text)`` with a struct of the rearranged text (``output``), its form and its parts.

    ``share`` of the texts are rearranged, ``suffix_first`` of these with the suffix
    in front.  Lengths count code points and are null for plain texts.  A null text
    counts as empty, a missing id as an id of no digits; repeated rows get equal
    results.  If ``docs`` has the column already, the new one gets underscores in
    front.
    """
    ship_library(docs.sparkSession)

    def fill(doc_id: pd.Series, text: pd.Series) -> pd.DataFrame:
        rows = [fill_in_middle(t or "", draws_of(i, seed), share, suffix_first) for i, t in zip(doc_id.tolist(), text.tolist())]
        return pd.DataFrame(rows, columns=Filled._fields).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.withColumn(new_name(docs, column), F.pandas_udf(fill, FORMS)(F.col("doc_id").cast("string"), "text"))


def restored(output: Column, form: Column) -> Column:
    """Rearranged texts as they were."""

    def turn_back(output: pd.Series, form: pd.Series) -> pd.Series:
        return pd.Series([restore(o, f) for o, f in zip(output.tolist(), form.tolist())], dtype=object)

    return F.pandas_udf(turn_back, "string")(output, form)


def document_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for infilling and restored, with digests of both texts."""
    found = with_infilling(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "infilling.*")
    back = restored(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))
