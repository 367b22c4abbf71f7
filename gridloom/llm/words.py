"""Hashes of the words of many texts at once, computed on byte arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

RADIX = 0x9E3779B97F4A7C15
RADIX_INVERSE = pow(RADIX, -1, 1 << 64)
CHUNK = 1 << 20


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` owns ``bounds[i]:bounds[i + 1]``.

    ``start`` and ``end`` are byte positions in ``data``, where text ``i`` begins
    at ``text_start[i]``.
    """

    hashes: np.ndarray
    stems: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    text_start: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Word bytes are ASCII letters and digits and every byte above 127; A-Z count as a-z."""
    byte = np.arange(256)
    upper = (byte >= 65) & (byte <= 90)
    folded = np.where(upper, byte + 32, byte)
    word = ((folded >= 97) & (folded <= 122)) | ((byte >= 48) & (byte <= 57)) | (byte >= 128)
    return word, mix((folded + 1).astype(np.uint64))


IS_WORD, BYTE_VALUE = _byte_tables()


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        p = np.full(n, base, np.uint64)
        p[0] = 1
        return np.cumprod(p)

    return powers(RADIX), powers(RADIX_INVERSE)


def hash_words(texts: list[str | None], stem_bytes: int = 5) -> Words:
    """Hash every word, and the first ``stem_bytes`` bytes of every word.

    The hash of a word is a polynomial in its bytes: differences of running sums
    give it for all words of a chunk at once.  Chunks end between words, so
    memory stays bounded for texts of any length.
    """
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    text_start = np.concatenate([[0], np.cumsum(sizes)])
    joined = b" ".join([*encoded, b""])
    data = np.frombuffer(joined, np.uint8)
    hashes, stems, starts, ends = [], [], [], []
    at = 0
    while at < len(joined):
        stop = joined.find(b" ", at + CHUNK) + 1 or len(joined)
        part = data[at:stop]
        power, inverse = _powers(max(2 * CHUNK, 1 << int(len(part)).bit_length()))
        word = np.concatenate([[False], IS_WORD[part], [False]])
        edge = np.flatnonzero(word[1:] != word[:-1])
        start, end = edge[::2], edge[1::2]
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUE[part] * power[: len(part)])])
        shift = inverse[start]
        hashes.append(mix((running[end] - running[start]) * shift))
        stems.append(mix((running[np.minimum(end, start + stem_bytes)] - running[start]) * shift))
        starts.append(start + at)
        ends.append(end + at)
        at = stop
    none = np.zeros(0, np.int64)
    start = np.concatenate([none, *starts])
    bounds = np.searchsorted(start, text_start)
    empty = np.zeros(0, np.uint64)
    return Words(
        np.concatenate([empty, *hashes]), np.concatenate([empty, *stems]), start, np.concatenate([none, *ends]), bounds, data, text_start
    )


def text_slices(texts: list[str | None], max_chars: int = 4_000_000) -> Iterator[slice]:
    """Consecutive ranges of ``texts`` of about ``max_chars`` each, a longer text alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > first and size + n > max_chars:
            yield slice(first, i)
            first, size = i, 0
        size += n
    if first < len(texts):
        yield slice(first, len(texts))


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; a shorter text is one run."""
    if len(words) == 0:
        return words
    length = min(length, len(words))
    total = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        total = total * np.uint64(RADIX) + words[i : i + len(total)]
    return mix(total + np.uint64(length))
