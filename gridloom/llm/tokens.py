"""Token ids of many texts, each distinct word encoded once."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

KEPT_WORDS = 600_000


def _byte_characters() -> dict[int, str]:
    """Characters that stand for bytes in byte-level vocabularies: visible Latin-1 ones for
    themselves, the rest for the code points from 256 on, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in visible]
    return {b: chr(256 + i) for i, b in enumerate(rest)}


BYTE_CHARACTERS = _byte_characters()

MARK = "\x00"
NEIGHBOURS = re.compile(r"\s\s")
CONTROLS = re.compile(r"[\x1c-\x1f]")
PARTS = re.compile(r" ?\S+|\s+(?!\S)|\s+")


def tokenizer_file(path: str | None = None) -> str:
    """Contents of a tokenizer's JSON file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    The caller reads it once and sends the text to the workers, so they need no
    copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that never joins a blank to the word before it.

    Such a tokenizer splits texts before every blank that a word follows, and
    around line ends, so the ids of a text are those of its words, each with its
    blank.  Texts that contain an added token, such as an end mark, are encoded
    whole, as these tokens are found before words are.  Ids are kept as
    little-endian unsigned 32-bit integers for up to ``KEPT_WORDS`` words.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        """Ids of a text encoded in one piece."""
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def piece(self, text: str) -> bytes:
        """Ids of a text that the tokenizer wouldn't split before merging."""
        if text.isascii() and text.isprintable():
            written = text.replace(" ", BYTE_CHARACTERS[32])
        else:
            written = text.encode("utf-8").decode("latin-1").translate(BYTE_CHARACTERS)
        return _packed([t.id for t in self.tokenizer.model.tokenize(written)])

    def word(self, word: str) -> bytes:
        """Ids of a new word: letters and the punctuation behind them are split from each other."""
        letters = word.rstrip(".,")
        if not letters[letters.startswith(" ") :].isalpha():
            return self.whole(word)
        ids = self.known.get(letters) or self.piece(letters)
        return ids + self.piece(word[len(letters) :]) if len(letters) < len(word) else ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text; null counts as empty."""
        split = [None if any(a in (t or "") for a in self.added) else _words(t or "") for t in texts]
        new = set().union(*filter(None, split)).difference(self.known)
        for w in new:
            self.known[w] = self.word(w)
        get = self.known.__getitem__
        found = [self.whole(t or "") if words is None else b"".join(map(get, words)) for t, words in zip(texts, split)]
        if len(self.known) > KEPT_WORDS:
            for w in new:
                del self.known[w]
        return found


def _words(text: str) -> list[str] | None:
    """Parts between which the tokenizer always splits: words with the blank before them, and white space.

    None where a control character counts as white space here but not there.
    """
    if not NEIGHBOURS.search(text) and MARK not in text:
        return text.replace("\n", f"{MARK}\n{MARK}").replace(" ", f"{MARK} ").split(MARK)
    return None if CONTROLS.search(text) else PARTS.findall(text)


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition."""
    return WordEncoder(definition)
