"""Token ids of whole texts, fast enough for whole corpora.

Byte-level encodings never join a character that is not white space with white
space after it. A text can thus be cut at these places, and each piece (mostly a
word with the space before it) be encoded once and looked up from then on.

Most of them cut texts further by a fixed rule, at the borders of letters, digits
and other marks. Where that is so, Latin text is cut there too: far fewer different
pieces are left, and a new one goes straight to the vocabulary's merges.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Pieces remembered before older ones are given up (about 30 MB), and the longest one that is.
CACHE_PIECES, CACHE_CHARS = 150_000, 64

_PIECES = re.compile(r"\s*\S+|\s+")
#: The usual rule of byte-level encodings, for Latin letters and common marks. A piece with other characters stays whole.
_LETTERS, _DIGITS, _OTHERS = "A-Za-z\xAA\xB5\xBA\xC0-\xD6\xD8-\xF6\xF8-\u024F", "0-9\xB2\xB3\xB9\xBC-\xBE", "\u0250-\u200F\u2028-\u202F\u205F-\U0010FFFF"
_WORDS = re.compile(
    rf"\s*+[^\s{_OTHERS}]*+(?!\s)[{_OTHERS}]\S*+"
    rf"|'(?:[sdmt]|ll|ve|re)| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^\s{_LETTERS}{_DIGITS}]+|\s+(?!\S)|\s+"
)
_OTHER = re.compile(f"[{_OTHERS}]")
#: The characters that stand for bytes in the vocabularies of byte-level encodings.
_PLAIN_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARS = [chr(b if b in _PLAIN_BYTES else 0x100 + b - sum(p < b for p in _PLAIN_BYTES)) for b in range(256)]
#: Python takes these for white space; encodings do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer's file to all tasks; only the submitting machine needs it."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _cuts_words(definition: str) -> bool:
    """Whether a tokenizer cuts texts as they are by the usual rule and then merges bytes."""
    parts = json.loads(definition)
    cut = parts.get("pre_tokenizer") or {}
    usual = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space", True)
    return usual and not parts.get("normalizer") and parts["model"].get("type") == "BPE"


class Encoder(dict):
    """Maps pieces of text to their ids as little-endian 32-bit integers.

    Pieces are remembered in two generations. When the newer one is full, it becomes
    the older one, and what was not asked for meanwhile is forgotten.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._older: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._merges = self._tokenizer.model if _cuts_words(definition) else None
        self._cut = _WORDS.findall if self._merges else _PIECES.findall

    def _encode(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes() if len(ids) > 8 else b"".join([i.to_bytes(4, "little") for i in ids])

    def _encode_piece(self, piece: str) -> bytes:
        if not self._merges or _OTHER.search(piece):
            return self._encode(piece)
        merged = self._merges.tokenize("".join(map(_BYTE_CHARS.__getitem__, piece.encode())))
        return b"".join([token.id.to_bytes(4, "little") for token in merged])

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece) or self._encode_piece(piece)
        if len(piece) <= CACHE_CHARS:
            if len(self) >= CACHE_PIECES:
                self._older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def _is_whole(self, text: str) -> bool:
        """Whether a text must be encoded as a whole, for special tokens or separators in it."""
        return bool(_SEPARATORS.search(text)) or any(s in text for s in self._special)

    def forget(self) -> None:
        """Give up all remembered pieces, so that a worker process does not hold them through later jobs."""
        self.clear()
        self._older.clear()

    def count(self, text: str) -> int:
        """The number of ids of a whole text."""
        return len(self.encode(text)) // 4

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; special tokens in it are recognised as the tokenizer does."""
        if self._is_whole(text):
            return self._encode(text)
        return b"".join(map(self.__getitem__, self._cut(text)))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """The worker process's encoder, which keeps what it remembers from batch to batch."""
    return Encoder(definition)
