"""Byte-pair encoding of white-space separated words with a ``tokenizers`` file.

White space only separates words in vocabularies with word ends, so the ids of
a text are the ids of its words, one after the other.  Each process remembers
the words it has met, up to a bound.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_WORDS = 800_000


def load_tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text; ``path`` defaults to the file in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def _byte_characters() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the other bytes, in order, as the characters from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder(dict):
    """Maps a word's UTF-8 bytes to its ids as little-endian 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.characters = _byte_characters()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.pieces = [(self.tokenizer.id_to_token(i) or "").encode() for i in range(size)]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        lower = word.lower()
        special = b"<|" in word  # special tokens are matched by case
        if word[-1:] in (b",", b".") and word[-2:-1].isalpha() and not special:
            ids = self[lower[:-1]] + self[word[-1:]]
        elif lower in self and not special:
            ids = self[lower]
        else:
            found = array("I", self._ids(word.decode(errors="replace")))
            if sys.byteorder == "big":
                found.byteswap()
            ids = found.tobytes()
        self[word] = ids
        return ids

    def _ids(self, word: str) -> list[int]:
        if word.isascii() and word.isalpha():
            return [token.id for token in self.model.tokenize(word.lower())]
        plain = unicodedata.normalize("NFC", word).lower()
        if plain.isalpha() and max(plain) < "ɐ":
            # One word of Latin letters is one piece before merging, so the
            # merges can be asked for without the steps that find pieces.
            piece = plain.encode().decode("latin-1").translate(self.characters)
            return [token.id for token in self.model.tokenize(piece)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.__getitem__, text.split()))

    def decode(self, ids: bytes) -> bytes:
        """Pieces of the ids joined by spaces, as UTF-8."""
        return b" ".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each process and vocabulary."""
    return WordEncoder(tokenizer_json)
