"""Token ids of whole texts by a tokenizers file, with a memory of the words seen."""

from __future__ import annotations

import os
from array import array

import numpy as np
from tokenizers import Tokenizer

#: Words that a task remembers before it starts afresh.
REMEMBERED = 800_000


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PLAIN)))}

#: Marks that never join the letters before them; an apostrophe may.
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordEncoder:
    """Encodes texts with a byte-level, lower-casing tokenizer that never joins text across white space.

    The same ids result as from encoding a text at once, but each distinct
    word is encoded only once.  Latin words, with or without a comma or full
    stop behind them, go straight to the vocabulary model; all others take the
    tokenizer's whole path.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def _letters(word: bytes) -> str | None:
        """A word of Latin letters as the vocabulary writes it; None for any other word."""
        if word.isalpha():
            return word.decode()
        letters = word.decode(errors="replace")
        if not letters.isalpha() or max(letters) > "\u024f" or "\u0130" in letters:
            return None
        return letters.lower().encode().decode("latin-1").translate(_BYTE_CHARS)

    def _word(self, word: bytes) -> bytes:
        body = word.rstrip(_MARKS)
        letters = self._letters(body)
        if letters is None:  # its last letters may join the marks behind them
            return self._whole(word)
        if body not in self.known:
            self.known[body] = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        marks = word[len(body):]
        if not marks:
            return self.known[body]
        if marks not in self.known:
            self.known[marks] = self._whole(marks)
        return self.known[body] + self.known[marks]

    def _whole(self, text: bytes) -> bytes:
        return array("I", self.tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes | None) -> np.ndarray:
        """The ids of a UTF-8 text; none for a null or empty one."""
        if text and b"<|" in text:  # may name a special token, whose case matters
            return np.frombuffer(self._whole(text), np.uint32)
        words = text.lower().split() if text else []
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self._word(word)
        return np.frombuffer(b"".join([known[w] for w in words]), np.uint32)


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, which later tasks use again."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
