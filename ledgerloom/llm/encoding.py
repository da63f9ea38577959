"""Token ids of whole texts with a byte-level BPE file of the ``tokenizers`` library.

Byte-level BPE never joins characters across the border between a word and the
single space or line break before it.  A text is therefore cut at such borders,
each distinct piece is encoded once, and the ids of a text are the pieces' ids laid
end to end.  That gives the ids of encoding the whole text, many times faster.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterable
from functools import lru_cache
from string import punctuation

import numpy as np

DEFAULT_FILE = "byte_bpe_50k.json"
ID_BYTES = np.dtype("<u4")

_BORDER = re.compile(r"(?<=\S)(?= \S)")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level BPE vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + others.index(b) if b in others else b) for b in range(256)}


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype=ID_BYTES).tobytes() if sys.byteorder == "big" else array("I", ids).tobytes()


class _Pieces(dict):
    """Ids of pieces of text, encoded when first asked for.

    A key is what follows a single space, or a line break and what follows it.
    When there are more than ``memory`` keys, only those used again are kept.
    """

    def __init__(self, tokenizer, memory: int):
        super().__init__()
        self._tokenizer, self._model, self._memory = tokenizer, tokenizer.model, memory
        self._characters = _byte_characters()
        self._before: dict[str, bytes] = {}

    def forget(self) -> None:
        if len(self) > self._memory:
            self._before = dict(self)
            self.clear()

    def __missing__(self, piece: str) -> bytes:
        ids = self._before.get(piece) or self._encode(piece)
        self[piece] = ids
        return ids

    def _encode(self, piece: str) -> bytes:
        """Letters alone or digits alone are one word to the tokenizer, so the BPE model
        takes them directly; punctuation after them is a word of its own."""
        new_line = piece[:1] == "\n"
        text = piece[1:] if new_line else piece
        word = text.rstrip(punctuation)
        if word.isalpha() or word.isdecimal():
            if word != text:
                return self[piece[: len(word) - len(text)]] + self["\n" + text[len(word) :]][ID_BYTES.itemsize :]
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(self._characters)
            if new_line:
                return self._word(self._characters[10]) + self._word(word)
            return self._word(self._characters[32] + word)
        if text == "" or text[0].isspace() or text[-1].isspace():
            raise _OtherSpace
        return self.whole(piece if new_line else " " + piece)

    def _word(self, characters: str) -> bytes:
        return _as_bytes([t.id for t in self._model.tokenize(characters)])

    def whole(self, text: str) -> bytes:
        return _as_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)


class _OtherSpace(Exception):
    """A text has white space other than single spaces and line breaks between words."""


class TextEncoder:
    """Encodes texts and remembers the ids of up to twice ``memory`` pieces."""

    def __init__(self, path: str, memory: int = 400_000):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._tokenizer = tokenizer
        self._pieces = _Pieces(tokenizer, memory)

    def _ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        ids_of = self._pieces.__getitem__
        try:
            # The line break put before the text is one id, which is taken off again.
            pieces = ("\n" + text.replace("\n", " \n")).split(" ")
            return b"".join(map(ids_of, pieces))[ID_BYTES.itemsize :]
        except _OtherSpace:
            first, *inner = _BORDER.split(text)
            last = [self._pieces.whole(inner.pop())] if inner else []
            return b"".join([self._pieces.whole(first), *(ids_of(p[1:]) for p in inner), *last])

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        self._pieces.forget()
        return [self._ids(t) for t in texts]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return TextEncoder(path)
