"""Token ids of texts, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation
from struct import pack
from typing import TYPE_CHECKING
from unicodedata import is_normalized

import numpy as np

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: White space runs that cuts before blanks and line ends would split differently, and the
#: marker used to cut with control characters that only some libraries take for white space.
#: Two patterns, as one for both takes twice as long.
UNSAFE = re.compile(r"\s\s(?:\s|\Z)"), re.compile(r"[\x00\x1c-\x1f]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cut(text: str) -> list[str]:
    """The text in pieces: line ends, and words with the blank before them."""
    return text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split("\x00")


class Spelling(dict):
    """How a tokenizer's model spells each letter and blank, for ``str.translate``."""

    def __init__(self, parts: Callable[[str], list[str]]):
        self.parts = parts

    def __missing__(self, code: int) -> str:
        self[code] = "".join(self.parts(chr(code)))
        return self[code]


class KnownPieces(dict):
    """Ids of the pieces met so far; a piece met for the first time is encoded.

    Finding the words of a text takes a tokenizer far longer than encoding them.  Most new pieces are
    a word of letters, perhaps after a blank and before punctuation, so they go straight to the
    model.
    """

    def __init__(self, tokenizer: Tokenizer, code: str, older: dict[str, bytes]):
        self.tokenizer, self.code, self.older = tokenizer, code, older
        self.model = tokenizer.model
        self.spelling = Spelling(self.parts)

    def parts(self, text: str) -> list[str]:
        """The words of a text as the model takes them."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def ids(self, parts: list[str]) -> bytes:
        found = [token.id for part in parts for token in self.model.tokenize(part)]
        return pack(f"<{len(found)}{self.code}", *found)

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            stem = piece.rstrip(punctuation)
            word = stem.removeprefix(" ")
            # A few capitals turn into a letter and a mark, and some letters join with the next.
            if not word.lower().isalpha() or not is_normalized("NFC", word):
                found = self.ids(self.parts(piece))
            else:
                found = self.ids([stem.translate(self.spelling)])
                if len(stem) < len(piece):
                    found += self[piece[len(stem):]]
        self[piece] = found
        return found


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file of a byte-pair encoder, whose tokens never
    reach from a word over white space or punctuation into the next.

    A text is then the sequence of its pieces, and natural text repeats most of them.  Each piece is
    encoded once and remembered, up to ``remembered`` pieces and as many older ones.  Texts where a
    cut isn't safe are encoded whole.
    """

    def __init__(self, path: str, remembered: int = 400_000):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.remembered = remembered
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = self.pieces({})

    def pieces(self, older: dict[str, bytes]) -> KnownPieces:
        return KnownPieces(self.tokenizer, self.dtype.char, older)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian ids of each text, ``dtype`` wide; a null text counts as empty."""
        for text in texts:
            text = text or ""
            if any(p.search(text) for p in UNSAFE) or any(token in text for token in self.special):
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
                continue
            if len(self.known) > self.remembered:
                self.known.older = {}
                self.known = self.pieces(self.known)
            yield b"".join(map(self.known.__getitem__, cut(text)))


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept between the tasks of a Python worker."""
    return WordEncoder(path)
