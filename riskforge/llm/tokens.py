"""Token ids of whole texts with a tokenizer file, remembering the ids of pieces already seen.

Both kinds of vocabulary here split a text at white space before they merge anything, so a text's ids are those
of its pieces in order. Each Python worker keeps the pieces it has met, up to ``PIECES``, for all its tasks; later
pieces are encoded each time. A text that spells out a special token, such as an end-of-text mark, goes through the
tokenizer as a whole, so its ids are always those of a plain ``encode`` without added special tokens.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

PIECES = 600_000

# White space whose tokens depend on its neighbours: runs of three, runs of two at the end, and any non-ASCII kind.
_JOINED_SPACE = re.compile(
    rb"\s\s\s|\s\s\Z|\0|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80|[\t\r\x0b\x0c]"
)

# Every match of that pattern holds one of these, and most texts hold none: much faster to look for.
_UNUSUAL_SPACE = (b"  ", b" \n", b"\n ", b"\n\n", b"\0", b"\t", b"\r", b"\x0b", b"\x0c", b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80")


class TextEncoder(dict):
    """Encodes UTF-8 texts as little-endian unsigned 32-bit ids; as a dict, it maps a piece to its ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.drops_space = not self._ids("\n")
        self.lowers = self._ids("A") == self._ids("a")
        marks = (t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = [m.lower() if self.lowers else m for m in marks]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain(self, text: bytes) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self._ids(text.decode()))

    def __missing__(self, piece: bytes) -> bytes:
        if len(piece) > 2 and piece[-1] in b".," and piece[-2:-1].isalpha():
            return self[piece[:-1]] + self[piece[-1:]]
        ids = self._plain(piece)
        if len(self) < PIECES:
            self[piece] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        lowered = text.lower() if self.lowers else text
        if any(mark in lowered for mark in self.marks):
            return self._plain(text)
        if self.drops_space:
            pieces = lowered.split()
        elif any(map(text.__contains__, _UNUSUAL_SPACE)) and _JOINED_SPACE.search(text):
            pieces = [text] if len(text) < 1000 else _safe_parts(text)
        else:
            pieces = text.replace(b"\n", b"\0\n\0").replace(b" ", b"\0 ").split(b"\0")
        return b"".join(map(self.__getitem__, pieces))


def _safe_parts(text: bytes) -> list[bytes]:
    """Cuts before single spaces between ASCII letters, where a new token always begins."""
    return re.split(rb"(?<=[A-Za-z])(?= [A-Za-z])", text)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    return TextEncoder(path)


def tokenizer_file(name: str) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
